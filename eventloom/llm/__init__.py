"""Operators that prepare text, pages and vectors for training language models.

Every module holds one operator: a general interface on DataFrames or columns, and a query
``(spark, data_dir)`` that applies it to a folder of tables.
"""
