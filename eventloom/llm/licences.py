"""Licence notices in text: a trained paragraph classifier, confirmed by comparison with templates.

A sparse multinomial logistic regression over word 1- to 3-grams assigns a paragraph to a licence family
or to none.  It is trained on licence notices, alone and followed by corpus text, against corpus
paragraphs.  A family is accepted above a probability that at most one in a thousand held-out corpus
paragraphs reaches, and only if the paragraph shares most word pairs with one of the family's templates.
Everything runs in DataFrame functions and Spark's own estimators.

Results for odd rows: null and empty texts have no paragraphs; very long texts are read in full; repeated
rows and repeated notices are each reported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources.tables import read_table

#: Notices by family, as they are commonly written.
NOTICES = [
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Licensed under the BSD License"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License, version 2.1"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC BY", "Licensed under CC BY 4.0"),
    ("CC BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("Public domain", "This is free and unencumbered software released into the public domain"),
    ("Public domain", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("All rights reserved", "All rights reserved"),
]
UNKNOWN = "unknown"

#: Corpus paragraphs to learn from and to calibrate on; the whole corpus is scanned.
SAMPLE_PARAGRAPHS = 4_000
FALSE_ALARMS = 0.001
TEMPLATE_SHARE = 0.8


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, its families by class number, and the least probability of an accepted family."""

    classifier: PipelineModel
    families: list[str]
    threshold: float


def with_grams(lines: DataFrame) -> DataFrame:
    """``lines(text, ...)`` with lower-case ``words``, word ``pairs``, and ``grams`` of one to three words.

    Numbers, and so versions and years, are left out.
    """
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+")
    for step in (words, NGram(n=2, inputCol="words", outputCol="pairs"), NGram(n=3, inputCol="words", outputCol="triples")):
        lines = step.transform(lines)
    return lines.withColumn("grams", F.concat("words", "pairs", "triples")).drop("triples")


def _pairs_of(text: str) -> list[str]:
    """Word pairs of a notice, as :func:`with_grams` makes them."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, text)``: the non-blank lines of every document, numbered from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\n")).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "")


def fit_licences(docs: DataFrame) -> LicenceModel:
    """Train on the notices and at most ``SAMPLE_PARAGRAPHS`` distinct corpus paragraphs."""
    families = [UNKNOWN, *dict.fromkeys(family for family, _ in NOTICES)]
    notice = F.array(*[F.struct(F.lit(families.index(f)).cast("double").alias("label"), F.lit(t).alias("text")) for f, t in NOTICES])
    known = "(?i)licen[cs]e|rights reserved|public domain|permission is|redistribut"
    sample = (
        docs.select("doc_id", "text").where("text is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PARAGRAPHS)
        .select(F.explode(F.split("text", r"\n")).alias("text")).where((F.trim("text") != "") & ~F.col("text").rlike(known)).distinct()
        .orderBy(F.xxhash64("text"), "text").limit(SAMPLE_PARAGRAPHS)
        .withColumn("part", F.pmod(F.xxhash64("text", F.lit("part")), F.lit(2))).checkpoint()
    )
    training = sample.where("part = 0")
    drawn = F.get(notice, F.pmod(F.xxhash64("text"), F.lit(len(NOTICES))).cast("int"))
    rows = (
        training.select(F.lit(0.0).alias("label"), "text")
        .unionByName(training.select(drawn["label"].alias("label"), F.concat(drawn["text"], F.lit(". "), F.substring("text", 1, 60)).alias("text")))
        .unionByName(docs.sparkSession.range(20).select(F.explode(notice).alias("n")).select("n.*"))
    )
    stages = Pipeline(stages=[
        CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=3, vocabSize=20_000),
        LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=30),
    ])
    classifier = stages.fit(with_grams(rows).select("label", "grams").coalesce(4))
    model = LicenceModel(classifier, families, 0.5)
    clean = classify(sample.where("part = 1"), model).select(F.percentile("family_probability", F.lit(1 - FALSE_ALARMS)).alias("p")).first().p
    return LicenceModel(classifier, families, min(0.95, max(0.5, clean or 0.0)))


def classify(lines: DataFrame, model: LicenceModel) -> DataFrame:
    """``lines(text, ...)`` with word ``pairs``, the likeliest ``family`` besides none and its ``family_probability``."""
    scored = model.classifier.transform(with_grams(lines)).drop("words", "grams", "features", "rawPrediction", "prediction")
    families = F.slice(vector_to_array("probability"), 2, len(model.families) - 1)
    best = F.array_max(families)
    name = F.get(F.array(*map(F.lit, model.families[1:])), (F.array_position(families, best) - 1).cast("int"))
    return scored.select("*", name.alias("family"), best.alias("family_probability")).drop("probability")


def template_share(pairs: Column, family: Column) -> Column:
    """The largest share of a template's word pairs, or of the paragraph's if it is shorter, that both have."""
    shares = F.lit(0.0)
    for name, notice in NOTICES:
        template = F.split(F.lit("|".join(_pairs_of(notice))), r"\|")
        share = F.size(F.array_intersect(pairs, template)) / F.greatest(F.least(F.size(pairs), F.size(template)), F.lit(2))
        shares = F.greatest(shares, F.when(family == name, share).otherwise(0.0))
    return shares


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``(doc_id, paragraph, family, probability, template_share, text)`` for every licence notice."""
    likely = classify(paragraphs(docs), model).where(F.col("family_probability") >= model.threshold)
    compared = likely.withColumn("template_share", template_share(F.col("pairs"), F.col("family")))
    return compared.where(F.col("template_share") >= TEMPLATE_SHARE).select(
        "doc_id", "paragraph", "family", F.col("family_probability").alias("probability"), "template_share", "text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = read_table(spark, data_dir, "documents")
    return find_licences(docs, fit_licences(docs))
