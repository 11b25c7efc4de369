"""From raw documents to training tokens: the stages of a text corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that stay, with the columns they
came with; the last one adds the token ids.  Between stages the documents are written and read again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.llm.contamination import drop_contaminated
from eventloom.llm.near_duplicates import keep_one_of_each
from eventloom.llm.pieces import with_pieces
from eventloom.llm.quality import keep_good
from eventloom.llm.toxicity import drop_toxic
from eventloom.sources.tables import read_table
from eventloom.workspace import new_run_dir

STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("pieces", with_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
