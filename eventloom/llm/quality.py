"""Text quality by compression: which of two dictionaries, good or bad, packs a text better?

Two zstandard dictionaries are trained on labelled text, one on good and one on bad documents.  A text
is cut into short pieces, so that the dictionary and not the text's own history decides the size, and
every piece is compressed with both.  The normalised difference of the two total sizes, together with the
compression ratio without a dictionary (which exposes plain repetition), is turned into a
probability by a logistic curve fitted on labelled documents that the dictionaries have not seen.

Results for odd rows: a null text scores like an empty one; empty and very long texts are scored like
any other; repeated rows score the same.  With labels of one class only, every text scores 1 or 0 to
match that class; without labels every text scores 1, so nothing is rejected on no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.labelled import fit_logistic, id_remainder, labelled_sample, logistic
from eventloom.sources.tables import read_table

PIECE_BYTES = 300
DICTIONARY_BYTES = 112_640
PIECES_PER_CLASS = 30_000
DOCUMENTS_PER_CLASS = 4_000
KEEP_SCORE = 0.7


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good text, and the weights of the calibrating curve."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]


def _pieces(text: str | None) -> list[bytes]:
    """The whole text as UTF-8 in even pieces of at most ``PIECE_BYTES``; one empty piece for no text."""
    data = (text or "").encode("utf-8", "replace")
    count = max(1, -(-len(data) // PIECE_BYTES))
    step = -(-len(data) // count) or 1
    return [data[i:i + step] for i in range(0, len(data), step)] or [b""]


def _compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    """One compressor per dictionary and one without."""
    plain = {"write_content_size": False, "write_dict_id": False}
    made = []
    for dictionary in dictionaries:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=data, **plain))
    return [*made, zstandard.ZstdCompressor(level=3, **plain)]


def _features(texts: pd.Series, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor,
              plain: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: (bad size - good size) / larger size, and the log of the plain compression ratio."""
    out = np.empty((len(texts), 2))
    for i, text in enumerate(texts):
        pieces = _pieces(text)
        with_bad = sum(len(bad.compress(p)) for p in pieces)
        with_good = sum(len(good.compress(p)) for p in pieces)
        alone = sum(len(plain.compress(p)) for p in pieces)
        length = sum(map(len, pieces))
        out[i] = ((with_bad - with_good) / max(with_bad, with_good),
                  np.log((alone + 10) / (length + 10)))
    return out


def _train_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def fit_quality(docs: DataFrame, labels: DataFrame, train: Column) -> CompressionModel:
    """Train on at most ``DOCUMENTS_PER_CLASS`` labelled documents of each class.

    Half of them, cut into at most ``PIECES_PER_CLASS`` pieces per class, give the dictionaries; the
    other half calibrates the score.  Both bounds limit only what is learned from.
    """
    sample = labelled_sample(docs, labels, "quality", train, DOCUMENTS_PER_CLASS).persist()

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(_pieces)

    dictionaries = []
    for label in (0, 1):
        pieces = (
            sample.where((F.col("label") == label) & (F.col("half") == 0)).select(F.explode(cut("text")).alias("piece"))
            .orderBy(F.xxhash64("piece"), "piece").limit(PIECES_PER_CLASS)
        )
        dictionaries.append(_train_dictionary([bytes(r.piece) for r in pieces.toLocalIterator()]))
    bad, good = dictionaries

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = _compressors(bad, good)
        for texts in batches:
            yield pd.Series(list(_features(texts, *compressors)))

    rows = sample.where(F.col("half") == 1).select("label", measure("text").alias("x")).collect()
    sample.unpersist()
    y = np.array([r.label for r in rows])
    if len(set(y.tolist())) < 2:
        certain = 30.0 if not len(y) or y[0] == 1 else -30.0
        return CompressionModel(bad, good, (certain, 0.0, 0.0))
    return CompressionModel(bad, good, tuple(fit_logistic(np.array([r.x for r in rows]), y)))


def quality_score(text: Column, model: CompressionModel) -> Column:
    """Probability from 0 to 1 that ``text`` is of good quality."""
    bad, good, weights = model.bad, model.good, list(model.weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = _compressors(bad, good)
        for texts in batches:
            yield pd.Series(logistic(_features(texts, *compressors), weights))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels the quality model never sees."""
    return id_remainder(doc_id, 4) == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: ``(doc_id, held_out, score, predicted)``; 1 from a score of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), ~is_held_out(F.col("doc_id")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that score at least 0.7, with all their columns."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), ~is_held_out(F.col("doc_id")))
    return docs.where(quality_score(F.col("text"), model) >= KEEP_SCORE)
