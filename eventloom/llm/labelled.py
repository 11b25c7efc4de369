"""Bounded samples of labelled documents, and the logistic curve fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``modulus``: splits documents into stable folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column,
                    per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, without repeated texts.

    Columns ``text``, ``label`` (0 or 1) and ``half`` (0 or 1, a stable even split).  ``train`` is a
    condition on ``labels`` naming the rows that may be learned from.  Ids are drawn by hash from the
    narrow label table, so the documents are joined with a list of at most ``2 * per_class`` ids.
    Labels other than 0 and 1, null ids and null texts are not drawn.
    """
    known = labels.where(train & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        drawn = known.where(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = drawn if chosen is None else chosen.unionByName(drawn)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return (
        texts.join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["text"])
        .select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).alias("half"))
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> list[float]:
    """Intercept and weights of a ridge logistic regression, by Newton's method.

    ``labels`` must hold both classes.
    """
    x = np.asarray(features, float)
    mean, spread = x.mean(0), x.std(0) + 1e-9
    design = np.c_[np.ones(len(x)), (x - mean) / spread]
    penalty = np.diag([1e-6] + [ridge] * x.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ beta)
        beta -= step / max(1.0, float(np.abs(step).max()) / 2)
        if np.abs(step).max() < 1e-8:
            break
    weights = beta[1:] / spread
    return [float(beta[0] - weights @ mean), *map(float, weights)]


def logistic(features: np.ndarray, weights: list[float]) -> np.ndarray:
    """Probabilities under the weights of :func:`fit_logistic`."""
    z = weights[0] + np.asarray(features, float) @ np.asarray(weights[1:])
    return 1 / (1 + np.exp(-np.clip(z, -700, 700)))
