"""Scratch locations for jobs that write intermediate tables or checkpoints.

Every folder a job writes lives under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a shared file system that
survives the loss of an executor.  Each run takes a fresh, uniquely named
sub-folder, so concurrent runs never share state by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that keep state"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/eventloom/{job}-{uuid.uuid4().hex[:12]}"
