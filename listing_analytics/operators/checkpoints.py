"""Cutting lineage in the cluster's checkpoint folder.

Multi-pass operators (the exact percentiles, for one) read their input more
than once.  A checkpoint means the upstream joins run once and a lost executor
only costs the recomputation of its own tasks.  Spark removes checkpoint files
that nothing uses any more when ``spark.cleaner.referenceTracking.cleanCheckpoints``
is set.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors must share.

    A cluster must name it in ``spark.checkpoint.dir``; only a single-process
    session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()
