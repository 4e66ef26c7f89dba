"""Materialising intermediate results where every executor can read them again."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a single-machine session without one gets a temporary one.

    A cluster must name a shared folder in ``spark.checkpoint.dir``: a folder on one machine
    would be lost with it, so a cluster without the setting is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
            folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialise(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the checkpoint folder, so that a lost
    executor costs a read and not the work before it."""
    ensure_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()
