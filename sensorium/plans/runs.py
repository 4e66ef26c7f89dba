"""Whole runs that write a job's result together with its quarantine. Each returns the result read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.plans.contexts import context_fusion_batch
from sensorium.plans.decisions import audio_hazard_screening, image_hazard_screening
from sensorium.plans.situations import situation_documents
from sensorium.plans.topics import dedupe_redeliveries, topic_quarantine


def _write(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_context_fusion(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Fused contexts to ``out/contexts`` and rejected topic records, as stored, to ``out/quarantine``."""
    _write(topic_quarantine(spark, folder), f"{out}/quarantine")
    return _write(context_fusion_batch(spark, folder), f"{out}/contexts")


def run_dedupe(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """One record per message, in one folder a topic: ``out/topic=<topic>``."""
    return _write(dedupe_redeliveries(spark, folder), out, "topic")


def run_hazard_screening(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Readable child-safety answers, alerts and all-clears, to ``out/alerts``; unreadable ones with their error to ``out/quarantine``."""
    screened = image_hazard_screening(spark, folder).withColumn("source", F.lit("image")).unionByName(
        audio_hazard_screening(spark, folder).withColumn("source", F.lit("audio"))
    )
    _write(screened.where(F.col("error").isNotNull()), f"{out}/quarantine")
    return _write(screened.where(F.col("error").isNull()), f"{out}/alerts")


def run_situation_documents(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Situation documents to ``out``, ready for the decision stage."""
    return _write(situation_documents(spark, folder), out)
