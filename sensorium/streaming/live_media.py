"""The live producer: new files from a capture folder go through models, and their events go out on the topics.

A model call costs time and money, so its outcome is stored before anything is made of it. Each micro-batch first writes the outcomes of
its files, then publishes from what was written. When Spark repeats a batch after a failure, finished outcomes are read back and no
model is called again. Only a batch that broke off during its calls makes those calls anew, so keep batches small with
``max_files_per_trigger`` of the source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorium.operators.producers import Factory, media_outcomes
from sensorium.schemas import AUDIO, VISION, Modality
from sensorium.sources.context_table import write_once
from sensorium.sources.media import scan_media_stream
from sensorium.streaming.jobs import start_query
from sensorium.streaming.sinks import BATCH, first_by, read_batches

#: Takes the ``key``/``value`` messages of one topic in one batch. It may be called again with the same messages after a failure.
Publisher = Callable[[DataFrame, Modality, int], None]


def capture_stream(spark: SparkSession, images: str, clips: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New images and clips as they land in their folders."""
    return scan_media_stream(spark, images, "image", max_files_per_trigger).unionByName(scan_media_stream(spark, clips, "audio", max_files_per_trigger))


def file_publisher(out: str) -> Publisher:
    """Messages as JSON lines in one folder a topic, each batch in a folder of its own that a repeated batch replaces."""
    return lambda messages, modality, number: messages.write.mode("overwrite").json(f"{out}/{modality.topic}/{BATCH}={number}")


def start_live_media(
    files: DataFrame, table: str, checkpoint: str, describer: Factory, transcriber: Factory, summarizer: Factory, publish: Publisher, **options
) -> StreamingQuery:
    """Describe, transcribe and summarise new ``files`` and ``publish`` the events; the outcome of every file is kept under ``table``."""

    def run(batch: DataFrame, number: int) -> None:
        write_once(media_outcomes(batch, describer, transcriber, summarizer), table, BATCH, number)
        done = batch.sparkSession.read.parquet(f"{table}/{BATCH}={number}").where("status = 'published'")
        for modality in (VISION, AUDIO):
            publish(done.where(F.col("topic") == modality.topic).select(F.col("user_id").alias("key"), "value"), modality, number)

    return start_query(files, checkpoint, run, **options)


def read_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """One outcome per file, the first where a file arrived more than once; quarantined ones have their error."""
    return first_by(read_batches(spark, table), ["path"], F.col(BATCH))
