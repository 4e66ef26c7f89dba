"""Streaming fusion in which a better copy of a message takes back what an earlier copy had done.

A broker may deliver copies of a message that differ, and the one at the lowest (partition, offset) counts, whichever comes first. Two
queries in a row keep the contexts exact:

1. ``start_messages`` keeps every distinct copy of each message as state. When a copy arrives it writes the message's event as it now
   counts, and a mark for each other context that one of its copies lies in. Messages that count as rejected go to a quarantine.
2. ``start_contexts`` reads these changes as a stream and keeps, for each context, the changes of its messages. Of the changes of one message the
   one from the lowest position counts, so neither their order nor a repeated change matters. Each context touched is fused
   anew from its few events and written as a revision, or as removed when none is left.

Both keep their state in their checkpoints, and a batch that Spark repeats after a failure is written once. State is never dropped,
because a late event may revise any context.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorium.operators.decode import decode_records
from sensorium.operators.fusion import align, aligned_columns, fused_columns, nest, union_all
from sensorium.schemas import MODALITIES
from sensorium.sources.context_table import completed, write_once, write_revisions
from sensorium.streaming.jobs import start_query
from sensorium.streaming.sinks import latest, read_batches

_POSITION = ("partition", "offset")
_RAW = ("msg_key", "broker_ts", "value", "reason")
_PAYLOAD = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in aligned_columns())
CHANGE = f"user_id string, bucket_ts long, modality string, msg_id long, partition int, offset long, live boolean, event_time timestamp, {_PAYLOAD}"


def message_copies(records: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct copies of each message: position, event and, for a rejected one, the record as stored."""
    frames = []
    for m in MODALITIES:
        decoded = decode_records(records[m.name], m)
        stored = F.when(F.col("reason").isNotNull(), F.struct(*_RAW))
        frames.append(align(decoded.withColumn("rejected", stored), m, keep=(*_POSITION, "rejected")))
    copy = F.struct(*_POSITION, "user_id", "bucket_ts", "event_time", "rejected", *(name for name, _ in aligned_columns()))
    return union_all(frames).groupBy("modality", "msg_id").agg(F.collect_set(copy).alias("copies"))


def _write_changes(table: str):
    def write(batch: DataFrame, number: int) -> None:
        if number in completed(batch.sparkSession, f"{table}/changes", "batch_id"):
            return
        counted = batch.withColumn("first", F.array_min("copies")).persist()
        try:
            payload = [name for name, _ in aligned_columns()]
            position = [F.col(f"first.{c}").alias(c) for c in _POSITION]
            events = counted.where(F.col("first.rejected").isNull()).select(
                "first.user_id", "first.bucket_ts", "modality", "msg_id", *position, F.lit(True).alias("live"), "first.event_time",
                *(F.col(f"first.{name}").alias(name) for name in payload),
            )
            context = lambda copy: F.struct(copy["user_id"].alias("user_id"), copy["bucket_ts"].alias("bucket_ts"))
            others = F.filter("copies", lambda c: c["rejected"].isNull() & (F.col("first.rejected").isNotNull() | (context(c) != context(F.col("first")))))
            marks = counted.select("modality", "msg_id", *position, F.explode(F.array_distinct(F.transform(others, context))).alias("left")).select(
                "left.user_id", "left.bucket_ts", "modality", "msg_id", *_POSITION,
                F.lit(False).alias("live"),
            )
            # A message that was rejected and no longer is gets a row without a reason, which takes it out of the quarantine.
            judged = counted.where(F.exists("copies", lambda c: c["rejected"].isNotNull())).select(
                "modality", "msg_id", *position, *(F.col(f"first.rejected.{c}").alias(c) for c in _RAW)
            )
            write_once(judged, f"{table}/quarantine", "batch_id", number)
            write_once(events.unionByName(marks, allowMissingColumns=True), f"{table}/changes", "batch_id", number)
        finally:
            counted.unpersist()

    return write


def start_messages(records: Mapping[str, DataFrame], table: str, checkpoint: str, **options) -> StreamingQuery:
    """Turn topic records into changes of events under ``table``, and quarantine rejected messages there."""
    return start_query(message_copies(records), checkpoint, _write_changes(table), output_mode="update", **options)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected messages of the three topics: topic, id, position, the record as stored and the reason."""
    rows = latest(read_batches(spark, f"{table}/quarantine"), ["modality", "msg_id"]).where(F.col("reason").isNotNull())
    topics = F.create_map(*(F.lit(x) for m in MODALITIES for x in (m.name, m.table)))
    return rows.select(topics[F.col("modality")].alias("topic"), "msg_id", *_POSITION, *_RAW)


def _write_contexts(table: str):
    def write(batch: DataFrame, number: int) -> None:
        changes = batch.select("user_id", "bucket_ts", F.explode("changes").alias("c")).select("user_id", "bucket_ts", "c.modality", "c.msg_id", "c")
        counted = changes.groupBy("user_id", "bucket_ts", "modality", "msg_id").agg(F.min("c.at").alias("at")).select(
            "user_id", "bucket_ts", "msg_id", "at.live", "at.event_time", *(F.col(f"at.{name}").alias(name) for name, _ in aligned_columns())
        )
        fused = counted.groupBy("user_id", "bucket_ts").agg(*fused_columns(), (~F.max("live")).alias("removed"))
        write_revisions(nest(fused, F.col("user_id"), keep=("removed",)), table, number)

    return write


def start_contexts(spark: SparkSession, changes: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, **options) -> StreamingQuery:
    """Fuse the changes that ``start_messages`` writes under ``changes`` into the context table ``table`` (see ``context_table``)."""
    reader = spark.readStream.schema(CHANGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(f"{changes}/changes/batch_id=*")
    at = F.struct(*_POSITION, "live", "event_time", *(name for name, _ in aligned_columns())).alias("at")
    grouped = rows.groupBy("user_id", "bucket_ts").agg(F.collect_set(F.struct("modality", "msg_id", at)).alias("changes"))
    return start_query(grouped, checkpoint, _write_contexts(table), output_mode="update", **options)
