"""Structured Streaming jobs: topic decoding, context fusion, event production,
alerts, decisions and ingestion metrics.

Each ``*_stream`` function builds the streaming DataFrame from streaming inputs
(Kafka, or Parquet files landing in a folder, see ``sources.topics``); each
``start_*`` function starts it with a checkpoint and an idempotent batch sink
(see ``streaming.sinks``); each ``read_*`` function reads the resulting table.
Restarting a query with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorium.functions.media import media_kind
from sensorium.operators.answers import decision_columns, screen_alerts, with_doc
from sensorium.operators.decode import accepted_events, decode_records, user_of
from sensorium.operators.fusion import align, fused_columns, nest, union_all
from sensorium.operators.production import event_columns, vision_answers
from sensorium.schemas import BUCKET_SECONDS, MODALITIES, VISION, WATERMARK_DELAY, Modality
from sensorium.sources.topics import event_json
from sensorium.streaming.sinks import batch_writer, first_by, latest, multi_writer, read_batches

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_query(df: DataFrame, checkpoint: str, sink, output_mode: str = "append", available_now: bool = True,
           processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` with a checkpoint.

    ``state_partitions`` sets the number of shuffle and state-store partitions.
    Spark fixes it in the checkpoint at the first start, so it only matters then;
    size it to the state the query will hold, not to the session's batch jobs.
    State lies in RocksDB, on the executors' disks, so it may outgrow their memory; a session that names another
    ``spark.sql.streaming.stateStore.providerClass``, and an older checkpoint, keep theirs.
    """
    spark = df.sparkSession
    settings = {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if not spark.conf.get(STATE_STORE, None):
        # With a log of changes, a batch stores what it changed and not new files of the whole database.
        settings |= {STATE_STORE: ROCKSDB, "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def peak_state(query: StreamingQuery) -> tuple[int, int]:
    """The most rows, and the most bytes in memory and in RocksDB's files, that a query's state held after any of its recent batches (see ``spark.sql.streaming.numRecentProgressUpdates``)."""
    held = lambda s: s["memoryUsedBytes"] + s["customMetrics"].get("rocksdbSstFileSize", 0)
    sizes = [(sum(s["numRowsTotal"] for s in p["stateOperators"]), sum(map(held, p["stateOperators"]))) for p in map(_plain, query.recentProgress)]
    return max((rows for rows, _ in sizes), default=0), max((size for _, size in sizes), default=0)


def _plain(progress) -> dict:
    return json.loads(progress.json)


# Topic decoding ---------------------------------------------------------------


def topic_records(records: Mapping[str, DataFrame]) -> DataFrame:
    """The three topics' records in one stream, tagged with their topic (table name)."""
    return union_all([records[m.name].withColumn("topic", F.lit(m.table)) for m in MODALITIES])


def decode_stream(records: Mapping[str, DataFrame]) -> DataFrame:
    """Every delivered record of the three topics with topic (table name), position, status and reason."""
    frames = []
    for m in MODALITIES:
        dec = decode_records(records[m.name], m)
        frames.append(
            dec.select(
                F.lit(m.table).alias("topic"), "msg_id", "partition", "offset", "user_id", "event_time",
                F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                "reason",
            )
        )
    return union_all(frames)


def _decode_batch(base: str):
    """A ``foreachBatch`` function decoding one micro-batch of raw records into three logs.

    ``verdicts`` holds every record's status; ``accepted/<topic>`` the decoded
    events with their position; ``quarantine/<topic>`` the rejected records as
    stored, with their reason. Each batch replaces only its own folders.
    """

    def write_topic(batch: DataFrame, batch_id: int, m: Modality) -> None:
        decoded = decode_records(batch.where(F.col("topic") == m.table).drop("topic"), m).persist()
        try:
            status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
            decoded.select(
                "msg_id", "partition", "offset", "user_id", "event_time", status.alias("status"), "reason",
            ).write.mode("overwrite").parquet(f"{base}/verdicts/topic={m.table}/batch_id={batch_id}")
            decoded.where(F.col("reason").isNull()).select(
                "msg_id", "partition", "offset", "user_id", "event_time", *[f.name for f in m.fields]
            ).write.mode("overwrite").parquet(f"{base}/accepted/{m.table}/batch_id={batch_id}")
            decoded.where(F.col("reason").isNotNull()).select(
                "msg_id", "msg_key", "partition", "offset", "broker_ts", "value", "user_id", "reason"
            ).write.mode("overwrite").parquet(f"{base}/quarantine/{m.table}/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # A topic has rows in a part of the batch's partitions only, so one topic at a time would leave cores idle.
            with ThreadPoolExecutor(len(MODALITIES)) as pool:
                run = inheritable_thread_target(batch.sparkSession)(write_topic)
                for done in [pool.submit(run, batch, batch_id, m) for m in MODALITIES]:
                    done.result()
        finally:
            batch.unpersist()

    return write


def start_decode(records: Mapping[str, DataFrame], table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Decode the topics as they arrive into verdict, accepted-event and quarantine logs under ``table``.

    The stream itself is stateless; deduplication happens in the views, which
    keep each message's copy at the lowest (partition, offset), so redeliveries
    and late copies never produce a second row, across restarts too.
    """
    return start_query(topic_records(records), checkpoint, _decode_batch(table), **kw)


def read_decode(spark: SparkSession, table: str) -> DataFrame:
    """One final row per (topic, msg_id): the verdict of its copy at the lowest (partition, offset)."""
    return read_decode_positions(spark, table).select("topic", "msg_id", "status", "reason")


def read_accepted(spark: SparkSession, table: str, modality) -> DataFrame:
    """Accepted events of one topic, one per message, as the batch decode gives them."""
    verdicts = read_decode_positions(spark, table).where(
        (F.col("topic") == modality.table) & (F.col("status") == "accepted")
    )
    events = read_batches(spark, f"{table}/accepted/{modality.table}").drop("batch_id")
    kept = events.join(verdicts.select("msg_id", "partition", "offset"), ["msg_id", "partition", "offset"], "left_semi")
    return kept.dropDuplicates(["msg_id"]).select("msg_id", "user_id", "event_time", *[f.name for f in modality.fields])


def read_quarantine(spark: SparkSession, table: str, modality) -> DataFrame:
    """Rejected messages of one topic: the counted copy as stored, with its reason."""
    verdicts = read_decode_positions(spark, table).where(
        (F.col("topic") == modality.table) & (F.col("status") == "rejected")
    )
    rows = read_batches(spark, f"{table}/quarantine/{modality.table}").drop("batch_id")
    kept = rows.join(verdicts.select("msg_id", "partition", "offset"), ["msg_id", "partition", "offset"], "left_semi")
    return kept.dropDuplicates(["msg_id"])


def read_decode_positions(spark: SparkSession, table: str) -> DataFrame:
    """Each message's verdict row from its copy at the lowest (partition, offset)."""
    rows = read_batches(spark, f"{table}/verdicts").drop("batch_id").withColumn("topic", F.col("topic").cast("string"))
    return first_by(rows, ["topic", "msg_id"], F.struct("partition", "offset"))


# Context fusion ---------------------------------------------------------------


def fusion_stream(records: Mapping[str, DataFrame], late: str = "merge", width: int = BUCKET_SECONDS,
                  watermark: str = WATERMARK_DELAY) -> DataFrame:
    """Per-user contexts over streams of topic records.

    ``late="merge"`` groups by the integer bucket: a late event, however late,
    revises its old context, and state is never evicted. ``late="drop"`` puts a
    watermark on each source and groups by ``window()``, so a bucket closes once
    the slowest source's watermark passes its end, later events are dropped and
    its state is evicted; only this mode supports append output.
    """
    aligned = []
    for m in MODALITIES:
        events = accepted_events(decode_records(records[m.name], m), m)
        if late == "drop":
            events = events.withWatermark("event_time", watermark)
        aligned.append(align(events, m, width))
    union = union_all(aligned)
    if late == "drop":
        grouped = union.groupBy("user_id", F.window("event_time", f"{width} seconds")).agg(*fused_columns())
        grouped = grouped.withColumn("bucket_ts", F.unix_seconds(F.col("window.start"))).drop("window")
    elif late == "merge":
        grouped = union.groupBy("user_id", "bucket_ts").agg(*fused_columns())
    else:
        raise ValueError("late must be 'merge' or 'drop'")
    return nest(grouped, F.col("user_id"))


def start_fusion(records: Mapping[str, DataFrame], table: str, checkpoint: str, late: str = "merge",
                 output_mode: str = "update", **kw) -> StreamingQuery:
    """Start fusion; every emitted revision is written to the table's batch log."""
    return start_query(fusion_stream(records, late), checkpoint, batch_writer(table), output_mode=output_mode, **kw)


def print_contexts(records: Mapping[str, DataFrame], checkpoint: str, late: str = "merge",
                   output_mode: str = "update") -> StreamingQuery:
    """Print every revised context to the console, untruncated, until stopped (for watching a live feed)."""
    return (
        fusion_stream(records, late)
        .writeStream.outputMode(output_mode)
        .format("console")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_contexts(spark: SparkSession, table: str) -> DataFrame:
    """The context table: the last revision of each (user_id, context_id)."""
    return latest(read_batches(spark, table), ["user_id", "context_id"])


def read_revision_counts(spark: SparkSession, table: str) -> DataFrame:
    """How many revisions of each context the fusion emitted."""
    rows = read_batches(spark, table)
    return rows.groupBy("user_id", "context_id").agg(F.count(F.lit(1)).alias("revisions"))


# Ingestion metrics ------------------------------------------------------------


def throughput_stream(records: Mapping[str, DataFrame], within: str | None = None) -> DataFrame:
    """Rows and bytes per (topic, minute, sender).

    Distinct counts cannot be kept incrementally, so state is kept per sender;
    the view sums rows and bytes and counts senders per minute. ``within`` (such as
    ``"1 hour"``) promises that no record arrives further behind the latest; the state of older minutes is then
    dropped, and records that break the promise or have no broker time are not counted.
    """
    frames = []
    for m in MODALITIES:
        r = records[m.name].withWatermark("broker_ts", within) if within else records[m.name]
        frames.append(
            r.select(
                F.lit(m.table).alias("topic"),
                F.col("broker_ts") if within else F.date_trunc("minute", "broker_ts").alias("minute"),
                user_of(F.col("msg_key")).alias("user_id"),
                F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes"),
            )
        )
    minute = F.window("broker_ts", "1 minute").alias("minute") if within else "minute"
    counts = union_all(frames).groupBy("topic", minute, "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("nbytes").cast("long").alias("bytes")
    )
    return counts.withColumn("minute", F.col("minute.start")) if within else counts


def start_throughput(
    records: Mapping[str, DataFrame], table: str, checkpoint: str, within: str | None = None, **kw
) -> StreamingQuery:
    return start_query(throughput_stream(records, within), checkpoint, batch_writer(table), output_mode="update", **kw)


def read_throughput(spark: SparkSession, table: str) -> DataFrame:
    """Per (topic, minute): rows, bytes and distinct senders, from the latest per-sender counts."""
    per_user = latest(read_batches(spark, table), ["topic", "minute", "user_id"])
    return per_user.groupBy("topic", "minute").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.count(F.lit(1)).alias("users"),
    )


# Alerts, events and decisions -------------------------------------------------


def urgent_alert_stream(responses: DataFrame) -> DataFrame:
    """High and critical child-safety alerts of both sources, as answers arrive. Stateless."""
    frames = []
    for source, kind in (("image", "image_hazard"), ("audio", "audio_hazard")):
        alerts = screen_alerts(responses, kind).where(
            F.col("error").isNull() & F.col("alert") & F.col("urgency").isin("HIGH", "CRITICAL")
        )
        frames.append(
            alerts.select(
                "response_id", F.lit(source).alias("source"), "media_path", "urgency", "hazard", "evidence",
                "recommended_action", "confidence",
            )
        )
    return union_all(frames)


def start_urgent_alerts(responses: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    return start_query(urgent_alert_stream(responses), checkpoint, batch_writer(table), **kw)


def read_once(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Rows of an append-only batch log, one per key."""
    return latest(read_batches(spark, table), [key])


def vision_answer_stream(files: DataFrame, responses: DataFrame, within: str | None = None) -> DataFrame:
    """Verdicts of image-description answers as images and answers arrive, in either order.

    A stream-stream inner join on the image path. Without ``within`` the join
    keeps every file and answer in state, since an answer may come at any time;
    with it, state older than the bound is evicted.
    """
    images = files.select("path", "modification_time", media_kind(F.col("path")).alias("kind")).where(
        F.col("kind") == "image"
    )
    return vision_answers(images, responses, within)


def vision_event_stream(files: DataFrame, responses: DataFrame, within: str | None = None) -> DataFrame:
    """Vision events from accepted answers, as images and answers arrive."""
    verdicts = vision_answer_stream(files, responses, within)
    return verdicts.where(F.col("reason").isNull()).select(*event_columns(VISION, "response_id"))


def start_vision_events(files: DataFrame, responses: DataFrame, table: str, checkpoint: str,
                        within: str | None = None, **kw) -> StreamingQuery:
    """Write accepted vision events to ``table``, publish them as camera-topic messages
    (JSON, keyed by user) to ``table + '_messages'``, and quarantine rejected answers
    with their reason to ``table + '_quarantine'``."""
    events = event_columns(VISION, "response_id")
    sink = multi_writer(
        {
            "events": (table, lambda b: b.where(F.col("reason").isNull()).select(*events)),
            "messages": (table + "_messages",
                         lambda b: event_json(b.where(F.col("reason").isNull()), VISION, keep=("response_id",))),
            "quarantine": (table + "_quarantine",
                           lambda b: b.where(F.col("reason").isNotNull()).select("response_id", "media_path", "reason")),
        }
    )
    return start_query(vision_answer_stream(files, responses, within), checkpoint, sink, **kw)


def decision_stream(situations: DataFrame, responses: DataFrame, within: str | None = None) -> DataFrame:
    """Validated decisions as situations and answers arrive, in either order (a stream-stream inner join).

    ``within`` (such as ``"1 hour"``) promises that an answer arrives no further
    than that from its situation; watermarks and a time range then let Spark
    evict join state. Without it, state is kept for every situation and answer.
    """
    answers = with_doc(responses.where(F.col("kind") == "decide_action"))
    checked = answers.select(
        "response_id", "situation_id", "received_at", *decision_columns(F.col("error"), F.col("raw"), F.col("doc"))
    )
    owners = situations.select(F.col("situation_id").alias("sid"), "user_id", F.col("received_at").alias("situation_at"))
    condition = F.col("situation_id") == F.col("sid")
    if within:
        checked = checked.withWatermark("received_at", within)
        owners = owners.withWatermark("situation_at", within)
        condition = condition & F.expr(
            f"received_at BETWEEN situation_at - INTERVAL {within} AND situation_at + INTERVAL {within}"
        )
    joined = checked.join(owners, condition)
    return joined.select(
        "response_id", "situation_id", "user_id", "should_act", "decision", "action_type",
        "priority", "confidence", "reason", "message", "error",
    )


def start_decisions(situations: DataFrame, responses: DataFrame, table: str, checkpoint: str,
                    within: str | None = None, **kw) -> StreamingQuery:
    """Decisions to ``table``; invalid answers also go to ``table + '_quarantine'``."""
    sink = multi_writer(
        {
            "decisions": (table, lambda b: b),
            "quarantine": (table + "_quarantine", lambda b: b.where(F.col("error").isNotNull())),
        }
    )
    return start_query(decision_stream(situations, responses, within), checkpoint, sink, **kw)


__all__ = [
    "decision_stream",
    "decode_stream",
    "fusion_stream",
    "peak_state",
    "print_contexts",
    "read_contexts",
    "read_accepted",
    "read_decode",
    "read_quarantine",
    "read_once",
    "read_revision_counts",
    "read_throughput",
    "start_decisions",
    "start_decode",
    "start_fusion",
    "start_throughput",
    "start_urgent_alerts",
    "start_vision_events",
    "throughput_stream",
    "urgent_alert_stream",
    "vision_answer_stream",
    "vision_event_stream",
]
