"""Jobs over the three topic dumps: decoding, quarantine and delivery reports.

Every job here reads the dumps with their declared schema and works on the
whole tables. Values are parsed where they are read; of the copies of a message,
the one a consumer must honour counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.time import utc_day
from sensorium.operators.decode import (
    accepted_events,
    decode_topic,
    first_delivery,
    rejected_records,
    user_of,
)
from sensorium.schemas import AUDIO, LOCATION, MODALITIES, VISION, Modality
from sensorium.session import ensure_utc
from sensorium.sources.topics import read_topic_dump


def decoded_topic(
    spark: SparkSession, folder: str, modality: Modality, keep_value: bool = False, keep_arrival: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Every message of a topic, once, with verdict and decoded ``fields`` (all by default)."""
    ensure_utc(spark)
    return decode_topic(read_topic_dump(spark, folder, modality), modality, keep_value, keep_arrival, fields)


def decoded_events(spark: SparkSession, folder: str, modality: Modality, fields: Sequence[str] | None = None) -> DataFrame:
    """Accepted events of a topic, one per message, with the named ``fields`` (all by default); no other field is shuffled."""
    return accepted_events(decoded_topic(spark, folder, modality, fields=fields), modality)


def decode_vision_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted camera events, one row per message id."""
    return decoded_events(spark, folder, VISION)


def decode_audio_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted microphone events, one row per message id."""
    return decoded_events(spark, folder, AUDIO)


def decode_location_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted GPS events, one row per message id."""
    return decoded_events(spark, folder, LOCATION)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of all three topics, with topic (table name) and reason."""
    return (
        rejected_records(decoded_topic(spark, folder, VISION, True, fields=()), VISION.table)
        .unionByName(rejected_records(decoded_topic(spark, folder, AUDIO, True, fields=()), AUDIO.table))
        .unionByName(rejected_records(decoded_topic(spark, folder, LOCATION, True, fields=()), LOCATION.table))
    )


def topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: each rejected message's counted copy as stored, with topic and reason."""
    return quarantine(spark, folder)


def rejected_messages_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic and reason, with the users that sent them.

    Counting needs only ids, users and reasons, so raw values stay out of the shuffle.
    """
    frames = [
        decoded_topic(spark, folder, m, fields=()).where(F.col("reason").isNotNull()).select(
            F.lit(m.table).alias("topic"), "user_id", "reason"
        )
        for m in MODALITIES
    ]
    rejected = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return rejected.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user_id").alias("users"),
    )


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One stored record per (topic, msg_id): the copy with the lowest (partition, offset)."""
    ensure_utc(spark)
    frames = [
        first_delivery(read_topic_dump(spark, folder, m).withColumn("topic", F.lit(m.topic)), ("topic", "msg_id"))
        for m in MODALITIES
    ]
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.select("topic", "msg_id", "msg_key", "partition", "offset", "broker_ts", "value")


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replays and re-sends per topic, to size the deduplication a consumer needs.

    Two small aggregates per topic: positions per message id, then counts over
    those; no value is parsed.
    """
    ensure_utc(spark)
    out = []
    for m in MODALITIES:
        raw = read_topic_dump(spark, folder, m).select("msg_id", "partition", "offset")
        per_position = raw.groupBy("msg_id", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
        per_message = per_position.groupBy("msg_id").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("positions")
        )
        out.append(
            per_message.agg(
                F.sum("rows").cast("long").alias("rows"),
                F.sum("positions").cast("long").alias("records"),
                F.count(F.lit(1)).alias("messages"),
                F.count(F.when(F.col("positions") >= 2, 1)).alias("resent"),
            ).select(
                F.lit(m.table).alias("topic"),
                F.coalesce("rows", F.lit(0)).alias("rows"),
                F.coalesce("records", F.lit(0)).alias("records"),
                "messages",
                (F.coalesce("rows", F.lit(0)) - F.coalesce("records", F.lit(0))).alias("replayed"),
                "resent",
            )
        )
    return out[0].unionByName(out[1]).unionByName(out[2])


def topic_minute_counts(records: DataFrame, topic: str) -> DataFrame:
    """Rows, bytes and distinct senders per broker minute of one topic."""
    return (
        records.select(
            F.date_trunc("minute", "broker_ts").alias("minute"),
            F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes"),
            user_of(F.col("msg_key")).alias("user_id"),
        )
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("nbytes").cast("long").alias("bytes"),
            F.count_distinct("user_id").alias("users"),
        )
        .select(F.lit(topic).alias("topic"), "minute", "rows", "bytes", "users")
    )


def topic_volume_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and senders arriving per topic and broker minute, duplicates included."""
    ensure_utc(spark)
    frames = [topic_minute_counts(read_topic_dump(spark, folder, m), m.table) for m in MODALITIES]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def accepted_with_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events of all topics with topic (table name), event_time and broker_ts."""
    frames = [
        decoded_topic(spark, folder, m, keep_arrival=True, fields=())
        .where(F.col("reason").isNull())
        .select(F.lit(m.table).alias("topic"), "msg_id", "user_id", "event_time", "broker_ts")
        for m in MODALITIES
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def _lateness() -> F.Column:
    return (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and event day: events, events later than the 30 s watermark delay, worst lateness."""
    events = accepted_with_arrival(spark, folder).select(
        "topic", utc_day(F.col("event_time")).alias("day"), _lateness().alias("lateness")
    )
    return events.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lateness") > 30, 1)).alias("late"),
        F.max("lateness").alias("max_lateness_s"),
    )


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of lateness per topic from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them, so
    the cost does not grow with a topic's size; accuracy 10,000 bounds the rank
    error at 0.0001 n, far inside the 0.01 n the report needs.
    """
    events = accepted_with_arrival(spark, folder).select("topic", _lateness().alias("lateness"))
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], 10_000)
    return events.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "topic", "events", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")
    )


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """(day, modality, user_id) of every accepted event."""
    frames = [
        decoded_events(spark, folder, m, ()).select(
            utc_day(F.col("event_time")).alias("day"), F.lit(m.name).alias("modality"), "user_id"
        )
        for m in MODALITIES
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users per UTC day, overall and per modality.

    Users are first reduced to distinct (day, modality, user) rows, so the
    final counts run over a table no larger than days x modalities x users.
    """
    du = active_users(spark, folder).distinct()
    return du.groupBy("day").agg(
        F.count_distinct("user_id").alias("users"),
        *[
            F.count_distinct(F.when(F.col("modality") == m.name, F.col("user_id"))).alias(f"{m.name}_users")
            for m in MODALITIES
        ],
    )


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC day from HyperLogLog++ sketches (relative error 0.5%)."""
    return active_users(spark, folder).groupBy("day").agg(
        F.approx_count_distinct("user_id", 0.005).alias("users")
    )


def _per_topic_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(table=m.table) for m in MODALITIES)


# Equivalent DuckDB SQL for the delivery report, over views named after the tables.
DUPLICATE_DELIVERY_REPORT_SQL = _per_topic_sql(
    """SELECT '{table}' AS topic, count(*) AS rows,
       count(DISTINCT (partition, "offset")) AS records,
       count(DISTINCT msg_id) AS messages,
       count(*) - count(DISTINCT (partition, "offset")) AS replayed,
       (SELECT count(*) FROM (SELECT msg_id FROM {table} GROUP BY msg_id
                              HAVING count(DISTINCT (partition, "offset")) >= 2)) AS resent
FROM {table}"""
)

# Equivalent DuckDB SQL for records, bytes and senders per topic and broker minute.
TOPIC_VOLUME_PER_MINUTE_SQL = _per_topic_sql(
    """SELECT '{table}' AS topic, date_trunc('minute', broker_ts) AS minute, count(*) AS rows,
       sum(coalesce(strlen(value), 0)) AS bytes, count(DISTINCT coalesce(msg_key, 'user_001')) AS users
FROM {table} GROUP BY 1, 2"""
)
