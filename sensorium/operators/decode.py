"""Topic records to typed events: deduplicate deliveries, decode, accept or reject.

A broker dump holds every delivery of a message: replays are exact copies at the
same (partition, offset), re-sends are copies at a new offset. A message counts
once, through its copy at the lowest (partition, offset). That choice is an
aggregate keyed by ``msg_id``, so copies that share an input partition are merged
before the shuffle and no message ever needs a sort of its group.

Decoding reads the value strictly (see ``functions.json``). A record is rejected,
with the first reason that applies, when its value is not one JSON object
(``not_json``), when it has no timestamp (``missing_timestamp``) or when the
timestamp is not exact wire text naming a valid time (``bad_timestamp``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions import json as J
from sensorium.functions.time import parse_event_time
from sensorium.schemas import DEFAULT_USER, Modality

RAW_COLUMNS = ("msg_id", "msg_key", "partition", "offset", "broker_ts", "value")


def first_delivery(records: DataFrame, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per message: the copy with the lowest (partition, offset), columns as stored.

    ``min`` over a struct led by (partition, offset) picks that copy; only exact
    copies share a position, so the remaining fields never decide.
    """
    rest = [c for c in records.columns if c not in (*keys, "partition", "offset")]
    picked = F.min(F.struct("partition", "offset", *rest)).alias("r")
    return records.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"r.{c}") for c in records.columns if c not in keys])


def user_of(msg_key: Column) -> Column:
    """The user a record belongs to: its key, or the default user for unkeyed producers."""
    return F.coalesce(msg_key, F.lit(DEFAULT_USER))


def with_verdict(records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add ``doc`` (the value's timestamp and ``fields`` as Variants), ``ts_text``, ``event_time`` and ``reason`` (null when accepted)."""
    ts = F.col("doc.timestamp")
    parsed = J.with_fields(records, "doc", F.col("value"), ["timestamp", *fields])
    timed = J.with_columns_once(parsed, {"ts_text": J.as_text(ts)})
    reason = (
        F.when(F.col("doc").isNull(), F.lit("not_json"))
        .when(ts.isNull() | (J.json_type(ts) == "VOID"), F.lit("missing_timestamp"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
    )
    return J.with_columns_once(timed, {"event_time": parse_event_time(F.col("ts_text"))}).withColumn("reason", reason)


def payload_value(v: Column, kind: str, name: str, raw: Column) -> Column:
    if kind == "text":
        return J.as_text(v)
    if kind == "labels":
        return J.as_labels(v, raw, name)
    return J.as_number(v)


def decode_records(records: DataFrame, modality: Modality) -> DataFrame:
    """Every delivered record with its verdict and decoded fields (null fields when rejected).

    Columns: the raw columns, ``user_id``, ``event_time``, ``reason`` and the
    modality's five fields. Works on batch and streaming input alike.
    """
    judged = with_verdict(records, [f.name for f in modality.payload])
    fields = [
        F.when(F.col("reason").isNull(), F.col("ts_text")).alias("timestamp")
    ] + [
        F.when(F.col("reason").isNull(), payload_value(F.col("doc")[f.name], f.kind, f.name, F.col("value"))).alias(f.name)
        for f in modality.payload
    ]
    return judged.select(
        *RAW_COLUMNS,
        user_of(F.col("msg_key")).alias("user_id"),
        F.when(F.col("reason").isNull(), F.col("event_time")).alias("event_time"),
        "reason",
        *fields,
    )


def decode_topic(
    records: DataFrame, modality: Modality, keep_value: bool = False, keep_arrival: bool = False, fields: Sequence[str] | None = None
) -> DataFrame:
    """One decoded row per message, through its copy with the lowest (partition, offset).

    Values are parsed where they are read, so a message costs one shuffle of what the
    caller asks for: the decoded ``fields`` (all by default), with ``keep_value`` the raw
    value and key for the quarantine, and with ``keep_arrival`` the broker time.
    """
    unused = [] if fields is None else [f.name for f in modality.fields if f.name not in fields]
    decoded = decode_records(records, modality).drop(*unused)
    if not keep_value:
        decoded = decoded.drop("value", "msg_key")
    if not (keep_value or keep_arrival):
        decoded = decoded.drop("broker_ts")
    return first_delivery(decoded)


def accepted_events(decoded: DataFrame, modality: Modality) -> DataFrame:
    """Accepted events with the decode columns: msg_id, user_id, event_time, and those of timestamp and payload that were decoded."""
    fields = [f.name for f in modality.fields if f.name in decoded.columns]
    return decoded.where(F.col("reason").isNull()).select("msg_id", "user_id", "event_time", *fields)


def rejected_records(decoded: DataFrame, topic: str) -> DataFrame:
    """The quarantine: rejected records as stored, with their topic and reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        F.lit(topic).alias("topic"), *RAW_COLUMNS, "user_id", "reason"
    )
