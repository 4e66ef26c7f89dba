"""Rejected topic records whose only fault is how their time is written: repaired and published again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import json as J
from sensorium.functions.text import strip_space
from sensorium.functions.time import format_event_time, parse_event_time
from sensorium.plans.topics import topic_quarantine
from sensorium.schemas import MODALITIES
from sensorium.sources.topics import publish_files

#: Date, time, fraction and offset: a "T" or one space between date and time, up to nine digits of a second, "Z" or hours and minutes.
_LOOSE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]{1,9})?(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?\z"


def wire_time(text: Column) -> Column:
    """A loosely written time as wire text in UTC, without its fraction; null where ``text`` names no valid time of that form."""
    text = strip_space(text)
    part = lambda k: F.regexp_extract(text, _LOOSE_TIME, k)
    number = lambda k: F.coalesce(part(k).try_cast("int"), F.lit(0))
    offset = (number(4) * 3600 + number(5) * 60) * F.when(part(3) == "-", -1).otherwise(1)
    local = F.unix_seconds(parse_event_time(F.concat(part(1), F.lit("T"), part(2))))
    return F.when(text.rlike(_LOOSE_TIME), format_event_time(local - offset))


def repaired(rejected: DataFrame) -> DataFrame:
    """Quarantined records with ``repaired_time`` and ``repaired_value``, the same object with that time; both null where the time cannot be mended."""
    read = J.with_parsed(rejected, "doc", F.col("value"))
    timed = read.withColumn("repaired_time", wire_time(J.as_text(J.field(F.col("doc"), "timestamp"))))
    fields = F.map_filter(F.try_variant_get("doc", "$", "map<string,variant>"), lambda k, v: k != "timestamp")
    mended = F.map_concat(fields, F.create_map(F.lit("timestamp"), F.parse_json(F.concat(F.lit('"'), F.col("repaired_time"), F.lit('"')))))
    return timed.withColumn("repaired_value", F.when(F.col("repaired_time").isNotNull(), F.to_json(mended, {"ignoreNullFields": "false"}))).drop("doc")


def repair_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected records that can be repaired, with their time and value as they should have been sent."""
    mended = repaired(topic_quarantine(spark, folder)).where(F.col("repaired_time").isNotNull())
    return mended.select("topic", "msg_id", "user_id", F.col("repaired_time").alias("timestamp"), F.col("repaired_value").alias("value"))


def run_repair(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish repaired records to ``out/<topic>`` and keep the others in ``out/quarantine``; returns the quarantine read back.

    Consumers count a message id once and have already rejected the old one, so a repaired record gets a new id: -1 - the old. Producers number
    messages from zero, so it is free, and a second run publishes the same ids, which consumers drop as repeats.
    """
    repaired(topic_quarantine(spark, folder)).write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    for modality in MODALITIES:
        mended = checked.where((F.col("topic") == modality.table) & F.col("repaired_time").isNotNull())
        publish_files(mended.select((-1 - F.col("msg_id")).alias("msg_id"), F.col("user_id").alias("key"), F.col("repaired_value").alias("value")), f"{out}/{modality.topic}")
    checked.where(F.col("repaired_time").isNull()).drop("repaired_time", "repaired_value").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")
