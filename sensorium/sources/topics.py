"""Topic sources and sinks.

On a cluster the topics come from Kafka; a dump of a topic (one row per
delivered record, the columns of the Kafka source plus the producer's message
id) is read as a table. Both give the same columns, so every operator downstream
is shared by batch, backfill and streaming runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.schemas import MODALITIES, TOPIC_RECORD, Modality
from sensorium.session import read_table


def read_topic_dump(spark: SparkSession, folder: str, modality: Modality) -> DataFrame:
    """The broker dump of one modality's topic, with the declared record schema."""
    df = read_table(spark, folder, modality.table)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORD.fields])


def read_topic_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records landing as Parquet files in ``path``, with the declared schema."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    modality: Modality,
    starting_offsets: str = "earliest",
    id_field: str = "msg_id",
) -> DataFrame:
    """One topic from Kafka as topic records.

    Requires the Kafka connector on the cluster. The message id is read from the
    ``id_field`` header when the producer sets one, else the record position is
    used as its id.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", modality.topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    header_id = F.filter("headers", lambda h: h["key"] == F.lit(id_field))
    msg_id = F.coalesce(
        F.element_at(header_id, 1)["value"].cast("string").try_cast("bigint"),
        F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset"),
    )
    return raw.select(
        msg_id.alias("msg_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def event_json(events: DataFrame, modality: Modality, key_col: str = "user_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Events as broker messages: key = user, value = the wire event as UTF-8 JSON.

    Null fields are written as JSON null so every event carries the full schema.
    ``keep`` names columns to carry along, such as the producer's message id.
    """
    body = F.to_json(
        F.struct(*[F.col(f) for f in modality.event_type().fieldNames()]),
        {"ignoreNullFields": "false"},
    )
    return events.select(*keep, F.col(key_col).alias("key"), body.alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, modality: Modality) -> None:
    """Write ``key``/``value`` messages to the modality's topic (batch)."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", modality.topic)
        .save()
    )


def publish_files(messages: DataFrame, path: str) -> None:
    """Write ``key``/``value`` messages as JSON lines, one folder per topic, replacing earlier output."""
    messages.write.mode("overwrite").json(path)


__all__ = [
    "MODALITIES",
    "event_json",
    "kafka_topics",
    "publish_files",
    "publish_kafka",
    "read_kafka_stream",
    "read_topic_dump",
    "read_topic_files_stream",
]


def kafka_topics(spark: SparkSession, bootstrap_servers: str, starting_offsets: str = "earliest") -> dict[str, DataFrame]:
    """The three modality topics from Kafka, keyed by modality name, ready for the streaming jobs."""
    return {m.name: read_kafka_stream(spark, bootstrap_servers, m, starting_offsets) for m in MODALITIES}
