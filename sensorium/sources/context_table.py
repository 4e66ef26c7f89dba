"""A context table that grows by revisions and can be compacted while it is in use.

Every run that changes contexts adds one folder with only the contexts that changed, or marks of the ones that are gone:

    <table>/revisions/batch_id=<n>    changed contexts of run n
    <table>/compacted/upto=<n>        every context as it stood after run n

Readers take the newest compacted folder and the revisions after it; of each context the last revision counts. Nothing is ever
written over or deleted: what a compacted folder replaces is no longer part of the table, and its files can be removed once no
reader that began earlier still needs them. A folder counts only when Spark has marked it complete, so a run that broke off leaves
no trace, and repeating a finished run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.schemas import CONTEXT
from sensorium.streaming.sinks import latest

KEYS = ("user_id", "context_id")
_STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONTEXT.fields) + ", removed boolean"


def completed(spark: SparkSession, folder: str, label: str) -> list[int]:
    """The numbers n of the complete folders ``<folder>/<label>=<n>``, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{label}=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def write_once(rows: DataFrame, folder: str, label: str, number: int) -> None:
    """Write ``rows`` to ``<folder>/<label>=<number>`` unless an earlier attempt has completed it."""
    if number not in completed(rows.sparkSession, folder, label):
        rows.write.mode("overwrite").parquet(f"{folder}/{label}={number}")


def write_revisions(contexts: DataFrame, table: str, number: int) -> None:
    """Add changed contexts as run ``number``. A row with ``removed`` set takes its context out of the table."""
    write_once(contexts.select(*CONTEXT.fieldNames(), "removed"), f"{table}/revisions", "batch_id", number)


def next_number(spark: SparkSession, table: str) -> int:
    return max([-1, *completed(spark, f"{table}/revisions", "batch_id"), *completed(spark, f"{table}/compacted", "upto")]) + 1


def stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every row of the table as it lies there, with ``removed`` and the ``batch_id`` of its run."""
    base = completed(spark, f"{table}/compacted", "upto")[-1:]
    later = [n for n in completed(spark, f"{table}/revisions", "batch_id") if not base or n > base[0]]
    parts = [spark.read.schema(_STORED).parquet(f"{table}/compacted/upto={n}").withColumn("batch_id", F.lit(n)) for n in base]
    if later:
        reader = spark.read.schema(_STORED + ", batch_id int").option("basePath", f"{table}/revisions")
        parts.append(reader.parquet(*(f"{table}/revisions/batch_id={n}" for n in later)))
    if not parts:
        return spark.createDataFrame([], _STORED + ", batch_id int")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The contexts: the last revision of each, without the removed ones."""
    return latest(stored_rows(spark, table), KEYS).where(~F.col("removed")).select(*CONTEXT.fieldNames())


def compact(spark: SparkSession, table: str) -> bool:
    """Store each context once. Readers see the same rows before and after; false when there was nothing to do.

    A stream that writes to the table may go on meanwhile: runs that complete later stay revisions.
    """
    runs = completed(spark, f"{table}/revisions", "batch_id")
    done = completed(spark, f"{table}/compacted", "upto")
    if not runs or (done and done[-1] >= runs[-1]):
        return False
    rows = latest(stored_rows(spark, table).where(F.col("batch_id") <= runs[-1]), KEYS).where(~F.col("removed"))
    write_once(rows.select(*CONTEXT.fieldNames(), "removed"), f"{table}/compacted", "upto", runs[-1])
    return True
