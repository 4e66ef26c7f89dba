"""Erasing what is recorded about a user, from every table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.media import owner
from sensorium.operators.decode import user_of
from sensorium.schemas import MODALITIES
from sensorium.session import ensure_utc, read_table

#: The column that tells whose a row is, by table.
OWNERS: dict[str, str] = {m.table: "msg_key" for m in MODALITIES} | {
    "gps_fixes": "device_id", "situations": "user_id", "media_files": "path", "model_responses": "media_path", "context_responses": "user_id",
}


def _owner(column: str) -> Column:
    if column == "msg_key":
        return user_of(F.col(column))
    return owner(F.col(column)) if column.endswith("path") else F.col(column)


def erase_user(spark: SparkSession, folder: str, out: str, user: str) -> DataFrame:
    """Write every table of ``folder`` to ``out`` without the rows of ``user``, and count them: ``table_name, rows_before, erased, kept``.

    A row belongs to the user it names, by key, device, owner or capture folder; records without a key are the default user's. A
    model answer about one of the user's situations belongs to the user too. Rows that name nobody stay, and kept rows stay as they were.
    ``out`` is a folder of tables like ``folder``; running the job on it again erases nothing.
    """
    ensure_utc(spark)
    counts = []
    for table, column in OWNERS.items():
        rows = read_table(spark, folder, table)
        theirs = F.coalesce(_owner(column) == user, F.lit(False))
        if table == "model_responses":
            # Situation ids are unique, so the join repeats no row. Spark broadcasts them where they are few.
            asked = read_table(spark, folder, "situations").where(F.col("user_id") == user).select(F.col("situation_id").alias("__asked")).distinct()
            rows = rows.join(asked, F.col("situation_id") == F.col("__asked"), "left")
            theirs = theirs | F.col("__asked").isNotNull()
        judged = rows.withColumn("__theirs", theirs)
        judged.where("not __theirs").drop("__theirs", "__asked").write.mode("overwrite").parquet(f"{out}/{table}.parquet")
        count = lambda df, before, erased, kept: df.agg(before.alias("rows_before"), erased.alias("erased"), kept.alias("kept")).withColumn("table_name", F.lit(table))
        rows_in, none = F.count(F.lit(1)), F.sum(F.lit(0).cast("long"))
        counts.append(count(judged, rows_in, F.count(F.when(F.col("__theirs"), 1)), none))
        # What was kept is counted in what was written.
        counts.append(count(spark.read.parquet(f"{out}/{table}.parquet"), none, none, rows_in))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "erased", "kept")]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*sums)
