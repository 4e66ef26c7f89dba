"""Capture folders read with Spark's ``binaryFile`` source.

A producer processes one folder of images or clips. Spark lists the folder on the
executors' file system, keeps the files whose suffix, compared case-insensitively,
names the wanted kind, and reads each file's bytes into one row. Spark skips
empty files and names starting with ``_`` or ``.``; the media tables list them.

The result has the columns of the media table (``path, modification_time,
length, content``), so every media job runs on a scanned folder as on the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from sensorium.functions.media import media_kind

BINARY_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def _as_media(files: DataFrame, kind: str) -> DataFrame:
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    ).where(media_kind(F.col("path")) == kind)


def _exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def scan_media(spark: SparkSession, folder: str, kind: str, recursive: bool = False) -> DataFrame:
    """Images (``kind="image"``) or clips (``kind="audio"``) of one folder, not recursive by default.

    A missing image folder is an error; a missing audio folder counts as empty,
    as producers create it on first use.
    """
    if not _exists(spark, folder):
        if kind == "image":
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], BINARY_FILE).transform(lambda d: _as_media(d, kind))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return _as_media(files, kind)


def scan_media_stream(spark: SparkSession, folder: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New images or clips as they land in ``folder``; each file is read once."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_media(reader.load(folder), kind)
