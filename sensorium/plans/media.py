"""Jobs over captured media, recorded model answers and GPS fixes: manifests,
encodings, event production and the end-to-end path from media to contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.media import base_name, data_url, day_folder, image_mime, media_kind, owner, suffix
from sensorium.functions.time import parse_event_time
from sensorium.operators.fusion import align, fuse, union_all
from sensorium.operators.production import audio_answers, event_columns, location_fixes, vision_answers
from sensorium.schemas import AUDIO, LOCATION, VISION
from sensorium.session import ensure_utc, read_table
from sensorium.sources.topics import event_json, publish_files


def media_files(spark: SparkSession, folder: str) -> DataFrame:
    """Image and audio files with kind, suffix, owner and day; other files are dropped.

    ``content`` stays in the frame but is read only by jobs that select it.
    """
    ensure_utc(spark)
    files = read_table(spark, folder, "media_files")
    return files.select(
        "path",
        base_name(F.col("path")).alias("name"),
        media_kind(F.col("path")).alias("kind"),
        suffix(F.col("path")).alias("suffix"),
        owner(F.col("path")).alias("user_id"),
        day_folder(F.col("path")).alias("day"),
        "length",
        "modification_time",
        "content",
    ).where(F.col("kind").isNotNull())


def media_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files a producer would process, without content, in ascending path order."""
    cols = ["path", "name", "kind", "suffix", "user_id", "day", "length", "modification_time"]
    return media_files(spark, folder).select(*cols).orderBy("path")


def encode_image_data_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each image as a ``data:`` URL, the request form of the image model. No shuffle."""
    images = media_files(spark, folder).where(F.col("kind") == "image")
    mime = image_mime(F.col("suffix"))
    return images.select("path", mime.alias("mime"), data_url(mime, F.col("content")).alias("data_url"))


def duplicate_media(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of two or more non-empty files with identical bytes.

    Files are grouped by (length, SHA-256 of content), computed where the file is
    read, so only 40-byte keys and paths are shuffled, never the content.
    """
    files = media_files(spark, folder).where(F.col("length") > 0)
    keyed = files.select("path", "length", F.sha2(F.col("content"), 256).alias("digest"))
    groups = keyed.groupBy("length", "digest").agg(
        F.sort_array(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("files")
    )
    return groups.where(F.col("files") >= 2).select(
        F.col("paths")[0].alias("first_path"), "paths", "files", "length"
    )


def media_inventory_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and empty files per user, day and kind."""
    files = media_files(spark, folder)
    return files.groupBy("user_id", "day", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("long").alias("bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty_files"),
    )


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_responses")


def vision_answer_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    images = media_files(spark, folder).where(F.col("kind") == "image")
    return vision_answers(images, _responses(spark, folder))


def audio_answer_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    clips = media_files(spark, folder).where(F.col("kind") == "audio")
    return audio_answers(clips, _responses(spark, folder))


def vision_event_production(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned vision events from accepted image-description answers, ready to publish."""
    out = vision_answer_verdicts(spark, folder).where(F.col("reason").isNull())
    return out.select(*event_columns(VISION, "response_id"))


def audio_event_production(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned audio events from accepted transcript-summary answers, ready to publish."""
    out = audio_answer_verdicts(spark, folder).where(F.col("reason").isNull())
    return out.select(*event_columns(AUDIO, "response_id"))


def location_event_production(spark: SparkSession, folder: str) -> DataFrame:
    """Location events on the 15-second grid from fixes with possible coordinates."""
    ensure_utc(spark)
    fixes = location_fixes(read_table(spark, folder, "gps_fixes"))
    return fixes.where(F.col("reason").isNull()).select(*event_columns(LOCATION, "fix_id"))


def rejected_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of event production: answers about listed media that failed or could not be cleaned.

    ``reason`` is call_failed for a failed call, else the first cleaning rule broken
    (not_json, bad:<field>).
    """
    responses = _responses(spark, folder)
    files = media_files(spark, folder).select("path", "kind")
    frames = []
    for kind, file_kind, verdicts in (
        ("describe_image", "image", vision_answer_verdicts(spark, folder)),
        ("summarize_transcript", "audio", audio_answer_verdicts(spark, folder)),
    ):
        listed = responses.where(F.col("kind") == kind).join(
            files.where(F.col("kind") == file_kind).select(F.col("path").alias("media_path")), "media_path", "left_semi"
        )
        failed = listed.where(F.col("error").isNotNull() | F.col("raw").isNull()).select(
            "response_id", "kind", "media_path", F.lit("call_failed").alias("reason")
        )
        bad = verdicts.where(F.col("reason").isNotNull()).select(
            "response_id", F.lit(kind).alias("kind"), "media_path", "reason"
        )
        frames += [failed, bad]
    return union_all(frames)


def rejected_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of location production: distinct fixes with a missing or impossible coordinate."""
    ensure_utc(spark)
    fixes = location_fixes(read_table(spark, folder, "gps_fixes"))
    bad = fixes.where(F.col("reason").isNotNull()).select("fix_id", "reason")
    return read_table(spark, folder, "gps_fixes").dropDuplicates(["fix_id"]).join(bad, "fix_id")


def unprocessed_media(spark: SparkSession, folder: str) -> DataFrame:
    """Files that still lack an accepted answer: the backlog a restarted producer must process."""
    done = union_all(
        [
            vision_answer_verdicts(spark, folder).where(F.col("reason").isNull()).select("media_path"),
            audio_answer_verdicts(spark, folder).where(F.col("reason").isNull()).select("media_path"),
        ]
    )
    files = media_files(spark, folder).select("path", "kind", "user_id", "length")
    return files.join(done, files["path"] == done["media_path"], "left_anti")


def produced_events(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Vision, audio and location events produced from media, answers and fixes, with ``msg_id`` and ``event_time``."""
    frames = []
    for modality, events, id_col in (
        (VISION, vision_event_production(spark, folder), "response_id"),
        (AUDIO, audio_event_production(spark, folder), "response_id"),
        (LOCATION, location_event_production(spark, folder), "fix_id"),
    ):
        typed = events.select(
            F.col(id_col).alias("msg_id"),
            "user_id",
            parse_event_time(F.col("timestamp")).alias("event_time"),
            *[f.name for f in modality.fields],
        )
        frames.append(align(typed, modality))
    return frames


def media_to_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: events produced from media, answers and fixes, fused into per-user contexts."""
    return fuse(union_all(produced_events(spark, folder)), keys=("user_id",))


# Equivalent DuckDB SQL for files, bytes and empty files per user, day and kind.
MEDIA_INVENTORY_STATS_SQL = """
WITH f AS (
  SELECT length, string_split(path, '/') AS parts,
         CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
              THEN lower(regexp_extract(path, '\\.([^./]*)$', 1)) END AS sfx
  FROM media_files
)
SELECT CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 2] END AS user_id,
       try_cast(CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS DATE) AS day,
       CASE WHEN sfx IN ('jpg', 'jpeg', 'png', 'webp') THEN 'image' ELSE 'audio' END AS kind,
       count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files
FROM f
WHERE sfx IN ('jpg', 'jpeg', 'png', 'webp', 'mp3', 'wav', 'm4a', 'flac', 'ogg')
GROUP BY 1, 2, 3
"""


def run_media_to_contexts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The full producer-to-consumer run under ``out``, returning the context table.

    Writes each modality's events as broker messages (JSON, keyed by user) to
    ``out/topics/<topic>``, the rejected answers and fixes to ``out/quarantine``,
    and the contexts fused from the produced events to ``out/contexts``.
    """
    for modality, events in (
        (VISION, vision_event_production(spark, folder)),
        (AUDIO, audio_event_production(spark, folder)),
        (LOCATION, location_event_production(spark, folder)),
    ):
        publish_files(event_json(events, modality), f"{out}/topics/{modality.topic}")
    rejected_answers(spark, folder).write.mode("overwrite").parquet(f"{out}/quarantine/answers")
    rejected_fixes(spark, folder).write.mode("overwrite").parquet(f"{out}/quarantine/fixes")
    media_to_contexts(spark, folder).write.mode("overwrite").parquet(f"{out}/contexts")
    return spark.read.parquet(f"{out}/contexts")
