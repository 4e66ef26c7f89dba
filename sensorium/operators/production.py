"""Producing wire events from captured media, recorded model answers and GPS fixes.

A producer stamps each event with the next 15-second tick after its capture,
names the file it came from and tags its source. Cleaning follows the producers'
rules: lists are stripped of blanks, text is stripped, confidence is coerced and
clamped, and a record that cannot be cleaned is rejected rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions import json as J
from sensorium.functions.media import base_name, owner
from sensorium.functions.time import format_event_time, next_boundary
from sensorium.operators.answers import call_failed, confidence_field, labels_field, text_field
from sensorium.schemas import AUDIO, LOCATION, VISION, Modality


def _answer_events(media: DataFrame, responses: DataFrame, modality: Modality, kind: str,
                   within: str | None = None, keep_failed: bool = False) -> DataFrame:
    """Counted answers of ``kind`` about listed files of the modality, with verdict and event fields.

    Only file metadata meets the answers: content never enters the join. On
    streams, ``within`` (such as ``"2 hours"``) promises that an answer arrives no
    further than that from its file's modification time; both sides then carry
    watermarks and the join a time range, so Spark can evict join state.
    ``keep_failed`` keeps failed calls too, with reason ``call_failed``, and adds the ``error`` of the call.
    """
    files = media.select(F.col("path").alias("file_path"), "modification_time")
    failed = call_failed(F.col("error"), F.col("raw"))
    answers = responses.where((F.col("kind") == kind) & (F.lit(keep_failed) | ~failed))
    answers = answers.select("response_id", "media_path", "raw", "error", *(["received_at"] if within else []))
    condition = F.col("media_path") == F.col("file_path")
    if within:
        files = files.withWatermark("modification_time", within)
        answers = answers.withWatermark("received_at", within)
        condition = condition & F.expr(
            f"received_at BETWEEN modification_time - INTERVAL {within} AND modification_time + INTERVAL {within}"
        )
    return answer_verdicts(answers.join(files, condition), modality, keep_failed)


def answer_verdicts(answers: DataFrame, modality: Modality, keep_failed: bool = False) -> DataFrame:
    """Answers with the verdict of the cleaning rules and the fields of the event they make.

    ``answers`` has ``response_id``, ``raw`` and ``error``, and the ``media_path`` and ``modification_time`` of the file each is about.
    """
    failed = call_failed(F.col("error"), F.col("raw"))
    joined = J.with_parsed(answers, "doc", F.col("raw"))
    text_name, labels_name, ref_name = (
        ("scene_description", "objects", "media_ref") if modality is VISION else ("transcript", "keywords", "audio_ref")
    )
    labels, labels_ok = labels_field(F.col("doc"), labels_name, F.col("raw"))
    text, text_ok = text_field(F.col("doc"), text_name)
    conf, conf_ok = confidence_field(F.col("doc"))
    accepted = F.col("doc").isNotNull() & labels_ok & text_ok & conf_ok
    reason = (
        F.when(failed, F.lit("call_failed"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(~labels_ok, F.lit(f"bad:{labels_name}"))
        .when(~text_ok, F.lit(f"bad:{text_name}"))
        .when(~conf_ok, F.lit("bad:confidence"))
    )
    columns = {
        text_name: text,
        labels_name: labels,
        "confidence": conf,
        ref_name: base_name(F.col("media_path")),
    }
    return joined.select(
        "response_id",
        "media_path",
        owner(F.col("media_path")).alias("user_id"),
        F.lit(modality.source_tag).alias("source"),
        format_event_time(next_boundary(F.col("modification_time"))).alias("timestamp"),
        *[F.when(accepted, columns[f.name]).alias(f.name) for f in modality.payload],
        F.when(~accepted, reason).alias("reason"),
        *(["error"] if keep_failed else []),
    )


def vision_answers(images: DataFrame, responses: DataFrame, within: str | None = None, keep_failed: bool = False) -> DataFrame:
    """Every counted image-description answer with its verdict; accepted rows are vision events."""
    return _answer_events(images, responses, VISION, "describe_image", within, keep_failed)


def audio_answers(clips: DataFrame, responses: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Every counted transcript-summary answer with its verdict; accepted rows are audio events."""
    return _answer_events(clips, responses, AUDIO, "summarize_transcript", keep_failed=keep_failed)


def event_columns(modality: Modality, id_col: str) -> list[str]:
    return [id_col, "user_id", "source", *[f.name for f in modality.fields]]


def location_fixes(fixes: DataFrame) -> DataFrame:
    """Each distinct fix with its verdict; accepted rows are location events.

    Copies of a fix are identical, so one aggregate per fix_id keeps any of them;
    a fix is rejected when a coordinate is missing or out of range.
    """
    one = fixes.dropDuplicates(["fix_id"])
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
    return one.select(
        "fix_id",
        F.col("device_id").alias("user_id"),
        F.lit(LOCATION.source_tag).alias("source"),
        format_event_time(next_boundary(F.col("captured_at"))).alias("timestamp"),
        "latitude",
        "longitude",
        "place_label",
        "zone_type",
        F.when(~valid, F.lit("bad_coordinates")).alias("reason"),
    )
