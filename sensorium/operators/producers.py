"""From captured files to events: every image is described and every clip transcribed and summarised by models the caller supplies.

``files`` has the columns of the media table or of a scanned capture folder (``path, modification_time, content``). Each file
makes one call, or two for a clip, and gives one outcome: an event that passed the cleaning rules, or the reason why there is none.
Reading a result again calls the models again, so write it first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.media import base_name, data_url, image_mime, media_kind, owner, suffix
from sensorium.functions.text import strip_space
from sensorium.functions.time import format_event_time, next_boundary
from sensorium.operators.inference import Model, infer
from sensorium.operators.production import answer_verdicts
from sensorium.schemas import AUDIO, VISION, Modality
from sensorium.sources.topics import event_json

Factory = Callable[[], Model]


def _verdicts(answers: DataFrame, modality: Modality, kind: str) -> DataFrame:
    answers = answers.withColumn("response_id", F.xxhash64("path", F.lit(kind))).withColumnRenamed("path", "media_path")
    return answer_verdicts(answers, modality, keep_failed=True)


def image_requests(images: DataFrame) -> DataFrame:
    """Each image with its data URL, the request form of an image model."""
    return images.withColumn("request", data_url(image_mime(suffix(F.col("path"))), F.col("content")))


def describe(images: DataFrame, model_factory: Factory) -> DataFrame:
    """One row per image: a vision event, or the ``reason`` why there is none, with the ``error`` of a failed call."""
    return _verdicts(infer(image_requests(images), model_factory, "request", keep=["path", "modification_time"]), VISION, "describe_image")


def transcribe(clips: DataFrame, model_factory: Factory) -> DataFrame:
    """One row per clip with its stripped ``raw_transcript``, or the ``error`` of the call. The model sees ``{"name", "content"}``."""
    requests = clips.select(
        "path", "modification_time", owner(F.col("path")).alias("user_id"), F.struct(base_name(F.col("path")).alias("name"), "content").alias("request")
    )
    answers = infer(requests, model_factory, "request", keep=["path", "modification_time", "user_id"])
    return answers.withColumn("raw_transcript", strip_space(F.col("raw"))).drop("raw")


def summarize(clips: DataFrame, transcriber: Factory, summarizer: Factory) -> DataFrame:
    """One row per clip: an audio event, or the ``reason`` why there is none, with the ``error`` of a failed call.

    A clip without a transcript is not summarised; its error says which call failed, or that nobody speaks.
    """
    spoken = F.length("raw_transcript") > 0
    failed = F.coalesce("error", F.when(~F.coalesce(spoken, F.lit(False)), F.lit("no speech")))
    texts = transcribe(clips, transcriber).withColumn("failed", failed)
    return _verdicts(infer(texts, summarizer, "raw_transcript", keep=["path", "modification_time"], failed_col="failed"), AUDIO, "summarize_transcript")


def media_outcomes(files: DataFrame, describer: Factory, transcriber: Factory, summarizer: Factory) -> DataFrame:
    """One row per image and clip, whatever the models do: the message for its topic, or the error that keeps it out.

    Columns: ``path, topic, user_id, source, timestamp, media_ref, status, value, error``. ``status`` is ``published`` or ``quarantined``;
    ``value`` is the event as JSON and ``error`` the whole text of a failed call or the cleaning rule broken. Other files are left out.
    """
    kind = media_kind(F.col("path"))
    frames = []
    for modality, verdicts in (
        (VISION, describe(files.where(kind == "image"), describer)), (AUDIO, summarize(files.where(kind == "audio"), transcriber, summarizer)),
    ):
        messages = event_json(verdicts, modality, keep=("media_path", "source", "timestamp", "reason", "error"))
        good = F.col("reason").isNull()
        frames.append(messages.select(
            F.col("media_path").alias("path"), F.lit(modality.topic).alias("topic"), F.col("key").alias("user_id"), "source", "timestamp",
            base_name(F.col("media_path")).alias("media_ref"), F.when(good, "published").otherwise("quarantined").alias("status"),
            F.when(good, F.col("value")).alias("value"), F.when(~good, F.coalesce("error", "reason")).alias("error"),
        ))
    return frames[0].unionByName(frames[1])
