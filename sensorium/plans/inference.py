"""Model jobs: describe images, transcribe and summarise clips, screen for hazards
and decide actions, each with a user-supplied model run on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.answers import alert_columns, decision_columns, with_doc
from sensorium.operators.inference import Model, infer
from sensorium.operators.producers import describe, image_requests, summarize, transcribe
from sensorium.operators.production import event_columns
from sensorium.operators.situations import request_json
from sensorium.plans.decisions import flatten_situations
from sensorium.plans.media import media_files
from sensorium.schemas import AUDIO, VISION

Factory = Callable[[], Model]


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return media_files(spark, folder).where(F.col("kind") == "image")


def _clips(spark: SparkSession, folder: str) -> DataFrame:
    return media_files(spark, folder).where(F.col("kind") == "audio")


def image_descriptions(spark: SparkSession, folder: str, model_factory: Factory) -> DataFrame:
    """The outcome of every image: a vision event, or the ``reason`` why there is none, with the ``error`` of a failed call.

    Write this once and take events and quarantine from what was written; each reading calls the model again.
    """
    return describe(_images(spark, folder), model_factory)


def describe_images(spark: SparkSession, folder: str, model_factory: Factory) -> DataFrame:
    """Vision events from a model's description of every image; ``image_descriptions`` also has the failures."""
    verdicts = image_descriptions(spark, folder, model_factory)
    return verdicts.where(F.col("reason").isNull()).select("media_path", *event_columns(VISION, "response_id")[1:])


def transcribe_audio(spark: SparkSession, folder: str, model_factory: Factory) -> DataFrame:
    """Verbatim transcript of every clip: the model sees ``{"name", "content"}`` per clip."""
    return transcribe(_clips(spark, folder), model_factory).select("path", "user_id", "raw_transcript", "error")


def transcript_summaries(spark: SparkSession, folder: str, transcriber: Factory, summarizer: Factory) -> DataFrame:
    """The outcome of every clip: an audio event, or the ``reason`` why there is none, with the ``error`` of a failed call.

    Write this once and take events and quarantine from what was written; each reading calls the models again.
    """
    return summarize(_clips(spark, folder), transcriber, summarizer)


def summarize_transcripts(spark: SparkSession, folder: str, transcriber: Factory, summarizer: Factory) -> DataFrame:
    """Audio events: each clip's transcript summarised; ``transcript_summaries`` also has the failures."""
    verdicts = transcript_summaries(spark, folder, transcriber, summarizer)
    return verdicts.where(F.col("reason").isNull()).select("media_path", *event_columns(AUDIO, "response_id")[1:])


def screen_image_hazards(spark: SparkSession, folder: str, model_factory: Factory) -> DataFrame:
    """Child-safety alerts for every image; an unreadable answer is an error row, never an all-clear."""
    answers = with_doc(infer(image_requests(_images(spark, folder)), model_factory, "request", keep=["path", "user_id"]))
    return answers.select("path", "user_id", *alert_columns(F.col("error"), F.col("raw"), F.col("doc")))


def screen_audio_hazards(spark: SparkSession, folder: str, transcriber: Factory, model_factory: Factory) -> DataFrame:
    """Child-safety alerts for every clip, judged from its transcript alone.

    A clip whose transcription failed is an error row (``call_failed``), never an all-clear and never missing.
    """
    texts = transcribe_audio(spark, folder, transcriber).withColumnRenamed("error", "failed")
    answers = with_doc(infer(texts, model_factory, "raw_transcript", keep=["path", "user_id"], failed_col="failed"))
    return answers.select("path", "user_id", *alert_columns(F.col("error"), F.col("raw"), F.col("doc")))


def decide_actions(spark: SparkSession, folder: str, model_factory: Factory) -> DataFrame:
    """Validated decisions from a model over each readable situation's request."""
    requests = flatten_situations(spark, folder).select("situation_id", "user_id", request_json().alias("request"))
    answers = with_doc(infer(requests, model_factory, "request", keep=["situation_id", "user_id"]))
    return answers.select("situation_id", "user_id", *decision_columns(F.col("error"), F.col("raw"), F.col("doc")))
