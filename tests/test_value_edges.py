"""Values that look right to a lenient reader, and rows that an earlier failure must not lose.

Users, answers and transcripts are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sensorium.functions.text import fold_labels
from sensorium.operators.answers import confidence_field, labels_field, with_doc
from sensorium.operators.inference import infer
from sensorium.plans import contexts, inference
from sensorium.schemas import MODALITIES, TOPIC_RECORD
from table_folders import data_dir


def test_only_decimal_text_is_a_confidence(spark):
    values = {"0.9": 0.9, " .5 ": 0.5, "1e-1": 0.1, "2": 1.0, "0.9f": None, "1d": None, "0x1p-1": None, "NaN": None, "0.5\n0": None}
    rows = spark.createDataFrame([(v, json.dumps({"confidence": v})) for v in values], "value string, raw string")
    value, _ = confidence_field(F.col("doc"))
    assert {r.value: r.c for r in with_doc(rows).select("value", value.alias("c")).collect()} == values


def test_numbers_in_labels_keep_their_spelling(spark):
    raw = '\u00a0{"objects": ["a", 1.0, 2, null, true, 0.50, "1.0", [1]]} '
    labels, _ = labels_field(F.col("doc"), "objects", F.col("raw"))
    found = with_doc(spark.createDataFrame([(raw,)], "raw string")).select(labels).first()[0]
    assert [x for x in found if x not in ("0.5", "0.50")] == ["a", "1.0", "2", "true", "1.0", "[1]"] and len(found) == 7


def test_late_events_before_1970_find_their_context(spark):
    event = json.dumps({"timestamp": "1969-12-31T23:59:50", "objects": ["x"]})
    late = spark.createDataFrame([(1, "u", 0, 1, None, event)], TOPIC_RECORD)
    records = {m.name: late if m.name == "vision" else late.limit(0) for m in MODALITIES}
    touched = contexts.touched_contexts(records, records)
    assert [tuple(r) for r in touched.collect()] == [("u", -15)]
    assert contexts.contexts_from_records(records, only=touched).count() == 1


def test_every_file_has_an_outcome_when_calls_fail(spark):
    """The models are stand-ins that fail on some requests."""
    def transcriber():
        def answer(request):
            if len(request["content"] or b"") % 3 == 0:
                raise TimeoutError("no answer")
            return "" if len(request["content"]) % 3 == 1 else "words"
        return answer

    def describer():
        def answer(request):
            if request is None or len(request) % 8 == 0:
                raise TimeoutError("no answer")
            return '{"transcript": "t", "scene_description": "s", "confidence": 1}'
        return answer

    folder = data_dir("sf0.01")
    paths = lambda kind: sorted(r.path for r in inference.media_files(spark, folder).where(F.col("kind") == kind).select("path").collect())
    clips = inference.transcript_summaries(spark, folder, transcriber, describer).collect()
    images = inference.image_descriptions(spark, folder, describer).collect()
    assert sorted(r.media_path for r in clips) == paths("audio") and sorted(r.media_path for r in images) == paths("image")
    assert {"TimeoutError: no answer", "no speech"} <= {r.error for r in clips}
    assert all((r.reason == "call_failed") == (r.error is not None) for r in clips + images)


def test_labels_keep_control_characters(spark):
    rows = spark.createDataFrame([(["A\u0000b", "\u00010", "x", " X "],)], "labels array<string>")
    assert rows.select(fold_labels(F.col("labels"))).first()[0] == ["a\u0000b", "\u00010", "x"]


def test_an_earlier_failure_stays_an_outcome_with_its_whole_text(spark):
    def model():
        def answer(request):
            if request == "bad":
                raise ValueError("x" * 2000)
            return "fine"
        return answer

    rows = spark.createDataFrame([(1, "good", None), (2, "bad", None), (3, None, "timeout")], "id long, text string, failed string")
    found = {r.id: (r.raw, r.error) for r in infer(rows, model, "text", keep=["id"], failed_col="failed").collect()}
    assert found == {1: ("fine", None), 2: (None, "ValueError: " + "x" * 2000), 3: (None, "timeout")}
