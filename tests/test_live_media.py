"""The live producer on a capture folder, with models that fail at times and a publisher that breaks off. Files and answers are made up."""

from __future__ import annotations

import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sensorium.operators.producers import media_outcomes
from sensorium.streaming import live_media

# The models below run on workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IMAGES = {"a.jpg": b"mug", "b.PNG": b"bad answer", "c.webp": b"down", "notes.txt": b"x"}
CLIPS = {"k.wav": b"keys", "l.mp3": b"down", "m.ogg": b"silence"}


def model(log, answer):
    """A factory of models that leave a file for every call."""

    def load():
        def call(request):
            content = bytes(request["content"]) if isinstance(request, dict) else request
            open(os.path.join(log, uuid.uuid4().hex), "w").close()
            return answer(content)

        return call

    return load


def describe(url):
    if url.endswith("ZG93bg=="):  # "down"
        raise TimeoutError("no answer after 30 s")
    return "not json" if "YmFk" in url else json.dumps({"objects": [" mug ", ""], "scene_description": " a desk ", "confidence": 2})


def transcribe(content):
    if content == b"down":
        raise ConnectionError("line 1\nline 2")
    return "  " if content == b"silence" else " where are the keys? "


def summarize(text):
    return json.dumps({"transcript": text, "keywords": ["keys"], "confidence": 0.5})


WANT = {
    "a.jpg": ("video_stream", None), "b.PNG": ("video_stream", "not_json"), "c.webp": ("video_stream", "TimeoutError: no answer after 30 s"),
    "k.wav": ("audio_stream", None), "l.mp3": ("audio_stream", "ConnectionError: line 1\nline 2"), "m.ogg": ("audio_stream", "no speech"),
}


def put(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)


def test_each_captured_file_has_one_outcome_across_failures(spark, scratch):
    images, clips, log, out = (f"{scratch}/{x}" for x in ("images/ann/2024-03-01", "clips/ann/2024-03-01", "log", "topics"))
    os.makedirs(log)
    put(images, IMAGES)
    put(clips, {})
    publish = live_media.file_publisher(out)

    def breaks(messages, modality, number):
        raise RuntimeError("broker gone")

    def run(publisher):
        files = live_media.capture_stream(spark, images, clips)
        query = live_media.start_live_media(files, f"{scratch}/outcomes", f"{scratch}/checkpoint", model(log, describe), model(log, transcribe), model(log, summarize), publisher)
        query.awaitTermination()

    with pytest.raises(Exception, match="broker gone"):
        run(breaks)
    assert len(os.listdir(log)) == 3
    run(publish)
    assert len(os.listdir(log)) == 3, "a repeated batch calls no model again"
    put(clips, CLIPS)
    run(publish)
    run(publish)
    assert len(os.listdir(log)) == 3 + 3 + 1

    found = live_media.read_outcomes(spark, f"{scratch}/outcomes").collect()
    assert {r.media_ref: (r.topic, r.error) for r in found} == WANT and len(found) == len(WANT)
    for r in found:
        assert r.user_id == "ann" and r.status == ("quarantined" if r.error else "published") and (r.value is None) == bool(r.error)
        assert r.timestamp.endswith(("00", "15", "30", "45")) and r.source == ("vlm" if r.topic == "video_stream" else "speech_to_text")
    events = {r.media_ref: json.loads(r.value) for r in found if r.value}
    stamp = {r.media_ref: r.timestamp for r in found}
    assert events == {
        "a.jpg": {"source": "vlm", "timestamp": stamp["a.jpg"], "objects": ["mug"], "scene_description": "a desk", "confidence": 1.0, "media_ref": "a.jpg"},
        "k.wav": {"source": "speech_to_text", "timestamp": stamp["k.wav"], "transcript": "where are the keys?", "keywords": ["keys"], "confidence": 0.5, "audio_ref": "k.wav"},
    }
    sent = {topic: [json.loads(r.value) for r in spark.read.json(f"{out}/{topic}").where(F.col("value").isNotNull()).collect()] for topic in ("video_stream", "audio_stream")}
    assert sent == {"video_stream": [events["a.jpg"]], "audio_stream": [events["k.wav"]]}


def test_outcomes_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "path string, modification_time timestamp, content binary")
    load = lambda: lambda request: "{}"
    assert media_outcomes(empty, load, load, load).count() == 0
