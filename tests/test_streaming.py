"""Late data in streaming fusion, one made-up camera message per micro-batch.

Event times (seconds after 2024-01-01T00:00:00) arrive in the order 2, 1, 100,
200, 0, 300. With 15-second buckets and a 30-second watermark, the event at 0
arrives long after its bucket closed: ``merge`` revises the bucket with it (it
is the earliest, so it wins), ``drop`` leaves the bucket as it was.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

import pytest

from sensorium.schemas import TOPIC_RECORD, VISION
from sensorium.streaming import jobs

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ARRIVALS = [(1, 2), (2, 1), (3, 100), (4, 200), (5, 0), (6, 300)]


PAYLOADS = {
    "vision": lambda i: {"objects": [f"o{i}"], "scene_description": f"s{i}", "confidence": 0.5, "media_ref": f"{i}.jpg"},
    "audio": lambda i: {"transcript": f"t{i}", "keywords": [f"k{i}"], "confidence": 0.5, "audio_ref": f"{i}.wav"},
    "location": lambda i: {"latitude": 1.0 * i, "longitude": 2.0, "place_label": f"p{i}", "zone_type": "home"},
}


def land_one_per_file(spark, folder, rows, modality="vision"):
    os.makedirs(folder, exist_ok=True)
    for i, (msg_id, second) in enumerate(rows):
        t = BASE + dt.timedelta(seconds=second)
        value = json.dumps({"timestamp": t.strftime("%Y-%m-%dT%H:%M:%S"), **PAYLOADS[modality](msg_id)})
        df = spark.createDataFrame([(msg_id, "u", 0, msg_id, BASE + dt.timedelta(hours=1, seconds=i), value)], TOPIC_RECORD)
        tmp = os.path.join(folder + "_tmp", str(i))
        df.coalesce(1).write.parquet(tmp)
        part = next(p for p in os.listdir(tmp) if p.startswith("part-"))
        dest = os.path.join(folder, f"{i:03d}.parquet")
        os.replace(os.path.join(tmp, part), dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))


def empty_stream(spark, folder):
    os.makedirs(folder, exist_ok=True)
    return spark.readStream.schema(TOPIC_RECORD).parquet(folder)


def run_fusion(spark, scratch, late, sources=("vision", "audio", "location"), output_mode="update"):
    streams = {}
    for m in ("vision", "audio", "location"):
        folder = os.path.join(scratch, m)
        if m in sources:
            land_one_per_file(spark, folder, ARRIVALS, m)
            streams[m] = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", "1").parquet(folder)
        else:
            streams[m] = empty_stream(spark, folder)
    table = os.path.join(scratch, "contexts")
    q = jobs.start_fusion(streams, table, os.path.join(scratch, "ckpt"), late=late, output_mode=output_mode, state_partitions=2)
    q.awaitTermination()
    return table


@pytest.mark.parametrize("late,winner", [("merge", "5"), ("drop", "2")])
def test_late_event_merges_or_drops(spark, scratch, late, winner):
    table = run_fusion(spark, scratch, late)
    ctx = {r.context_id: r for r in jobs.read_contexts(spark, table).collect()}
    first = ctx["ctx_001704067200"]
    assert (first.vision.media_ref, first.audio.audio_ref, first.location.place_label) == (
        f"{winner}.jpg", f"{winner}.wav", f"p{winner}"
    )
    assert set(ctx) == {"ctx_001704067200", "ctx_001704067290", "ctx_001704067395", "ctx_001704067500"}
    revisions = {r.context_id: r.revisions for r in jobs.read_revision_counts(spark, table).collect()}
    assert revisions["ctx_001704067200"] == (3 if late == "merge" else 2)


def test_append_emits_closed_buckets_once(spark, scratch):
    table = run_fusion(spark, scratch, "drop", output_mode="append")
    revisions = {r.context_id: r.revisions for r in jobs.read_revision_counts(spark, table).collect()}
    # The watermark ends at 300 - 30 s, so the bucket at 300 s is still open.
    assert revisions == {"ctx_001704067200": 1, "ctx_001704067290": 1, "ctx_001704067395": 1}
    first = {r.context_id: r for r in jobs.read_contexts(spark, table).collect()}["ctx_001704067200"]
    assert first.vision.media_ref == "2.jpg"


def test_an_idle_source_holds_the_watermark_back(spark, scratch):
    # With only the camera sending, the slowest source's watermark never moves,
    # so drop mode keeps even the very late event.
    table = run_fusion(spark, scratch, "drop", sources=("vision",))
    ctx = {r.context_id: r for r in jobs.read_contexts(spark, table).collect()}
    assert ctx["ctx_001704067200"].vision.media_ref == "5.jpg"


def test_decoded_verdict_log_keeps_lowest_copy(spark, scratch):
    # Made-up deliveries of one message: a broken copy at a lower offset arrives last.
    folder = os.path.join(scratch, "vision")
    good = json.dumps({"timestamp": "2024-01-01T00:00:05"})
    rows = [(7, "u", 0, 10, BASE, good), (7, "u", 0, 10, BASE, good), (7, "u", 0, 3, BASE, "{broken")]
    os.makedirs(folder)
    for i, r in enumerate(rows):
        spark.createDataFrame([r], TOPIC_RECORD).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    streams = {
        "vision": spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(folder),
        "audio": empty_stream(spark, os.path.join(scratch, "audio")),
        "location": empty_stream(spark, os.path.join(scratch, "location")),
    }
    table = os.path.join(scratch, "verdicts")
    jobs.start_decode(streams, table, os.path.join(scratch, "ckpt")).awaitTermination()
    out = jobs.read_decode(spark, table).collect()
    assert [(r.topic, r.msg_id, r.status, r.reason) for r in out] == [(VISION.table, 7, "rejected", "not_json")]


def test_throughput_drops_the_state_of_old_minutes(spark, scratch):
    folder = os.path.join(scratch, "vision")
    os.makedirs(folder)
    for i, minute in enumerate((0, 1, 60, 61)):
        row = (i, "u", 0, i, BASE + dt.timedelta(minutes=minute), "{}")
        spark.createDataFrame([row], TOPIC_RECORD).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    files = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(folder)
    streams = {m: files for m in ("vision", "audio", "location")}
    table = os.path.join(scratch, "minutes")
    query = jobs.start_throughput(streams, table, os.path.join(scratch, "ckpt"), within="2 hours", state_partitions=1)
    query.awaitTermination()
    assert jobs.read_throughput(spark, table).agg({"rows": "sum"}).first()[0] == 12
    query = jobs.start_throughput(streams, table + "2", os.path.join(scratch, "ckpt2"), within="5 minutes", state_partitions=1)
    query.awaitTermination()
    assert sum(s["numRowsRemoved"] for p in query.recentProgress for s in p["stateOperators"]) > 0


def test_state_lies_in_rocksdb_and_the_session_keeps_its_settings(spark, scratch):
    land_one_per_file(spark, f"{scratch}/vision", ARRIVALS[:1])
    streams = {m: empty_stream(spark, f"{scratch}/{m}") for m in ("vision", "audio", "location")}
    before = spark.conf.get(jobs.STATE_STORE, None)
    query = jobs.start_fusion(streams, f"{scratch}/contexts", f"{scratch}/checkpoint", state_partitions=2)
    query.awaitTermination()
    operator = json.loads(query.recentProgress[-1].json)["stateOperators"][0]
    assert "rocksdbSstFileSize" in operator["customMetrics"] and operator["numRowsTotal"] == 1
    assert spark.conf.get(jobs.STATE_STORE, None) == before


def test_topics_of_a_batch_are_decoded_side_by_side(spark, scratch, monkeypatch):
    streams = {}
    for m in ("vision", "audio", "location"):
        land_one_per_file(spark, f"{scratch}/{m}", ARRIVALS[:1], m)
        streams[m] = spark.readStream.schema(TOPIC_RECORD).parquet(f"{scratch}/{m}")
    together, decode = threading.Barrier(3, timeout=20), jobs.decode_records

    def wait_for_others(records, modality):
        together.wait()
        return decode(records, modality)

    monkeypatch.setattr(jobs, "decode_records", wait_for_others)
    jobs.start_decode(streams, f"{scratch}/logs", f"{scratch}/checkpoint").awaitTermination()
    assert {(r.topic, r.status) for r in jobs.read_decode(spark, f"{scratch}/logs").collect()} == {
        (f"{m}_msgs", "accepted") for m in streams
    }
