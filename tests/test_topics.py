from __future__ import annotations

import datetime as dt

import brute
import pytest
from table_folders import data_dir
from pyspark.sql import functions as F

from sensorium.operators.decode import decode_topic
from sensorium.plans import topics
from sensorium.schemas import MODALITIES, TOPIC_RECORD, VISION

FOLDERS = ["odd", "sf0.001"]


def raw_rows(spark, folder, modality):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir(folder)}/{modality.table}.parquet").collect()]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("modality", MODALITIES, ids=lambda m: m.name)
def test_decode_matches_brute_force(spark, folder, modality):
    got = topics.decoded_events(spark, data_dir(folder), modality).collect()
    accepted, _ = brute.decode(raw_rows(spark, folder, modality), modality.name)
    cols = ["msg_id", "user_id", "event_time", "timestamp"] + [n for n, _ in brute.FIELDS[modality.name]]
    assert len(got) == len({r["msg_id"] for r in got})
    got_set = {tuple(norm(r[c]) for c in cols) for r in got}
    want_set = {tuple(norm(e[c]) for c in cols) for e in accepted.values()}
    assert got_set == want_set


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_reasons_match_brute_force(spark, folder):
    got = {(r.topic, r.reason): (r.records, r.users) for r in topics.rejected_messages_by_reason(spark, data_dir(folder)).collect()}
    want = {}
    for m in MODALITIES:
        _, rejected = brute.decode(raw_rows(spark, folder, m), m.name)
        for reason in {v[0] for v in rejected.values()}:
            rows = [v for v in rejected.values() if v[0] == reason]
            want[(m.table, reason)] = (len(rows), len({u for _, u in rows}))
    assert got == want


def test_odd_data_exercises_every_reason(spark):
    reasons = {r.reason for r in topics.rejected_messages_by_reason(spark, data_dir("odd")).collect()}
    assert reasons == {"not_json", "missing_timestamp", "bad_timestamp"}


def test_dedupe_is_idempotent_and_keeps_lowest_position(spark):
    folder = data_dir("odd")
    out = topics.dedupe_redeliveries(spark, folder)
    rows = out.collect()
    assert len(rows) == len({(r.topic, r.msg_id) for r in rows})
    for m in MODALITIES:
        best = brute.first_copies(raw_rows(spark, "odd", m))
        mine = {r.msg_id: (r.partition, r.offset) for r in rows if r.topic == m.topic}
        assert mine == {k: (v["partition"], v["offset"]) for k, v in best.items()}
    again = (
        out.where(F.col("topic") == VISION.topic)
        .drop("topic")
        .transform(lambda d: topics.first_delivery(d))
        .count()
    )
    assert again == sum(1 for r in rows if r.topic == VISION.topic)


def test_delivery_report_counts(spark):
    folder = "odd"
    got = {r.topic: r for r in topics.duplicate_delivery_report(spark, data_dir(folder)).collect()}
    for m in MODALITIES:
        rows = raw_rows(spark, folder, m)
        positions = {(r["partition"], r["offset"]) for r in rows}
        per_msg = {}
        for r in rows:
            per_msg.setdefault(r["msg_id"], set()).add((r["partition"], r["offset"]))
        g = got[m.table]
        assert (g.rows, g.records, g.messages) == (len(rows), len(positions), len(per_msg))
        assert g.replayed == len(rows) - len(positions)
        assert g.resent == sum(1 for v in per_msg.values() if len(v) >= 2)


def test_edge_values(spark):
    # Made-up topic records covering the decode rules.
    values = [
        (1, '{"timestamp": "2024-01-01T00:00:14", "objects": [" cup\\t", "", 7, true, null], "confidence": 1.7}'),
        (2, '  {"timestamp": "2024-01-01T00:00:15"}  '),
        (3, '{"timestamp": "2024-01-01T00:00:15"} trailing'),
        (4, '{"timestamp": "2024-01-01T00:00:15", "confidence": NaN}'),
        (5, '{"timestamp": "2024-01-01T00:00:15", "a": 1, "a": 1}'),
        (6, '{"timestamp": "2024-01-01T00:00:15.500"}'),
        (7, '{"timestamp": "2024-01-01T00:00:15Z"}'),
        (8, '{"timestamp": null}'),
        (9, '{"objects": []}'),
        (10, '{"timestamp": "2024-02-30T00:00:00"}'),
        (11, '{"timestamp": "2024-01-01 00:00:15"}'),
        (12, None),
        (13, '{"timestamp": "2024-01-01T00:00:15", "objects": "ab", "confidence": "0.9"}'),
        (14, '[{"timestamp": "2024-01-01T00:00:15"}]'),
        (15, '{"timestamp": 1704067215}'),
    ]
    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, None, 0, i, ts, v) for i, v in values]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    got = {r.msg_id: r for r in decode_topic(df, VISION).collect()}
    assert got[1].reason is None and got[1].objects == [" cup\t", "", "7", "true"] and got[1].confidence == 1.7
    assert got[2].reason is None and got[2].objects is None
    assert [got[i].reason for i in (3, 4, 5)] == ["not_json"] * 3
    assert [got[i].reason for i in (6, 7, 10, 11, 15)] == ["bad_timestamp"] * 5
    assert [got[i].reason for i in (8, 9)] == ["missing_timestamp"] * 2
    assert got[12].reason == "not_json" and got[14].reason == "not_json"
    assert got[13].reason is None and got[13].objects is None and got[13].confidence is None
    assert got[1].event_time == dt.datetime(2024, 1, 1, 0, 0, 14)


def test_quarantine_holds_each_rejected_message_once(spark):
    folder = data_dir("odd")
    q = topics.topic_quarantine(spark, folder).collect()
    assert len(q) == len({(r.topic, r.msg_id) for r in q})
    counts = {}
    for r in q:
        counts.setdefault((r.topic, r.reason), set()).add(r.msg_id)
    report = {(r.topic, r.reason): r.records for r in topics.rejected_messages_by_reason(spark, folder).collect()}
    assert report == {k: len(v) for k, v in counts.items()}
    for m in MODALITIES:
        best = brute.first_copies(raw_rows(spark, "odd", m))
        for r in q:
            if r.topic == m.table:
                assert r.value == best[r.msg_id]["value"] and r.offset == best[r.msg_id]["offset"]
