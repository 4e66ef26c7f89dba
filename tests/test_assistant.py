"""Notifications, reminders, travel times, answers to questions and repaired messages, against plain statements of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F
from table_folders import data_dir
from test_memory import accepted, fold, naive, placed
from test_situations import fused
from test_topics import raw_rows

from sensorium.operators.decode import accepted_events, decode_topic
from sensorium.plans import assistant, repair
from sensorium.schemas import MODALITIES, VISION

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_travel_times_match_brute_force(spark, folder):
    trips = defaultdict(list)
    for user, events in placed(spark, folder).items():
        stops = {}
        for at, _, label in events:  # by time, then message
            stops.setdefault(at, fold(label))
        stops = list(stops.items())
        for (a, here), (b, there) in zip(stops, stops[1:]):
            if here != there and (b - a).total_seconds() <= 10_800:
                trips[user, here, there].append(int((b - a).total_seconds()))
    at = lambda seconds, tenths: sorted(seconds)[-(-len(seconds) * tenths // 10) - 1]
    want = {way: (len(s), at(s, 5), at(s, 9)) for way, s in trips.items()}
    rows = assistant.travel_times(spark, data_dir(folder)).collect()
    assert len(rows) == len(want) > 0
    assert {(r.user_id, r.from_place, r.to_place): (r.trips, r.usual_s, r.slow_s) for r in rows} == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("interval", [7_200, 60])
def test_reminders_match_brute_force(spark, folder, interval):
    moments = defaultdict(dict)
    for e in accepted(spark, folder, VISION):
        at = naive(e["event_time"])
        drink = any(fold(o) in assistant.DRINKS for o in e["objects"] or [])
        moments[e["user_id"]][at] = moments[e["user_id"]].get(at, False) or drink
    want = []
    for user, seen in moments.items():
        clock = last = None
        for at, drink in sorted(seen.items()):
            if drink:
                clock = last = at
            elif clock is None:
                clock = at
            elif (at - clock).total_seconds() >= interval:
                want.append((user, at, last))
                clock = at
    key = lambda r: (r[0], r[1])
    rows = assistant.hydration_reminders(spark, data_dir(folder), interval_seconds=interval).collect()
    assert sorted(map(tuple, rows), key=key) == sorted(want, key=key) and want


def words(text):
    return set(re.findall(r"\w+", "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in unicodedata.normalize("NFC", text).lower())))


@pytest.mark.parametrize("folder", FOLDERS)
def test_question_contexts_match_brute_force(spark, folder):
    contexts = {}
    for key, c in fused(spark, folder).items():
        texts = [*(c["vision"]["objects"] or []), c["vision"]["scene_description"], c["audio"]["transcript"], *(c["audio"]["keywords"] or []), c["location"]["place_label"]]
        contexts[key] = words(" ".join(t for t in texts if t))
    count = Counter(w for found in contexts.values() for w in found)
    want = {}
    for question in assistant.QUESTIONS:
        best = defaultdict(list)
        for (user, bucket), found in contexts.items():
            score = round(sum(math.log(len(contexts) / count[w]) for w in sorted(words(question) & found)), 6)
            if score > 0:
                best[user].append((-score, -bucket))
        for user, found in best.items():
            for rank, (score, bucket) in enumerate(sorted(found)[:5], 1):
                want[user, question, rank] = (f"ctx_{-bucket:012d}", -score)
    rows = assistant.question_contexts(spark, data_dir(folder)).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        context, score = want[r.user_id, r.question, r["rank"]]
        assert r.context_id == context and abs(r.score - score) < 2e-6
    assert all(r.context_id == f"ctx_{int(r.bucket_start.replace(tzinfo=dt.timezone.utc).timestamp()):012d}" for r in rows)


def test_words_ignore_case_and_accent_form():
    assert assistant.words_of("¿Dónde? DO\u0301NDE 3x-y_z") == sorted(["dónde", "3x", "y", "z"])
    assert assistant.words_of("?!") == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_notifications_match_brute_force(spark, folder, scratch):
    path = data_dir(folder)
    owners = {r.situation_id: r.user_id for r in spark.read.parquet(f"{path}/situations.parquet").collect()}
    contexts = {(user, f"ctx_{bucket:012d}") for user, bucket in fused(spark, folder)}
    valid, invalid = defaultdict(list), 0
    for r in spark.read.parquet(f"{path}/model_responses.parquet").collect():
        if r.kind == "decide_action" and r.situation_id in owners:
            error, doc = brute.decision_error(r.error, r.raw)
            subject, user = ("situation", r.situation_id), owners[r.situation_id]
        elif r.kind in ("image_hazard", "audio_hazard"):
            error, doc = brute.alert_error(r.error, r.raw)
            subject = (r.kind[:5], r.media_path if r.media_path is not None else r.response_id)
            user = r.media_path.split("/")[-3] if r.media_path is not None else None
        else:
            continue
        invalid += error is not None
        if error is None:
            valid[subject].append((r.received_at, r.response_id, user, doc))
    for r in spark.read.parquet(f"{path}/context_responses.parquet").collect():
        if (r.user_id, r.context_id) in contexts:
            error, doc = brute.decision_error(r.error, r.raw)
            invalid += error is not None
            if error is None:
                valid["context", (r.user_id, r.context_id)].append((r.received_at, r.response_id, r.user_id, doc))
    want = {}
    text = lambda v: v if isinstance(v, str) else None
    for (source, _), answers in valid.items():
        at, response, user, doc = min(answers, key=lambda a: a[:2])
        if source in ("situation", "context"):
            if doc["should_act"] and doc["decision"] != "ignore":
                want[source, response] = (user, at, doc["decision"] == "notify_urgent", doc["message"])
        elif doc["alert"]:
            want[source, response] = (user, at, doc["urgency"] in ("HIGH", "CRITICAL"), text(doc.get("recommended_action")))
    for frame in (assistant.assistant_notifications(spark, path), assistant.run_assistant_notifications(spark, path, f"{scratch}/out")):
        rows = frame.collect()
        assert len(rows) == len(want) > 0
        assert {(r.source, r.response_id): (r.user_id, r.received_at, r.urgent, r.message) for r in rows} == want
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == invalid


def mended(text):
    """The time as wire text in UTC, or None."""
    form = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?", text.strip(), re.ASCII)
    if not form:
        return None
    try:
        at = dt.datetime.strptime(f"{form[1]} {form[2]} {(form[4] or 'Z').replace('Z', '+00:00')}", "%Y-%m-%d %H:%M:%S %z")
    except ValueError:
        return None
    return at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def test_loose_times(spark):
    texts = [
        "2024-03-01T10:00:00Z", " 2024-03-01 10:00:00\t", "2024-03-01T23:30:00.123456789-01:45", "2024-03-01T00:10:00+05:30", "2024-03-01T10:00:00.5",
        "2024-03-01", "2024-02-30T10:00:00Z", "2024-03-01T25:00:00Z", "2024-03-01  10:00:00", "2024-03-01T10:00:00.", "2024-03-01T10:00:00.1234567890",
        "2024-03-01T10:00:00+0530", "2024-03-01T10:00:00+05:60", "2024-03-01T10:00:00z", "", "soon",
    ]
    frame = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    assert {r.t: r.w for r in frame.select("t", repair.wire_time(F.col("t")).alias("w")).collect()} == {t: mended(t) for t in texts} | {None: None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_messages_match_brute_force_and_are_accepted(spark, folder, scratch):
    want, beyond = {}, 0
    for m in MODALITIES:
        raw = raw_rows(spark, folder, m)
        values = {k: r["value"] for k, r in brute.first_copies(raw).items()}
        for msg_id, (_, user) in brute.decode(raw, m.name)[1].items():
            doc = brute.strict_object(values[msg_id])
            at = doc and isinstance(doc.get("timestamp"), str) and mended(doc["timestamp"])
            if at:
                want[m.table, msg_id] = (user, at, doc | {"timestamp": at})
            else:
                beyond += 1
    rows = repair.repair_rejected_messages(spark, data_dir(folder)).collect()
    assert len(rows) == len(want) > 0
    assert {(r.topic, r.msg_id): (r.user_id, r.timestamp, json.loads(r.value)) for r in rows} == want
    assert repair.run_repair(spark, data_dir(folder), f"{scratch}/repair").count() == beyond
    for m in MODALITIES:
        sent = spark.read.schema("msg_id long, key string, value string").json(f"{scratch}/repair/{m.topic}")
        records = sent.select("msg_id", F.col("key").alias("msg_key"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("broker_ts"), "value")
        found = {(-1 - r.msg_id, r.user_id, r.timestamp) for r in accepted_events(decode_topic(records, m), m).collect()}
        assert found == {(k, v[0], v[1]) for (table, k), v in want.items() if table == m.table}
