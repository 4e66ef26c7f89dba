from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re
import unicodedata

import brute
import pytest
from pyspark.sql import functions as F
from table_folders import data_dir

from sensorium.functions.media import day_folder, owner
from sensorium.operators.fusion import align, fuse, union_all
from sensorium.plans import contexts
from sensorium.schemas import AUDIO, CONTEXT, LOCATION, MODALITIES, VISION
from sensorium.sources import context_table
from sensorium.sources.topics import read_topic_dump
from test_topics import norm, raw_rows


def brute_contexts(spark, folder, per_user=True):
    events = {m.name: list(brute.decode(raw_rows(spark, folder, m), m.name)[0].values()) for m in MODALITIES}
    return brute.fuse(events, per_user), events


def row_blocks(r):
    return {m.name: {k: norm(v) for k, v in r[m.name].asDict().items()} for m in MODALITIES}


def want_blocks(ctx):
    return {m: {k: norm(v) for k, v in block.items()} for m, block in ctx.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_batch_fusion_matches_brute_force(spark, folder):
    got = contexts.context_fusion_batch(spark, data_dir(folder)).collect()
    want, _ = brute_contexts(spark, folder)
    assert len(got) == len(want)
    for r in got:
        b = int(r.context_id[4:])
        assert r.context_id == f"ctx_{b:012d}"
        assert r.bucket_start == dt.datetime.fromtimestamp(b, dt.timezone.utc).replace(tzinfo=None)
        assert row_blocks(r) == want_blocks(want[(r.user_id, b)])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_global_fusion_matches_brute_force(spark, folder):
    got = contexts.context_fusion_global(spark, data_dir(folder)).collect()
    want, _ = brute_contexts(spark, folder, per_user=False)
    assert {r.user_id for r in got} == {"user_001"}
    assert len(got) == len(want)
    for r in got:
        assert row_blocks(r) == want_blocks(want[("user_001", int(r.context_id[4:]))])


def test_fusion_ignores_order_and_partitioning(spark):
    aligned = contexts.aligned_events(spark, data_dir("odd"))
    a = {tuple(map(str, r)) for r in fuse(aligned).drop("created_at").collect()}
    shuffled = aligned.repartition(7).orderBy("msg_id", ascending=False)
    b = {tuple(map(str, r)) for r in fuse(shuffled).drop("created_at").collect()}
    assert a == b


def test_fixture_edge_cases(spark):
    base = 1704067200

    def t(s):
        return dt.datetime.fromtimestamp(base + s, dt.timezone.utc).replace(tzinfo=None)

    def w(s):
        return t(s).strftime("%Y-%m-%dT%H:%M:%S")

    # Made-up vision events: two in one bucket with a null description first, and
    # an empty object list that must win over a later non-empty one.
    vision = spark.createDataFrame(
        [
            (1, "u", t(1), w(1), [], None, 0.5, "a.jpg"),
            (2, "u", t(2), w(2), ["cup"], "desk", 0.9, "b.jpg"),
            (3, "u", t(14), w(14), ["x"], "s", 0.1, "c.jpg"),
            (4, "u", t(15), w(15), ["y"], "s2", 0.2, "d.jpg"),
            (5, "u", t(15), w(15), ["z"], "s3", 0.3, "e.jpg"),
        ],
        "msg_id long, user_id string, event_time timestamp, timestamp string, objects array<string>,"
        " scene_description string, confidence double, media_ref string",
    )
    location = spark.createDataFrame(
        [(9, "v", t(40), w(40), 1.0, 2.0, "home", "home")],
        "msg_id long, user_id string, event_time timestamp, timestamp string, latitude double,"
        " longitude double, place_label string, zone_type string",
    )
    out = {(r.user_id, r.context_id): r for r in fuse(union_all([align(vision, VISION), align(location, LOCATION)])).collect()}
    first = out[("u", "ctx_001704067200")]
    assert first.vision.objects == [] and first.vision.scene_description == "desk" and first.vision.media_ref == "a.jpg"
    assert out[("u", "ctx_001704067215")].vision.media_ref == "d.jpg"
    only_loc = out[("v", "ctx_001704067230")]
    assert only_loc.vision.objects == [] and only_loc.audio.keywords == [] and only_loc.audio.timestamp is None
    assert only_loc.location.place_label == "home"


def test_bucket_collisions_match_brute_force(spark):
    got = {(r.user_id, r.context_id): (r.vision_events, r.audio_events, r.location_events)
           for r in contexts.bucket_collisions(spark, data_dir("odd")).collect()}
    _, events = brute_contexts(spark, "odd")
    counts = {}
    for i, m in enumerate(("vision", "audio", "location")):
        for e in events[m]:
            key = (e["user_id"], f"ctx_{brute.bucket(e['event_time']):012d}")
            counts.setdefault(key, [0, 0, 0])[i] += 1
    want = {k: tuple(v) for k, v in counts.items() if max(v) >= 2}
    assert got == want


def test_silent_gaps_match_brute_force(spark):
    got = {(r.user_id, r.topic, r.gap_start): r.gap_s for r in contexts.silent_source_gaps(spark, data_dir("sf0.001")).collect()}
    want = {}
    for m in MODALITIES:
        accepted, _ = brute.decode(raw_rows(spark, "sf0.001", m), m.name)
        per_user = {}
        for e in accepted.values():
            per_user.setdefault(e["user_id"], set()).add(e["event_time"])
        for user, times in per_user.items():
            ts = sorted(times)
            for a, b in zip(ts, ts[1:]):
                if (b - a).total_seconds() > 300:
                    want[(user, m.table, a.replace(tzinfo=None))] = int((b - a).total_seconds())
    assert got == want


def test_latest_context_is_the_greatest_bucket(spark):
    folder = data_dir("odd")
    latest = {r.user_id: r.context_id for r in contexts.latest_context_per_user(spark, folder).collect()}
    best = {}
    for r in contexts.context_fusion_batch(spark, folder).select("user_id", "context_id").collect():
        best[r.user_id] = max(best.get(r.user_id, ""), r.context_id)
    assert latest == best


def test_top_objects_fold_case_padding_and_accents(spark):
    top = contexts.top_objects_by_place(spark, data_dir("sf0.01")).collect()
    places = {r.place for r in top}
    assert all(p == unicodedata.normalize("NFC", p).strip().lower() for p in places)
    for p in places:
        ranks = sorted(r.rank for r in top if r.place == p)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5


def test_transcript_search_whole_words(spark):
    hits = contexts.transcript_search(spark, data_dir("sf0.01")).collect()
    pat = re.compile(r"(?<![^\W_])keys(?![^\W_])")
    assert hits and all(pat.search(r.transcript.lower()) for r in hits)
    events = list(brute.decode(raw_rows(spark, "sf0.01", AUDIO), "audio")[0].values())
    want = {e["msg_id"] for e in events if e["transcript"] and pat.search(e["transcript"].lower())}
    assert {r.msg_id for r in hits} == want


def test_backfill_merge_equals_full_rebuild_and_is_idempotent(spark):
    folder = data_dir("odd")
    merged = contexts.context_backfill_merge(spark, folder)
    full = contexts.context_fusion_batch(spark, folder)
    cols = [c for c in full.columns if c != "created_at"]
    assert sorted(map(str, merged.select(*cols).collect())) == sorted(map(str, full.select(*cols).collect()))


def test_backfill_decodes_each_topic_once(spark, monkeypatch):
    decoded, decode = [], contexts.decode_records

    def note(records, modality):
        decoded.append(modality.name)
        return decode(records, modality)

    monkeypatch.setattr(contexts, "decode_records", note)
    contexts.context_backfill_merge(spark, data_dir("sf0.001"))
    assert sorted(decoded) == sorted(m.name for m in MODALITIES)


def test_a_merge_writes_only_contexts_that_changed(spark, scratch):
    folder, table = data_dir("odd"), f"{scratch}/contexts"
    records = {m.name: read_topic_dump(spark, folder, m) for m in MODALITIES}
    limit = F.lit("2024-03-16 00:00:00").cast("timestamp")
    early = {k: r.where(F.col("broker_ts") < limit) for k, r in records.items()}
    late = {k: r.where(F.col("broker_ts") >= limit) for k, r in records.items()}
    first = contexts.contexts_from_records(early).withColumn("created_at", F.lit("at first")).withColumn("removed", F.lit(False))
    context_table.write_revisions(first, table, 0)
    before = {r.context_id + r.user_id: r for r in context_table.read_table(spark, table).collect()}
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/**/*.parquet", recursive=True)}

    assert contexts.backfill_merge(spark, table, records, late)
    merged = {r.context_id + r.user_id: r for r in context_table.read_table(spark, table).collect()}
    full = {r.context_id + r.user_id: r for r in contexts.context_fusion_batch(spark, folder).collect()}
    payload = lambda r: tuple(r[c] for c in ("bucket_start", "vision", "audio", "location"))
    assert {k: payload(r) for k, r in merged.items()} == {k: payload(r) for k, r in full.items()}
    same = {k for k, r in before.items() if k in full and payload(full[k]) == payload(r)}
    assert same and {k for k, r in merged.items() if r.created_at == "at first"} == same
    written = spark.read.parquet(f"{table}/revisions/batch_id=1")
    assert written.count() == len(merged) - len(same) + len(set(before) - set(full))

    assert not contexts.backfill_merge(spark, table, records, late)
    again = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/**/*.parquet", recursive=True)}
    assert files.items() <= again.items() and context_table.completed(spark, f"{table}/revisions", "batch_id") == [0, 1]


def test_compaction_keeps_what_readers_see(spark, scratch):
    table = f"{scratch}/contexts"
    row = lambda user, n, text, gone=False: (user, f"ctx_{n}", dt.datetime(2024, 3, 1), text, gone)
    blocks = [F.lit(None).cast(CONTEXT[m.name].dataType).alias(m.name) for m in MODALITIES]

    def revise(number, *rows):
        frame = spark.createDataFrame(rows, "user_id string, context_id string, bucket_start timestamp, created_at string, removed boolean")
        context_table.write_revisions(frame.select("*", *blocks), table, number)

    seen = lambda: sorted((r.user_id, r.context_id, r.created_at) for r in context_table.read_table(spark, table).collect())
    stored = lambda: context_table.stored_rows(spark, table).count()
    assert not context_table.compact(spark, table) and seen() == [] and context_table.next_number(spark, table) == 0
    revise(0, row("a", 1, "one"), row("a", 2, "one"), row("b", 1, "one"))
    revise(1, row("a", 1, "two"), row("b", 1, "two", True))
    revise(1, row("a", 1, "a repeated batch changes nothing"))
    want = [("a", "ctx_1", "two"), ("a", "ctx_2", "one")]
    assert seen() == want and stored() == 5
    assert context_table.compact(spark, table) and seen() == want and stored() == 2
    assert not context_table.compact(spark, table) and context_table.next_number(spark, table) == 2
    revise(2, row("a", 2, "three"), row("b", 1, "three"))
    want = [("a", "ctx_1", "two"), ("a", "ctx_2", "three"), ("b", "ctx_1", "three")]
    assert seen() == want and stored() == 4 and context_table.compact(spark, table) and seen() == want and stored() == 3


def test_json_export_round_trip(spark, scratch):
    folder = data_dir("odd")
    out = contexts.context_json_export(spark, folder, f"{scratch}/export")
    ctx = {(r.user_id, r.context_id): r for r in contexts.context_fusion_batch(spark, folder).collect()}
    rows = out.collect()
    assert len(rows) == len(ctx)
    for r in rows:
        doc = json.loads(r.doc)
        c = ctx[(r.user_id, r.context_id)]
        assert set(doc) == {"context_id", "user_id", "created_at", "vision", "audio", "location"}
        assert doc["vision"] == {k: v for k, v in c.vision.asDict().items()}
        assert doc["location"]["place_label"] == c.location.place_label
        assert r.day == c.bucket_start.date()


def test_owner_folder_rules(spark):
    # Made-up capture paths of different depths.
    paths = ["/captures/p00/images/u1/2024-03-01/a.jpg", "u2/2024-03-02/b.jpg", "/2024-03-03/c.jpg", "c.jpg", "d/e.jpg"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [(r.o, r.d) for r in df.select(owner(df.path).alias("o"), day_folder(df.path).alias("d")).collect()]
    assert got == [
        ("u1", dt.date(2024, 3, 1)), ("u2", dt.date(2024, 3, 2)), (None, dt.date(2024, 3, 3)), (None, None), (None, None)
    ]


def test_silent_gaps_across_small_chunks(spark):
    # Chunks far smaller than the gaps force every gap to cross chunk edges.
    got = {(r.user_id, r.topic, r.gap_start): r.gap_s
           for r in contexts.silent_source_gaps(spark, data_dir("sf0.001"), chunk_s=60).collect()}
    want = {(r.user_id, r.topic, r.gap_start): r.gap_s
            for r in contexts.silent_source_gaps(spark, data_dir("sf0.001"), chunk_s=10**9).collect()}
    assert got == want and got
