from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict

import brute
import pytest
from table_folders import data_dir

from sensorium.plans import contexts, topics
from sensorium.schemas import AUDIO, LOCATION, MODALITIES, VISION
from test_topics import raw_rows

FOLDERS = ["odd", "sf0.01"]


def accepted(spark, folder, modality):
    return list(brute.decode(raw_rows(spark, folder, modality), modality.name)[0].values())


def day(t):
    return t.astimezone(dt.timezone.utc).date() if t.tzinfo else t.date()


def responses(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir(folder)}/model_responses.parquet").collect()]


def status_of(r):
    if r["error"] is not None or r["raw"] is None:
        return "call_failed", None, None
    if r["kind"] == "transcribe_audio":
        text = r["raw"].strip()
        return ("empty", None, None) if not text else ("ok", None, text)
    doc = brute.strict_object(r["raw"])
    return ("not_json", None, None) if doc is None else ("ok", sorted(doc), None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_counts_match_brute_force(spark, folder):
    per = defaultdict(lambda: [0, set()])
    for e in accepted(spark, folder, AUDIO):
        for kw in {k.strip().lower() for k in e["keywords"] or []} - {""}:
            per[(day(e["event_time"]), kw)][0] += 1
            per[(day(e["event_time"]), kw)][1].add(e["user_id"])
    got = {(r.day, r.keyword): (r.events, r.users) for r in contexts.keyword_daily_counts(spark, data_dir(folder)).collect()}
    assert got == {k: (n, len(u)) for k, (n, u) in per.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_shares_match_brute_force(spark, folder):
    counts = Counter()
    for e in accepted(spark, folder, LOCATION):
        z = (e["zone_type"] or "").strip().lower() or "unknown"
        counts[(e["user_id"], day(e["event_time"]), z)] += 1
    totals = Counter()
    for (u, d, _), n in counts.items():
        totals[(u, d)] += n
    got = {(r.user_id, r.day, r.zone): (r.events, round(r.share, 12)) for r in contexts.zone_time_share(spark, data_dir(folder)).collect()}
    assert got == {k: (n, round(n / totals[k[:2]], 12)) for k, n in counts.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_arrivals_match_brute_force(spark, folder):
    want = {}
    for m in MODALITIES:
        per = defaultdict(list)
        for e in accepted(spark, folder, m):
            bt = e["broker_ts"] if e["broker_ts"].tzinfo else e["broker_ts"].replace(tzinfo=dt.timezone.utc)
            per[day(e["event_time"])].append((bt - e["event_time"]).total_seconds())
        for d, xs in per.items():
            want[(m.table, d)] = (len(xs), sum(x > 30 for x in xs), round(max(xs), 6))
    got = {(r.topic, r.day): (r.events, r.late, round(r.max_lateness_s, 6)) for r in topics.late_arrival_report(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_users_match_brute_force(spark, folder):
    per = defaultdict(lambda: defaultdict(set))
    for m in MODALITIES:
        for e in accepted(spark, folder, m):
            per[day(e["event_time"])][m.name].add(e["user_id"])
    want = {d: (len(set().union(*v.values())), len(v["vision"]), len(v["audio"]), len(v["location"])) for d, v in per.items()}
    got = {r.day: (r.users, r.vision_users, r.audio_users, r.location_users) for r in topics.distinct_users_daily(spark, data_dir(folder)).collect()}
    assert got == want
    approx = {r.day: r.users for r in topics.approx_distinct_users_daily(spark, data_dir(folder)).collect()}
    assert approx.keys() == want.keys()
    assert all(abs(approx[d] - want[d][0]) <= 0.02 * want[d][0] for d in want)


def test_lateness_quantiles_within_rank_bounds(spark):
    folder = "sf0.01"
    got = {r.topic: r for r in topics.approx_lateness_quantiles(spark, data_dir(folder)).collect()}
    for m in MODALITIES:
        xs = sorted(
            ((e["broker_ts"] if e["broker_ts"].tzinfo else e["broker_ts"].replace(tzinfo=dt.timezone.utc)) - e["event_time"]).total_seconds()
            for e in accepted(spark, folder, m)
        )
        n = len(xs)
        r = got[m.table]
        assert r.events == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_objects_match_brute_force(spark):
    folder = "sf0.01"

    def fold(s):
        return unicodedata.normalize("NFC", s).strip().lower()

    rows = contexts.context_fusion_batch(spark, data_dir(folder)).collect()
    counts = defaultdict(Counter)
    for r in rows:
        place = r.location.place_label
        if place is None or not fold(place):
            continue
        for o in {fold(o) for o in r.vision.objects} - {""}:
            counts[fold(place)][o] += 1
    want = {}
    for p, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for i, (o, n) in enumerate(ranked, 1):
            want[(p, i)] = (o, n)
    got = {(r.place, r.rank): (r.object, r.contexts) for r in contexts.top_objects_by_place(spark, data_dir(folder)).collect()}
    assert got == want


def test_approx_top_objects_within_bounds(spark):
    folder = "sf0.01"
    events = accepted(spark, folder, VISION)
    exact = Counter()
    for e in events:
        for o in {x.strip().lower() for x in e["objects"] or []} - {""}:
            exact[o] += 1
    e_bound = 0.001 * len(events)
    got = contexts.approx_top_objects(spark, data_dir(folder)).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) == min(10, len(exact))
    for r in got:
        assert abs(r.events - exact[r.object]) <= e_bound
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {o for o, n in exact.items() if n > tenth + 2 * e_bound}
    assert must <= {r.object for r in got}


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_matches_contexts(spark, folder):
    rows = contexts.context_fusion_batch(spark, data_dir(folder)).collect()
    per = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in rows:
        has = [r[m.name].timestamp is not None for m in MODALITIES]
        c = per[(r.user_id, r.bucket_start.date())]
        c[0] += 1
        for i in range(3):
            c[1 + i] += has[i]
        c[4] += sum(has) >= 2
        c[5] += sum(has) == 3
    got = {(r.user_id, r.day): [r.contexts, r.with_vision, r.with_audio, r.with_location, r.two_or_more, r.all_three]
           for r in contexts.modality_coverage(spark, data_dir(folder)).collect()}
    assert got == dict(per)
