"""From contexts to decisions, and whole runs with their quarantines, against plain statements of the rules."""

from __future__ import annotations

import datetime as dt
import json

import brute
import pytest
from table_folders import data_dir
from sensorium.plans import contexts, runs
from sensorium.schemas import FEATURE_NAMES, MODALITIES
from test_topics import raw_rows

FOLDERS = ["odd", "sf0.01"]
FIVE = ("location", "keys_present", "bag_present", "video_summary", "audio_summary")
DECISION = ("should_act", "decision", "action_type", "priority", "confidence", "reason", "message")


def fused(spark, folder):
    """Contexts by (user, bucket) from the plain fusion."""
    return brute.fuse({m.name: list(brute.decode(raw_rows(spark, folder, m), m.name)[0].values()) for m in MODALITIES})


def features_of(context):
    return context["location"]["place_label"], context["vision"]["scene_description"], context["audio"]["transcript"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_context_features_match_brute_force(spark, folder):
    want = {(user, f"ctx_{bucket:012d}"): features_of(c) for (user, bucket), c in fused(spark, folder).items()}
    rows = contexts.context_decision_adapter(spark, data_dir(folder)).collect()
    assert {(r.user_id, r.context_id): (r.location, r.video_summary, r.audio_summary) for r in rows} == want
    assert all(r[c] is None for r in rows for c in FEATURE_NAMES if c not in ("location", "video_summary", "audio_summary"))


def test_runs_write_results_and_quarantines(spark, scratch):
    folder = data_dir("odd")
    key = lambda df, *c: sorted(tuple(map(str, r)) for r in df.select(*c).collect())
    fusion = runs.run_context_fusion(spark, folder, f"{scratch}/fusion")
    assert key(fusion, "user_id", "context_id") == sorted((u, f"ctx_{b:012d}") for u, b in fused(spark, "odd"))
    rejected = sum(len(brute.decode(raw_rows(spark, "odd", m), m.name)[1]) for m in MODALITIES)
    assert spark.read.parquet(f"{scratch}/fusion/quarantine").count() == rejected
    runs.run_dedupe(spark, folder, f"{scratch}/topics")
    for m in MODALITIES:
        written = spark.read.parquet(f"{scratch}/topics/topic={m.topic}")
        assert key(written, "msg_id") == sorted({(str(r["msg_id"]),) for r in raw_rows(spark, "odd", m)})
    alerts = runs.run_hazard_screening(spark, folder, f"{scratch}/hazards")
    answers = [r for r in spark.read.parquet(f"{folder}/model_responses.parquet").collect() if r.kind in ("image_hazard", "audio_hazard")]
    good = {r.response_id for r in answers if brute.alert_error(r.error, r.raw)[0] is None}
    assert {r.response_id for r in alerts.collect()} == good
    assert {r.response_id for r in spark.read.parquet(f"{scratch}/hazards/quarantine").collect()} == {r.response_id for r in answers} - good
