from __future__ import annotations

import datetime as dt
import json

import brute
import pytest
from table_folders import data_dir
from pyspark.sql import functions as F

from sensorium.operators.answers import decision_columns, with_doc
from sensorium.plans import media

FOLDERS = ["odd", "sf0.01"]


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").collect()]


def manifest_kinds(spark, folder):
    return {r.path: r for r in media.media_manifest(spark, data_dir(folder)).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "kind,job,text_name,labels_name,file_kind",
    [
        ("describe_image", media.vision_event_production, "scene_description", "objects", "image"),
        ("summarize_transcript", media.audio_event_production, "transcript", "keywords", "audio"),
    ],
)
def test_event_production_matches_brute_force(spark, folder, kind, job, text_name, labels_name, file_kind):
    files = {p: r for p, r in manifest_kinds(spark, folder).items() if r.kind == file_kind}
    want = {}
    for r in table(spark, folder, "model_responses"):
        if r["kind"] != kind or r["error"] is not None or r["raw"] is None or r["media_path"] not in files:
            continue
        cleaned = brute.clean_answer(r["raw"], text_name, labels_name)
        if cleaned is None:
            continue
        f = files[r["media_path"]]
        want[r["response_id"]] = (
            f.user_id,
            brute.fmt(brute.next_tick(f.modification_time.replace(tzinfo=dt.timezone.utc))),
            cleaned[0],
            tuple(cleaned[1]),
            round(cleaned[2], 9),
            f.name,
        )
    got = {
        r.response_id: (r.user_id, r.timestamp, r[text_name], tuple(r[labels_name]), round(r.confidence, 9), r[-1])
        for r in job(spark, data_dir(folder)).collect()
    }
    assert got == want


def test_decision_rule_cases(spark):
    valid = {
        "should_act": True, "decision": "notify", "action_type": "late_risk_alert", "priority": "medium",
        "confidence": 0.75, "reason": "The train leaves soon.", "message": "Time to go.",
    }

    def changed(**kw):
        d = dict(valid)
        for k, v in kw.items():
            if v is KeyError:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    # Made-up model answers, one per decision rule.
    cases = [
        (json.dumps(valid), None),
        (changed(extra=1), None),
        (changed(confidence=0), None),
        (changed(confidence=1), None),
        (changed(should_act=False, decision="notify_urgent"), None),
        (changed(reason=KeyError), "missing:reason"),
        (changed(reason=None), "type:reason"),
        (changed(reason=5), "type:reason"),
        (changed(should_act="true", message=KeyError), "type:should_act"),
        (changed(confidence="0.9"), "type:confidence"),
        (changed(confidence=True), "type:confidence"),
        (changed(decision="Notify"), "enum:decision"),
        (changed(action_type="other"), "enum:action_type"),
        (changed(priority="critical"), "enum:priority"),
        (changed(confidence=1.01), "range:confidence"),
        (json.dumps(valid).replace("0.75", "NaN"), "not_json"),
        (json.dumps(valid)[:-1] + ', "decision": "notify"}', "not_json"),
        ("```json\n" + json.dumps(valid) + "\n```", "not_json"),
        (json.dumps(valid) + " Hope this helps.", "not_json"),
        (None, "call_failed"),
    ]
    df = with_doc(spark.createDataFrame([(i, raw, None) for i, (raw, _) in enumerate(cases)], "id long, raw string, error string"))
    rows = {r.id: r for r in df.select("id", *decision_columns(F.col("error"), F.col("raw"), F.col("doc"))).collect()}
    for i, (_, expected) in enumerate(cases):
        assert rows[i].error == expected, (i, cases[i])
    assert rows[2].confidence == 0.0 and isinstance(rows[2].confidence, float)


def test_rejected_answers_complete_the_events(spark):
    folder = data_dir("odd")
    rejected = media.rejected_answers(spark, folder).collect()
    produced = {r.response_id for r in media.vision_event_production(spark, folder).collect()}
    produced |= {r.response_id for r in media.audio_event_production(spark, folder).collect()}
    files = {p for p, r in manifest_kinds(spark, "odd").items()}
    counted = {
        r["response_id"] for r in table(spark, "odd", "model_responses")
        if r["kind"] in ("describe_image", "summarize_transcript") and r["media_path"] in files
    }
    ids = [r.response_id for r in rejected]
    assert len(ids) == len(set(ids))
    assert set(ids) | produced == counted and not set(ids) & produced
