"""Plain-Python statements of the job rules, used to check the Spark jobs row by row.

They favour obviousness over speed and run on small tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

UTC = dt.timezone.utc
WIRE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")


class _Reject(ValueError):
    pass


def _pairs(kv):
    keys = [k for k, _ in kv]
    if len(keys) != len(set(keys)):
        raise _Reject("repeated key")
    return dict(kv)


def _no_constant(name):
    raise _Reject(name)


def strict_object(raw):
    """The object when ``raw``, stripped, is exactly one JSON object; else None."""
    if raw is None:
        return None
    try:
        v = json.loads(raw.strip(), object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def spell(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def labels(v):
    if not isinstance(v, list):
        return None
    return [spell(x) for x in v if x is not None]


def wire_time(text):
    if not isinstance(text, str) or not WIRE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


MISSING = object()


def verdict(value):
    """(reason, doc, event_time) of one topic record."""
    doc = strict_object(value)
    if doc is None:
        return "not_json", None, None
    ts = doc.get("timestamp", MISSING)
    if ts is MISSING or ts is None:
        return "missing_timestamp", doc, None
    t = wire_time(ts)
    if t is None:
        return "bad_timestamp", doc, None
    return None, doc, t


FIELDS = {
    "vision": [("objects", "labels"), ("scene_description", "text"), ("confidence", "number"), ("media_ref", "text")],
    "audio": [("transcript", "text"), ("keywords", "labels"), ("confidence", "number"), ("audio_ref", "text")],
    "location": [("latitude", "number"), ("longitude", "number"), ("place_label", "text"), ("zone_type", "text")],
}


def decode_value(doc, kind, name):
    v = doc.get(name)
    if kind == "labels":
        return labels(v)
    if kind == "text":
        return v if isinstance(v, str) else None
    return float(v) if is_number(v) else None


def first_copies(rows):
    """rows: dicts with msg_id, partition, offset. Lowest (partition, offset) per msg_id."""
    best = {}
    for r in rows:
        k = r["msg_id"]
        if k not in best or (r["partition"], r["offset"]) < (best[k]["partition"], best[k]["offset"]):
            best[k] = r
    return best


def decode(rows, modality):
    """Accepted events {msg_id: event dict} and rejects {msg_id: (reason, user)}."""
    accepted, rejected = {}, {}
    for msg_id, r in first_copies(rows).items():
        user = r["msg_key"] if r["msg_key"] is not None else "user_001"
        reason, doc, t = verdict(r["value"])
        if reason:
            rejected[msg_id] = (reason, user)
            continue
        ev = {"msg_id": msg_id, "user_id": user, "event_time": t, "timestamp": doc["timestamp"], "broker_ts": r["broker_ts"]}
        for name, kind in FIELDS[modality]:
            ev[name] = decode_value(doc, kind, name)
        accepted[msg_id] = ev
    return accepted, rejected


def bucket(t):
    s = int(t.timestamp())
    return s - s % 15


def fuse(events_by_modality, per_user=True):
    """{(user, bucket): {modality: {field: value}}} with per-field smallest (event_time, msg_id)."""
    out = {}
    for modality, events in events_by_modality.items():
        names = ["timestamp"] + [n for n, _ in FIELDS[modality]]
        for ev in events:
            key = (ev["user_id"] if per_user else "user_001", bucket(ev["event_time"]))
            block = out.setdefault(key, {m: {} for m in FIELDS}).setdefault(modality, {})
            order = (ev["event_time"], ev["msg_id"])
            for n in names:
                if ev[n] is None:
                    continue
                if n not in block or order < block[n][0]:
                    block[n] = (order, ev[n])
    result = {}
    for key, blocks in out.items():
        ctx = {}
        for modality in FIELDS:
            names = ["timestamp"] + [n for n, _ in FIELDS[modality]]
            b = blocks.get(modality, {})
            vals = {n: (b[n][1] if n in b else None) for n in names}
            for n, kind in FIELDS[modality]:
                if kind == "labels" and vals[n] is None:
                    vals[n] = []
            ctx[modality] = vals
        result[key] = ctx
    return result


def clean_confidence(v):
    if isinstance(v, bool):
        x = 1.0 if v else 0.0
    elif is_number(v):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    if math.isnan(x):
        return None
    return max(0.0, min(1.0, x))


def clean_answer(raw, text_name, labels_name):
    """Cleaned (text, labels, confidence) of an extraction answer, or None when rejected."""
    doc = strict_object(raw)
    if doc is None:
        return None
    if labels_name in doc:
        items = doc[labels_name]
        if not isinstance(items, list):
            return None
        cleaned = [spell(x).strip() for x in items if x is not None]
        cleaned = [x for x in cleaned if x]
    else:
        cleaned = []
    text = doc.get(text_name, MISSING)
    if not isinstance(text, str):
        return None
    conf = clean_confidence(doc.get("confidence"))
    if conf is None:
        return None
    return text.strip(), cleaned, conf


def decision_error(error, raw):
    if error is not None or raw is None:
        return "call_failed", None
    doc = strict_object(raw)
    if doc is None:
        return "not_json", None
    types = {"should_act": "boolean", "confidence": "number"}
    for name in ("should_act", "decision", "action_type", "priority", "confidence", "reason", "message"):
        if name not in doc:
            return f"missing:{name}", None
        v = doc[name]
        kind = types.get(name, "string")
        ok = (
            isinstance(v, bool)
            if kind == "boolean"
            else is_number(v)
            if kind == "number"
            else isinstance(v, str)
        )
        if not ok:
            return f"type:{name}", None
    if doc["decision"] not in ("ignore", "notify", "notify_urgent"):
        return "enum:decision", None
    if doc["action_type"] not in ("missing_item_alert", "late_risk_alert", "context_warning", "none"):
        return "enum:action_type", None
    if doc["priority"] not in ("low", "medium", "high"):
        return "enum:priority", None
    if not 0 <= doc["confidence"] <= 1:
        return "range:confidence", None
    return None, doc


def alert_error(error, raw):
    if error is not None or raw is None:
        return "call_failed", None
    doc = strict_object(raw)
    if doc is None:
        return "not_json", None
    if not isinstance(doc.get("alert"), bool):
        return "type:alert", None
    if not is_number(doc.get("confidence")):
        return "type:confidence", None
    if not 0 <= doc["confidence"] <= 1:
        return "range:confidence", None
    if doc["alert"] and doc.get("urgency") not in ("LOW", "MEDIUM", "HIGH", "CRITICAL"):
        return "enum:urgency", None
    return None, doc


def next_tick(t):
    micros = int(round(t.timestamp() * 1_000_000))
    step = 15_000_000
    return (micros - micros % step) // 1_000_000 + 15


def fmt(epoch):
    return dt.datetime.fromtimestamp(epoch, UTC).strftime("%Y-%m-%dT%H:%M:%S")
