"""Checking model answers: extraction answers, child-safety alerts and decisions.

Every check is a native column expression over the strictly parsed answer (see
``functions.json``), so a bad answer becomes an error value on its row and never
stops a job. Rules are applied in a fixed order and the first failure is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions import json as J
from sensorium.functions.text import clean_labels, strip_space
from sensorium.schemas import ACTION_TYPES, ALERT_URGENCIES, DECISION_FIELDS, DECISIONS, PRIORITIES


#: A decimal number as text. Casts also take forms such as 1d, 0.9f and 0x1p-1, which are no confidence.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def call_failed(error: Column, raw: Column) -> Column:
    return error.isNotNull() | raw.isNull()


def labels_field(doc: Column, name: str, raw: Column) -> tuple[Column, Column]:
    """(cleaned labels, ok) for a list that an extraction answer, parsed as ``doc`` from ``raw``, must carry.

    Absent gives ``[]``; null or any non-list rejects. Items keep their JSON
    spelling, are stripped, and blanks are dropped; order, case and repeats stay.
    """
    v = J.field(doc, name)
    t = J.json_type(v)
    items = J.as_labels(v, raw, name)
    ok = F.coalesce(t.isNull() | t.startswith("ARRAY"), F.lit(False))
    cleaned = F.when(t.isNull(), F.array().cast("array<string>")).otherwise(clean_labels(items))
    return cleaned, ok


def text_field(doc: Column, name: str) -> tuple[Column, Column]:
    """(stripped text, ok): the field must be a JSON string."""
    v = J.field(doc, name)
    return strip_space(J.as_text(v)), F.coalesce(J.json_type(v) == "STRING", F.lit(False))


def confidence_field(doc: Column, name: str = "confidence") -> tuple[Column, Column]:
    """(confidence clamped to [0, 1], ok).

    A JSON number, a numeric string or a boolean (true 1, false 0) is accepted;
    absent, null, other text and NaN reject. The clamp is guarded so that a null
    never turns into 1.0 through ``least``.
    """
    v = J.field(doc, name)
    t = J.json_type(v)
    text = strip_space(F.try_variant_get(v, "$", "string"))
    value = (
        F.when(J.is_number(t), F.try_variant_get(v, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(t == "STRING", F.when(text.rlike(_DECIMAL), text.try_cast("double")))
    )
    ok = value.isNotNull() & ~F.isnan(value)
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))
    return F.when(ok, clamped), F.coalesce(ok, F.lit(False))


def with_doc(df: DataFrame, raw: str = "raw") -> DataFrame:
    """Parse the answer once into a ``doc`` column that every check then reads."""
    return J.with_parsed(df, "doc", F.col(raw))


def alert_columns(error: Column, raw: Column, doc: Column) -> list[Column]:
    """Typed child-safety alert fields and ``error`` (null when usable).

    error is the first of: call_failed, not_json, type:alert, type:confidence,
    range:confidence, enum:urgency (only when an alert is raised). On error every
    alert field is null: an unreadable answer is never an all-clear. ``doc`` is
    the parsed answer (see ``with_doc``).
    """
    alert_v = J.field(doc, "alert")
    conf_v = J.field(doc, "confidence")
    conf = J.as_number(conf_v)
    alert = J.as_boolean(alert_v)
    urgency = J.as_text(J.field(doc, "urgency"))
    err = (
        F.when(call_failed(error, raw), F.lit("call_failed"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(alert.isNull(), F.lit("type:alert"))
        .when(conf.isNull(), F.lit("type:confidence"))
        .when((conf < 0) | (conf > 1), F.lit("range:confidence"))
        .when(alert & (urgency.isNull() | ~urgency.isin(*ALERT_URGENCIES)), F.lit("enum:urgency"))
    )
    ok = err.isNull()
    fields = [
        F.when(ok, alert).alias("alert"),
        F.when(ok, urgency).alias("urgency"),
        *[F.when(ok, J.as_text(J.field(doc, k))).alias(k) for k in ("hazard", "evidence", "recommended_action", "status")],
        F.when(ok, conf).alias("confidence"),
    ]
    return fields + [err.alias("error")]


def screen_alerts(responses: DataFrame, kind: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Recorded answers of one hazard kind as typed alerts with an ``error`` column."""
    answers = with_doc(responses.where(F.col("kind") == kind))
    return answers.select(
        "response_id", "media_path", *extra, *alert_columns(F.col("error"), F.col("raw"), F.col("doc"))
    )


def _json_kind_ok(t: Column, kind: str) -> Column:
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "number":
        return J.is_number(t)
    return t == "STRING"


def decision_columns(error: Column, raw: Column, doc: Column) -> list[Column]:
    """The seven decision fields and ``error`` (null for a valid decision).

    Checks run in a fixed order: call_failed, not_json, then for each field in
    turn missing:<field> or type:<field> (JSON null is a type error), then the
    three enumerations, then the inclusive confidence range. No rule compares two
    fields and extra fields are ignored. ``doc`` is the parsed answer.
    """
    err = F.when(call_failed(error, raw), F.lit("call_failed")).when(doc.isNull(), F.lit("not_json"))
    for name, kind in DECISION_FIELDS:
        t = J.json_type(J.field(doc, name))
        err = err.when(t.isNull(), F.lit(f"missing:{name}")).when(~_json_kind_ok(t, kind), F.lit(f"type:{name}"))
    text = {name: J.as_text(J.field(doc, name)) for name, kind in DECISION_FIELDS if kind == "string"}
    conf = J.as_number(J.field(doc, "confidence"))
    err = (
        err.when(~text["decision"].isin(*DECISIONS), F.lit("enum:decision"))
        .when(~text["action_type"].isin(*ACTION_TYPES), F.lit("enum:action_type"))
        .when(~text["priority"].isin(*PRIORITIES), F.lit("enum:priority"))
        .when((conf < 0) | (conf > 1), F.lit("range:confidence"))
    )
    ok = err.isNull()
    out = [F.when(ok, J.as_boolean(J.field(doc, "should_act"))).alias("should_act")]
    for name, kind in DECISION_FIELDS[1:]:
        out.append(F.when(ok, conf if kind == "number" else text[name]).alias(name))
    return out + [err.alias("error")]


def classify_answer(kind: Column, error: Column, raw: Column, doc: Column) -> list[Column]:
    """status (ok, call_failed, empty, not_json), sorted top-level keys and transcript text."""
    stripped = strip_space(raw)
    is_text = kind == "transcribe_audio"
    status = (
        F.when(call_failed(error, raw), F.lit("call_failed"))
        .when(is_text & (F.length(stripped) == 0), F.lit("empty"))
        .when(is_text, F.lit("ok"))
        .when(doc.isNull(), F.lit("not_json"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return [
        status.alias("status"),
        F.when(ok & ~is_text, J.sorted_keys(doc)).alias("keys"),
        F.when(ok & is_text, stripped).alias("text"),
    ]
