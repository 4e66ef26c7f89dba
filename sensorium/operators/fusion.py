"""Align the three modalities and fuse them into per-bucket contexts.

Alignment gives every accepted event the same 17-column shape: its own
modality's five prefixed columns, typed nulls for the other ten, the bucket and
the ordering keys. The union of the three is grouped once by (keys, bucket);
each of the 15 columns independently takes its non-null value with the smallest
(event_time, seq). ``min`` over ``struct(event_time, seq, value)``, null
whenever the value is null, gives exactly that, as a partial-then-final
aggregate around one shuffle. Buckets are 15 seconds wide, so no group is ever large, even for a user
that carries a third of all traffic.

The same functions serve batch and Structured Streaming: on a stream the
aggregate keeps its state per (keys, bucket) and emits revisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.time import context_id, floor_bucket, processing_time
from sensorium.schemas import BUCKET_SECONDS, DEFAULT_USER, MODALITIES, Modality


def aligned_columns() -> list[tuple[str, object]]:
    """(column, type) of the 15 payload columns, in modality order."""
    return [(f.aligned, f.dtype) for m in MODALITIES for f in m.fields]


def align(events: DataFrame, modality: Modality, width: int = BUCKET_SECONDS, keep: Sequence[str] = ()) -> DataFrame:
    """An accepted-event table in the aligned shape.

    ``events`` needs ``msg_id``, ``user_id`` and ``event_time``; those of the modality's
    five fields that it lacks become null. The result has ``modality, msg_id, user_id, bucket_ts,
    event_time``, the 15 payload columns and those named in ``keep``.
    """
    own = {f.aligned: F.col(f.name) for f in modality.fields if f.name in events.columns}
    payload = [
        (own[name] if name in own else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in aligned_columns()
    ]
    return events.select(
        F.lit(modality.name).alias("modality"),
        "msg_id",
        "user_id",
        floor_bucket(F.col("event_time"), width).alias("bucket_ts"),
        "event_time",
        *payload,
        *keep,
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def fused_columns(order: Sequence[str] = ("event_time", "msg_id")) -> list[Column]:
    """The 15 aggregate expressions: per column, the non-null value with the smallest order key.

    Each is ``min`` over ``struct(order..., value)``, null when the value is null:
    structs compare field by field, so the order key decides and the value rides
    along. Order keys are unique per event, so the value never breaks a tie.
    This measured about a third faster than ``min_by`` with a struct key.
    """
    keys = [F.col(k).alias(f"_k{i}") for i, k in enumerate(order)]
    return [
        F.min(F.when(F.col(name).isNotNull(), F.struct(*keys, F.col(name).alias("v"))))["v"].alias(name)
        for name, _ in aligned_columns()
    ]


def nest(fused: DataFrame, user: Column, created_at: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Fused columns to the context shape: one struct per modality, ``[]`` for missing lists; ``keep`` names columns to carry along."""
    if created_at is None:
        created_at = processing_time()
    blocks = []
    for m in MODALITIES:
        parts = []
        for f in m.fields:
            c = F.col(f.aligned)
            if f.kind == "labels":
                c = F.coalesce(c, F.array().cast("array<string>"))
            parts.append(c.alias(f.name))
        blocks.append(F.struct(*parts).alias(m.name))
    return fused.select(
        user.alias("user_id"),
        context_id(F.col("bucket_ts")).alias("context_id"),
        F.timestamp_seconds(F.col("bucket_ts")).alias("bucket_start"),
        created_at.alias("created_at"),
        *blocks,
        *keep,
    )


def fuse(
    aligned: DataFrame,
    keys: Sequence[str] = ("user_id",),
    fixed_user: str | None = None,
    created_at: Column | None = None,
) -> DataFrame:
    """Contexts: one row per (keys, bucket) with at least one event.

    With ``keys=()`` all users share buckets and ``fixed_user`` (default
    ``user_001``) names the owner, as the original single-user pipeline does.
    """
    grouped = aligned.groupBy(*keys, "bucket_ts").agg(*fused_columns())
    user = F.col("user_id") if "user_id" in keys else F.lit(fixed_user or DEFAULT_USER)
    return nest(grouped, user, created_at)


def modality_counts(aligned: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Events per modality in each (keys, bucket)."""
    return aligned.groupBy(*keys, "bucket_ts").agg(
        *[F.count(F.when(F.col("modality") == m.name, 1)).alias(f"{m.name}_events") for m in MODALITIES]
    )
