"""Jobs that fuse the decoded topics into contexts, and the reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.text import fold_label, fold_labels, strip_space
from sensorium.functions.time import context_id, floor_bucket, utc_day
from sensorium.operators.decode import accepted_events, decode_records, first_delivery
from sensorium.operators.fusion import align, fuse, modality_counts, union_all
from sensorium.plans.topics import decoded_events
from sensorium.schemas import AUDIO, CONTEXT, FEATURE_NAMES, FEATURE_TYPES, FEATURES, LOCATION, MODALITIES, VISION, Modality
from sensorium.session import ensure_utc, work_folder
from sensorium.sources import context_table
from sensorium.sources.topics import read_topic_dump


def aligned_events(spark: SparkSession, folder: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Accepted events of the three topics in one sparse 17-column table with bucket keys; payload fields not in ``fields`` stay null."""
    ensure_utc(spark)
    return union_all([align(decoded_events(spark, folder, m, fields), m) for m in MODALITIES])


def context_fusion_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One context per user and 15-second bucket."""
    return fuse(aligned_events(spark, folder), keys=("user_id",))


def context_fusion_global(spark: SparkSession, folder: str) -> DataFrame:
    """One context per 15-second bucket across all producers, owned by the default user."""
    return fuse(aligned_events(spark, folder), keys=())


def modality_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day: contexts, contexts per modality, and contexts combining two or three."""
    counts = modality_counts(aligned_events(spark, folder, ()), keys=("user_id",))
    seen = {m.name: F.col(f"{m.name}_events") > 0 for m in MODALITIES}
    n = sum(c.cast("int") for c in seen.values())
    return (
        counts.select("user_id", utc_day(F.timestamp_seconds("bucket_ts")).alias("day"), *[c.alias(name) for name, c in seen.items()], n.alias("n"))
        .groupBy("user_id", "day")
        .agg(
            F.count(F.lit(1)).alias("contexts"),
            *[F.count(F.when(F.col(m.name), 1)).alias(f"with_{m.name}") for m in MODALITIES],
            F.count(F.when(F.col("n") >= 2, 1)).alias("two_or_more"),
            F.count(F.when(F.col("n") == 3, 1)).alias("all_three"),
        )
    )


def bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Contexts where some modality had two or more events, with the events per modality."""
    counts = modality_counts(aligned_events(spark, folder, ()), keys=("user_id",))
    return counts.where(
        (F.col("vision_events") >= 2) | (F.col("audio_events") >= 2) | (F.col("location_events") >= 2)
    ).select("user_id", context_id(F.col("bucket_ts")).alias("context_id"), "vision_events", "audio_events", "location_events")


def top_objects_by_place(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` objects seen in most contexts at each place.

    Counting happens per (place, object) with partial aggregation; only the
    aggregated counts, one row per distinct object at a place, are ranked.
    """
    ctx = fuse(aligned_events(spark, folder, ("objects", "place_label")))
    # Only contexts with a place and objects can count; filter before the Python fold.
    candidates = ctx.where(F.col("location.place_label").isNotNull() & (F.size("vision.objects") > 0))
    pairs = (
        candidates.select(
            fold_label(F.col("location.place_label")).alias("place"), fold_labels(F.col("vision.objects")).alias("objs")
        )
        .where(F.col("place").isNotNull() & (F.length("place") > 0))
        .select("place", F.explode("objs").alias("object"))
    )
    counts = pairs.groupBy("place", "object").agg(F.count(F.lit(1)).alias("contexts"))
    w = Window.partitionBy("place").orderBy(F.desc("contexts"), F.asc("object"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("place", F.col("rank").cast("int").alias("rank"), "object", "contexts")


def keyword_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and keyword: spoken events containing it and their distinct users."""
    ensure_utc(spark)
    events = decoded_events(spark, folder, AUDIO, ("keywords",))
    kw = F.array_distinct(
        F.filter(F.transform("keywords", lambda s: F.lower(strip_space(s))), lambda s: F.length(s) > 0)
    )
    pairs = events.select(utc_day(F.col("event_time")).alias("day"), "user_id", F.explode(kw).alias("keyword"))
    return pairs.groupBy("day", "keyword").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def zone_time_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's share of a user's location events per day."""
    ensure_utc(spark)
    events = decoded_events(spark, folder, LOCATION, ("zone_type",))
    zone = F.lower(strip_space(F.col("zone_type")))
    zone = F.when(zone.isNull() | (F.length(zone) == 0), F.lit("unknown")).otherwise(zone)
    counts = events.select("user_id", utc_day(F.col("event_time")).alias("day"), zone.alias("zone")).groupBy(
        "user_id", "day", "zone"
    ).agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("user_id", "day"))
    return counts.select("user_id", "day", "zone", "events", (F.col("events") / total).alias("share"))


def silent_source_gaps(spark: SparkSession, folder: str, min_gap_s: int = 300, chunk_s: int = 3600) -> DataFrame:
    """Gaps longer than ``min_gap_s`` between consecutive accepted events of a user's source.

    A busy user's source may hold a third of all events, so its time line is never
    ordered in one task. Times are cut into ``chunk_s`` chunks and one window over
    (user, topic, chunk) finds each event's predecessor inside its chunk and the
    chunk's first and last time. Only in-chunk gaps and one row per chunk survive
    that step, a set small even for a hot user; a second window over (user, topic)
    then links each chunk's first time to the last time of the chunk before it.
    Repeated times need no deduplication: they only make gaps of zero seconds.
    """
    ensure_utc(spark)
    frames = [
        decoded_events(spark, folder, m, ()).select("user_id", F.lit(m.table).alias("topic"), "event_time")
        for m in MODALITIES
    ]
    times = union_all(frames).withColumn("chunk", F.floor(F.unix_seconds("event_time") / F.lit(chunk_s)))
    in_chunk = Window.partitionBy("user_id", "topic", "chunk").orderBy("event_time")
    whole_chunk = Window.partitionBy("user_id", "topic", "chunk")
    marked = times.select(
        "user_id",
        "topic",
        "chunk",
        "event_time",
        F.lag("event_time").over(in_chunk).alias("prev"),
        F.max("event_time").over(whole_chunk).alias("chunk_last"),
    )
    span = F.unix_seconds("event_time") - F.unix_seconds("prev")
    kept = marked.where(F.col("prev").isNull() | (span > min_gap_s))
    is_first = F.col("prev").isNull()
    before = Window.partitionBy("user_id", "topic").orderBy("chunk", "event_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    linked = kept.select(
        "user_id",
        "topic",
        "event_time",
        F.when(is_first, F.last(F.when(is_first, F.col("chunk_last")), ignorenulls=True).over(before))
        .otherwise(F.col("prev"))
        .alias("gap_start"),
    )
    gaps = linked.where(F.col("gap_start").isNotNull()).select(
        "user_id", "topic", "gap_start", F.col("event_time").alias("gap_end")
    )
    gap_s = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return gaps.select("user_id", "topic", "gap_start", "gap_end", gap_s.alias("gap_s")).where(F.col("gap_s") > min_gap_s)


def transcript_search(spark: SparkSession, folder: str, term: str = "keys") -> DataFrame:
    """Spoken events whose transcript holds ``term`` as a whole word, case-insensitively."""
    ensure_utc(spark)
    events = decoded_events(spark, folder, AUDIO, ("transcript",))
    # Lower case also keeps the end mark of the quotation, \E, out of the term.
    pattern = rf"(?<![\p{{L}}\p{{N}}])\Q{term.lower()}\E(?![\p{{L}}\p{{N}}])"
    return events.where(F.lower(F.col("transcript")).rlike(pattern)).select(
        "msg_id", "user_id", "event_time", "transcript"
    )


def approx_top_objects(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` objects seen in most vision events, with their counts.

    Counts are exact: a partial aggregate per object shrinks each partition to
    its distinct objects before the shuffle, and ``orderBy().limit()`` plans as a
    distributed top-k, so nothing large reaches one task.
    """
    ensure_utc(spark)
    events = decoded_events(spark, folder, VISION, ("objects",))
    objs = F.array_distinct(
        F.filter(F.transform("objects", lambda s: F.lower(strip_space(s))), lambda s: F.length(s) > 0)
    )
    counts = events.select(F.explode(objs).alias("object")).groupBy("object").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("object")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("object"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "object", "events")


def latest_context_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most recent context, picked by an aggregate rather than a sort of the user's contexts.

    The partial aggregate keeps one row per user in each partition, so a user
    with a third of all contexts sends one row per partition through the shuffle.
    """
    ctx = context_fusion_batch(spark, folder)
    others = [c for c in ctx.columns if c not in ("user_id", "bucket_start")]
    latest = ctx.groupBy("user_id").agg(F.max(F.struct("bucket_start", *others)).alias("c"))
    return latest.select("user_id", *[F.col(f"c.{c}") for c in ctx.columns if c != "user_id"])


def context_documents(ctx: DataFrame) -> DataFrame:
    """Contexts as JSON documents, nulls written as JSON null."""
    doc = F.to_json(
        F.struct("context_id", "user_id", "created_at", *[m.name for m in MODALITIES]),
        {"ignoreNullFields": "false"},
    )
    return ctx.select("user_id", "context_id", utc_day(F.col("bucket_start")).alias("day"), doc.alias("doc"))


def write_context_documents(docs: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write JSON lines partitioned by UTC day; only the days present are replaced.

    Rows are clustered by day, and Spark splits a large day over as many write tasks as its
    size asks for. Files are capped at ``max_records_per_file`` rows.
    """
    (
        docs.hint("rebalance", "day")
        .select("day", "doc")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("day")
        .text(path)
    )


def read_context_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a day-partitioned export, with the keys read back from each document."""
    lines = spark.read.option("basePath", path).text(path)
    return lines.select(
        F.get_json_object("value", "$.user_id").alias("user_id"),
        F.get_json_object("value", "$.context_id").alias("context_id"),
        F.col("day").cast("date").alias("day"),
        F.col("value").alias("doc"),
    )


def context_json_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Contexts exported as JSON lines into day folders under ``out``, read back from the files.

    Without ``out`` the export goes to a new folder under the shared checkpoint folder.
    """
    out = out or work_folder(spark, "context_json_export")
    write_context_documents(context_documents(context_fusion_batch(spark, folder)), out)
    return read_context_documents(spark, out)


def context_features(ctx: DataFrame) -> DataFrame:
    """The 14 decision features a context can fill: place, scene and transcript; the rest null."""
    filled = {
        "location": F.col("location.place_label"),
        "video_summary": F.col("vision.scene_description"),
        "audio_summary": F.col("audio.transcript"),
    }
    kinds = {name: kind for name, _, kind in FEATURES}
    cols = [
        (filled[name] if name in filled else F.lit(None).cast(FEATURE_TYPES[kinds[name]])).alias(name)
        for name in FEATURE_NAMES
    ]
    return ctx.select("user_id", "context_id", *cols)


def context_decision_adapter(spark: SparkSession, folder: str) -> DataFrame:
    """Fused contexts as decision features."""
    return context_features(context_fusion_batch(spark, folder))


def decoded_copies(records: DataFrame, modality: Modality) -> DataFrame:
    """Every delivered record decoded, with its position and broker time but without its text. Records that are decoded already stay as they are."""
    return records if "reason" in records.columns else decode_records(records, modality).drop("value", "msg_key")


def store_decoded(spark: SparkSession, records: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Decode the topic records of each modality into tables under ``folder``, for jobs that read a history several times."""
    for m in MODALITIES:
        decoded_copies(records[m.name], m).write.parquet(f"{folder}/{m.name}")
    return {m.name: spark.read.parquet(f"{folder}/{m.name}") for m in MODALITIES}


def contexts_from_records(records: dict[str, DataFrame], only: DataFrame | None = None) -> DataFrame:
    """Per-user contexts from topic records of each modality (copies included), raw or from ``store_decoded``.

    ``only`` (user_id, bucket_ts) limits the fusion to those contexts: events of
    other buckets are dropped by a semi-join before the aggregate's shuffle.
    """
    counted = {m: first_delivery(decoded_copies(records[m.name], m).drop("broker_ts")) for m in MODALITIES}
    aligned = union_all([align(accepted_events(events, m), m) for m, events in counted.items()])
    if only is not None:
        aligned = aligned.join(only, ["user_id", "bucket_ts"], "left_semi")
    return fuse(aligned)


def touched_contexts(all_records: dict[str, DataFrame], new_records: dict[str, DataFrame]) -> DataFrame:
    """(user_id, bucket_ts) of every bucket holding an accepted copy of a message that has a new record.

    Any copy counts, so a late lower-position copy that flips a message between
    accepted and rejected also revisits the bucket of its earlier copy.
    """
    frames = []
    for m in MODALITIES:
        ids = new_records[m.name].select("msg_id").distinct()
        copies = decoded_copies(all_records[m.name].join(ids, "msg_id", "left_semi"), m).where(F.col("reason").isNull())
        frames.append(copies.select("user_id", floor_bucket(F.col("event_time")).alias("bucket_ts")))
    return union_all(frames).distinct()


def backfill_merge(spark: SparkSession, table: str, all_records: dict[str, DataFrame], new_records: dict[str, DataFrame]) -> bool:
    """Merge contexts revised by ``new_records`` into the context table at ``table`` (see ``sources.context_table``).

    Only touched buckets are recomputed, and only contexts that come out different are written, as one more run of revisions; the
    files of all others stay as they are. False, with nothing written, when no context changed. The records are read more than once, so
    those of a long history are best taken from ``store_decoded``.
    """
    keys = list(context_table.KEYS)
    touched = touched_contexts(all_records, new_records).persist()
    payload = [c for c in CONTEXT.fieldNames() if c not in (*keys, "created_at")]
    version = lambda df, name: df.select(*keys, F.struct("created_at", F.struct(*payload).alias("payload")).alias(name))
    asked = touched.select("user_id", context_id(F.col("bucket_ts")).alias("context_id"))
    new = version(contexts_from_records(all_records, only=touched), "new")
    old = version(context_table.read_table(spark, table).join(asked, keys, "left_semi"), "old")
    differs = ~F.col("new.payload").eqNullSafe(F.col("old.payload"))
    kept = F.coalesce("new", "old")
    changed = new.join(old, keys, "full").where(differs).select(
        *keys, kept["created_at"].alias("created_at"), *(kept["payload"][c].alias(c) for c in payload), F.col("new").isNull().alias("removed")
    ).persist()
    try:
        if changed.isEmpty():
            return False
        context_table.write_revisions(changed, table, context_table.next_number(spark, table))
        return True
    finally:
        changed.unpersist()
        touched.unpersist()


def context_backfill_merge(spark: SparkSession, folder: str, cutoff: str = "2024-03-16 00:00:00") -> DataFrame:
    """Contexts built from records before ``cutoff`` (UTC), then merged with the records after it.

    The table lies under the shared checkpoint folder, beside the decoded records that all steps read. The merge runs twice; the second
    time it finds nothing to write.
    """
    ensure_utc(spark)
    work = work_folder(spark, "context_backfill_merge")
    table = f"{work}/contexts"
    limit = F.to_utc_timestamp(F.lit(cutoff).cast("timestamp"), "UTC")
    all_records = store_decoded(spark, {m.name: read_topic_dump(spark, folder, m) for m in MODALITIES}, f"{work}/decoded")
    early = {k: v.where(F.col("broker_ts") < limit) for k, v in all_records.items()}
    late = {k: v.where(F.col("broker_ts") >= limit) for k, v in all_records.items()}
    context_table.write_revisions(contexts_from_records(early).withColumn("removed", F.lit(False)), table, 0)
    while backfill_merge(spark, table, all_records, late):
        pass
    return context_table.read_table(spark, table)
