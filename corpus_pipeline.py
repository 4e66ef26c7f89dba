"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the one before it kept, and returns documents with the same columns:

1. ``toxicity``: documents likely to be toxic go.
2. ``near_duplicates``: of each group of near copies, the document with the least id stays.
3. ``decontamination``: passages of benchmark items are cut out of the texts.
4. ``personal_data``: personal data is replaced by its kind.
5. ``mixing``: documents are repeated so that sources have their target weights, and shuffled.

Every stage takes null and empty texts, repeated rows, empty tables and further columns; what becomes of them stands at the stage.

``run`` writes what each stage returns as Parquet under the session's checkpoint folder and reads it back, so a
stage never repeats the work of the ones before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import decontamination, mixing, pii, simhash, toxicity
from sensorium.llm.lineage import ensure_checkpoint_folder, materialise

#: Rows of ids or spans that are broadcast at most; beyond that they are joined by key.
SMALL = 1_000_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _light(rows: DataFrame) -> DataFrame:
    """Computed once, and marked for broadcast when small."""
    rows = materialise(rows)
    return F.broadcast(rows) if rows.count() <= SMALL else rows


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text; the length follows where the text changed."""
    changed = docs.withColumn("__text", text)
    same = F.col("text").eqNullSafe(F.col("__text"))
    return changed.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("__text"))).withColumn("text", F.col("__text")).drop("__text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold. Null and empty texts stay, and of repeated rows all or none."""
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    silent = F.coalesce(F.length("text"), F.lit(0)) == 0
    return toxicity.score(docs, model, name="__toxicity").where(silent | (F.col("__toxicity.score") < toxicity.THRESHOLD)).drop("__toxicity")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the least id. Rows that repeat an id count as
    one document, and the row whose text has the least hash stays. Null and empty texts are copies of each other. Documents without an id
    cannot be chosen by it and stay."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    gone = _light(groups.where("doc_id != component_id").select("doc_id").distinct())
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = _light(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return kept
    first = F.min_by(F.struct(*docs.columns), F.struct(F.xxhash64("text"), "text")).alias("row")
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages they share with benchmark items; a text of nothing else goes.
    Null and empty texts stay, and every repeated row is treated alike."""
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"), name="__found")
    clean = F.col("__found.clean")
    left = found.where(clean.isNull() | clean.rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    return _with_text(left, F.coalesce(clean, "text")).drop("__found")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with personal data replaced by its kind. All rows stay: null and empty texts as they are, repeated ones treated alike."""
    found = pii.find_identifiers(docs).where("size(spans) > 0").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans")
    )
    spans = _light(found.dropDuplicates(["__id", "__hash"]))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    hidden = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(pii.redact(F.col("text"), F.col("__spans")))
    return _with_text(joined, hidden).drop("__id", "__hash", "__spans")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated so that each source weighs the square root of its size, shuffled; ``copy`` numbers the copies.
    Texts play no part, so null and empty ones count like others. Repeated rows are repeated equally often."""
    return mixing.mix(docs, mixing.repetition_rates(docs, mixing.temperature_weights(docs)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", cut_benchmark),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = _table(spark, folder, "documents")
    work = f"{ensure_checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return STAGES[-1][1](spark, docs, folder)
