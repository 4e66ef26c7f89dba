"""The corpus operators applied to the tables of a folder, each job a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import alignment, decontamination, html, katz, language, mixing, pii, quality, rule_ensemble, simhash, toxicity, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training never sees, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out(4, 2))
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels))
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.col("toxicity.sentences").alias("sentences"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, three differing bits at most."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), F.col("found.spans").alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    book = language.train(docs.where(~held_out(3, 1)))
    found = language.identify(docs.select("doc_id", "text"), book)
    return found.select(
        "doc_id", held_out(3, 1).alias("held_out"), F.col("identified.language").alias("lang_pred"),
        "identified.score", "identified.ambiguous",
    )


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that each source weighs the square root of its size."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs, mixing.temperature_weights(docs)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; documents labelled good are the trusted ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return quality.judge(docs, quality.likelihood_ratios(docs, trusted))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    found = pii.find_identifiers(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS[:4])),
        F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = html.extract(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a bigram model learned outside the held-out fold."""
    scored = katz.score_texts(_table(spark, folder, "documents"), ~held_out(7, 2))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along its eight leading principal components, each with unit variance."""
    vectors = _table(spark, folder, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary line up in every document. ``tokenizers`` is their folder, by default TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokens(_table(spark, folder, "documents"), *files)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by a rule ensemble, learned from labels outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = rule_ensemble.train(docs, _table(spark, folder, "labels").where(~held_out(5, 0)))
    scored = rule_ensemble.score(docs, model)
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= rule_ensemble.THRESHOLD).cast("int").alias("predicted"),
    )
