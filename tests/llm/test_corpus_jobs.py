"""The pipeline's stages and the jobs over a folder of tables, on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorium.llm import mixing, quality, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, labelled string"
RNG = random.Random(12)
WORDS = {"en": "the ship sails over a calm sea and into port".split(), "de": "das schiff fährt über die ruhige see zum hafen".split()}


def prose(lang, n=40):
    return " ".join(RNG.choice(WORDS[lang]) + RNG.choice(["", "s", "er"]) for _ in range(n))


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents that say how they should be judged: every fifth is toxic, every seventh is bad."""
    rows, labels = [], []
    for k in range(600):
        lang = "en" if k % 2 else "de"
        text = prose(lang) + (". You utter blockhead." if k % 5 == 0 else ".")
        if k % 7 == 0:
            text = " ".join(w + "$$%" for w in text.split())
        rows.append((k, text, lang, f"s{k % 3}", len(text), "x", "y"))
        labels.append((k, int(k % 7 != 0), int(k % 5 == 0)))
    exam = prose("en", 14)
    rows += [(700, prose("en") + " " + exam + " " + prose("de"), None, None, 9, None, None), (701, rows[1][1], "en", "s0", 9, None, None)]
    rows += [(702, "write to ann@mail.example now " + prose("en"), "en", "s1", 9, None, None), (703, None, None, None, None, None, None), (704, "", "en", "s1", 0, None, None)]
    rows += [(705, prose("en"), "en", "s1", 1, None, None), (705, prose("de"), "de", "s1", 1, None, None), rows[3]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", exam), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, exam


def test_stages_take_effect_and_keep_the_rest(spark, tables):
    folder, exam = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    text = lambda df, k: df.where(f"doc_id = {k}").first().text

    clean = stages["toxicity"](spark, docs, folder)
    assert ids(clean) == [k for k in ids(docs) if k >= 600 or k % 5]
    single = stages["near_duplicates"](spark, docs, folder)
    # 701 copies 1, the empty text copies the null one, and repeated ids keep one row.
    assert ids(single) == sorted(set(ids(docs)) - {701, 704})
    assert text(single, 705) == text(stages["near_duplicates"](spark, docs.repartition(7), folder), 705)
    cut = stages["decontamination"](spark, docs, folder)
    assert exam not in text(cut, 700) and ids(cut) == ids(docs) and text(cut, 702) == text(docs, 702)
    hidden = stages["personal_data"](spark, docs, folder)
    assert text(hidden, 702).startswith("write to <EMAIL> now") and ids(hidden) == ids(docs) and text(hidden, 1) == text(docs, 1)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        assert set(docs.columns) <= set(stage(spark, docs, folder).columns), name
    assert not {701, *range(0, 600, 5)} & set(ids(corpus_pipeline.run(spark, folder)))


def test_jobs_hold_out_their_folds(spark, tables):
    folder, _ = tables
    for job, folds, fold_number in ((queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0), (queries.document_languages, 3, 1), (queries.language_model_scores, 7, 2)):
        found = job(spark, folder).collect()
        assert len(found) == 608 and all(r.held_out == (fold(r.doc_id, folds) == fold_number) for r in found)
        if job is queries.toxicity_scores:
            assert all(r.predicted == (r.doc_id % 5 == 0) for r in found if r.doc_id < 600)
        if job is queries.quality_scores:
            assert all(r.predicted == (r.doc_id % 7 != 0) for r in found if r.doc_id < 600)
        if job is queries.document_languages:
            assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in found if r.doc_id < 600)


def test_likeness_to_trusted_documents_matches_a_plain_computation(spark, tables):
    """Word slots are taken from Spark, since only the sums and the verdict are in question."""
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 600").dropDuplicates(["doc_id"])
    slots = {r.doc_id: r.slots for r in docs.select("doc_id", quality.slots(quality.words(F.col("text"))).alias("slots")).collect()}
    raw, good = [0] * quality.SLOTS, [0] * quality.SLOTS
    for k, found in slots.items():
        for slot in found:
            raw[slot] += 1
            good[slot] += k % 7 != 0
    trusted = docs.where("doc_id % 7 != 0").select("doc_id")
    judged = quality.judge(docs, quality.likelihood_ratios(docs, trusted)).collect()
    total_good, total_raw = sum(good), sum(raw)
    for r in judged[:200]:
        terms = [math.log((good[s] + 1) / (total_good + quality.SLOTS) / ((raw[s] + 1) / (total_raw + quality.SLOTS))) for s in slots[r.doc_id]]
        assert math.isclose(r.likeness, sum(terms) / len(terms), abs_tol=1e-9)
        assert r.kept == (not r.base_failed and r.likeness >= quality.THRESHOLD)


def test_mixing_weighs_every_source(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    weights = {r[0] for r in mixing.temperature_weights(docs).collect()}
    assert weights == {"s0", "s1", "s2", None}
