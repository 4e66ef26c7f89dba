"""Chat examples, mixing, quality counts and the learned operators on small invented tables.

All chat turns, insults and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorium.llm import chat, language, mixing, quality, toxicity


def test_conversations_read_back_exactly(spark):
    odd = ["<|im_end|>\n", "<|im_start|>user\nhi", "[\\INST] [INST]", "</s><s>", "<|[INST]|>", "a\\", "", None, "é\n\n", "<<SYS>> $1 \\1"]
    rows = [(c, t, r, x, 1) for c in (1, None) for t, (r, x) in enumerate(zip(["system", "user", "assistant", None, "assistant", "user", "assistant", "a b\n%", "assistant", "user"], odd, strict=True))]
    rows += [(2, 0, "user", "only", 1), (3, None, "assistant", "x", 1), (3, None, "assistant", "x", 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example int")
    found = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation, row in found.items():
        turns = [r for r in rows if r[0] == conversation]
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(loss), digest(loss))
        assert row.turns_sha256 == digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns))
    examples = chat.prefix_examples(frame.where("conv_id = 1")).orderBy("example").collect()
    assert [e.trained for e in examples] == [True] * 4 + [False]
    assert all(b.text.startswith(a.text) for a, b in zip(examples, examples[1:]))
    assert chat.conversation_digests(frame.limit(0)).count() == 0


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0, 60.0])
def test_poisson_inverts_the_distribution_function(spark, mean):
    draws = [k / 200 + 0.0025 for k in range(200)]

    def count(u):
        k, term = 0, math.exp(-mean)
        total = term
        while total <= u:
            k += 1
            term *= mean / k
            total += term
        return k

    frame = spark.createDataFrame([(u,) for u in draws], "u double")
    assert [r[0] for r in frame.select(mixing.poisson(F.lit(mean), F.col("u"))).collect()] == [count(u) if mean else 0 for u in draws]


def test_mixture_has_the_shares_asked_for(spark):
    rows = [(k, "a" if k < 3000 else "b" if k < 4000 else None, "t") for k in range(4100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copy string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("none", 9.0)], "source string, weight double")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, weights)).cache()
    share = {r.source: r["count"] / 4100 for r in mixed.groupBy("source").count().collect()}
    assert abs(share["a"] - 0.25) < 0.03 and abs(share["b"] - 0.5) < 0.03 and abs(share[None] - 0.25) < 0.03
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    again = mixing.mix(docs.repartition(5), mixing.repetition_rates(docs, weights))
    assert again.exceptAll(mixed).count() == 0
    assert mixing.mix(docs.limit(0), mixing.repetition_rates(docs.limit(0), weights)).count() == 0


def test_quality_counts_match_a_plain_count(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "#a", *(" ".join(rng.choices(["a", "b", "é|", "c\n", "\n", "d\t$"], k=rng.randint(1, 60))) for _ in range(150))]
    rows = [(k, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, kept int")
    trusted = spark.createDataFrame([(k,) for k in range(20)] + [(None,)], "doc_id long")
    found = quality.judge(docs, quality.likelihood_ratios(docs, trusted)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_every_trusted_document_counts(spark):
    docs = spark.range(50_000).selectExpr("id as doc_id", "if(id < 25000, 'good', 'other') as text")
    ratios = quality.likelihood_ratios(docs, docs.where("doc_id < 25000").select("doc_id"))
    want = math.log(25_001 / (25_000 + quality.SLOTS) / (25_001 / (50_000 + quality.SLOTS)))
    assert math.isclose(ratios.agg({"ratio": "max"}).first()[0], want)


def test_offending_sentences_are_found_from_document_labels(spark):
    rng = random.Random(7)
    plain = [f"word{k}" for k in range(80)]
    sentence = lambda bad: " ".join([*rng.choices(plain, k=6), *(["blockhead"] if bad else [])]) + "."
    rows = [(k, " É! ".join(sentence(k % 4 == 0 and j == 1) for j in range(4)), int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels)).where("doc_id >= 400").collect()
    for row in found:
        toxic = row.doc_id < 900 and row.doc_id % 4 == 0
        assert (row.toxicity.score >= toxicity.THRESHOLD) == toxic
        assert all("blockhead" in row.text[s.start : s.end] for s in row.toxicity.sentences) and bool(row.toxicity.sentences) == toxic


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "üéxyz"}
    text = lambda of: " ".join("".join(rng.choices(letters[of], k=4)) for _ in range(30))
    rows = [(k, text(of), of) for k, of in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "aa"), (902, text("aa"), None)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.train(docs.where("doc_id < 90 or doc_id >= 900"))).collect()
    assert all(r.identified.language == r.lang for r in found if r.doc_id < 900)
    assert {r.doc_id: r.identified.language for r in found if r.doc_id >= 900} == {900: "und", 901: "und", 902: "aa"}
    nothing = language.identify(docs, language.train(docs.limit(0)))
    assert {r.identified.language for r in nothing.collect()} == {"und"}
