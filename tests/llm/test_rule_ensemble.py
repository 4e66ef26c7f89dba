"""The rule ensemble: held-out accuracy on made-up texts, and compiled rules against a plain evaluation."""

from __future__ import annotations

import math
import random

from sensorium.llm import rule_ensemble


def some_documents():
    """Good texts have varied words; bad ones shout, repeat themselves or are full of symbols."""
    rng = random.Random(2)
    syllables = ["ta", "ri", "mo", "len", "su", "ki", "dor"]
    word = lambda: "".join(rng.choices(syllables, k=3))
    plain = lambda: " ".join(word() for _ in range(rng.randint(20, 200))) + "."
    spoil = [lambda t: t.upper(), lambda t: " ".join(t.split()[:3] * 30), lambda t: " ".join(w + "$%&" for w in t.split())]
    return [(k, rng.choice(spoil)(plain()) if k % 3 == 0 else plain(), int(k % 3 != 0)) for k in range(900)]


def plain_score(model, values):
    z = model.bias
    for rule, weight in zip(model.rules, model.weights):
        if all((values[k] > bound) == above for k, above, bound in rule):
            z += weight
    return 1 / (1 + math.exp(-z))


def test_unseen_texts_are_judged_and_rules_compiled(spark):
    rows = some_documents()
    frame = spark.createDataFrame([(k, t, "a", "b") for k, t, _ in rows] + [(None, None, "a", "b"), (5000, "", "a", "b")], "doc_id long, text string, label string, words string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 600] + [(None, 1), (7, None), (8, 1)], "doc_id long, quality int")
    model = rule_ensemble.train(frame, labels)
    assert 0 < len(model.rules) < 80 and len(model.describe()) == len(model.rules)
    scored = rule_ensemble.score(frame, model)
    assert scored.columns == [*frame.columns, "quality_score"] and scored.count() == len(rows) + 2
    good = {k: y for k, _, y in rows}
    assert all((r.quality_score >= rule_ensemble.THRESHOLD) == good[r.doc_id] for r in scored.where("doc_id between 600 and 899").collect())
    measured = rule_ensemble._measured(frame, "text").select("doc_id", *(f"__{s}" for s in rule_ensemble.STATISTICS))
    want = {r[0]: plain_score(model, r[1:]) for r in measured.collect()}
    assert all(math.isclose(r.quality_score, want[r.doc_id], abs_tol=1e-9) for r in scored.collect())


def test_labels_of_one_kind_give_their_share(spark):
    frame = spark.createDataFrame([(k, "some text") for k in range(30)], "doc_id long, text string")
    ones = frame.selectExpr("doc_id", "1 as quality")
    assert all(r.quality_score > 0.9 for r in rule_ensemble.score(frame, rule_ensemble.train(frame, ones)).collect())
    assert {r.quality_score for r in rule_ensemble.score(frame, rule_ensemble.train(frame, ones.limit(0))).collect()} == {0.5}
    assert rule_ensemble.score(frame.limit(0), rule_ensemble.train(frame.limit(0), ones)).count() == 0
