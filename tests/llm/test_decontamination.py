"""Benchmark passages against a search word by word, on invented texts from a small vocabulary."""

from __future__ import annotations

import random

import numpy as np

from sensorium.llm import decontamination
from sensorium.llm.decontamination import find_passages, suffix_order, words_of


def by_hand(text, items, window):
    words = words_of((text or "").encode())
    hit, found = set(), set()
    for item, passage in items:
        parts = words_of((passage or "").encode())
        for k in range(max(1, len(parts) - window + 1) if parts else 0):
            phrase = parts[k : k + window]
            for i in range(len(words) - len(phrase) + 1):
                if words[i : i + len(phrase)] == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def test_suffixes_are_in_order():
    text = np.array([2, 1, 2, 1, 2, 0, 2, 1, -1])
    assert suffix_order(text).tolist() == sorted(range(9), key=lambda i: text[i:].tolist())


def test_finds_what_a_plain_search_finds(spark, monkeypatch):
    rng = random.Random(3)
    some = lambda n, of="abcÉé": " ".join(rng.choice(of) for _ in range(n))
    items = [(k, some(rng.randint(0, 9))) for k in range(12)] + [(3, some(6)), (None, "a, B! c"), (99, None)]
    texts = [None, "", "...", "A,b c", some(400), *(some(rng.randint(1, 60), "abcÉéxyz") for _ in range(80))]
    texts += texts[5:9]
    docs = spark.createDataFrame([(k % 70, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for shard, block in ((1 << 20, 20_000), (50, 4)):
        monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
        monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", block)
        rows = find_passages(docs.coalesce(1), bench, window=4).collect()
        for row in rows:
            assert (row.found.n_words, row.found.n_hit, row.found["items"]) == by_hand(row.text, items, 4)
            spans, text = row.found.spans, row.text or ""
            assert sum(len(words_of(text[s.start : s.end].encode())) for s in spans) == row.found.n_hit
            if spans:
                cut = "".join(text[a:b] for a, b in zip([0, *(s.end for s in spans)], [*(s.start for s in spans), len(text)], strict=True))
                assert row.found.clean == cut
    assert find_passages(docs, bench.limit(0)).where("found.n_hit > 0").count() == 0
    assert find_passages(docs.limit(0), bench).count() == 0
