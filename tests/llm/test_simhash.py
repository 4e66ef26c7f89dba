"""SimHash groups against all pairs compared one by one, on invented fingerprints and texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from sensorium.llm import simhash
from sensorium.llm.components import connected_components


def groups_by_brute_force(ids_prints, max_bits=3):
    root = {i: i for i, _ in ids_prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in ids_prints:
        for j, b in ids_prints:
            if i < j and bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in ids_prints}


def test_every_value_has_one_home_and_fifteen_other_anchors_within_two_bits():
    prints = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500)
    where, real = simhash.anchors(prints)
    for half in range(2):
        value = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32).astype(np.int64) & ~1
        bits = np.bitwise_count(value ^ (where[half] & 0xFFFFFFFF))
        assert (bits[0] <= 1).all() and (bits[1:][real[half, 1:]] == 2).all()
        assert all(len(set(where[half, real[half, :, k], k])) == real[half, :, k].sum() for k in range(500))


@pytest.mark.parametrize("residents", [4096, 5])
def test_links_connect_what_all_pairs_connect(spark, residents):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    prints = set(centres)
    for _ in range(600):  # clusters, some of them chains
        value = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 5)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(frame, 3, residents)).collect()}
    want = groups_by_brute_force([(p, p) for p in signed])
    linked = {p for p in signed if sum(want[q] == want[p] for q in signed) > 1}
    assert found == {p: want[p] for p in linked}


def test_fingerprint_of_odd_texts_and_groups(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [
        (5, None), (3, ""), (4, " \n\t"), (9, "One two"), (8, "one\x0btwo"), (7, long), (6, long + " more"),
        (7, long), (None, long), (2, "É one two three"), (1, "é one two three"),
    ]
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    got = simhash.near_duplicates(frame).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: (r.fingerprint, r.component_id) for r in got}
    assert by[5] == by[3] == by[4] == (0, 3)
    assert by[9] == by[8] and by[9][0] & (2**64 - 1) == xxhash.xxh64_intdigest(b"one two", 42)
    assert by[7][1] == by[6][1] == by[None][1] == 6
    assert by[2][1] == 2 and by[1][1] == 1
    assert simhash.near_duplicates(frame.limit(0)).collect() == []
