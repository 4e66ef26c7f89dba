"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

A fingerprint has 64 bits: a bit is set when it is set in more than half of the XXH64 hashes
of the document's word shingles. Two texts are linked when their fingerprints differ in at
most three bits, and groups are the connected components of these links.

Finding the links without comparing everything:

* Of three or fewer differing bits, at most one lies in one of the two 32-bit halves.
* In each half, the words of a Hamming code over 31 bits serve as anchors. The code is perfect
  with covering radius 1: every value has exactly one anchor (its home) within one bit.
* If two halves differ in at most one bit, the home of one lies within 1 + 1 = 2 bits of the
  other. So each fingerprint visits every anchor within two bits, 16 per half, and each anchor
  compares those that live there with its visitors, over all 64 bits.

This finds every link. Copies share a fingerprint and are compared once. An anchor at which many
fingerprints live is split: its residents are dealt out and its visitors go to every part, so no
task holds an unbounded group, and each part reports links that connect what it found (a star per
connected set) rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.components import connected_components
from sensorium.llm.lineage import materialise

HASH_SEED = 42
MAX_BITS = 3
#: Fingerprints that live at one anchor and are compared in one group at most.
RESIDENTS = 4096
_PAIRS = 1 << 21
_PARTS = 1 << 16
_SMALL = 1_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; no words give zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = range(start, min(n, start + (1 << 16)))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in part),
            np.uint64,
            len(part),
        )
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text``. Only A-Z are lower-cased; words end at ASCII white space."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return docs.withColumn(name, of_texts(F.col(text).cast("binary")))


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint, its anchors as an array of shape (2, 16, n); the first of the 16 is its home.

    Bits 1 to 31 of a half are the positions of the Hamming code, whose words have positions that
    XOR to zero (bit 0 takes no part). The second array tells which entries are real: a half that is itself a
    code word has no other anchor within two bits.
    """
    out = np.empty((2, 16, len(prints)), np.int64)
    real = np.ones(out.shape, bool)
    places = np.arange(32)
    for half in range(2):
        value = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32).astype(np.int64) & ~1
        syndrome = np.zeros(len(value), np.int64)
        for place in range(1, 32):
            syndrome ^= ((value >> place) & 1) * place
        home = np.where(syndrome > 0, value ^ (1 << syndrome), value)
        out[half, 0] = home
        # Two flipped places i and j reach a code word when i XOR j is the syndrome.
        other = places[None, :] ^ syndrome[:, None]
        pairs = (places[None, :] > 0) & (other > places[None, :])
        found = syndrome > 0
        rows, first = np.nonzero(pairs & found[:, None])
        second = other[rows, first]
        reached = value[rows] ^ (1 << first) ^ (1 << second)
        out[half, 1:, found] = reached.reshape(-1, 15)
        real[half, 1:, ~found] = False
        out[half] |= half << 32
    return out, real


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(prints), 1 << 15):
            part = prints[start : start + (1 << 15)]
            where, real = anchors(part)
            lives = np.zeros(where.shape, bool)
            lives[:, 0] = True
            who = np.broadcast_to(part, where.shape)
            yield pa.record_batch(
                [pa.array(where[real]), pa.array(who[real]), pa.array(lives[real])], ["anchor", "print", "lives"]
            )


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what the links (a, b) connect: each node with the least of its set."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = index[: len(a)], index[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _links(keys: np.ndarray, prints: np.ndarray, lives: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the residents of each group and all its rows, found in slices of bounded size.

    Rows of one key stand together, residents first.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[starts, len(keys)])
    meets = np.repeat(np.add.reduceat(lives.astype(np.int64), starts), size)
    first = np.repeat(starts, size)
    ends = np.cumsum(meets)
    row = 0
    while row < len(keys):
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + _PAIRS, "right")))
        n = meets[row:stop]
        who = np.repeat(np.arange(row, stop), n)
        other = first[who] + np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n)
        x, y = prints[who], prints[other]
        bits = np.bitwise_count((x ^ y).view(np.uint64))
        near = (bits > 0) & (bits <= max_bits)
        if near.any():
            yield stars(x[near], y[near])
        row = stop


def _compare(max_bits: int):
    """Link the rows of each (anchor, part); rows arrive sorted, and residents wait for the rest of their group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = -1, np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, part, prints, lives = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            keys = anchor * _PARTS + part
            if keys[0] == last:
                keys = np.concatenate([np.full(len(waiting), last), keys])
                prints = np.concatenate([waiting, prints])
                lives = np.concatenate([np.ones(len(waiting), bool), lives])
            for a, b in _links(keys, prints, lives, max_bits):
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
            last = keys[-1]
            waiting = prints[(keys == last) & lives]

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, residents: int = RESIDENTS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints reachable in steps of ``max_bits`` or fewer bits.

    ``prints`` has one column of distinct 64-bit fingerprints. ``max_bits`` is at most 3, which the two
    halves of the code cover.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the two halves cover up to three differing bits")
    visits = prints.mapInArrow(_visits, "anchor long, print long, lives boolean")
    crowded = materialise(
        visits.where("lives").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > residents)
        .select("anchor", F.least(F.lit(_PARTS), F.ceil(F.col("n") / residents)).cast("long").alias("parts"))
    )
    count = crowded.count()
    if count:
        visits = visits.join(F.broadcast(crowded) if count <= _SMALL else crowded, "anchor", "left")
    else:
        visits = visits.withColumn("parts", F.lit(1).cast("long"))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    # A resident lives in one part of its anchor and visits the others.
    home = F.pmod(F.xxhash64("print"), parts)
    place = F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda part: F.struct(part.alias("part"), (F.col("lives") & (part == home)).alias("lives")),
    )
    placed = visits.select("anchor", "print", F.explode(place).alias("at")).select("anchor", "at.part", "print", "at.lives")
    return (
        placed.repartition("anchor", "part").sortWithinPartitions("anchor", "part", F.desc("lives"))
        .mapInArrow(_compare(max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the least id reachable over links of ``max_bits`` or fewer bits, itself
    included. Null and empty texts have fingerprint zero and are linked like any other. Repeated rows
    give repeated results; a null id takes part but never names a component that has another id.
    Other columns are not read.
    """
    prints = materialise(
        with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "text", shingle_words)
        .select("id", "fingerprint")
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = materialise(connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)))
    least = (
        distinct.join(groups, F.col("fingerprint") == F.col("node"))
        .groupBy("component").agg(F.min("id").alias("least"))
    )
    linked = groups.join(least, "component").select(F.col("node").alias("fingerprint"), "least")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("least", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
