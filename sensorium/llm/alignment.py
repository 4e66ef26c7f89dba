"""How the tokens of two tokenizers line up in a corpus.

Both tokenizers cut the same bytes. Places where tokens of both end divide a text into groups; inside a group, two
tokens are linked when their byte ranges overlap. Over the corpus it is counted how many documents link each pair
of ids, and every document learns how common its links are. From that, a vocabulary can be mapped to another.

A very long text is cut into byte ranges that are encoded in tasks of their own. A range yields a fragment: an open
prefix up to the first shared end, the closed groups, and an open suffix. Fragments can be joined in any grouping, where a suffix
and the prefix after it close one more group, so a tree of small joins puts the text together again.

Everything a document needs later, its distinct links, is written once under the checkpoint folder. The counts of all pairs are
looked up in slices of a bounded size, one pass over the written links each.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sensorium.llm.lineage import ensure_checkpoint_folder, materialise

#: Characters of a byte range; longer texts are cut.
RANGE = 1 << 16
#: Fragments joined by one task at a time.
FAN = 16
#: Pairs of ids whose counts are looked up in one pass; they are sent to every worker.
SLICE = 2_000_000
#: Characters encoded together, and distinct pairs that a counting task keeps.
_TOGETHER, _KEPT = 1 << 20, 1 << 21

#: How a byte-level tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters for themselves, and letters from U+0100 on for the rest, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def byte_level_ranks(source: str) -> dict[bytes, int]:
    """The ids of a byte-level BPE vocabulary file by their bytes. Merges must be listed in the order of their ids, which then rank them."""
    model = json.loads(source)
    letters = _byte_letters()
    special = {t["content"] for t in model["added_tokens"]}
    spelled = lambda token: bytes(letters[c] for c in token)
    vocabulary = model["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if model["pre_tokenizer"]["type"] != "ByteLevel" or model["normalizer"] or merged != sorted(merged):
        raise ValueError("not a byte-level vocabulary with merges in the order of their ids")
    return {spelled(token): i for token, i in vocabulary.items() if token not in special}


@dataclass
class Groups:
    """Closed groups: their ids as text, how many tokens and groups, and the distinct links with their times."""

    text: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, other: Groups) -> Groups:
        pairs, place = np.unique(np.r_[self.pairs, other.pairs], return_inverse=True)
        times = np.bincount(place, np.r_[self.times, other.times], len(pairs)).astype(np.int64)
        return Groups(self.text + other.text, self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, pairs, times)


Tokens = tuple[np.ndarray, np.ndarray]


@dataclass
class Fragment:
    """A byte range: tokens of both sides up to the first shared end, closed groups, and the tokens after the last one.

    Without a shared end, ``suffix`` is None and ``prefix`` has all tokens.
    """

    prefix: Tokens
    closed: Groups
    suffix: Tokens | None


class Pair:
    """Two tokenizers, ready to encode and align texts."""

    def __init__(self, byte_level: str, pieces: bytes):
        ranks = byte_level_ranks(byte_level)
        self.a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_a = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {i: token for token, i in ranks.items()}
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.spelling = [pa.array([bytes_a[i] for i in range(len(bytes_a))], pa.binary()), pa.array(bytes_b, pa.binary())]
        self.lengths = [np.array([len(t.as_py()) for t in s], np.int64) for s in self.spelling]
        # Each id with each mark that can follow it: inside a side and at its end.
        sides = ((len(bytes_a), ",|"), (len(bytes_b), ",;"))
        self.written = pa.array([f"{i}{mark}" for n, marks in sides for i in range(n) for mark in marks])
        # No piece reaches over the start of a word, so a text may be cut there without changing its tokens.
        self.cuttable = not any(re.search("[^▁]▁", name) for name in names)

    def ranges(self, text: str) -> list[str]:
        """The text in pieces of about ``RANGE`` characters, each but the first from the space before a word."""
        cuts, at = [0], RANGE
        while self.cuttable and at < len(text) and (found := _CUT.search(text, at)):
            cuts.append(found.start())
            at = found.start() + RANGE
        return [text[i:j] for i, j in zip(cuts, [*cuts[1:], None], strict=True)]

    def encode(self, texts: list[str], first: list[bool]) -> list[Tokens | None]:
        """The ids of both sides for each text, None where their bytes differ from the text with a space before it.

        A text that is not the ``first`` of its document brings that space itself.
        """
        bare = [t if f else t[1:] for t, f in zip(texts, first, strict=True)]
        ids = [[np.array(i, np.int32) for i in found] for found in ([self.a.encode_ordinary(" " + t) for t in bare], self.b.encode(bare, num_threads=1))]
        same = np.ones(len(texts), bool)
        source = [(" " + t).encode() for t in bare]
        for side, spelling, lengths in zip(ids, self.spelling, self.lengths, strict=True):
            buffer, at = _joined(spelling, np.concatenate(side)), 0
            for k, (tokens, wanted) in enumerate(zip(side, source, strict=True)):
                size = int(lengths[tokens].sum())
                same[k] &= buffer[at : at + size] == wanted
                at += size
        return [tokens if good else None for *tokens, good in zip(*ids, same, strict=True)]

    def close(self, stretches: list[Tokens]) -> list[Groups]:
        """The groups of each stretch. Both sides of a stretch begin and end at the same bytes."""
        if not stretches:
            return []
        sizes = [np.array([len(s[side]) for s in stretches]) for side in (0, 1)]
        a, b = (np.concatenate([s[side] for s in stretches]).astype(np.int64) for side in (0, 1))
        long_a, long_b = self.lengths[0][a], self.lengths[1][b]
        ends_a, ends_b = long_a.cumsum(), long_b.cumsum()
        over = np.repeat(np.arange(len(b), dtype=np.int32), long_b)  # the token of b at each byte
        first, last = over[ends_a - long_a], over[ends_a - 1]
        closes_a, closes_b = ends_b[last] == ends_a, np.zeros(len(b), bool)
        closes_b[last[closes_a]] = True
        # Every token of a meets the tokens of b from first to last.
        met = (last - first + 1).astype(np.int64)
        place = np.arange(met.sum()) + np.repeat(first - (met.cumsum() - met), met)
        stretch = np.repeat(np.arange(len(stretches)), sizes[0])
        combined = len(self.lengths[0]) * len(self.lengths[1])
        keys, times = np.unique(np.repeat(stretch * combined + a * len(self.lengths[1]), met) + b[place], return_counts=True)
        linked = np.searchsorted(keys, np.arange(len(stretches) + 1) * combined)
        # In the written form, a group's tokens of a come before those of b.
        upto_a, upto_b = np.r_[0, np.flatnonzero(closes_a) + 1], np.r_[0, np.flatnonzero(closes_b) + 1]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + upto_b[closes_a.cumsum() - closes_a]] = 2 * a + closes_a
        order[np.arange(len(b)) + upto_a[closes_b.cumsum() - closes_b + 1]] = 2 * len(self.lengths[0]) + 2 * b + closes_b
        written = self.written.take(pa.array(order))
        offsets = np.frombuffer(written.buffers()[1], np.int32, len(order) + 1)[np.r_[0, (sizes[0] + sizes[1]).cumsum()]]
        text = memoryview(written.buffers()[2])
        groups = np.bincount(stretch, closes_a, len(stretches)).astype(int)
        return [
            Groups(bytes(text[offsets[k] : offsets[k + 1]]), int(sizes[0][k]), int(sizes[1][k]), int(groups[k]),
                   keys[linked[k] : linked[k + 1]] - k * combined, times[linked[k] : linked[k + 1]])
            for k in range(len(stretches))
        ]

    def fragment(self, tokens: Tokens, starts: tuple[int, int] = (0, 0)) -> Fragment:
        """A range's tokens as a fragment; ``starts`` are the bytes where the first token of each side begins."""
        ends = [start + self.lengths[side][ids].cumsum() for side, (ids, start) in enumerate(zip(tokens, starts, strict=True))]
        shared, at_a, at_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        if not len(shared):
            return Fragment(tokens, Groups(), None)
        part = lambda i, j: (tokens[0][slice(*i)], tokens[1][slice(*j)])
        middle = part((at_a[0] + 1, at_a[-1] + 1), (at_b[0] + 1, at_b[-1] + 1))
        return Fragment(part((0, at_a[0] + 1), (0, at_b[0] + 1)), self._closed(middle), part((at_a[-1] + 1, None), (at_b[-1] + 1, None)))

    def _closed(self, tokens: Tokens) -> Groups:
        return self.close([tokens])[0] if len(tokens[0]) else Groups()

    def join(self, left: Fragment | None, right: Fragment | None) -> Fragment | None:
        """Two neighbouring ranges as one; associative. None, a range with other bytes than its text, spoils the whole."""
        if left is None or right is None:
            return None
        lengthened = lambda x, y: (np.r_[x[0], y[0]], np.r_[x[1], y[1]])
        if left.suffix is None:
            return replace(right, prefix=lengthened(left.prefix, right.prefix))
        seam = lengthened(left.suffix, right.prefix)
        if right.suffix is None:
            return replace(left, suffix=seam)
        return Fragment(left.prefix, left.closed + self._closed(seam) + right.closed, right.suffix)


#: Where every text begins: an end that both sides share.
_NONE = (np.zeros(0, np.int32), np.zeros(0, np.int32))
START = Fragment(_NONE, Groups(), _NONE)


def _joined(spelling: pa.Array, ids: np.ndarray) -> memoryview:
    """The bytes of all tokens. Arrow's buffers count as signed numbers, which never equal bytes from 128 on."""
    return memoryview(spelling.take(pa.array(ids)).buffers()[2] or b"").cast("B")


_RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def _row(found: Groups | None) -> tuple:
    """The stored form of a document: sorted links are kept as steps, which compress well."""
    if found is None or not found.n_groups:
        return 0, 0, 0, 0, "", b"", b""
    digest = hashlib.sha256(memoryview(found.text)[:-1]).hexdigest()
    steps = np.diff(found.pairs, prepend=0)
    return found.n_a, found.n_b, found.n_groups, int(found.times.sum()), digest, steps.tobytes(), found.times.astype(np.uint32).tobytes()


def _batch(columns: list[pa.Array], rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], names)


def _portions(lengths: list[int], most: int) -> Iterator[slice]:
    """Runs of items of about ``most`` in all."""
    start = total = 0
    for k, length in enumerate(lengths):
        total += length
        if total >= most:
            yield slice(start, k + 1)
            start, total = k + 1, 0
    if start < len(lengths):
        yield slice(start, None)


def _links(docs: DataFrame, id_column: str, text: str, byte_level: str, pieces: str) -> DataFrame:
    """One row per document: its id and the fields of ``_RESULT``."""
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    ready: list[Pair] = []

    def pair() -> Pair:
        if not ready:
            ready.append(Pair(*files.value))
        return ready[0]

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    identity = [StructField("id", rows.schema["id"].dataType)]
    result = StructType([*identity, *StructType.fromDDL(_RESULT).fields])
    long = F.coalesce(F.length("text") > RANGE, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in _portions([len(t) + 1 for t in texts], _TOGETHER):
                tokens = pair().encode(texts[part], [True] * len(texts[part]))
                usable = [k for k, (t, found) in enumerate(zip(texts[part], tokens, strict=True)) if t and found]
                closed = dict(zip(usable, pair().close([tokens[k] for k in usable]), strict=True))
                ids = batch.column(0).slice(part.start, len(tokens))
                yield _batch([ids], [_row(closed.get(k)) for k in range(len(tokens))], result.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, value in enumerate(batch.column(2)):
                found = pair().ranges(value.as_py())
                same = [batch.column(c).take(pa.array([k] * len(found))) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(range(len(found)), pa.int64()), pa.array(found)], ["id", "text_hash", "part", "text"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first = batch["text"].to_pylist(), [p == 0 for p in batch["part"].to_pylist()]
            for part in _portions([len(t) for t in texts], _TOGETHER):
                tokens = pair().encode(texts[part], first[part])
                found = [pickle.dumps(t and pair().fragment(t)) for t in tokens]
                same = batch.slice(part.start, len(tokens))
                yield pa.RecordBatch.from_arrays([*(same[c] for c in ("id", "text_hash", "copies", "part")), pa.array(found, pa.binary())], list(fragment.names))

    def combine(table: pa.Table) -> pa.Table:
        ordered = table.sort_by("part")
        whole = reduce(pair().join, (pickle.loads(f) for f in ordered["fragment"].to_pylist()))
        top = ordered.slice(0, 1)
        part = pa.array([top["part"][0].as_py() // FAN], pa.int64())
        return pa.table([*(top[c] for c in ("id", "text_hash", "copies")), part, pa.array([pickle.dumps(whole)], pa.binary())], names=fragment.names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, value in enumerate(batch["fragment"]):
                whole = pair().join(START, pickle.loads(value.as_py()))
                copies = batch["copies"][k].as_py()
                yield _batch([batch["id"].take(pa.array([k] * copies))], [_row(whole and whole.closed)] * copies, result.names)

    short = rows.where(~long).mapInArrow(align, result)
    cuts = StructType([*identity, *StructType.fromDDL("text_hash long, part long, text string").fields])
    fragment = StructType([*identity, *StructType.fromDDL("text_hash long, copies long, part long, fragment binary").fields])
    # Ranges are dealt out over the tasks; those of repeated rows are encoded once.
    ranges = (
        rows.where(long).select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(cut, cuts)
        .groupBy("id", "text_hash", "part").agg(F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"))
    )
    fragments = materialise(ranges.mapInArrow(read, fragment))
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        fragments = fragments.groupBy("id", "text_hash", "copies", F.floor(F.col("part") / FAN).alias("next")).applyInArrow(combine, fragment)
        most //= FAN
    return short.unionByName(fragments.mapInArrow(finish, result))


def _pairs(steps: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer() or b"", np.int64).cumsum() for s in steps]


def _documents_by_pair(links: DataFrame) -> DataFrame:
    """How many documents link each pair. A task adds up its own documents before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            pairs, place = np.unique(np.concatenate([k[0] for k in kept]), return_inverse=True)
            return pairs, np.bincount(place, np.concatenate([k[1] for k in kept]), len(pairs)).astype(np.int64)

        for batch in batches:
            found = _pairs(batch.column(0))
            for part in _portions([len(f) + 1 for f in found], _KEPT):
                kept.append(np.unique(np.concatenate(found[part]), return_counts=True))
                size += len(kept[-1][0])
                if size > 2 * _KEPT:
                    kept = [added()]
                    size = len(kept[0][0])
                    if size > _KEPT:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept[0]], ["pair", "documents"])
                        kept, size = [], 0
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in added()], ["pair", "documents"])

    return links.select("pairs").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))


def _slices(counts: DataFrame, other: int) -> list[tuple[int, int]]:
    """Ranges of first ids that have about ``SLICE`` pairs each. One row per id of the vocabulary reaches the driver."""
    sizes = counts.groupBy(F.floor(F.col("pair") / other).alias("first")).count().orderBy("first").toPandas()
    return [(int(sizes["first"].iloc[s].iloc[0]), int(sizes["first"].iloc[s].iloc[-1])) for s in _portions(sizes["count"].tolist(), SLICE)]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and how its tokens under both tokenizers line up.

    ``byte_level`` is the file of a byte-level BPE vocabulary (side A) and ``pieces`` that of a SentencePiece model (side B). Both encode the text
    with a space before it; strings of special tokens are plain text. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
    ``n_best`` counts the links that are the most common ones of their A id, and ``count_sum`` adds up how many documents have each link.
    ``groups_sha256`` digests the groups. Null and empty texts and those that a tokenizer cannot give back
    have zeros and an empty digest. Repeated rows count as documents of their own. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = os.path.join(ensure_checkpoint_folder(spark), f"links-{uuid.uuid4().hex}")
    _links(docs, id_column, text, byte_level, pieces).write.option("compression", "zstd").parquet(folder)
    links = spark.read.parquet(folder)
    counts = materialise(_documents_by_pair(links))
    other = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    scored = links.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for k, (low, high) in enumerate(_slices(counts, other)):
        scored = _score(scored if k == 0 else materialise(scored), counts, other, low, high)
    return scored.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _score(links: DataFrame, counts: DataFrame, other: int, low: int, high: int) -> DataFrame:
    """``links`` with the counts of pairs whose first id lies from ``low`` to ``high`` added to ``n_best`` and ``count_sum``."""
    table = counts.where(F.col("pair").between(low * other, (high + 1) * other - 1)).toArrow()
    pairs, documents = table["pair"].to_numpy(), table["documents"].to_numpy()
    order = np.argsort(pairs)
    pairs, documents = pairs[order], documents[order]
    begins = np.flatnonzero(np.diff(pairs // other, prepend=-1))
    best = documents == np.repeat(np.maximum.reduceat(documents, begins), np.diff(np.r_[begins, len(pairs)]))
    known = links.sparkSession.sparkContext.broadcast((pairs, documents, best))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = known.value
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)
            for k, (found, times) in enumerate(zip(_pairs(batch["pairs"]), batch["times"], strict=True)):
                i, j = np.searchsorted(found, (low * other, (high + 1) * other))
                if i < j:
                    place, often = np.searchsorted(pairs, found[i:j]), np.frombuffer(times.as_buffer(), np.uint32)[i:j].astype(np.int64)
                    sums[:, k] = often @ best[place], often @ documents[place]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {name: pa.array(columns[name].to_numpy() + more) for name, more in zip(("n_best", "count_sum"), sums, strict=True)}
            yield pa.RecordBatch.from_pydict(columns)

    return links.mapInArrow(add, links.schema)
