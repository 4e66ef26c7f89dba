"""Benchmark passages in training documents, found with an FM-index per shard of documents.

The phrases to look for are all windows of ten consecutive words of each benchmark item (an item
with fewer words is one phrase). The documents of a task form shards. Each shard is a sequence of word
numbers with an FM-index: the Burrows-Wheeler transform of the sequence in a wavelet matrix,
which counts a word before any place, and the text positions of some suffixes. All phrases are searched
backward at once, their occurrences are located by stepping to the next sampled suffix, and
overlapping occurrences merge into the spans to remove.

Only stretches made of benchmark words and at least as long as the shortest phrase enter a shard: no
phrase can occur elsewhere, and the index stays small. Phrases reach the tasks in blocks of
bounded size, so that the benchmark may grow too. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Items whose phrases are broadcast together.
ITEMS_PER_BLOCK = 20_000
#: Words of one index; a longer stretch without a break gets an index of its own.
SHARD_WORDS = 1 << 20
SAMPLE_EVERY = 8

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Upper case to lower case; every other ASCII character that is no digit or letter to a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>, clean string"


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters A-Z in lower case and characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


class Phrases:
    """The distinct phrases of some items, as word numbers from 1, and the items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
                holders.setdefault(tuple(numbers[start : start + window]), set()).add(item)
        self.length = np.array([len(p) for p in holders], np.int64)
        # Right-aligned, so that column -1 holds the last word of every phrase.
        self.words = np.zeros((len(holders), window), np.int64)
        for row, phrase in enumerate(holders):
            self.words[row, window - len(phrase) :] = phrase
        self.holders = [sorted(h) for h in holders.values()]
        self.shortest = int(self.length.min()) if len(holders) else 0


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order, by prefix doubling."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        follows = np.zeros(n, np.int64)
        follows[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + follows
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class ShardIndex:
    """An FM-index of word numbers from 1; numbers below 1 separate stretches and must differ from each other."""

    def __init__(self, text: np.ndarray, n_words: int):
        order = suffix_order(text)
        last = np.maximum(text[order - 1], 0)  # the word before each suffix; separators are never searched
        self.bits = max(1, int(n_words).bit_length())
        self.levels: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in range(self.bits - 1, -1, -1):
            ones = (last >> level & 1).astype(bool)
            self.levels.append(np.r_[0, np.cumsum(ones)].astype(np.int32))
            self.zeros.append(int(len(last) - self.levels[-1][-1]))
            last = np.concatenate([last[~ones], last[ones]])
        symbols = np.arange(n_words + 1)
        self.bottom = self._down(symbols, np.zeros(n_words + 1, np.int64))
        counts = np.bincount(np.maximum(text, 0), minlength=n_words + 1)
        self.before = np.cumsum(counts) - counts
        self.size = len(text)
        starts_stretch = np.r_[True, text[:-1] < 1]
        sampled = (order % SAMPLE_EVERY == 0) | starts_stretch[order]
        self.sampled = sampled
        self.sample = np.cumsum(sampled) - 1
        self.positions = order[sampled]

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Follow each symbol's bits from a place at the top of the wavelet matrix to its place at the bottom."""
        for depth, ones in enumerate(self.levels):
            up = ones[places]
            places = np.where(symbols >> (self.bits - 1 - depth) & 1, self.zeros[depth] + up, places - up)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each place."""
        return self._down(symbols, places) - self.bottom[symbols]

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase, the interval of suffixes that start with it (empty where none does)."""
        low = np.zeros(len(phrases.words), np.int64)
        high = np.full(len(phrases.words), self.size, np.int64)
        for column in range(phrases.words.shape[1] - 1, -1, -1):
            active = np.flatnonzero((phrases.words[:, column] > 0) & (low < high))
            word = phrases.words[active, column]
            low[active] = self.before[word] + self.rank(word, low[active])
            high[active] = self.before[word] + self.rank(word, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back one word at a time until a sampled suffix."""
        position = np.empty(len(rows), np.int64)
        waiting, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(waiting):
            known = self.sampled[rows]
            position[waiting[known]] = self.positions[self.sample[rows[known]]] + steps
            waiting, rows = waiting[~known], rows[~known]
            word, place = np.zeros(len(rows), np.int64), rows
            for depth, ones in enumerate(self.levels):
                bit = ones[place + 1] - ones[place]
                word = word * 2 + bit
                place = np.where(bit, self.zeros[depth] + ones[place], place - ones[place])
            rows = self.before[word] + place - self.bottom[word]
            steps += 1
        return position


def _stretches(numbers: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Maximal stretches of known words that can hold a phrase."""
    known = np.r_[False, numbers > 0, False]
    edges = np.flatnonzero(known[1:] != known[:-1])
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        if end - start >= shortest:
            yield int(start), int(end)


def _search_shard(stretches: list[tuple[int, int, np.ndarray]], phrases: Phrases) -> Iterator[tuple[int, int, int, int]]:
    """``(document, first word, end word, phrase)`` for every occurrence in the shard."""
    parts, begins, at = [], [], 0
    for k, (_, _, words) in enumerate(stretches):
        parts += [words, np.array([-k])]
        begins.append(at)
        at += len(words) + 1
    index = ShardIndex(np.concatenate(parts), len(phrases.vocabulary))
    low, high = index.search(phrases)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.repeat(low, count) + np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    position = index.locate(rows)
    stretch = np.searchsorted(begins, position, "right") - 1
    for k, p, which in zip(stretch.tolist(), position.tolist(), phrase.tolist(), strict=True):
        doc, start, _ = stretches[k]
        first = start + p - begins[k]
        yield doc, first, first + int(phrases.length[which]), which


def occurrences(texts: list[bytes], phrases: Phrases) -> Iterator[tuple[int, int, int, int]]:
    """Occurrences of the phrases in a batch of texts, shard by shard."""
    if not phrases.shortest:
        return
    shard, size = [], 0
    for doc, text in enumerate(texts):
        words = words_of(text)
        numbers = np.fromiter(map(phrases.vocabulary.get, words, [0] * len(words)), np.int64, len(words))
        for start, end in _stretches(numbers, phrases.shortest):
            if size and size + end - start > SHARD_WORDS:
                yield from _search_shard(shard, phrases)
                shard, size = [], 0
            shard.append((doc, start, numbers[start:end]))
            size += end - start + 1
    if shard:
        yield from _search_shard(shard, phrases)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching word spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _characters(text: bytes, spans: list[tuple[int, int]]) -> tuple[list[dict[str, int]], str]:
    """The word spans as code point offsets, and the text without them."""
    places = [m.span() for m in _WORD.finditer(text)]
    offsets, kept, at, characters = [], [], 0, 0
    for first, end in spans:
        start, stop = places[first][0], places[end - 1][1]
        before = text[at:start].decode()
        cut = text[start:stop].decode()
        kept.append(before)
        offsets.append({"start": characters + len(before), "end": characters + len(before) + len(cut)})
        characters += len(before) + len(cut)
        at = stop
    kept.append(text[at:].decode())
    return offsets, "".join(kept)


def _phrase_blocks(benchmark: DataFrame, item: str, text: str, window: int) -> list[Broadcast]:
    context, blocks, block = benchmark.sparkSession.sparkContext, [], []
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(text).cast("binary")).where(F.col(text).isNotNull())
    for row in rows.toLocalIterator():
        block.append((row[0], bytes(row[1])))
        if len(block) == ITEMS_PER_BLOCK:
            blocks.append(context.broadcast(Phrases(block, window)))
            block = []
    return [*blocks, context.broadcast(Phrases(block, window))] if block else blocks


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", benchmark_text: str = "text",
    window: int = WINDOW_WORDS, name: str = "found",
) -> DataFrame:
    """``docs`` with a struct column ``name`` that tells which benchmark passages each text holds.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a phrase; ``items``, the ids of
    the items with an occurring phrase, each once; ``spans``, the merged occurrences as code point
    offsets; ``clean``, the text without them (null where nothing was found). Null and empty texts have no words. Repeated
    items count once under their id, an item without an id goes by the empty string, and
    an empty benchmark finds nothing. All other columns pass through as they are.
    """
    blocks = _phrase_blocks(benchmark, item, benchmark_text, window)

    @F.arrow_udf(FOUND)
    def search(column: pa.Array) -> pa.Array:
        texts = [t or b"" for t in column.to_pylist()]
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for block in blocks:
            phrases = block.value
            for doc, start, end, phrase in occurrences(texts, phrases):
                spans.setdefault(doc, []).append((start, end))
                items.setdefault(doc, set()).update(phrases.holders[phrase])
        rows = []
        for doc, source in enumerate(texts):
            hits = merged(spans.get(doc, []))
            offsets, clean = _characters(source, hits) if hits else ([], None)
            rows.append({
                "n_words": len(words_of(source)), "n_hit": sum(end - start for start, end in hits),
                "items": sorted(items.get(doc, ())), "spans": offsets, "clean": clean,
            })
        return pa.array(rows, _FOUND_TYPE)

    return docs.withColumn(name, search(F.col(text).cast("binary")))


_FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("clean", pa.string()),
])
