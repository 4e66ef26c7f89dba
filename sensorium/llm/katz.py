"""A word n-gram model with Katz backoff, fitted to a corpus and evaluated on every text.

Counts are discounted by Good-Turing up to five occurrences. What the discounts free in a context goes to the
words never seen there, in proportion to their probability after the context without its first word, so each context
sums to one exactly. With h for a context and h' for the same without its first word:

    P(w | h) = d(c(h w)) c(h w) / c(h)   if the n-gram was seen, else   a(h) P(w | h')

Texts are encoded once, in blocks of about a million words. A block asks for its distinct words, each at the part of
its hash, and learns their numbers and counts. Then it asks for its distinct pairs of neighbours at the part of
their first word (a very frequent context is spread by the word after it), and learns how often each was seen; then for
triples at the part of their first two words, and so on. So an n-gram costs one entry per block, however frequent
it is. The blocks and the answers lie in the checkpoint folder, so a lost executor repeats one step at most. Before the next
length, blocks and answers become one table and the earlier ones are removed, so the disk holds them once.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.lineage import ensure_checkpoint_folder

BLOCK_WORDS = 1 << 20
PART_WORDS = 1_500_000
#: At most so many contexts are frequent enough to be spread over parts; their weights go to every task.
SPREAD_CONTEXTS = 500_000
#: Counts above this are not discounted.
LARGEST_DISCOUNTED = 5
_K = LARGEST_DISCOUNTED
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The token after the last word, which is also the context of the first. No word is empty.
_END = b""


def discounts(numbers: list[float]) -> np.ndarray:
    """Good-Turing factors for counts 0 to k, from how many things were seen 1 to k + 1 times (Katz, 1987).

    Where the numbers give no factor between 0 and 1, half an occurrence is taken off.
    """
    factors = np.ones(_K + 1)
    tail = (_K + 1) * numbers[_K] / numbers[0] if numbers[0] else 1.0
    for c in range(1, _K + 1):
        ratio = (c + 1) * numbers[c] / (c * numbers[c - 1]) if numbers[c - 1] else 0.0
        factor = (ratio - tail) / (1 - tail) if tail != 1 else 0.0
        factors[c] = factor if 0 < factor < 1 else 1 - 0.5 / c
    return factors


def _pack(values: np.ndarray) -> bytes:
    """Eight-byte numbers as compressed bytes, equal places of all numbers together."""
    return pa.compress(np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=0)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks: ids, training flags and token counts of the texts; tokens as places in the block's words; the words' hashes in order, and counts."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts, start = batch.column(2), 0
        while start < batch.num_rows:
            local: dict[bytes, int] = {_END: 0}
            tokens, sizes, n, stop = [], [], 0, start
            while stop < batch.num_rows and n < BLOCK_WORDS:
                words = (texts[stop].as_py() or b"").lower().split()
                tokens.append(np.array([local.setdefault(w, len(local)) for w in words] + [0], np.int32))
                sizes.append(len(words) + 1)
                n += sizes[-1]
                stop += 1
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, local), np.uint64, len(local))
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            flat = place[np.concatenate(tokens)]
            ids, train = (batch.column(k).slice(start, stop - start).to_pylist() for k in range(2))
            counts = np.bincount(flat[np.repeat(train, sizes)], minlength=len(order))
            row = {"block": number, "ids": ids, "train": train, "sizes": sizes, "tokens": _pack(flat), "n": len(order), "words": _pack(hashes[order]), "counts": _pack(counts)}
            yield pa.RecordBatch.from_pylist([row], _BLOCK)
            number += 1
            start = stop


_BLOCK = pa.schema([
    ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
    ("tokens", pa.binary()), ("n", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()),
])


def _questions(block: int, edges: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has entries of the block. The first column ascends in a part and travels as steps."""
    parts = np.flatnonzero(np.diff(edges))
    cut = [slice(edges[p], edges[p + 1]) for p in parts]
    packed = [[_pack(x[s]) for s in cut] for x in columns[1:]]
    return pa.record_batch(
        [pa.array(parts), pa.array([block] * len(parts), pa.int64()), pa.array(np.diff(edges)[parts]), pa.array([_pack(_steps(columns[0][s])) for s in cut], pa.binary()),
         *(pa.array(x, pa.binary()) for x in packed)],
        ["part", "block", "n", "k0", "k1", "k2", "k3", "k4"][: 3 + len(columns)],
    )


def _entries(table: pa.Table, columns: int) -> tuple[list[slice], list[np.ndarray]]:
    """What all blocks ask of one part: where each block's entries lie, and the entries."""
    sizes = table["n"].to_pylist()
    ends = np.cumsum(sizes)
    found = [[_unpack(b, n) for b, n in zip(table[f"k{k}"].to_pylist(), sizes, strict=True)] for k in range(columns)]
    return [slice(e - n, e) for n, e in zip(sizes, ends, strict=True)], [np.concatenate([np.cumsum(x) for x in found[0]]), *map(np.concatenate, found[1:])]


_ANSWERS = "block long, part long, n long, a binary, b binary, c binary, context long, sums array<double>"
_ANSWER = pa.schema([
    ("block", pa.int64()), ("part", pa.int64()), ("n", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary()), ("context", pa.int64()), ("sums", pa.list_(pa.float64())),
])


def _ask_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            hashes, counts = _unpack(row["words"], row["n"], np.uint64), _unpack(row["counts"], row["n"])
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            yield _questions(row["block"], np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64)), hashes.view(np.int64), counts)

    return run


def _number_words(key: tuple, table: pa.Table) -> pa.Table:
    """For each block the numbers of its words in this part, and their counts in the corpus. One more row sums up
    the part: occurrences, known words, and words seen 1 to 6 times."""
    where, (hashes, counts) = _entries(table, 2)
    words, index = np.unique(hashes.view(np.uint64), return_inverse=True)
    count = np.bincount(index, counts, len(words)).astype(np.int64)
    part = key[0].as_py()
    rows = [
        {"block": block, "part": part, "n": s.stop - s.start, "a": _pack(_steps(index[s])), "b": _pack(count[index[s]])}
        for block, s in zip(table["block"].to_pylist(), where, strict=True)
    ]
    sums = [count.sum(), (count > 0).sum(), *((count == k).sum() for k in range(1, _K + 2))]
    return pa.Table.from_pylist([*rows, {"sums": [float(x) for x in sums]}], _ANSWER)


class _Grams:
    """The distinct n-grams of one length in a block, and which of them ends at each token."""

    def __init__(self, at: np.ndarray, name: np.ndarray, count: np.ndarray, base: np.ndarray) -> None:
        self.at = at
        #: A number that is the same in all blocks.
        self.name = name
        #: How often the n-gram was seen in training, and how often its context was.
        self.count, self.base = count, base


class _Asked:
    """The distinct n-grams one word longer than ``shorter``, in the order of their parts, then of their contexts and words.

    A text's first words have fewer words before them, so they stand in shorter n-grams only.
    """

    def __init__(self, shorter: _Grams, words: _Grams, offset: np.ndarray, length: int, parts: int, spread: int) -> None:
        self.spot = np.flatnonzero(offset >= length - 2)
        # The last token is an end, which also stands before the first.
        context, word = np.roll(shorter.at, 1)[self.spot], words.at[self.spot]
        _, first, gram = np.unique(context * len(words.name) + word, return_index=True, return_inverse=True)
        context, word, ending = context[first], word[first], shorter.at[self.spot][first]
        base, number = shorter.count[context], words.name[word]
        hot = base >= spread
        key = shorter.name[context] * 2 + hot
        mixed = shorter.name[context].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + number.astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        place = np.where(hot, mixed, shorter.name[context].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        part = (place >> np.uint64(33)).astype(np.int64) % parts
        order = np.lexsort((number, key, part))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.gram = rank[gram]
        self.key, self.number, self.hot, self.base = key[order], number[order], hot[order], base[order]
        #: The n-gram without its first word.
        self.ending = ending[order]
        self.edges = np.searchsorted(part[order], np.arange(parts + 1))

    def counted(self, tokens: int, name: np.ndarray, count: np.ndarray) -> _Grams:
        at = np.zeros(tokens, np.int64)
        at[self.spot] = self.gram
        return _Grams(at, name, count, self.base)


class _Block:
    """A block with the counts of its words and of the n-grams asked for so far."""

    def __init__(self, row: dict, word_parts: int, parts: int, spread: int, total: int) -> None:
        self.sizes = np.array(row["sizes"], np.int64)
        tokens = _unpack(row["tokens"], int(self.sizes.sum()))
        self.offset = np.arange(len(tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        found = [(a["part"], np.cumsum(_unpack(a["a"], a["n"])), _unpack(a["b"], a["n"])) for a in row["words"]]
        number = np.concatenate([index * word_parts + part for part, index, _ in found])
        count = np.concatenate([count for *_, count in found])
        self.words = self.longest = _Grams(tokens, number, count, np.full(len(count), total))
        self.length, self.layout = 1, (parts, spread)

    def ask(self) -> _Asked:
        return _Asked(self.longest, self.words, self.offset, self.length + 1, *self.layout)

    def learn(self, asked: _Asked, answers: list[dict]) -> np.ndarray:
        joined = lambda columns: np.concatenate([np.empty(0, np.int64), *columns])
        count = joined(_unpack(a["a"], a["n"]) for a in answers)
        # The longest n-grams of a model are no context, and have no numbers.
        name = joined(np.cumsum(_unpack(a["c"], a["n"])) * self.layout[0] + a["part"] for a in answers if a["c"])
        self.longest, self.length = asked.counted(len(self.offset), name, count), self.length + 1
        return count


def _each_row(answer: Callable[[dict], pa.RecordBatch]):
    """Answer the rows one at a time. What ``answer`` needed for a block is free again before the next is read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield answer(batch.slice(k, 1).to_pylist()[0])

    return run


def _ask_grams(length: int, *layout: int):
    def ask(row: dict) -> pa.RecordBatch:
        block = _Block(row, *layout)
        for known in range(2, length):
            block.learn(block.ask(), row[f"grams{known}"] or [])
        asked, shorter = block.ask(), block.longest
        seen = np.bincount(asked.gram, np.repeat(row["train"], block.sizes)[asked.spot], len(asked.key)).astype(np.int64)
        return _questions(row["block"], asked.edges, asked.key, asked.number, seen, shorter.count[asked.ending], shorter.base[asked.ending])

    return _each_row(ask)


def _discounted(count: np.ndarray, base: np.ndarray | int, factors: np.ndarray) -> np.ndarray:
    """The probability of words seen ``count`` times in a context seen ``base`` times."""
    return factors[np.where(count > _K, 0, count)] * count / np.maximum(base, 1)


def _count_grams(factors: np.ndarray, numbered: bool):
    """For each block, how often its n-grams of this part were seen, their numbers if ``numbered``, and the sums of every context that stands in one never
    seen. The sums of a context: its words seen 1 to 6 times, the occurrences of those seen more than 5 times, and the
    probability of all after the context without its first word. A seen n-gram has a seen ending, so ``factors`` of the shorter
    n-grams give it. Contexts spread over parts get rows of their own, and one row sums up the part."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        where, (v, w, n, count, base) = _entries(table, 5)
        order = np.lexsort((w, v))
        first = np.r_[True, (np.diff(v[order]) != 0) | (np.diff(w[order]) != 0)]
        gram = np.empty(len(v), np.int64)
        gram[order] = np.cumsum(first) - 1
        seen = np.bincount(gram, n).astype(np.int64)
        context, index = np.unique(v[order][first], return_inverse=True)
        total = lambda values: np.bincount(index, values, len(context))
        shorter = np.where(seen > 0, _discounted(count[order][first], base[order][first], factors), 0)
        sums = np.stack([*(total(seen == k) for k in range(1, _K + 2)), total(np.where(seen > _K, seen, 0)), total(shorter)], 1)
        rows = []
        for block, s in zip(table["block"].to_pylist(), where, strict=True):
            found = seen[gram[s]]
            asked = np.unique(v[s][(found == 0) & (v[s] % 2 == 0)])
            rows.append({"block": block, "part": key[0].as_py(), "n": len(found), "a": _pack(found), "context": len(asked), "b": _pack(sums[np.searchsorted(context, asked)].ravel()), "c": _pack(_steps(gram[s])) if numbered else None})
        spread = context % 2 == 1
        rows += [{"context": number, "sums": values} for number, values in zip(context[spread].tolist(), sums[spread].tolist(), strict=True)]
        return pa.Table.from_pylist([*rows, {"sums": sums.sum(0).tolist()}], _ANSWER)

    return run


def _backoff(sums: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """log10 of the weight of unseen words after contexts with these sums."""
    mass = lambda weights: sums[:, :_K] @ (np.arange(1, _K + 1) * weights) + sums[:, _K + 1]
    count = mass(np.ones(_K))
    left = np.maximum(1 - mass(factors[1:]) / np.maximum(count, 1), 1e-12) / np.maximum(1 - sums[:, _K + 2], 1e-12)
    return np.log10(np.where(count > 0, left, 1.0))


def _finish(layout: tuple, distinct: int, factors: np.ndarray, unseen: float, longer: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """Scores of the texts. ``longer`` has for each length from 2 the factors, and the contexts spread over parts with their weights."""
    total = layout[-1]

    def score_block(row: dict) -> pa.RecordBatch:
        block = _Block(row, *layout)
        known = block.words.count
        score = np.log10(np.where(known > 0, _discounted(known, total, factors), unseen))
        of_tokens = score[block.words.at]
        for length, (own_factors, contexts, weights) in enumerate(longer, 2):
            asked, answers = block.ask(), row[f"grams{length}"] or []
            seen = block.learn(asked, answers)
            sums = np.concatenate([np.empty(0), *(_unpack(a["b"], a["context"] * (_K + 3), np.float64) for a in answers)]).reshape(-1, _K + 3)
            new = score[asked.ending]
            own, spread = (np.flatnonzero((seen == 0) & (asked.hot == hot)) for hot in (False, True))
            keys = asked.key[own]
            new[own] += _backoff(sums, own_factors)[np.cumsum(np.diff(keys, prepend=keys[:1] - 1) != 0) - 1]
            new[spread] += weights[np.searchsorted(contexts, asked.key[spread])]
            score = np.where(seen > 0, np.log10(_discounted(np.maximum(seen, 1), asked.base, own_factors)), new)
            of_tokens[asked.spot] = score[asked.gram]
        count = known[block.words.at]
        starts = np.cumsum(block.sizes) - block.sizes
        of_texts = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.record_batch(
            [pa.array(row["ids"], pa.int64()), pa.array(row["train"], pa.bool_()), pa.array(block.sizes), of_texts((count > 0).astype(np.int64)),
             of_texts(np.log10((count + 1) / (total + distinct + 1))), of_texts(of_tokens)],
            ["id", "train", "n_tokens", "n_known", "base_score", "score"],
        )

    return _each_row(score_block)


def score_texts(docs: DataFrame, train: Column, id_column: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """``(id, train, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model learns n-grams of up to ``order`` words (2 at least) from the rows where ``train`` holds. Tokens are the words of
    the text, A-Z in lower case, and one end. ``n_known`` counts tokens seen in training; ``base_score`` is the log10 probability
    under unigram counts plus one, ``score`` that of the model. Null and empty texts have only the end. Repeated rows
    count and are scored as often as they stand there; other columns are not read. Words never seen share the
    unigram probability that the discounts free, as if there were as many of them as known ones.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_folder(spark)}/katz-{uuid.uuid4().hex}"

    def stored(frame: DataFrame, name: str) -> DataFrame:
        # What a finished step has shuffled is of no more use, so its files go at once.
        before = spark.conf.get(_FREE_SHUFFLES)
        spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            frame.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(_FREE_SHUFFLES, before)
        return spark.read.parquet(f"{folder}/{name}")

    def joined(frame: DataFrame, length: int) -> DataFrame:
        """The blocks with all they know so far, stored as one table, which takes the place of those it was made from."""
        known = stored(frame, f"known{length}")
        for name in (f"known{length - 1}", "blocks", "words", f"grams{length}"):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return known

    def summed(answers: DataFrame, n: int) -> list[float]:
        rows = answers.where("block is null and context is null")
        return [x or 0 for x in rows.agg(*(F.sum(F.col("sums")[k]) for k in range(n))).first()]

    def by_block(answers: DataFrame, name: str) -> DataFrame:
        answer = F.struct("part", "n", "a", "b", "c", "context")
        return answers.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(answer)).alias(name))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).cast("binary").alias("text"))
    block = "block long, ids array<long>, train array<boolean>, sizes array<long>, tokens binary, n long, words binary, counts binary"
    blocks = stored(rows.mapInArrow(_encode, block), "blocks")
    tokens = F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))
    word_parts, parts = (max(1, math.ceil((n or 0) / PART_WORDS)) for n in blocks.select(F.sum("n"), tokens).first())
    question = "part long, block long, n long, k0 binary, k1 binary"
    words = stored(
        blocks.select("block", "n", "words", "counts").mapInArrow(_ask_words(word_parts), question).groupBy("part").applyInArrow(_number_words, _ANSWERS), "words"
    )
    total, distinct, *numbers = map(int, summed(words, _K + 3))
    factors = last = discounts(numbers)
    free = sum((1 - factors[k]) * k * numbers[k - 1] for k in range(1, _K + 1)) / max(total, 1)
    layout = (word_parts, parts, max(PART_WORDS // 4, total // SPREAD_CONTEXTS), total)
    known, longer = blocks.select("block", "ids", "train", "sizes", "tokens").join(by_block(words, "words"), "block"), []
    for length in range(2, order + 1):
        asked = known.mapInArrow(_ask_grams(length, *layout), f"{question}, k2 binary, k3 binary, k4 binary")
        grams = stored(asked.groupBy("part").applyInArrow(_count_grams(last, length < order), _ANSWERS), f"grams{length}")
        last = discounts(summed(grams, _K + 1))
        sums = [F.sum(F.col("sums")[k]) for k in range(_K + 3)]
        # Few contexts are frequent enough to be spread. Their keys are whole numbers of 64 bits, which a table of doubles would round.
        spread = grams.where("block is null and context is not null").groupBy("context").agg(*sums).toPandas().sort_values("context")
        longer.append((last, spread["context"].to_numpy(np.int64), _backoff(spread.iloc[:, 1:].to_numpy(np.float64), last)))
        # A block of nothing but empty texts has no longer n-grams.
        known = known.join(by_block(grams, f"grams{length}"), "block", "left")
        if length < order:
            # Longer n-grams need no other table, and no shuffle of the blocks beside their own.
            known = joined(known, length)
    scored = known.mapInArrow(
        _finish(layout, distinct, factors, max(free, 1e-9) / max(distinct, 1), longer),
        "id long, train boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(F.col("id").alias(id_column), "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
