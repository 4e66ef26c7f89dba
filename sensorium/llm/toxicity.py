"""Toxic documents and their offending sentences, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, and only the bag has a label. A sentence
has a probability from its words, and the document's is their noisy-or: it is toxic if any sentence
is, or by a small leak that absorbs labels no sentence explains. Gradient descent on the
document loss teaches the sentence weights, which then tell where the offence lies.

The fit takes a sample of labelled documents bounded by ``max_documents``. Scoring reads whole texts
inside the scan and shuffles nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.3
MAX_DOCUMENTS = 6000
SLOTS = 1 << 22
#: Texts that must share a slot before it gets a weight.
LEAST_DOCUMENTS = 4
PRIOR = 5
_WORDS_KEPT = 400_000

#: Lower case; sentence ends become line breaks, other ASCII marks spaces. Length stays the same.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else 10 if chr(c) in ".!?\n\r" else c if c >= 128 or chr(c).isalnum() or chr(c) == "'" else 32
    for c in range(256)
)


def sentences(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split(b"\n")


def slots(word: bytes) -> list[int]:
    """Where the weights of a word live: one for the word and one for each of its beginnings of 3 to 6 bytes."""
    keys = [word, *(b"^" + word[:n] for n in range(3, 7))]
    return [xxhash.xxh64_intdigest(k) % SLOTS for k in keys]


@dataclass
class NoisyOr:
    """``weights`` by slot, the ``bias`` of a sentence, and the ``leak``: a document's hazard without any sentence (0.001 to 0.01)."""

    weights: np.ndarray
    bias: float
    leak: float


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 80, rate: float = 0.05, decay: float = 1e-5, floor: float = 3e-4) -> NoisyOr:
    """Weights that make the labels likely; Adam on the whole sample. Without both labels, the leak alone is fitted.

    Only slots seen in at least ``LEAST_DOCUMENTS`` texts learn a weight: a word of one text would explain its label
    and nothing else.
    """
    vocabulary: dict[bytes, int] = {}
    words, bounds, bags, seen = [], [0], [], []
    for text in texts:
        found, first = 0, len(words)
        for sentence in sentences(text):
            if parts := sentence.split():
                words += [vocabulary.setdefault(w, len(vocabulary)) for w in parts]
                bounds.append(len(words))
                found += 1
        bags.append(found)
        seen.append(np.unique(words[first:]).astype(np.int32))
    share = float(labels.mean()) if len(labels) else 0.0
    if not words or share in (0.0, 1.0):
        return NoisyOr(np.zeros(SLOTS, np.float32), -30.0, -math.log(1 - min(max(share, 1e-4), 0.999)))
    table = np.fromiter(chain.from_iterable(map(slots, vocabulary)), np.int32).reshape(len(vocabulary), -1)
    holders, toxic = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
    for found, label in zip(seen, labels.tolist(), strict=True):
        held = np.unique(table[found])
        holders[held] += 1
        toxic[held] += label
    used = np.flatnonzero(holders >= LEAST_DOCUMENTS)
    place = np.full(SLOTS, len(used), np.int32)  # the last place stands for all slots without a weight
    place[used] = np.arange(len(used))
    table = place[table]
    words, starts, size = np.array(words, np.int32), np.array(bounds[:-1]), np.diff(bounds)
    bag = np.repeat(np.arange(len(texts)), bags)
    sentence = np.repeat(np.arange(len(starts)), size)
    # Start from how much likelier the label is with a slot than without, as if PRIOR more texts had the usual share.
    rate_with = (toxic[used] + PRIOR * share) / (holders[used] + PRIOR)
    weights = np.r_[np.maximum(0, np.log(rate_with / (1 - rate_with)) - math.log(share / (1 - share)) - 2), 0]
    bias, leak = -7.0, -5.0  # the leak as a logarithm
    moments = [np.zeros(len(used) + 3), np.zeros(len(used) + 3)]
    for step in range(1, steps + 1):
        z = bias + np.add.reduceat(weights[table].sum(1)[words], starts)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        hazard = math.exp(leak) + np.bincount(bag, np.logaddexp(0, z), len(texts))
        gone = np.exp(-hazard)
        # A clean bag costs its hazard; a toxic one the logarithm of 1 - exp(-hazard).
        slope = np.where(labels > 0, -gone / np.maximum(1 - gone, 1e-9), 1.0) / len(texts)
        by_sentence = slope[bag] * p
        by_word = np.bincount(words, by_sentence[sentence], len(vocabulary))
        gradient = np.bincount(table.ravel(), np.repeat(by_word, table.shape[1]), len(weights)) + decay * weights
        gradient = np.r_[gradient, by_sentence.sum(), slope.sum() * math.exp(leak)]
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + floor)
        weights -= change[:-2]
        weights[-1] = 0
        bias -= change[-2]
        leak = max(min(leak - change[-1], -4.6), -7.0)
    fitted = np.zeros(SLOTS, np.float32)
    fitted[used] = weights[:-1]
    return NoisyOr(fitted, float(bias), math.exp(leak))


class _WordWeights(dict):
    """The weight of each word met so far, summed from its slots on first sight."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        value = self[word] = float(self.weights[slots(word)].sum())
        return value


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", max_documents: int = MAX_DOCUMENTS) -> NoisyOr:
    """Fit on up to ``max_documents`` labelled documents, those with the least hashes of their ids.

    The chosen labels are few enough to broadcast, so the documents are filtered in their scan.
    Null labels and null texts are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("labelled")).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled").limit(max_documents)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("text", "label").toArrow()
    return fit(rows["text"].to_pylist(), rows["label"].to_numpy())


_RESULT = pa.struct([
    ("score", pa.float64()),
    ("sentences", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
])


def score(docs: DataFrame, model: NoisyOr, text: str = "text", name: str = "toxicity", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``name``: the document's ``score`` from 0 to 1, and the ``sentences`` whose
    own score reaches ``threshold``, with code point offsets. Null and empty texts score the leak alone; every
    other column passes through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept: list[_WordWeights] = []

    @F.arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def judge(column: pa.Array) -> pa.Array:
        fitted = shared.value
        if not kept or len(kept[0]) > _WORDS_KEPT:
            kept[:] = [_WordWeights(fitted.weights)]
        weight = kept[0].__getitem__
        rows = []
        for value in column:
            source = value.as_py() or b""
            hazard, found, at = fitted.leak, [], 0
            read = start = 0  # bytes decoded so far, and the code points in them
            for sentence in sentences(source):
                if words := sentence.split():
                    z = fitted.bias + sum(map(weight, words))
                    rise = z if z > 30 else math.log1p(math.exp(z))
                    hazard += rise
                    own = -math.expm1(-rise)
                    if own >= threshold:
                        start += len(source[read:at].decode())
                        read = at
                        found.append({"start": start, "end": start + len(source[at : at + len(sentence)].decode()), "score": own})
                at += len(sentence) + 1
            rows.append({"score": -math.expm1(-hazard), "sentences": found})
        return pa.array(rows, _RESULT)

    return docs.withColumn(name, judge(F.col(text).cast("binary")))
