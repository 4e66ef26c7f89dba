"""The language of each text, by error-correcting output codes.

Every language gets a codeword. One binary classifier per bit tells, from hashed byte
trigrams, whether a text's language has that bit set; its evidence is the mean log-likelihood ratio
between the languages with the bit and those without. Decoding weighs each bit by the exponential loss
of its evidence and takes the language whose codeword costs least, so a few wrong bits do not change the
answer. A text for which two codewords cost nearly the same is flagged as ambiguous.

The classifiers are trained on trigram counts of all training documents, summed by Spark; only the
sums per language and slot reach the driver. Scoring happens inside the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 14
UNKNOWN = "und"
AMBIGUOUS = 0.6
_CHUNK = 1 << 20

#: Lower case; digits, marks and white space become spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """The slots of all trigrams of a text and the spaces around it, in pieces of bounded size."""
    data = np.frombuffer(b" " + text.translate(_FOLD) + b" ", np.uint8)
    for start in range(0, len(data) - 2, _CHUNK):
        part = data[start : start + _CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        yield mixed >> np.uint32(32 - 14)


def codewords(languages: int) -> np.ndarray:
    """Distinct rows of -1 and 1, one per language: every split of up to five languages, else random codes.

    Of 200 random codes with ten bits per doubling of the languages, the one with the largest least distance wins.
    """
    if languages <= 5:
        splits = range(1, 2 ** max(1, languages - 1))
        return np.array([[1 if k and split >> (k - 1) & 1 else -1 for split in splits] for k in range(languages)])
    bits = int(np.ceil(10 * np.log2(languages)))
    rng = np.random.default_rng(7)
    best, widest = None, -1
    for _ in range(200):
        code = np.where(rng.random((languages, bits)) < 0.5, -1, 1)
        code = code[:, np.abs(code.sum(0)) < languages]
        apart = (code.shape[1] - (code @ code.T)) // 2 + np.eye(languages, dtype=int) * bits
        if apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass
class Codebook:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # slot by bit: the evidence of one trigram for the bit
    scale: np.ndarray  # per bit: puts typical evidence at one


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> Codebook:
    """Count trigrams of all documents with a language and a text, and derive the bit classifiers.

    Languages weigh the same however many documents each has. The result on the driver has one number per
    language and slot.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums = counts.setdefault(name, np.zeros(SLOTS, np.int64))
                for found in trigrams(value.as_py()):
                    sums += np.bincount(found, minlength=SLOTS)
        for name, sums in counts.items():
            slot = np.flatnonzero(sums)
            yield pa.record_batch([pa.array([name] * len(slot), pa.string()), pa.array(slot), pa.array(sums[slot])], ["lang", "slot", "n"])

    rows = (
        docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
        .select(F.col(language).cast("string").alias("lang"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(count, "lang string, slot long, n long")
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    names = sorted(set(rows["lang"].to_pylist()))
    if not names:
        return Codebook([], np.zeros((0, 0)), np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    counts = np.zeros((len(names), SLOTS))
    place = {name: k for k, name in enumerate(names)}
    counts[[place[n] for n in rows["lang"].to_pylist()], rows["slot"].to_numpy()] = rows["n"].to_numpy()
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    codes = codewords(len(names))
    if len(names) == 1:
        return Codebook(names, codes, np.zeros((SLOTS, codes.shape[1]), np.float32), np.ones(codes.shape[1]))
    columns = []
    for bit in codes.T:
        columns.append(np.log(share[bit > 0].mean(0)) - np.log(share[bit < 0].mean(0)))
    weights = np.stack(columns, 1)
    scale = np.abs(share @ weights).mean(0)
    return Codebook(names, codes, weights.astype(np.float32), np.maximum(scale, 1e-9))


_RESULT = pa.struct([("language", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def identify(docs: DataFrame, book: Codebook, text: str = "text", name: str = "identified") -> DataFrame:
    """``docs`` with a struct column ``name``: ``language``, ``score`` from 0 to 1 and ``ambiguous``.

    The score is the winner's share of the exponentiated negative losses; below ``AMBIGUOUS`` the text is flagged. A text
    that is null or has no letter gets ``und`` with score 0, as does every text when nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(book)

    @F.arrow_udf("language string, score double, ambiguous boolean")
    def decode(column: pa.Array) -> pa.Array:
        known = shared.value
        rows = []
        for value in column:
            source = value.as_py()
            if source is None or not known.languages:
                rows.append({"language": UNKNOWN, "score": 0.0, "ambiguous": False})
                continue
            total, n = np.zeros(known.weights.shape[1]), 0
            for found in trigrams(source):
                total += known.weights[found].sum(0, dtype=np.float64)
                n += len(found)
            margin = np.clip(total / n / known.scale, -4, 4)
            loss = np.exp(-known.codes * margin).mean(1)
            share = np.exp(-4 * (loss - loss.min()))
            best = int(loss.argmin())
            certainty = float(1 / share.sum())
            rows.append({"language": known.languages[best], "score": certainty, "ambiguous": certainty < AMBIGUOUS})
        return pa.array(rows, _RESULT)

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary"))
    return docs.withColumn(name, decode(lettered))
