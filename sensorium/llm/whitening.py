"""Embeddings whitened along their leading principal components.

Chebyshev-filtered subspace iteration finds the components without ever forming the covariance. A small block
of directions Q is multiplied by the covariance again and again; each multiplication is one pass over the vectors that sums
the centred XᵀXQ. The passes follow the recurrence of a Chebyshev polynomial, which stays small on the unwanted part
of the spectrum and grows fast above it. QR and a Rayleigh-Ritz step then sort the block into components. The iteration
ends when the residual of every wanted component certifies it.

Entries become whole numbers first, ``floor(1024 * c) + 100000``, so that counts and sums are exact and do not depend on how
the rows are dealt out. A pass keeps one block of numbers a task, whatever the number of rows, and Spark adds up the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SCALE, SHIFT = 1024, 100_000
#: Directions in the block beside the wanted ones; with more of them fewer passes are needed.
GUARD = 16
#: Passes between two Rayleigh-Ritz steps, and the growth that ends a polynomial early, lest the largest component drown the others.
DEGREE, GROWTH = 8, 1e8
#: Residual of a certified component, as a share of the largest eigenvalue.
RESIDUAL = 1e-13
_PROBES = 12
_LARGEST = 2.0**62


@dataclass
class Whitening:
    """``n`` vectors with per-dimension ``sums``; unit ``components`` as columns by falling ``values``; the ``trace`` of the covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers less their mean; the whole part of the mean goes first, which rounds nothing."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n


def integers(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``column`` and their entries as whole numbers, one matrix for each length of vector (or for ``size`` alone).

    Null and empty vectors and vectors with null, non-finite or enormous entries are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in [size] if size else np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
        with np.errstate(invalid="ignore", over="ignore"):
            scaled = np.floor(SCALE * entries)
            good = (np.abs(scaled) < _LARGEST).all(1)
        yield rows[good], scaled[good].astype(np.int64) + SHIFT


def _totals(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """The number of usable vectors and their exact sums, for the most frequent length of vector (the longest of equals)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in integers(batch.column(0)):
                found[x.shape[1]] = found.get(x.shape[1], 0) + np.r_[len(x), x.sum(0)]
        for size, sums in found.items():
            yield pa.RecordBatch.from_pydict({"size": np.full(size + 1, size), "place": np.arange(size + 1), "total": sums})

    added = vectors.select(column).mapInArrow(add, "size long, place long, total long").groupBy("size", "place").agg(F.sum("total").alias("total"))
    rows = added.toPandas()
    counts = rows[rows.place == 0].sort_values(["total", "size"])
    if counts.empty or not counts.total.iloc[-1]:
        return 0, np.zeros(0, np.int64)
    size = counts["size"].iloc[-1]
    totals = rows[rows["size"] == size].sort_values("place").total.to_numpy(np.int64)
    return int(totals[0]), totals[1:]


def _covariance(vectors: DataFrame, column: str, fit: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    """The product of the covariance with a block of directions: one pass over the vectors. It also sets the trace."""
    size = len(fit.sums)

    def times(block: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.size + 1)
            for batch in batches:
                for _, x in integers(batch.column(0), size):
                    centred = fit.centred(x)
                    total[:-1] += (centred.T @ (centred @ block)).ravel()
                    total[-1] += np.square(centred).sum()
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "total": total})

        added = vectors.select(column).mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
        sums = added.toPandas().sort_values("place").total.to_numpy() / fit.n
        fit.trace = float(sums[-1])
        return sums[:-1].reshape(block.shape)

    return times


def _floor(times: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A value near the least eigenvalue, from a few Lanczos steps. It bounds the range that the polynomial keeps small."""
    basis, alphas, betas = [_orthonormal(rng.standard_normal((size, 1)))], [], []
    for _ in range(min(_PROBES, size)):
        product = times(basis[-1])
        alphas.append(float((basis[-1] * product).sum()))
        so_far = np.hstack(basis)
        rest = product - so_far @ (so_far.T @ product)
        rest -= so_far @ (so_far.T @ rest)
        betas.append(float(np.linalg.norm(rest)))
        if betas[-1] <= 1e-12 * abs(alphas[0]):
            break
        basis.append(rest / betas[-1])
    values, vectors = np.linalg.eigh(np.diag(alphas) + np.diag(betas[: len(alphas) - 1], 1) + np.diag(betas[: len(alphas) - 1], -1))
    return max(0.0, float(values[0] - betas[-1] * abs(vectors[-1, 0])))


def _orthonormal(block: np.ndarray) -> np.ndarray:
    return np.linalg.qr(block / np.maximum(np.linalg.norm(block, axis=0), 1e-300))[0]


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, small on eigenvalues from ``low`` to ``cut``. ``product`` is the first pass."""
    middle, half = (cut + low) / 2, (cut - low) / 2
    reach = max((top - middle) / half, 1.0)
    rate = reach + math.sqrt(reach * reach - 1)
    degree = max(1, min(DEGREE, int(math.log(GROWTH) / max(math.log(rate), 1e-9))))
    before, now = block, (product - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (times(now) - middle * now) - before
    return now


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8, max_rounds: int = 60, seed: int = 11) -> Whitening:
    """The leading components of all usable vectors of the most frequent length.

    ``vectors`` is read once a pass; save it first if it is costly to compute. There are fewer components than asked for when the
    vectors do not spread in as many directions, and none without vectors. The sign of a component makes its largest entry positive.
    """
    n, sums = _totals(vectors, column)
    size = len(sums)
    found = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    if not n:
        return found
    times = _covariance(vectors, column, found)
    rng = np.random.default_rng(seed)
    block = _orthonormal(rng.standard_normal((size, min(size, components + GUARD))))
    low, last = None, math.inf
    for _ in range(max_rounds):
        product = times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if values[0] <= 0:
            return found
        wanted = slice(0, components)
        residual = np.linalg.norm((product - block * values)[:, wanted], axis=0).max() / values[0]
        # Rounding sets a floor; a residual that no longer falls has reached it.
        if residual <= RESIDUAL or (residual <= 1000 * RESIDUAL and residual > last / 2):
            break
        last = residual
        if low is None:
            low = _floor(times, size, rng)
        cut = max(float(values[-1]), low + 1e-9 * float(values[0]))
        block = _orthonormal(_filtered(times, block, product, low, cut, float(values[0])))
    else:
        raise RuntimeError(f"components not certified after {max_rounds} rounds: residual {residual:.1e}")
    kept = values[wanted] > 1e-12 * values[0]
    chosen = block[:, wanted][:, kept]
    chosen = chosen * np.sign(chosen[np.abs(chosen).argmax(0), np.arange(chosen.shape[1])])
    found.components, found.values = chosen, values[wanted][kept]
    scaled = chosen / np.sqrt(found.values)
    found.identity_error = float(np.abs(scaled.T @ times(scaled) - np.eye(chosen.shape[1])).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: the id, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the exact sum over dimensions of ``(n * x - S)²``, null where it passes 64 bits; ``explained`` is the component's
    share of the variance. Vectors that are null, of another length than the fitted ones, or hold null or non-finite entries give no
    rows; repeated rows and ids give repeated results. Other columns are not read.
    """
    count = len(fitted.values)
    scaled = fitted.components / np.sqrt(fitted.values)
    results = StructType.fromDDL("component int, n long, deviation long, whitened double, explained double, identity_error double")
    schema = StructType([StructField(id_column, vectors.schema[id_column].dataType), *results.fields])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in integers(batch.column(1), len(fitted.sums)) if count else ():
                centred = fitted.centred(x)
                exact = np.square(fitted.n * x - fitted.sums).sum(1)
                fits = np.square(float(fitted.n) * centred).sum(1) < _LARGEST
                spread = lambda values: np.repeat(values, count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(spread(rows))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * count, fitted.n)), pa.array(spread(exact), mask=spread(~fits)), pa.array((centred @ scaled).ravel()),
                    pa.array(np.tile(fitted.values / fitted.trace, len(rows))), pa.array(np.full(len(rows) * count, fitted.identity_error)),
                ], names=schema.names)

    return vectors.select(id_column, column).mapInArrow(project, schema)
