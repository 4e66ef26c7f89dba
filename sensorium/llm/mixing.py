"""Mixing sources to target weights by Poisson replication.

A source whose documents should make up a share of the mixture repeats each of them, on average, at the
rate that gives this share. How often one document repeats is drawn from a Poisson distribution with that
mean by inverting its distribution function at a number hashed from the document and a seed. So the
draw needs no random state: a rerun, or a task repeated after a lost executor, gives the same mixture. All
copies are then shuffled by a hash of document and copy number.

Everything runs as native expressions. The one exchange that moves texts is the final shuffle, which
spreads every source evenly, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources whose rates are broadcast at most; beyond that the rates are joined by key.
SMALL = 100_000
#: Above this mean a draw is the sum of several with equal smaller means, so that exp(-mean) stays a normal number.
LARGEST_MEAN = 500.0


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number from 0 (exclusive) to 1 hashed from the columns."""
    mixed = F.xxhash64(F.lit(seed), *columns)
    return (F.shiftrightunsigned(mixed, 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def poisson(mean: Column, draw: Column) -> Column:
    """The least count whose distribution function exceeds ``draw``; ``mean`` is up to ``LARGEST_MEAN``.

    The distribution function is summed term by term over a range that leaves out less than 1e-15.
    """
    most = F.ceil(mean + 9 * F.sqrt(mean) + 25).cast("int")
    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("sum"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(
            term.alias("term"), (state["sum"] + term).alias("sum"),
            (state["count"] + F.when(state["sum"] <= draw, 1).otherwise(0)).alias("count"),
        )

    return F.when(mean <= 0, 0).otherwise(F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["count"]))


def temperature_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> DataFrame:
    """``(source, weight)``: each source weighs its number of documents to ``power``, so small ones gain."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source", size: float = 1.0) -> DataFrame:
    """``(source, rate)``: copies of each document that give the sources their shares.

    The mixture has ``size`` times as many rows as ``docs`` has in the weighted sources. A source without a weight, or with a null or
    negative one, gets rate 0; a weight without documents is ignored, and the others keep their proportions.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    given = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").alias("weight"))
    found = counts.join(given, F.col("source").eqNullSafe(F.col("named"))).where("weight > 0").select("source", "n", "weight")
    total = found.agg(F.sum("weight").alias("w"), F.sum("n").alias("n")).first()
    return found.select("source", (F.col("weight") / F.lit(total.w or 1.0) * F.lit(size * (total.n or 0)) / F.col("n")).alias("rate"))


def mix(
    docs: DataFrame, rates: DataFrame, source: str = "source", keys: tuple[str, ...] = ("doc_id",), seed: int = 0,
    copy: str = "copy",
) -> DataFrame:
    """``docs`` replicated by ``rates`` and shuffled, with the number of each copy from 0 in the column ``copy``.

    ``keys`` tell documents apart; rows with equal keys draw the same number. Every other column passes
    through, but one named like ``copy`` is replaced. A null source is a source like any other. No rates give an empty result.
    """
    names = [c for c in docs.columns if c != copy]
    known = rates.select(F.col("source").alias("__source"), F.col("rate").alias("__rate"))
    small = known.limit(SMALL + 1).count() <= SMALL
    joined = docs.join(F.broadcast(known) if small else known, docs[source].eqNullSafe(F.col("__source")))
    parts = F.greatest(F.lit(1), F.ceil(F.col("__rate") / LARGEST_MEAN)).cast("int")
    mean = F.col("__rate") / parts
    counted = joined.withColumn(
        "__copies",
        F.when(parts == 1, poisson(mean, uniform(*keys, seed=seed))).otherwise(
            F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + poisson(mean, uniform(*keys, part, seed=seed)))
        ),
    )
    copies = counted.where("__copies > 0").select(*names, F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias(copy))
    order = F.xxhash64(F.lit(seed + 1), *keys, copy)
    return copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").drop("__order")
