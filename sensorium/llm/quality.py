"""Quality rules: counts that expose broken texts, and likeness to trusted documents.

The likeness is a log-likelihood ratio. Words and word pairs are hashed into a fixed number of slots;
one multinomial over the slots describes the trusted documents, another the whole corpus. The mean of
the ratio over a text's words and pairs says which of the two it resembles, whatever its length,
and a fixed threshold decides, so the same text always gets the same answer.

All of it is native expressions. The two distributions come from one pass over all documents, whose
counts combine before the shuffle; scoring joins a broadcast table of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.lineage import materialise

SLOTS = 1 << 16
THRESHOLD = -0.2
WINDOW = 5
#: Trusted documents that shape the trusted distribution at most. Their ids are sent to every task, so that no text is shuffled.
MAX_TRUSTED = 200_000

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it appears."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), F.lit(_SPACE)), "")


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text holds more than once."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.named_struct(F.lit("h"), h, F.lit("i"), i)))

        def spans(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda w, k: (w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"]))
            return F.aggregate(
                F.sort_array(F.transform(twice, lambda w: w["i"])),
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                lambda s, i: F.struct((i + window).alias("end"), (s["n"] + i + window - F.greatest(i, s["end"])).alias("n")),
                lambda s: s["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(placed, spans))

    starts = F.when(F.size(tokens) > window, F.sequence(F.lit(0), F.size(tokens) - window))
    hashes = _let(
        F.transform(tokens, lambda w: F.xxhash64(w)),
        lambda h: F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(window)))),
    )
    return F.coalesce(_let(hashes, covered), F.lit(0))


def counts(text: Column, tokens: Column) -> dict[str, Column]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.length(full) - F.length(F.regexp_replace(full, r"[#*$%&|<>]+", "")),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(tokens),
    }


def slots(tokens: Column) -> Column:
    """The slot of every word and of every pair of neighbours."""
    slot = lambda h: F.pmod(h, F.lit(SLOTS)).cast("int")
    # Words are hashed once; a pair is hashed from two numbers.
    return _let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: F.concat(
        F.transform(hashes, slot), F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: slot(F.xxhash64(h, F.get(hashes, i + 1))))
    ))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text: str = "text", max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """``(slot, ratio)`` for every slot: how much likelier it is in trusted documents than in the corpus (natural log).

    ``trusted`` lists ids in its first column; up to ``max_trusted`` of them count, those with the least hashes. The corpus
    distribution counts every document. Both are smoothed by one count per slot.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("trusted")).where("trusted is not null").distinct()
    chosen = F.broadcast(ids.orderBy(F.xxhash64("trusted"), "trusted").limit(max_trusted))
    found = (
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(chosen, F.col("id") == F.col("trusted"), "left")
        .select(F.col("trusted").isNotNull().cast("int").alias("good"), words(F.col("text")).alias("tokens"))
        .select("good", slots(F.col("tokens")).alias("slots")).select("good", F.explode("slots").alias("slot"))
        .groupBy("slot").agg(F.count(F.lit(1)).alias("raw"), F.sum("good").alias("target"))
    )
    found = materialise(found)
    sums = found.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target")).first()
    every = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(found, "slot", "left").na.fill(0)
    return every.select("slot", F.log(
        (F.col("target") + 1) / ((sums.all_target or 0) + SLOTS) / ((F.col("raw") + 1) / ((sums.all_raw or 0) + SLOTS))
    ).alias("ratio"))


def judge(docs: DataFrame, ratios: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, the counts, ``likeness``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ten words or with over a fifth of their words in repeated windows. Others are
    kept when their likeness reaches ``threshold``. Null and empty texts fail. Rows that repeat both id and text
    give one result. Other columns are not read.
    """
    split = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).withColumn("tokens", words(F.col("text")))
    measures = counts(F.col("text"), F.col("tokens"))
    measured = split.select(
        "id", F.xxhash64("text").alias("text_hash"), *(c.cast("long").alias(k) for k, c in measures.items()),
        slots(F.col("tokens")).alias("slots"),
    )
    # A step of its own: what stands beside explode in one select is computed again for every slot.
    spread = measured.select("id", "text_hash", *measures, F.explode_outer("slots").alias("slot"))
    # The ratios are one row per slot, so their size is fixed.
    judged = (
        spread.join(F.broadcast(ratios), "slot", "left").groupBy("id", "text_hash", *measures)
        .agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("likeness"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        F.col("id").alias(id_column), *measures, "likeness", failed.alias("base_failed"),
        (~failed & (F.col("likeness") >= threshold)).alias("kept"),
    )
