"""Text quality by a sparse ensemble of rules over simple statistics, learned from labels.

Small boosted trees look for combinations of statistics that tell good texts from bad ones. Every path from a root to
a node is a rule, such as "over 0.4 symbols a word and under 0.3 distinct words". A logistic regression with a lasso penalty
then weighs the rules and leaves most of them out. What remains is compiled into one Spark expression, so that scoring needs neither
Python nor a shuffle, and a reader can see why a text has its score.

The fit takes a sample of labelled documents bounded by ``max_documents``; only their statistics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.quality import words

THRESHOLD = 0.3
MAX_DOCUMENTS = 10_000
#: Trees, their depth, the least documents a node may have, and the thresholds tried for each statistic.
TREES, DEPTH, LEAST_DOCUMENTS, CUTS = 40, 3, 20, 32
#: Penalties tried, as shares of the one that leaves no rule; the largest whose held-back loss is within TOLERANCE of the best is taken.
PENALTIES = (0.1, 0.03, 0.01, 0.003, 0.001)
TOLERANCE = 0.003
_STEPS = 300


#: What is measured, in the order of ``statistics``.
STATISTICS = (
    "words", "word_length", "symbols_per_word", "marks_per_word", "capitals", "digits", "distinct_words", "distinct_lines", "line_length",
)


def statistics(text: Column, tokens: Column) -> dict[str, Column]:
    """Statistics that, but for the first, hardly depend on a text's length; all are zero for an empty text."""
    chars = F.greatest(F.length(text), F.lit(1))
    n_words = F.greatest(F.size(tokens), F.lit(1))
    taken = lambda kind: F.length(text) - F.length(F.regexp_replace(text, f"[{kind}]+", ""))
    lines = F.split(text, "\n")
    return dict(zip(STATISTICS, (
        F.size(tokens),
        F.length(text) / n_words,
        taken(r"^\p{L}\p{N}\s.,;:'\"!?()-") / n_words,
        taken(".,;:!?") / n_words,
        taken(r"\p{Lu}") / chars,
        taken("0-9") / chars,
        F.size(F.array_distinct(tokens)) / n_words,
        F.when(F.length(text) > 0, F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0),
        F.length(text) / F.size(lines),
    ), strict=True))


#: A condition: the number of a statistic, whether it must be above the bound, and the bound.
Condition = tuple[int, bool, float]


@dataclass
class RuleEnsemble:
    """``rules``, each a conjunction of conditions, with their ``weights``, and the ``bias``: the log-odds of a text that meets none."""

    rules: list[tuple[Condition, ...]]
    weights: list[float]
    bias: float

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        spell = lambda c: f"{STATISTICS[c[0]]} {'>' if c[1] else '<='} {c[2]:.4g}"
        ordered = sorted(zip(self.weights, self.rules, strict=True), key=lambda r: -abs(r[0]))
        return [f"{weight:+.2f} if {' and '.join(map(spell, rule))}" for weight, rule in ordered]


def _grow(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, path: tuple, usable: np.ndarray, nodes: list) -> None:
    """Split ``rows`` where the squared slope gains most, and so on down to DEPTH; ``nodes`` gets the path and rows of every node."""
    if path:
        nodes.append((path, rows))
    if len(path) == DEPTH or len(rows) < 2 * LEAST_DOCUMENTS:
        return
    best = (1e-6, None)
    value = lambda g, h: np.square(g) / (h + 1)
    for feature in usable:
        placed = bins[rows, feature]
        g, h, n = (np.bincount(placed, w, CUTS + 1).cumsum()[:-1] for w in (slope[rows], curve[rows], None))
        total_g, total_h = slope[rows].sum(), curve[rows].sum()
        gain = value(g, h) + value(total_g - g, total_h - h) - value(total_g, total_h)
        gain[(n < LEAST_DOCUMENTS) | (len(rows) - n < LEAST_DOCUMENTS)] = 0
        if gain.max() > best[0]:
            best = (gain.max(), (feature, int(gain.argmax())))
    if best[1]:
        feature, cut = best[1]
        above = bins[rows, feature] > cut
        for side in (False, True):
            _grow(bins, slope, curve, rows[above == side], (*path, (int(feature), side, cut)), usable, nodes)


def tree_rules(bins: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """The distinct paths of boosted trees, each grown on half of the rows and two thirds of the statistics."""
    rules: dict[tuple, None] = {}
    share = labels.mean()
    z = np.full(len(labels), np.log(share / (1 - share)))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-z))
        nodes: list = []
        rows = np.flatnonzero(rng.random(len(labels)) < 0.5)
        usable = rng.permutation(bins.shape[1])[: -(-2 * bins.shape[1] // 3)]
        _grow(bins, labels - p, p * (1 - p), rows, (), usable, nodes)
        for path, _ in nodes:
            rules[tuple(sorted(path))] = None
        parents = {path[:-1] for path, _ in nodes}
        for path, held in nodes:
            if path not in parents:
                step = (labels[held] - p[held]).sum() / ((p[held] * (1 - p[held])).sum() + 1)
                z[_met(bins, path)] += 0.3 * step
    return list(rules)


def _met(bins: np.ndarray, rule: tuple) -> np.ndarray:
    return np.logical_and.reduce([(bins[:, feature] > cut) == above for feature, above, cut in rule])


def lasso(met: np.ndarray, labels: np.ndarray, penalty: float, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Logistic weights under a lasso penalty by accelerated proximal gradient steps, from the given start. The bias is free."""
    rate = 4 / (np.linalg.norm(met, 2) ** 2 / len(labels) + 1)
    now = ahead = np.r_[weights, bias]
    pace = 1.0
    for _ in range(_STEPS):
        wrong = 1 / (1 + np.exp(-np.clip(met @ ahead[:-1] + ahead[-1], -30, 30))) - labels
        moved = ahead - rate * np.r_[met.T @ wrong, wrong.sum()] / len(labels)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - now)
        now, pace = moved, next_pace
    return now[:-1], float(now[-1])


def _loss(met: np.ndarray, labels: np.ndarray, weights: np.ndarray, bias: float) -> float:
    z = met @ weights + bias
    return float(np.logaddexp(0, np.where(labels > 0, -z, z)).mean())


def fit(values: np.ndarray, labels: np.ndarray, seed: int = 13) -> RuleEnsemble:
    """Rules and weights from rows of statistics. A fifth of the rows is held back to choose the penalty.

    Without both labels among them, the ensemble has no rules and gives the share of good texts, drawn a little to one half.
    """
    good = (labels.sum() + 0.5) / (len(labels) + 1)
    constant = RuleEnsemble([], [], float(np.log(good / (1 - good))))
    rng = np.random.default_rng(seed)
    back = rng.random(len(labels)) < 0.2
    if min(np.bincount(labels[~back].astype(int), minlength=2)) == 0:
        return constant
    quantiles = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])) for column in values.T]
    bins = np.column_stack([np.searchsorted(cuts, column) for cuts, column in zip(quantiles, values.T, strict=True)])
    rules = tree_rules(bins[~back], labels[~back].astype(float), rng)
    if not rules:
        return constant
    met = np.column_stack([_met(bins, rule) for rule in rules]).astype(float)
    labels = labels.astype(float)
    share = labels[~back].mean()
    most = np.abs(met[~back].T @ (labels[~back] - share)).max() / (~back).sum()
    weights, bias, tried = np.zeros(len(rules)), float(np.log(share / (1 - share))), []
    for penalty in PENALTIES:
        weights, bias = lasso(met[~back], labels[~back], penalty * most, weights, bias)
        tried.append((_loss(met[back], labels[back], weights, bias) if back.any() else 0.0, weights, bias))
    least = min(t[0] for t in tried)
    _, weights, bias = next(t for t in tried if t[0] <= least + TOLERANCE)
    kept = np.flatnonzero(np.abs(weights) > 1e-3)
    bounded = [tuple((feature, above, float(quantiles[feature][cut])) for feature, above, cut in rules[k]) for k in kept]
    return RuleEnsemble(bounded, weights[kept].tolist(), bias)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a column for each statistic. Their words are a step of their own, lest each statistic splits the text again."""
    split = docs.withColumn("__text", F.coalesce(F.col(text), F.lit(""))).withColumn("__tokens", words(F.col("__text")))
    found = statistics(F.col("__text"), F.col("__tokens"))
    return split.select("*", *(c.cast("double").alias(f"__{name}") for name, c in found.items())).drop("__text", "__tokens")


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", max_documents: int = MAX_DOCUMENTS) -> RuleEnsemble:
    """Fit on up to ``max_documents`` labelled documents, those with the least hashes of their ids.

    Repeated rows count as often as they stand there. The chosen labels are few enough to broadcast. Null labels and ids are left out; of several labels for one id the highest counts.
    """
    chosen = (
        labels.select(F.col(id_column).alias("labelled"), F.col(label).cast("int").alias("label")).dropna()
        .groupBy("labelled").agg(F.max("label").alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(max_documents)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
    rows = _measured(texts, "text").orderBy("id", "__words", "__word_length").select(*(f"__{name}" for name in STATISTICS), "label").toPandas()
    return fit(rows.iloc[:, :-1].to_numpy(float).reshape(-1, len(STATISTICS)), rows["label"].to_numpy(int))


def expression(model: RuleEnsemble, columns: dict[str, Column]) -> Column:
    """The score of the ensemble, from 0 to 1, as one expression over the columns of the statistics."""
    z = F.lit(model.bias)
    for rule, weight in zip(model.rules, model.weights, strict=True):
        conditions = [columns[STATISTICS[k]] > bound if above else columns[STATISTICS[k]] <= bound for k, above, bound in rule]
        met = conditions[0]
        for condition in conditions[1:]:
            met = met & condition
        z = z + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-z))


def score(docs: DataFrame, model: RuleEnsemble, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``name``: how likely each text is good, from 0 to 1. Null texts count as empty; other columns pass through."""
    columns = {s: F.col(f"__{s}") for s in STATISTICS}
    return _measured(docs, text).withColumn("__score", expression(model, columns)).select(
        *(F.col(f"`{c}`") for c in docs.columns if c != name), F.col("__score").alias(name)
    )
