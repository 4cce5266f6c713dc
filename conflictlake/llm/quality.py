"""A quality classifier that people can read: an additive model on lookup tables.

Each measure of a text has a table of bins, and so have a few pairs of
measures. Boosting visits the measures in turn and fits a shallow tree on one
of them at a time, whose leaves are added to its table. A score is the sum of
one entry from each table, so it can be read off and explained.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.llm.common import text_of, words
from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

#: Labelled documents to fit on at most; the tables have a few hundred entries each.
FIT_ROWS = 50_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAVES = 60, 0.15, 4
#: Documents below this score are rejected.
ACCEPT = 0.3


def _matches(text: Column, outside: str) -> Column:
    """How many characters stay when the class ``outside`` is removed."""
    return F.length(F.regexp_replace(text, outside, ""))


def text_features(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and measures of each whole text as doubles."""
    text = text_of(text_col)
    lines = F.split(text, "\n", -1)
    raw = docs.select(
        *keep, words(text).alias("__w"), F.length(text).alias("__chars"), lines.alias("__l"),
        _matches(text, r"[^\p{Lu}]+").alias("__upper"), _matches(text, r"[^0-9]+").alias("__digits"),
        _matches(text, r"[^#*$%&|<>{}\[\]\\/_=+~^@]+").alias("__symbols"),
        _matches(text, r"[^!?]+").alias("__marks"), _matches(text, r"[^.,;:]+").alias("__stops"))
    n, chars = F.greatest(F.size("__w"), F.lit(1)), F.greatest("__chars", F.lit(1))
    return raw.select(*keep, *[v.cast("double").alias(k) for k, v in {
        "length": F.log1p(F.size("__w")), "word_length": F.col("__chars") / n,
        "distinct_words": F.size(F.array_distinct("__w")) / F.sqrt(n),
        "distinct_share": F.size(F.array_distinct("__w")) / n,
        "distinct_lines": F.size(F.array_distinct("__l")) / F.size("__l"),
        "line_words": F.log1p(n / F.size("__l")), "upper": F.col("__upper") / chars,
        "digits": F.col("__digits") / chars, "symbols": F.col("__symbols") / chars,
        "marks": F.col("__marks") / chars, "stops": F.col("__stops") / n}.items()])


FEATURES = ["length", "word_length", "distinct_words", "distinct_share", "distinct_lines",
            "line_words", "upper", "digits", "symbols", "marks", "stops"]


@dataclass
class AdditiveModel:
    """Bin edges of each measure and the tables that a score adds up."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def _cells(self, x: np.ndarray, term: tuple[int, ...]) -> np.ndarray:
        if len(term) == 1:
            return np.searchsorted(self.edges[term[0]], x[:, term[0]], "right")
        a, b = (np.searchsorted(self.pair_edges[f], x[:, f], "right") for f in term)
        return a * PAIR_BINS + b

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of measures."""
        total = np.full(len(x), self.base)
        for term, table in self.tables.items():
            total += table[self._cells(x, term)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """A tree on one ordered measure: its best cuts so far, a value for each bin."""
    parts, gain = [(0, len(grad))], lambda g, h: g * g / (h + 1.0)
    g, h = np.concatenate(([0], np.cumsum(grad))), np.concatenate(([0], np.cumsum(hess)))
    while len(parts) < LEAVES:
        best = (1e-6, None, None)
        for part in parts:
            a, b = part
            cut = np.arange(a + 1, b)
            if len(cut):
                won = (gain(g[cut] - g[a], h[cut] - h[a]) + gain(g[b] - g[cut], h[b] - h[cut])
                       - gain(g[b] - g[a], h[b] - h[a]))
                i = int(np.argmax(won))
                best = max(best, (won[i], part, int(cut[i])), key=lambda t: t[0])
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(grad))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return out


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """A tree on two measures: one cut of the first, then one of the second on each side."""
    best, out = -1.0, np.zeros(PAIR_BINS**2)
    g, h = grad.reshape(PAIR_BINS, -1), hess.reshape(PAIR_BINS, -1)
    for cut in range(1, PAIR_BINS):
        won, values = 0.0, np.zeros((PAIR_BINS, PAIR_BINS))
        for side in (slice(0, cut), slice(cut, None)):
            gs, hs = np.cumsum(g[side].sum(0)), np.cumsum(h[side].sum(0))
            gains = gs[:-1]**2 / (hs[:-1] + 1) + (gs[-1] - gs[:-1])**2 / (hs[-1] - hs[:-1] + 1)
            i = int(np.argmax(gains))
            won += gains[i]
            values[side, :i + 1] = gs[i] / (hs[i] + 1)
            values[side, i + 1:] = (gs[-1] - gs[i]) / (hs[-1] - hs[i] + 1)
        if won > best:
            best, out = won, values.ravel()
    return out


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost tables for each measure in turn, then for the pairs that explain most of the rest."""
    model = AdditiveModel()
    if not len(y):
        return model
    share = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(share / (1 - share)))
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model.pair_edges = [np.unique(np.quantile(c, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) for c in x.T]
    total = np.full(len(y), model.base)

    def boost(terms: list[tuple[int, ...]], rounds: int) -> None:
        cells = {t: model._cells(x, t) for t in terms}
        sizes = {t: PAIR_BINS**2 if len(t) == 2 else len(model.edges[t[0]]) + 1 for t in terms}
        for t in terms:
            model.tables[t] = np.zeros(sizes[t])
        for _ in range(rounds):
            for t in terms:
                p = 1 / (1 + np.exp(-total))
                step = RATE * (_tree if len(t) == 1 else _pair_tree)(
                    np.bincount(cells[t], y - p, sizes[t]), np.bincount(cells[t], p * (1 - p), sizes[t]))
                model.tables[t] += step
                total[:] += step[cells[t]]

    boost([(i,) for i in range(x.shape[1])], ROUNDS)
    p = 1 / (1 + np.exp(-total))

    def left_over(t: tuple[int, int]) -> float:
        cells = model._cells(x, t)
        g, h = np.bincount(cells, y - p, PAIR_BINS**2), np.bincount(cells, p * (1 - p), PAIR_BINS**2)
        return float((g * _pair_tree(g, h)).sum())

    boost(sorted(combinations(range(x.shape[1]), 2), key=left_over)[-PAIRS:], ROUNDS // 2)
    return model


def fit_quality(features: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                label: str = "quality") -> AdditiveModel:
    """Fit on at most about ``FIT_ROWS`` labelled documents, chosen by a hash of the id.

    Labels other than 0 and 1 and ids without a label are left out. Without
    labels every document scores one half.
    """
    rows = features.join(labels.filter(F.col(label).isin(0, 1)).select(id_col, F.col(label).alias("__y")), id_col)
    n = labels.count()
    if n > FIT_ROWS:
        rows = rows.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1e6 * FIT_ROWS / n))
    data = rows.orderBy(id_col).select(*FEATURES, "__y").toArrow().to_pandas()
    return fit_additive(data[FEATURES].to_numpy(float), data["__y"].to_numpy(float))


def quality_score(model: AdditiveModel) -> Column:
    """The model's score of the feature columns."""
    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack([c.to_numpy(float) for c in columns])))

    return score(*FEATURES)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    shared_root(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    features = text_features(read_table(spark, tables, "documents"), ["doc_id"]).withColumn(
        "held_out", held_out).checkpoint()
    model = fit_quality(features.filter(~F.col("held_out")), read_table(spark, tables, "labels"))
    return (features.withColumn("score", quality_score(model))
            .select("doc_id", "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier, fitted on their labels, does not reject.

    Repeated ids and rows without an id are scored like any other; the result
    has the columns of ``docs``.
    """
    model = fit_quality(text_features(docs, ["doc_id"]), labels)
    scored = text_features(docs.withColumn("__row", F.struct("*")), ["__row"])
    return scored.filter(quality_score(model) >= ACCEPT).select("__row.*")
