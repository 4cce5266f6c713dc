"""Quality rules whose thresholds follow the data.

Besides two fixed base rules, a document is judged against others of its
language and source: quantile sketches summarise each measure there, and a
document far beyond the usual spread goes. Sketches merge, so the fewer
documents a source has, the more its limits lean on those of its whole
language, and those of a language on the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.llm.common import broadcast_if_small, text_of, words
from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Measures held against their group: (name, value, quartile spreads allowed
#: above the upper quartile, slack where a group has no spread).
MEASURES = {
    "symbol_share": ("n_symbols / n_words", 6.0, 0.2),
    "word_length": ("word_chars / n_words", 6.0, 1.0),
    "repeated_line_share": ("n_dup_lines / n_words", 6.0, 0.05),
}
#: Documents at which a group's own limits weigh as much as those it leans on.
GROUP_ROWS = 200
SKETCH_K = 1000


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, each counted once."""
    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        return F.array_sort(F.transform(F.filter(s, lambda x, i: (
            (i > 0) & (F.get(s, i - 1)["h"] == x["h"]))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"]))

    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(
        F.get(F.transform(F.array(by_hash), repeated), F.lit(0)), start,
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def text_measures(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts that the rules use, for whole texts."""
    text = text_of(text_col)
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.select(
        *keep, words(text).alias("__words"), lines.alias("__lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    window = F.transform(F.sequence(F.lit(1), F.size("__words") - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice("__words", i, WINDOW)))
    hashed = split.select(
        *keep, F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("__words") >= WINDOW, window).otherwise(
            F.array().cast("array<bigint>")).alias("__hashes"))
    return hashed.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         _repeated_words(F.col("__hashes")).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Under 20 words, or over 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def group_limits(measured: DataFrame, by: list[str]) -> DataFrame:
    """Upper limits of each measure for every group of the ``by`` columns.

    A group's own limits are averaged with those from the merged sketches of
    its first column, and these with those of all documents. A group of n
    documents weighs n against ``GROUP_ROWS``, so limits change smoothly.
    """
    fit = measured.filter(~F.col("base_failed"))
    names = list(MEASURES)
    own = fit.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[
        F.kll_sketch_agg_double(F.expr(MEASURES[m][0]).cast("double"), SKETCH_K).alias(m)
        for m in names]).checkpoint()

    def merged(columns: list[str], tag: str) -> DataFrame:
        return own.groupBy(*columns).agg(F.sum("n").alias(f"n_{tag}"), *[
            F.kll_merge_agg_double(m, SKETCH_K).alias(f"{m}_{tag}") for m in names])

    first, every = merged(by[:1], "first"), merged([], "every")
    wide = (own.join(first.withColumnRenamed(by[0], "__first"), F.col(by[0]).eqNullSafe(F.col("__first")))
            .join(F.broadcast(every)))

    def limit(m: str) -> Column:
        def alone(sketch: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return high + MEASURES[m][1] * (high - low) + MEASURES[m][2]

        def leaning(n: str, own_limit: Column, wider: Column) -> Column:
            return (F.col(n) * own_limit + GROUP_ROWS * wider) / (F.col(n) + GROUP_ROWS)

        return leaning("n", alone(m), leaning("n_first", alone(f"{m}_first"), alone(f"{m}_every")))

    return wide.select(*[F.col(c).alias(f"__{c}") for c in by], *[limit(m).alias(f"max_{m}") for m in names])


def judge(measured: DataFrame, by: list[str]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    Missing values of the ``by`` columns form groups of their own; documents
    without words fail the base rules. An empty table stays empty.
    """
    shared_root(measured.sparkSession)
    rows = measured.withColumn("base_failed", base_failed()).checkpoint()
    limits = broadcast_if_small(group_limits(rows, by).checkpoint())
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
    inside = F.lit(True)
    for name, (value, _, _) in MEASURES.items():
        inside = inside & (F.expr(f"{value.replace('/ n_words', '/ greatest(n_words, 1)')}") <= F.col(f"max_{name}"))
    return (rows.join(limits, same, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop(*[f"__{c}" for c in by]))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, tables, "documents")
    return judge(text_measures(docs, ["doc_id", "lang", "source"]), ["lang", "source"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
