"""Mixing sources to target weights by entropy balancing.

Every document starts with a rate of one copy. The rates must bring each
source to its target number of words while departing as little as possible
from one copy, and never above a cap. The solution tilts the odds of a
document exponentially by its size, with one multiplier for each source;
Newton's method finds the multipliers in the convex dual, where each step is
one distributed aggregate. The rates are then rounded into whole copies so
that the rounding errors of neighbours in size cancel out.
"""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from conflictlake.llm.common import small_frame, text_of, words
from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

#: Documents rounded together; larger sources are dealt into several such cells.
ROUNDING_ROWS = 1000
TOLERANCE = 1e-4


def capped_targets(sizes: dict, weights: dict, total: float, cap: float) -> dict:
    """Share ``total`` by weight, no source above ``cap`` times its size.

    What a source cannot take is shared among the others by weight, until
    none is above its cap.
    """
    targets, left, open_ = {}, total, set(sizes)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > cap * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        targets |= {s: float(cap * sizes[s]) for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_ -= full
    return targets


def weights_in_order(sources: list, weights: tuple[float, ...] = (5, 2, 1)) -> dict:
    """Repeating weights for the sources by code point, a missing source last."""
    return dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), cycle(weights)))


def _rate(tilt: Column, cap: float) -> Column:
    """Copies under a tilt: one at zero, towards 0 or ``cap`` at the ends."""
    return F.lit(cap) / (1 + F.lit(cap - 1) * F.exp(-tilt))


def _multipliers(sized: DataFrame, stats: dict, targets: dict, cap: float) -> dict:
    """Each source's multiplier, by Newton steps kept inside a shrinking bracket."""
    spark = sized.sparkSession
    lam = dict.fromkeys((s for s in targets if 0 < targets[s] < cap * stats[s][1] * (1 - 1e-9)), 0.0)
    bracket = {s: [-math.inf, math.inf] for s in lam}
    by_size = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    pending = set(lam)
    while pending:
        now = small_frame(spark, [{"s": s, "l": lam[s], "m": stats[s][1] / stats[s][0]}
                                  for s in pending], "s string, l double, m double")
        x = F.col("size") / F.col("m")
        rate = _rate(F.col("l") * x, cap)
        got = by_size.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("s"))).groupBy("s").agg(
            F.sum(F.col("n") * F.col("size") * rate),
            F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / cap))).collect()
        for s, words_taken, slope in got:
            gap = targets[s] - words_taken
            low_high = bracket[s]
            low_high[0 if gap > 0 else 1] = lam[s]
            if abs(gap) <= TOLERANCE * targets[s] or low_high[1] - low_high[0] < 1e-9:
                pending.discard(s)
                continue
            step = lam[s] + (gap / slope if slope > 0 else math.copysign(math.inf, gap))
            low, high = low_high
            if not low < step < high or abs(step) > 4 * abs(lam[s]) + 4:
                step = ((low + high) / 2 if math.isfinite(low + high)
                        else lam[s] * 4 + math.copysign(1, gap) if lam[s] * gap >= 0
                        else lam[s] + math.copysign(1, gap))
            lam[s] = step
    return {s: round(v, 9) for s, v in lam.items()}


def with_copies(docs: DataFrame, targets: dict, stats: dict, source: str = "source",
                size: str = "size", id_col: str = "doc_id", cap: float = 2.0,
                fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``copies``: how often the mix takes each document.

    ``stats`` maps each source to its (documents, words), ``targets`` to the
    words wanted of it. ``fit_on`` may hold the source and size columns in a form
    that is cheaper to read again and again. ``stats`` and ``targets`` are held by the driver: a mix has a list of
    sources that people weigh, not one for each document. A missing source is
    a source of its own. Repeated rows are rounded one by one; documents
    without words get one copy unless their source's target is 0.
    """
    spark = docs.sparkSession
    narrow = (fit_on or docs).select(F.col(source).alias("source"), F.col(size).alias("size"))
    lam = _multipliers(narrow, stats, targets, cap)
    plan = small_frame(spark, [{
        "__s": s, "__l": lam.get(s), "__full": targets[s] > 0, "__m": max(stats[s][1], 1) / stats[s][0],
        "__cells": -(-stats[s][0] // ROUNDING_ROWS)} for s in targets],
        "__s string, __l double, __full boolean, __m double, __cells long")
    rate = F.when(F.col("__l").isNotNull(), _rate(F.col("__l") * F.col(size) / F.col("__m"), cap)
                  ).when(F.col("__full"), F.lit(cap)).otherwise(
                      F.when(F.col(size) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    near = W.partitionBy(source, "__cell").orderBy(size, "__hash")
    reached = F.floor(F.sum("__rate").over(near.rowsBetween(W.unboundedPreceding, 0)) + 0.5)
    return (docs.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("__s")))
            .withColumn("__hash", F.xxhash64(id_col, size))
            .withColumn("__cell", F.pmod("__hash", "__cells"))
            .withColumn("__rate", rate)
            .withColumn("__reached", reached)
            .withColumn("copies", (F.col("__reached") - F.lag("__reached", 1, 0).over(near)).cast("int"))
            .drop("__s", "__l", "__full", "__m", "__cells", "__hash", "__cell", "__rate", "__reached"))


def source_stats(docs: DataFrame, source: str = "source", size: str = "size") -> dict:
    """Each source's (documents, words)."""
    return {r[0]: (r[1], r[2]) for r in docs.groupBy(source).agg(
        F.count(F.lit(1)), F.sum(size)).collect()}


def mix(docs: DataFrame, volume: float = 1.5, cap: float = 2.0, weights: tuple[float, ...] = (5, 2, 1),
        size: str = "size", fit_on: DataFrame | None = None) -> tuple[DataFrame, dict, dict]:
    """The documents with their ``copies``, the sources' statistics and targets.

    ``docs`` has ``doc_id``, ``source`` and their words in ``size``; the mix
    takes ``volume`` times all words, shared by :func:`weights_in_order`.
    """
    stats = source_stats(fit_on or docs, size=size)
    sizes = {s: v[1] for s, v in stats.items()}
    targets = capped_targets(sizes, weights_in_order(list(stats), weights),
                             volume * sum(sizes.values()), cap)
    return with_copies(docs, targets, stats, size=size, cap=cap, fit_on=fit_on), stats, targets


def repeated_by_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, perhaps never."""
    shared_root(docs.sparkSession)
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.size(words(text_of("text"))).cast("long").alias("size"))
    mixed, _, _ = mix(sized, fit_on=sized.select("source", "size").checkpoint())
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    shared_root(spark)
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "source", F.size(words(text_of("text"))).cast("long").alias("size")).checkpoint()
    mixed, stats, targets = mix(docs)
    of_source = small_frame(spark, [{"s": s, "source_size": stats[s][1], "target": targets[s]}
                                    for s in stats], "s string, source_size long, target double")
    return mixed.join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
