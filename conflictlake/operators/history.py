"""Operators over the landed history: exact-duplicate removal, per-key
measures, time series and distributions.

Every time-series step first aggregates events to one row per (key, year),
so windows only ever see a bounded group (the years of one country or
conflict), never the raw events of a hot country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflictlake.functions.events import ROW_DIGEST, fatalities, row_digest

HISTORY_VERSION = "22.1"


def history_events(ged: DataFrame, columns: Sequence[str] | None = None,
                   version: str = HISTORY_VERSION) -> DataFrame:
    """Rows of one API version with exact repeats counted once, cut to ``columns``.

    Two rows are repeats only when equal in every column, so the full row
    decides; the shuffle carries the needed columns plus a 32-byte digest of
    the row instead of the row itself (see
    :func:`conflictlake.functions.events.row_digest`). A history stored by
    :func:`conflictlake.sinks.lake.land_once` has no repeats left: only the
    needed columns are read, and nothing is shuffled.
    """
    rows = ged.filter(F.col("api_version") == version)
    if ROW_DIGEST in rows.columns:
        return rows.select(*columns) if columns is not None else rows.drop(ROW_DIGEST)
    cols = list(columns) if columns is not None else rows.columns
    if set(cols) >= set(rows.columns):
        return rows.select(*cols).distinct()
    return (rows.select(*cols, row_digest(rows.columns).alias("_row"))
            .distinct().drop("_row"))


def with_fatalities(df: DataFrame, name: str = "fatalities") -> DataFrame:
    """Add the NULL-as-0 sum of the four death counts."""
    return df.withColumn(name, fatalities())


def sum0(c: str) -> Column:
    """Sum treating NULL as 0 (0 for an empty or all-NULL group)."""
    return F.sum(F.coalesce(F.col(c), F.lit(0).cast("bigint")))


def yearly_totals(events: DataFrame, key: str) -> DataFrame:
    """(key, year, fatalities, events) for events with non-NULL key and year."""
    return (with_fatalities(events)
            .filter(F.col(key).isNotNull() & F.col("year").isNotNull())
            .groupBy(key, "year")
            .agg(F.sum("fatalities").alias("fatalities"), F.count(F.lit(1)).alias("events")))


def complete_panel(yearly: DataFrame, key: str) -> DataFrame:
    """Every key crossed with every year from the overall first to last year.

    The year range is a scalar subquery; each distinct key generates its own
    years with ``sequence``, then an equi-join brings the totals in. Missing
    (key, year) pairs get zero events and fatalities.
    """
    bounds = yearly.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    grid = (yearly.select(key).distinct()
            .select(key, F.explode(F.sequence(lo, hi)).alias("year")))
    zero = F.lit(0).cast("bigint")
    return (grid.join(yearly, [key, "year"], "left")
            .select(key, "year", F.coalesce("events", zero).alias("events"),
                    F.coalesce("fatalities", zero).alias("fatalities")))


def previous_year_change(yearly: DataFrame, key: str) -> DataFrame:
    """Fatalities, the same key's fatalities in year - 1 (0 if none) and the change."""
    w = Window.partitionBy(key).orderBy("year")
    prev_year, prev_fat = F.lag("year").over(w), F.lag("fatalities").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_fat).otherwise(F.lit(0).cast("bigint"))
    return (yearly.withColumn("previous", previous)
            .select(key, "year", "fatalities", "previous",
                    (F.col("fatalities") - F.col("previous")).alias("change")))


def rolling_years(yearly: DataFrame, key: str, years: int = 3) -> DataFrame:
    """Moving total over the ``years`` years ending at each year, and how many had events."""
    w = Window.partitionBy(key).orderBy("year").rangeBetween(-(years - 1), 0)
    return yearly.select(key, "year", "fatalities",
                         F.sum("fatalities").over(w).alias(f"fatalities_{years}y"),
                         F.count(F.lit(1)).over(w).alias("years_with_events"))


def cumulative_years(yearly: DataFrame, key: str) -> DataFrame:
    """Running total of fatalities per key over its years."""
    w = Window.partitionBy(key).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.select(key, "year", "fatalities", F.sum("fatalities").over(w).alias("cumulative"))


def year_runs(years: DataFrame, key: str, measure: str = "fatalities") -> DataFrame:
    """Maximal runs of consecutive years per key (gaps and islands).

    ``year - row_number()`` is constant along a run of consecutive years, so
    it names the run; one aggregate then gives its bounds and total.
    """
    w = Window.partitionBy(key).orderBy("year")
    return (years.withColumn("_run", F.col("year") - F.row_number().over(w))
            .groupBy(key, "_run")
            .agg(F.min("year").alias("start_year"), F.max("year").alias("end_year"),
                 F.count(F.lit(1)).alias("years"), F.sum(measure).alias(measure))
            .drop("_run"))


def exact_quantiles(df: DataFrame, key: str, value: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Exact q-quantiles per key: the smallest value v with at least q * n values <= v.

    Values are first counted per (key, value), so the cumulative window runs
    over distinct values, not events: a type of violence holding a third of
    all events still yields only as many rows as it has distinct counts.
    The comparison uses integers (millionths of q) to avoid rounding.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(key)
    cum = counts.select(key, value, F.sum("_n").over(w_cum).alias("_cum"),
                        F.sum("_n").over(w_all).alias("_total"))
    aggs = [F.count(F.lit(1)).alias("_distinct")]
    for name, q in quantiles.items():
        scaled = int(round(q * 1_000_000))
        reached = F.col("_cum") * 1_000_000 >= F.col("_total") * scaled
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    aggs.append(F.max(value).alias("max"))
    return (cum.groupBy(key, F.col("_total").alias("events")).agg(*aggs).drop("_distinct"))


def top_ranked(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in ``order`` numbered from 1 as ``rank``.

    ``limit`` after ``orderBy`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject): no global sort of all rows. Numbering then runs
    over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
