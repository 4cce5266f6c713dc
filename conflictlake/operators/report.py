"""The fatality report and the questions asked of it.

``fatality_report`` labels the violence type and sums the four death counts
per (country, year, conflict, violence): a partial hash aggregate on each
input partition, one shuffle on the four keys, a final aggregate. Sorting is
applied only to the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflictlake.functions.events import fatalities, violence_label
from conflictlake.operators.conform import project_events, union_conformed
from conflictlake.schema import DEATH_COLUMNS, REPORT_KEYS


def label_violence(df: DataFrame, source: str = "type_of_violence",
                   target: str = "violence") -> DataFrame:
    """Add ``target``, the text name of the violence code, keeping the code."""
    return df.withColumn(target, violence_label(source))


def fatality_report(events: DataFrame) -> DataFrame:
    """Sum the death counts per report key; NULL keys form groups, all-NULL sums stay NULL."""
    return (label_violence(events)
            .groupBy(*REPORT_KEYS)
            .agg(*[F.sum(c).alias(c) for c in DEATH_COLUMNS]))


def order_report(report: DataFrame) -> DataFrame:
    """Newest year first, then country, conflict and violence; NULLs last."""
    return report.orderBy(
        F.col("year").desc_nulls_last(), F.col("country").asc_nulls_last(),
        F.col("conflict_name").asc_nulls_last(), F.col("violence").asc_nulls_last())


def union_events(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """History plus conformed candidates, cut to the 19 analysis columns."""
    return project_events(union_conformed(history, candidates))


def conflict_report(history: DataFrame, *candidates: DataFrame) -> DataFrame:
    """The sorted fatality report over the history and any candidate frames."""
    return order_report(fatality_report(project_events(union_conformed(history, *candidates))))


def events_per_year(events: DataFrame) -> DataFrame:
    """Event rows per year, NULL year as its own row, oldest first."""
    return (events.groupBy("year").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("year").asc_nulls_last()))


def most_affected(events: DataFrame, by: str = "region", n: int | None = None) -> DataFrame:
    """Rank ``by`` values by fatalities (NULL as 0), with event counts; optional top n."""
    out = (events.groupBy(by)
           .agg(F.count(F.lit(1)).alias("events"), F.sum(fatalities()).alias("fatalities"))
           .orderBy(F.col("fatalities").desc(), F.col(by).asc_nulls_last()))
    return out.limit(n) if n is not None else out


def fatalities_by(report: DataFrame, by: Sequence[str] = ("conflict_name",)) -> DataFrame:
    """Totals of the report per ``by`` columns: four sums and overall fatalities."""
    by = list(by)
    sums = [F.sum(c).alias(c) for c in DEATH_COLUMNS]
    out = report.groupBy(*by).agg(*sums).withColumn("fatalities", fatalities(DEATH_COLUMNS))
    return out.orderBy(F.col("fatalities").desc(), *[F.col(c).asc_nulls_last() for c in by])


def fatalities_total(report: DataFrame) -> DataFrame:
    """Exactly one row: the four grand sums, their NULL-as-0 total and the report row count."""
    return (report.agg(*[F.sum(c).alias(c) for c in DEATH_COLUMNS],
                       F.count(F.lit(1)).alias("report_rows"))
            .select(*DEATH_COLUMNS, fatalities(DEATH_COLUMNS).alias("fatalities"), "report_rows"))


def reconcile(events: DataFrame, report: DataFrame) -> DataFrame:
    """Per country, the report's total against the total of the events it came from."""
    ev = events.groupBy("country").agg(F.sum(fatalities()).alias("events_total"))
    rp = report.groupBy("country").agg(
        F.sum(fatalities(DEATH_COLUMNS)).alias("report_total"))
    joined = ev.join(rp, ev["country"].eqNullSafe(rp["country"]), "left")
    report_total = F.coalesce(rp["report_total"], F.lit(0).cast("bigint"))
    return joined.select(
        ev["country"], report_total.alias("report_total"), ev["events_total"],
        (report_total == ev["events_total"]).alias("matches"))
