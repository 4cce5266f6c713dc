"""Report jobs over a folder holding ``ged_events`` and ``candidate_events``.

``conflict_report`` is the flagship: conform the candidate releases to the
history, union both, label the violence type, total four fatality counts per
(country, year, conflict, violence), sort, and publish the result as one
Parquet file and as a catalog table. The other jobs answer the questions
asked of the events and of the published report.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.functions.events import release_order
from conflictlake.operators import report as ops
from conflictlake.operators.conform import conform
from conflictlake.operators.quality import latest_per_key
from conflictlake.plans.sql import (
    CONFORMED_CANDIDATES, REPORT, UNION_EVENTS, sql_fatalities, sql_violence,
)
from conflictlake.session import work_dir
from conflictlake.sinks.lake import publish_report
from conflictlake.sources.tables import read_table


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "ged_events"), read_table(spark, tables, "candidate_events")


def report_frame(spark: SparkSession, tables: str) -> DataFrame:
    """The sorted fatality report, not yet published."""
    history, candidates = _inputs(spark, tables)
    return ops.conflict_report(history, candidates)


def conflict_report(spark: SparkSession, tables: str, output: str | None = None,
                    table: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Build the report and publish it as one sorted Parquet file and a table.

    Without ``output`` or ``table`` the outputs go to a fresh folder under the
    session's shared folder and a uniquely named table. Returns the report.
    """
    report = report_frame(spark, tables)
    base = None
    if output is None or table is None:
        base = work_dir(spark, "conflict_report")
    output = output or f"{base}/report"
    table_path = None
    if table is None:
        table = f"conflict_report_{uuid.uuid4().hex[:12]}"
        table_path = f"{base}/table"
    return publish_report(report, output, table, mode=mode, table_path=table_path)


def report_without_release_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The fatality report with each candidate event counted once.

    A candidate event carried by a monthly and a full-year release, or by
    several months, is taken only from its latest release (the full-year
    release after December); the history is used as landed.
    """
    history, candidates = _inputs(spark, tables)
    latest = latest_per_key(candidates, "id", [release_order()])
    return ops.conflict_report(history, latest)


def conform_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Candidate releases forced into the history's names, types and order."""
    history, candidates = _inputs(spark, tables)
    return conform(candidates, history.schema)


def union_events(spark: SparkSession, tables: str) -> DataFrame:
    """History plus conformed candidates, 19 analysis columns, repeats kept."""
    history, candidates = _inputs(spark, tables)
    return ops.union_events(history, candidates)


def label_violence(spark: SparkSession, tables: str) -> DataFrame:
    """Every history row with its violence code and the code's text name."""
    history = read_table(spark, tables, "ged_events")
    return ops.label_violence(history.select("id", "api_version", "page", "type_of_violence"))


def events_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Event rows per year over history and candidates."""
    return ops.events_per_year(union_events(spark, tables))


def most_affected_regions(spark: SparkSession, tables: str, n: int | None = None) -> DataFrame:
    """Regions ranked by fatalities, with event counts; optionally the top n."""
    return ops.most_affected(union_events(spark, tables), "region", n)


def most_affected_countries(spark: SparkSession, tables: str, n: int | None = None) -> DataFrame:
    """Countries (as stored) ranked by fatalities, with event counts; optionally the top n."""
    return ops.most_affected(union_events(spark, tables), "country", n)


def fatalities_by_conflict(spark: SparkSession, tables: str,
                           by: Sequence[str] = ("conflict_name",)) -> DataFrame:
    """Report totals per conflict (or other report keys), per category and overall."""
    return ops.fatalities_by(report_frame(spark, tables), by)


def fatalities_total(spark: SparkSession, tables: str) -> DataFrame:
    """One row of grand totals of the report."""
    return ops.fatalities_total(report_frame(spark, tables))


def report_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per country, report totals against event totals; fails if any differ."""
    history, candidates = _inputs(spark, tables)
    events = ops.union_events(history, candidates)
    report = ops.fatality_report(events)
    out = ops.reconcile(events, report).persist()
    bad = [r["country"] for r in out.filter(~F.col("matches")).select("country").take(10)]
    if bad:
        raise ValueError(f"report totals differ from event totals for countries {bad}")
    return out


# Reference SQL for the jobs above.
CONFORM_CANDIDATES_SQL = CONFORMED_CANDIDATES
UNION_EVENTS_SQL = UNION_EVENTS
CONFLICT_REPORT_SQL = REPORT
LABEL_VIOLENCE_SQL = (f"SELECT id, api_version, page, type_of_violence, {sql_violence()} AS violence "
                      "FROM ged_events")
EVENTS_PER_YEAR_SQL = f"SELECT year, count(*) AS events FROM ({UNION_EVENTS}) GROUP BY year"
MOST_AFFECTED_REGIONS_SQL = (f"SELECT region, count(*) AS events, "
                             f"CAST(sum({sql_fatalities()}) AS BIGINT) AS fatalities "
                             f"FROM ({UNION_EVENTS}) GROUP BY region")
MOST_AFFECTED_COUNTRIES_SQL = (f"SELECT country, count(*) AS events, "
                               f"CAST(sum({sql_fatalities()}) AS BIGINT) AS fatalities "
                               f"FROM ({UNION_EVENTS}) GROUP BY country")
_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}"
                  for c in ("deaths_unknown", "deaths_civilians", "deaths_a", "deaths_b"))
_TOTAL = " + ".join(f"coalesce({c}, 0)" for c in ("deaths_unknown", "deaths_civilians",
                                                  "deaths_a", "deaths_b"))
FATALITIES_BY_CONFLICT_SQL = (f"SELECT *, CAST({_TOTAL} AS BIGINT) AS fatalities FROM "
                              f"(SELECT conflict_name, {_SUMS} FROM ({REPORT}) GROUP BY conflict_name)")
FATALITIES_TOTAL_SQL = (f"SELECT deaths_unknown, deaths_civilians, deaths_a, deaths_b, "
                        f"CAST({_TOTAL} AS BIGINT) AS fatalities, report_rows FROM "
                        f"(SELECT {_SUMS}, count(*) AS report_rows FROM ({REPORT}))")
REPORT_RECONCILIATION_SQL = (
    f"SELECT e.country, CAST(coalesce(r.total, 0) AS BIGINT) AS report_total, "
    f"CAST(e.total AS BIGINT) AS events_total, coalesce(r.total, 0) = e.total AS matches FROM "
    f"(SELECT country, sum({sql_fatalities()}) AS total FROM ({UNION_EVENTS}) GROUP BY country) e "
    f"LEFT JOIN (SELECT country, sum({_TOTAL}) AS total FROM ({REPORT}) GROUP BY country) r "
    f"ON e.country IS NOT DISTINCT FROM r.country")


def _latest_candidates_sql() -> str:
    from conflictlake.plans.sql import CANDIDATE_SPELLING
    cols = [c for c in CANDIDATE_SPELLING.values() if c != "id"] + ["review_status"]
    rest = ", ".join(f'"{c}" DESC NULLS LAST' for c in cols)
    order = ("TRY_CAST(split_part(release, '_', 1) AS INTEGER) DESC NULLS LAST, "
             "CASE WHEN split_part(release, '_', 2) = 'full' THEN 13 ELSE "
             "TRY_CAST(split_part(release, '_', 2) AS INTEGER) END DESC NULLS LAST")
    return (f"SELECT * FROM candidate_events QUALIFY row_number() OVER (PARTITION BY id "
            f"ORDER BY {order}, {rest}) = 1")


REPORT_WITHOUT_RELEASE_COPIES_SQL = CONFLICT_REPORT_SQL.replace(
    "FROM candidate_events", f"FROM ({_latest_candidates_sql()})")
