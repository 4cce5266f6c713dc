"""Ingest jobs: land stored API pages and raw release files into the lake.

The history lake is partitioned by (api_version, page), the candidate lake by
release. Landing uses dynamic partition overwrite, so a rerun replaces
exactly the batches it writes and leaves every other batch intact; a record
of each landing's pages hides those that a shorter release no longer has; reads
give the partition columns an explicit text type so '22.10' or '23_1' come
back as written. Completeness checks run before anything is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflictlake.operators import versions as vops
from conflictlake.operators.conform import project_events
from conflictlake.operators.report import conflict_report
from conflictlake.schema import EVENT_COLUMNS, LANDED_API_SCHEMA, RELEASE_RECORD_SCHEMA
from conflictlake.session import checkpointed, work_dir
from conflictlake.sinks.lake import land_once, land_partitions, publish_report
from conflictlake.sources import api_pages as api
from conflictlake.sources.release_fetch import FULL_YEAR_FILE
from conflictlake.sources.release_files import (
    count_mismatches, parse_release_files, release_manifest as manifest_of,
)
from conflictlake.sources.tables import filter_versions, read_lake, read_table, record_landing, valid_pages

DEFAULT_RELEASE = "24.1"


def _raise_incomplete(parsed: DataFrame, version: str, skip: DataFrame | None = None) -> None:
    """Fail naming up to 20 planned pages (outside ``skip``) that are missing or short."""
    bad = api.incomplete_pages(parsed, version)
    if skip is not None:
        bad = bad.join(skip.select("page"), "page", "left_anti")
    rows = bad.orderBy("page").take(20)
    if rows:
        parts = [f"page {r['page']}: " + ("no response" if r["response_id"] is None
                                          else f"{r['records']} of {r['expected']} records")
                 for r in rows]
        raise ValueError(f"API release {version} is incomplete: " + "; ".join(parts))


def land_history(pages: DataFrame, lake: str, version: str = DEFAULT_RELEASE,
                 skip: DataFrame | None = None) -> None:
    """Check and land one stored API release into the history lake.

    Fails, naming the page, when a planned page has no successful response or
    holds other than its expected record count; nothing is written then.
    ``skip`` lists pages already landed, which are neither checked nor rewritten.
    """
    parsed = api.parse_attempts(pages.filter(F.col("api_version") == version)).persist()
    try:
        if api.version_totals(parsed).filter(F.col("total_count").isNotNull()).isEmpty():
            raise ValueError(f"API release {version} has no successful response")
        _raise_incomplete(parsed, version, skip)
        pending = parsed if skip is None else parsed.join(skip.select("page"), "page", "left_anti")
        # Stored pages beyond the planned ones are not part of the release.
        planned = api.page_plan(parsed).select("page").distinct()
        pending = pending.join(planned, "page", "left_semi")
        records = api.records_of(api.chosen_responses(pending))
        # Each page's records come from one response, so they already sit in
        # one task: one file per page without a further shuffle.
        land_partitions(records, lake, ["api_version", "page"], rebalance=False)
        record_landing(pages.sparkSession, lake, version, api.version_totals(parsed).first()["pages_planned"])
    finally:
        parsed.unpersist()


def read_history_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The landed API rows of a history lake, partition values as text.

    Pages that the last landing of their release no longer had are left out.
    """
    return valid_pages(read_lake(spark, lake, LANDED_API_SCHEMA), lake)


def ingest_history(spark: SparkSession, tables: str, api_version: str = DEFAULT_RELEASE,
                   lake: str | None = None) -> DataFrame:
    """Land every record of one stored API release; return that release's landed rows."""
    lake = lake or work_dir(spark, "history_lake")
    land_history(read_table(spark, tables, "api_pages"), lake, api_version)
    return read_history_lake(spark, lake).filter(F.col("api_version") == api_version)


def history_without_repeats(spark: SparkSession, tables: str, lake: str | None = None) -> DataFrame:
    """Land the history with each row once; per release, rows delivered, stored and repeated.

    Stored as the table ``ged_events`` of a tables folder, the history serves
    every history job, which then reads only the columns that it needs.
    """
    events = read_table(spark, tables, "ged_events")
    lake = lake or work_dir(spark, "events_once")
    land_once(events, lake)
    delivered = events.select("api_version", F.lit(1).alias("delivered"), F.lit(0).alias("stored"))
    stored = spark.read.parquet(lake).select("api_version", F.lit(0).alias("delivered"), F.lit(1).alias("stored"))
    return (delivered.unionByName(stored).groupBy("api_version")
            .agg(F.sum("delivered").alias("delivered"), F.sum("stored").alias("stored"))
            .withColumn("repeats", F.col("delivered") - F.col("stored")))


def landed_pages(spark: SparkSession, lake: str, version: str, plan: DataFrame) -> DataFrame:
    """Pages of ``version`` already in the lake with exactly their expected record count."""
    try:
        rows = read_lake(spark, lake, LANDED_API_SCHEMA).filter(F.col("api_version") == version)
    except AnalysisException:
        return plan.select("page").limit(0)
    counts = rows.groupBy("page").agg(F.count(F.lit(1)).alias("landed"))
    return (plan.join(counts, "page").filter(F.col("landed") == F.col("expected"))
            .select("page"))


def resume_history(pages: DataFrame, lake: str, version: str = DEFAULT_RELEASE) -> None:
    """Finish a stopped landing: write only planned pages not landed complete.

    A page partly written by the stopped run has the wrong count, so it is
    landed again, and dynamic overwrite replaces it; pages of other versions
    are never touched.
    """
    spark = pages.sparkSession
    mine = pages.filter(F.col("api_version") == version)
    plan = api.page_plan(mine)
    done = landed_pages(spark, lake, version, plan).persist()
    try:
        if not plan.isEmpty() and plan.join(done, "page", "left_anti").isEmpty():
            record_landing(spark, lake, version, plan.count())
            return
        land_history(mine, lake, version, skip=done)
    finally:
        done.unpersist()


def json_records(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of every record of every stored page with a response."""
    return api.json_records(read_table(spark, tables, "api_pages"))


def paged_api_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Per page of each stored release: attempts, response chosen, records and expected."""
    return api.paged_api_scan(read_table(spark, tables, "api_pages"))


def fetch_attempt_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored release: attempts, failures, cut-off bodies, pages planned and covered."""
    return api.fetch_attempt_summary(read_table(spark, tables, "api_pages"))


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw release file parsed into text rows bound by header name."""
    return parse_release_files(read_table(spark, tables, "release_csv"))


def release_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw release file: header layout and parsed against declared records."""
    return manifest_of(read_table(spark, tables, "release_csv"))


def land_releases(files: DataFrame, lake: str) -> None:
    """Parse release files, check each against its declared count, land by release."""
    records = parse_release_files(files).persist()
    try:
        bad = count_mismatches(records, files).orderBy("file_path").take(20)
        if bad:
            raise ValueError("release files with a wrong record count: " + "; ".join(
                f"{r['file_path']} parsed {r['parsed_rows']} of {r['declared_rows']}" for r in bad))
        land_partitions(records, lake, ["release"])
    finally:
        records.unpersist()


def read_release_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Parsed release rows of a candidate lake, the release key as text."""
    return read_lake(spark, lake, RELEASE_RECORD_SCHEMA)


def ingest_releases(spark: SparkSession, files: DataFrame, lake: str, year: int,
                    months: Sequence[int] | None = None) -> list[str]:
    """Land the monthly releases ``{year}_{month}`` or, without months, the
    full-year release ``{year}_full`` read from its cumulative file. Returns the keys."""
    if months:
        keys = [f"{year}_{m}" for m in months]
        chosen = files.filter(F.col("release").isin(*keys))
    else:
        keys = [f"{year}_full"]
        chosen = files.filter((F.col("release") == keys[0])
                              & (F.col("file_name") == FULL_YEAR_FILE.format(year=year)))
    land_releases(chosen, lake)
    return keys


def ingest_monthly_releases(spark: SparkSession, tables: str, year: int = 24,
                            months: Sequence[int] = tuple(range(7, 13)),
                            lake: str | None = None) -> DataFrame:
    """Land the monthly releases of ``year``; return their landed rows."""
    lake = lake or work_dir(spark, "release_lake")
    keys = ingest_releases(spark, read_table(spark, tables, "release_csv"), lake, year, months)
    return read_release_lake(spark, lake).filter(F.col("release").isin(*keys))


def ingest_full_year_release(spark: SparkSession, tables: str, year: int = 24,
                             lake: str | None = None) -> DataFrame:
    """Land the full-year release of ``year`` under '{year}_full'; return its rows."""
    lake = lake or work_dir(spark, "release_lake")
    keys = ingest_releases(spark, read_table(spark, tables, "release_csv"), lake, year, None)
    return read_release_lake(spark, lake).filter(F.col("release").isin(*keys))


def land_candidate_releases(candidates: DataFrame, lake: str,
                            releases: Sequence[str] | None = None) -> None:
    """Write landed candidate rows partitioned by release, replacing only those releases."""
    rows = candidates if releases is None else candidates.filter(
        F.col("release").isin(*list(releases)))
    land_partitions(rows, lake, ["release"])


def land_release_partitions(spark: SparkSession, tables: str,
                            releases: Sequence[str] | None = None,
                            lake: str | None = None) -> DataFrame:
    """Land candidate releases by release key; return rows per release in the lake."""
    candidates = read_table(spark, tables, "candidate_events")
    lake = lake or work_dir(spark, "candidate_lake")
    land_candidate_releases(candidates, lake, releases)
    schema = T.StructType([f for f in candidates.schema.fields if f.name != "release"]
                          + [T.StructField("release", T.StringType(), True)])
    return (read_lake(spark, lake, schema).groupBy("release")
            .agg(F.count(F.lit(1)).alias("rows")))


def history_version_scan(spark: SparkSession, tables: str,
                         versions: Sequence[str] = ("22.1",)) -> DataFrame:
    """History rows of the chosen API versions with id, version, page and the 19 columns."""
    ged = filter_versions(read_table(spark, tables, "ged_events"), versions)
    return project_events(ged, ["id", "api_version", "page"] + EVENT_COLUMNS)


def publish_merged_history(merged: DataFrame, path: str) -> None:
    """Replace the history at ``path`` with ``merged``.

    The merged rows are first checkpointed to the shared checkpoint folder,
    cutting their lineage, so the folder they were read from can be
    overwritten safely.
    """
    checkpointed(merged).write.mode("overwrite").parquet(path)


def merge_history_versions(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Upsert the stored API release into the landed history; write and return it."""
    history = read_table(spark, tables, "ged_events")
    newer = api.json_records(read_table(spark, tables, "api_pages"))
    output = output or f"{work_dir(spark, 'merged_history')}/history"
    publish_merged_history(vops.merge_versions(history, newer), output)
    return spark.read.schema(vops.MERGED_SCHEMA).parquet(output)


def version_changes(spark: SparkSession, tables: str, old: str = "21.1",
                    new: str = "22.1") -> DataFrame:
    """Each event id of two landed versions: added, removed, same, changed or ambiguous."""
    return vops.version_changes(read_table(spark, tables, "ged_events"), old, new)


def api_revision_diff(spark: SparkSession, tables: str) -> DataFrame:
    """How the stored API release revises ids of the landed 22.1 history."""
    old = read_table(spark, tables, "ged_events").filter(F.col("api_version") == "22.1")
    new = api.json_records(read_table(spark, tables, "api_pages"))
    return vops.revision_diff(old, new)


def report_with_new_releases(spark: SparkSession, tables: str, lake: str | None = None,
                             output: str | None = None, table: str | None = None) -> DataFrame:
    """Land the downloaded release files, then report over history, landed
    candidates and the new files together, and publish the report.

    Without ``lake``, ``output`` or ``table``, a fresh folder under the
    session's shared folder and a uniquely named external table are used.
    """
    base = work_dir(spark, "report_with_new_releases")
    lake = lake or f"{base}/releases"
    land_releases(read_table(spark, tables, "release_csv"), lake)
    history = read_table(spark, tables, "ged_events")
    candidates = read_table(spark, tables, "candidate_events")
    report = conflict_report(history, candidates, read_release_lake(spark, lake))
    table_path = None
    if table is None:
        table, table_path = f"report_{uuid.uuid4().hex[:12]}", f"{base}/table"
    return publish_report(report, output or f"{base}/report", table, table_path=table_path)


# Reference SQL for the jobs above.
def _record_fields() -> str:
    from conflictlake.plans.sql import sql_convert
    from conflictlake.schema import API_RECORD_SCHEMA
    return ", ".join(f"{sql_convert(chr(40) + 'rec->>' + repr(f.name) + chr(41), f.dataType)} AS {f.name}"
                     for f in API_RECORD_SCHEMA.fields)


_OK_ATTEMPTS = (
    "SELECT *, coalesce(status = 200 AND body IS NOT NULL AND CASE WHEN json_valid(body) THEN "
    "json_type(body::JSON) = 'OBJECT' AND json_type(json_extract(body, '$.Result')) = 'ARRAY' "
    "END, false) AS ok FROM api_pages")
_CHOSEN = (f"SELECT * FROM ({_OK_ATTEMPTS}) WHERE ok QUALIFY row_number() OVER "
           "(PARTITION BY api_version, page ORDER BY attempt, response_id) = 1")
JSON_RECORDS_SQL = (
    f"SELECT {_record_fields()}, api_version, page FROM (SELECT api_version, page, "
    "unnest(from_json(json_extract(body, '$.Result'), '[\"JSON\"]')) AS rec "
    f"FROM ({_CHOSEN}))")
INGEST_HISTORY_SQL = f"SELECT * FROM ({JSON_RECORDS_SQL}) WHERE api_version = '24.1'"
_TOTALS = (
    "SELECT api_version, total_count, page_size, CASE WHEN total_count IS NOT NULL AND "
    "page_size > 0 THEN CAST(ceil(total_count / page_size) AS BIGINT) ELSE 0 END AS n FROM "
    "(SELECT api_version, max(CASE WHEN ok THEN TRY_CAST(json_extract_string(body, "
    f"'$.TotalCount') AS BIGINT) END) AS total_count, max(page_size) AS page_size "
    f"FROM ({_OK_ATTEMPTS}) GROUP BY 1)")
_PLAN = (
    "SELECT api_version, page, CASE WHEN page = n - 1 THEN total_count - page_size * page "
    "ELSE page_size END AS expected FROM (SELECT *, unnest(generate_series(0, n - 1)) AS page "
    f"FROM ({_TOTALS}) WHERE n > 0)")
PAGED_API_SCAN_SQL = (
    f"WITH plan AS ({_PLAN}), att AS (SELECT api_version, page, count(*) AS attempts "
    f"FROM api_pages GROUP BY 1, 2), ch AS (SELECT api_version, page, response_id, "
    f"CAST(json_array_length(json_extract(body, '$.Result')) AS BIGINT) AS records FROM ({_CHOSEN})), "
    "pg AS (SELECT coalesce(plan.api_version, att.api_version) AS api_version, "
    "coalesce(plan.page, att.page) AS page, coalesce(att.attempts, 0) AS attempts, "
    "coalesce(plan.expected, 0) AS expected FROM plan FULL JOIN att "
    "ON plan.api_version = att.api_version AND plan.page = att.page) "
    "SELECT pg.api_version, pg.page, pg.attempts, ch.response_id, ch.records, pg.expected, "
    "coalesce(ch.records = pg.expected, false) AS complete, t.total_count FROM pg "
    "LEFT JOIN ch ON ch.api_version = pg.api_version AND ch.page = pg.page "
    f"LEFT JOIN ({_TOTALS}) t ON t.api_version = pg.api_version")
FETCH_ATTEMPT_SUMMARY_SQL = (
    f"WITH a AS ({_OK_ATTEMPTS}), plan AS ({_PLAN}), "
    "p AS (SELECT api_version, page, count(*) AS n, count(*) FILTER (WHERE ok) AS s, "
    "count(*) FILTER (WHERE NOT ok) AS f, count(*) FILTER (WHERE NOT ok AND status = 200 AND NOT coalesce(json_valid(body), false)) AS c, "
    "min(attempt) FILTER (WHERE NOT ok) AS ff, max(attempt) FILTER (WHERE ok) AS ls "
    "FROM a GROUP BY 1, 2), "
    "j AS (SELECT coalesce(p.api_version, plan.api_version) AS api_version, p.*, "
    "plan.page IS NOT NULL AS planned FROM p FULL JOIN plan "
    "ON p.api_version = plan.api_version AND p.page = plan.page) "
    "SELECT api_version, CAST(sum(coalesce(n, 0)) AS BIGINT) AS attempts, "
    "CAST(sum(coalesce(f, 0)) AS BIGINT) AS failed_attempts, "
    "CAST(sum(coalesce(c, 0)) AS BIGINT) AS cut_off, count(*) FILTER (WHERE planned) "
    "AS pages_planned, count(*) FILTER (WHERE planned AND coalesce(s, 0) > 0) AS pages_ok, "
    "count(*) FILTER (WHERE planned AND coalesce(s, 0) = 0) AS pages_missing, "
    "count(*) FILTER (WHERE ff < ls) AS retried_pages, "
    "count(*) FILTER (WHERE coalesce(s, 0) >= 2) AS refetched_pages FROM j GROUP BY 1")
LAND_RELEASE_PARTITIONS_SQL = "SELECT release, count(*) AS rows FROM candidate_events GROUP BY 1"
HISTORY_WITHOUT_REPEATS_SQL = (
    "SELECT api_version, delivered, stored, delivered - stored AS repeats FROM "
    "(SELECT api_version, count(*) AS delivered FROM ged_events GROUP BY 1) JOIN "
    "(SELECT api_version AS v, count(*) AS stored FROM (SELECT DISTINCT * FROM ged_events) GROUP BY 1) "
    "ON api_version IS NOT DISTINCT FROM v")
HISTORY_VERSION_SCAN_SQL = (
    "SELECT id, api_version, page, " + ", ".join(EVENT_COLUMNS)
    + " FROM ged_events WHERE api_version IN ('22.1')")


def _merge_sql() -> str:
    cols = ", ".join(vops.MERGED_COLUMNS)
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in vops.MERGED_COLUMNS
                     if c not in ("id", "api_version", "page"))
    both = (f"SELECT {cols} FROM ged_events UNION ALL SELECT {cols} FROM ({JSON_RECORDS_SQL})")
    cut = ", ".join("substr(" + c + ", 1, 10) AS " + c if c in ("date_start", "date_end") else c
                    for c in vops.MERGED_COLUMNS)
    return (f"SELECT {cols} FROM (SELECT {cut} FROM ({both}) WHERE id IS NOT NULL) "
            "QUALIFY row_number() OVER (PARTITION BY id ORDER BY "
            "TRY_CAST(split_part(api_version, '.', 1) AS BIGINT) DESC NULLS LAST, "
            "TRY_CAST(split_part(api_version, '.', 2) AS BIGINT) DESC NULLS LAST, "
            f"page DESC NULLS LAST, {rest}) = 1")


MERGE_HISTORY_VERSIONS_SQL = _merge_sql()


def _version_changes_sql() -> str:
    from conflictlake.plans.sql import sql_fatalities
    from conflictlake.schema import HISTORY_COLUMNS
    cmp = "to_json({" + ", ".join(f"'{c}': {c}" for c in HISTORY_COLUMNS
                                  if c not in ("api_version", "page")) + "})::VARCHAR"
    side = ("SELECT id, count(*) AS n, min(cmp) AS cmp, min(f) AS f FROM "
            f"(SELECT DISTINCT *, {cmp} AS cmp, {sql_fatalities()} AS f FROM ged_events "
            "WHERE api_version = '{v}') GROUP BY id")
    return (f"SELECT coalesce(o.id, n.id) AS id, CASE WHEN o.n > 1 OR n.n > 1 THEN 'ambiguous' "
            "WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' "
            "WHEN o.cmp = n.cmp THEN 'same' ELSE 'changed' END AS status, "
            "CASE WHEN o.n = 1 THEN o.f END AS old_fatalities, "
            "CASE WHEN n.n = 1 THEN n.f END AS new_fatalities FROM "
            f"({side.replace('{v}', '21.1')}) o FULL JOIN ({side.replace('{v}', '22.1')}) n "
            "ON o.id = n.id")


VERSION_CHANGES_SQL = _version_changes_sql()


def _revision_sql() -> str:
    from conflictlake.plans.sql import sql_fatalities
    one = ("SELECT id, count(*) AS n, min(f) AS f, min(type_of_violence) AS t, "
           "min(country) AS c FROM (SELECT DISTINCT *, {f} AS f FROM ({src}) "
           "WHERE id IS NOT NULL) GROUP BY id HAVING count(*) = 1")
    f = sql_fatalities()
    old = one.format(f=f, src="SELECT * FROM ged_events WHERE api_version = '22.1'")
    new = one.format(f=f, src=JSON_RECORDS_SQL)
    return ("SELECT o.id, o.f AS old_fatalities, n.f AS new_fatalities, n.f - o.f AS delta, "
            "o.t IS DISTINCT FROM n.t AS type_changed, o.c IS DISTINCT FROM n.c AS country_changed "
            f"FROM ({old}) o JOIN ({new}) n ON o.id = n.id")


API_REVISION_DIFF_SQL = _revision_sql()
