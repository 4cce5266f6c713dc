"""Stored API pages: parsing, the page plan, completeness checks, landing and resume.

All bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conflictlake.plans.ingest import land_history, read_history_lake, resume_history
from conflictlake.schema import API_PAGE_SCHEMA

T0 = dt.datetime(2024, 6, 1)


def _record(i: int, **extra) -> dict:
    rec = {"id": i, "year": 2022, "country": f"C{i % 3}", "deaths_a": i % 5,
           "active_year": True, "latitude": 1.5, "date_start": "2022-01-02T00:00:00"}
    rec.update(extra)
    return rec


def _body(total: int, records: list[dict]) -> str:
    return json.dumps({"TotalCount": total, "TotalPages": 0, "Result": records})


def _pages(spark, total: int, size: int, version: str = "24.1", extra=()):
    rows, rid = [], 0
    n_pages = -(-total // size)
    for p in range(n_pages):
        recs = [_record(p * size + k) for k in range(min(size, total - p * size))]
        rid += 1
        rows.append((rid, version, p, size, 1, T0, 200, f"u?page={p}", _body(total, recs)))
    for row in extra:
        rid += 1
        rows.append((rid,) + tuple(row))
    return spark.createDataFrame(rows, API_PAGE_SCHEMA)


def test_landing_fails_naming_missing_and_short_pages(spark, scratch):
    good = _pages(spark, 25, 10)
    short = good.withColumn("body", F.when(F.col("page") == 1, F.lit(
        _body(25, [_record(1)]))).otherwise(F.col("body")))
    with pytest.raises(ValueError, match="page 1: 1 of 10 records"):
        land_history(short, f"{scratch}/lake", "24.1")
    missing = good.filter("page <> 2")
    with pytest.raises(ValueError, match="page 2: no response"):
        land_history(missing, f"{scratch}/lake2", "24.1")


def test_rerun_replaces_one_version_and_keeps_text_versions(spark, scratch):
    lake = f"{scratch}/lake"
    land_history(_pages(spark, 25, 10, "22.10"), lake, "22.10")
    land_history(_pages(spark, 12, 10, "22.9"), lake, "22.9")
    land_history(_pages(spark, 25, 10, "22.10"), lake, "22.10")
    rows = read_history_lake(spark, lake)
    counts = {r["api_version"]: r["n"] for r in
              rows.groupBy("api_version").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"22.10": 25, "22.9": 12}


def test_resume_without_any_response_fails(spark, scratch):
    rows = [("24.1", 0, 10, 1, T0, 503, "u", "<html>Service Unavailable</html>")]
    pages = spark.createDataFrame([(1,) + r for r in rows], API_PAGE_SCHEMA)
    with pytest.raises(ValueError, match="no successful response"):
        resume_history(pages, f"{scratch}/lake", "24.1")


def test_a_shorter_release_replaces_a_longer_one(spark, scratch):
    land_history(_pages(spark, 30, 10, version="23.1"), scratch, "23.1")
    land_history(_pages(spark, 25, 10), scratch)
    land_history(_pages(spark, 15, 10), scratch)
    rows = read_history_lake(spark, scratch)
    counts = {r["api_version"]: r["count"] for r in rows.groupBy("api_version").count().collect()}
    assert counts == {"23.1": 30, "24.1": 15}
    resume_history(_pages(spark, 28, 10), scratch)
    assert read_history_lake(spark, scratch).filter("api_version = '24.1'").count() == 28
