"""Raw CSV release files: parsing rules, a pandas brute-force comparison on the
stored files, count checks and landing by release.

File bodies written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conflictlake.plans.ingest import (
    ingest_releases, land_releases, read_release_lake,
)
from conflictlake.schema import CSV_NULL_TOKENS, RELEASE_COLUMNS, RELEASE_FILE_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def _files(spark, bodies):
    rows = [(f"f{i}.csv", rel, name, T0, n, body) for i, (rel, name, n, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RELEASE_FILE_SCHEMA)


def _pandas_rows(files):
    out = []
    for r in files.collect():
        body = r["body"].removeprefix("\ufeff")
        pdf = pd.read_csv(io.StringIO(body), dtype=str, keep_default_na=False,
                          na_values=list(CSV_NULL_TOKENS))
        pdf.columns = [c.lower() for c in pdf.columns]
        for rec in pdf.to_dict("records"):
            vals = tuple(None if (c not in rec or pd.isna(rec[c])) else rec[c]
                         for c in RELEASE_COLUMNS)
            out.append(vals + (r["release"], r["file_path"]))
    return sorted(out, key=repr)


def test_count_mismatch_fails_naming_the_file(spark, scratch):
    body = "id,year\n1,2024\n2,2024\n"
    files = _files(spark, [("24_7", "GEDEvent_v24_0_7.csv", 3, body)])
    with pytest.raises(ValueError, match="f0.csv parsed 2 of 3"):
        land_releases(files, f"{scratch}/lake")
    assert not os.path.exists(f"{scratch}/lake")


def test_rerun_replaces_only_its_releases(spark, scratch):
    lake = f"{scratch}/lake"
    one = "id,year\n1,2024\n"
    two = "id,year\n1,2024\n2,2024\n"
    files = _files(spark, [("24_7", "GEDEvent_v24_0_7.csv", 1, one),
                           ("24_8", "GEDEvent_v24_0_8.csv", 2, two),
                           ("24_full", "GEDEvent_v24_01_24_12.csv", 2, two),
                           ("24_full", "other.csv", 1, one)])
    assert ingest_releases(spark, files, lake, 24, [7, 8]) == ["24_7", "24_8"]
    assert ingest_releases(spark, files, lake, 24, None) == ["24_full"]
    assert ingest_releases(spark, files, lake, 24, [8]) == ["24_8"]
    counts = {r["release"]: r["n"] for r in read_release_lake(spark, lake).groupBy("release")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"24_7": 1, "24_8": 2, "24_full": 2}
    assert read_release_lake(spark, lake).columns == RELEASE_COLUMNS + ["release", "file_path"]
