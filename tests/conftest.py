"""Shared fixtures: one local Spark session, the test table folders, and a
comparison of a job's rows with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["ged_events", "candidate_events", "api_pages", "release_csv"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("conflictlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, float) and isinstance(y, float) and math.isclose(
                x, y, rel_tol=1e-9, abs_tol=1e-9):
            continue
        return False
    return True


def _key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def assert_same_rows(df, sql: str, tables: str) -> None:
    """The job's rows equal the SQL's rows as a multiset (floats to 1e-9)."""
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in duck(tables).execute(sql).fetchall()),
                 key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"first differences: {bad[:3]}"
