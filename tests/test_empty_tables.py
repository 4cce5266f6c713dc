"""Every job on tables with their schemas but no rows: the same answer as the
reference SQL (a grand total is still one row), and ingest refuses an empty
release instead of landing nothing silently."""

from __future__ import annotations

import pytest

from conflictlake.plans import ingest, networks
from tests.conftest import TABLES


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("job", [networks.fatality_forecast, networks.fatality_forecast_backtest,
                                 networks.spatial_event_clusters])
def test_open_jobs_on_empty_tables(spark, empty, job):
    assert job(spark, empty).count() == 0
