"""Fetching a paged API with file:// URLs: planning, retries and landing.

The page files are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from conflictlake.plans.ingest import land_history, read_history_lake
from conflictlake.sources.api_fetch import fetch_pages


def _write(folder, total, size, skip=()):
    os.makedirs(folder, exist_ok=True)
    recs = [{"id": i, "year": 2020, "deaths_a": 1} for i in range(total)]
    with open(f"{folder}/v-1-0.json", "w") as f:
        json.dump({"TotalCount": total, "Result": recs[:1]}, f)
    for p in range(-(-total // size)):
        if p in skip:
            continue
        with open(f"{folder}/v-{size}-{p}.json", "w") as f:
            json.dump({"TotalCount": total, "Result": recs[p * size:(p + 1) * size]}, f)


def test_fetch_plans_by_ceiling_and_lands_every_record(spark, scratch):
    _write(f"{scratch}/api", 25, 10)
    url = "file://" + scratch + "/api/v-{page_size}-{page}.json"
    pages = fetch_pages(spark, url, "9.1", page_size=10, partitions=2)
    assert sorted(r["page"] for r in pages.collect()) == [0, 1, 2]
    land_history(pages, f"{scratch}/lake", "9.1")
    assert read_history_lake(spark, f"{scratch}/lake").count() == 25


def test_missing_page_is_retried_then_fails_by_name(spark, scratch):
    _write(f"{scratch}/api", 25, 10, skip={1})
    url = "file://" + scratch + "/api/v-{page_size}-{page}.json"
    pages = fetch_pages(spark, url, "9.1", page_size=10, retries=2)
    assert sorted(r["attempt"] for r in pages.collect() if r["page"] == 1) == [1, 2, 3]
    with pytest.raises(ValueError, match="page 1: no response"):
        land_history(pages, f"{scratch}/lake", "9.1")
