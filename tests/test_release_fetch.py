"""Downloading release files with file:// URLs, then landing them.

The CSV files are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from conflictlake.plans.ingest import land_releases, read_release_lake
from conflictlake.sources.release_fetch import download_releases, release_files


def test_file_names_follow_the_release_pattern():
    assert release_files(23, [1, 2]) == [("23_1", "GEDEvent_v23_0_1.csv"),
                                         ("23_2", "GEDEvent_v23_0_2.csv")]
    assert release_files(23) == release_files(23, []) == [("23_full", "GEDEvent_v23_01_23_12.csv")]


def test_download_and_land(spark, scratch):
    os.makedirs(f"{scratch}/site")
    with open(f"{scratch}/site/GEDEvent_v24_0_7.csv", "w", newline="") as f:
        f.write('id,YEAR,Country\r\n1,2024,"A, B"\r\n2,2024,C\r\n')
    with open(f"{scratch}/site/GEDEvent_v24_0_8.csv", "w") as f:
        f.write("country,id\nD,3\n")
    files = download_releases(spark, f"file://{scratch}/site/", 24, [7, 8])
    assert sorted(r["release"] for r in files.collect()) == ["24_7", "24_8"]
    land_releases(files, f"{scratch}/lake")
    rows = sorted((r["id"], r["country"], r["release"])
                  for r in read_release_lake(spark, f"{scratch}/lake").collect())
    assert rows == [("1", "A, B", "24_7"), ("2", "C", "24_7"), ("3", "D", "24_8")]


def test_missing_file_fails_by_name(spark, scratch):
    with pytest.raises(Exception, match="GEDEvent_v24_0_9.csv"):
        download_releases(spark, f"file://{scratch}/", 24, [9]).collect()
