"""Property checks: lenient conversion against a plain-Python statement of
the rule, and landing that does not depend on the page size.

Generated strings and page files are made up for the tests.
"""

from __future__ import annotations

import json
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from conflictlake.functions.casts import text_to_bigint, text_to_boolean
from conflictlake.plans.ingest import land_history, read_history_lake
from conflictlake.sources.api_fetch import fetch_pages

_INT = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\r\f\v]*$")


def _bigint(text):
    if text is None:
        return None
    m = _INT.match(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**63 <= value < 2**63 else None


def _boolean(text):
    if text is None:
        return None
    word = text.strip(" \t\n\r\f\v").lower()
    return True if word in ("1", "true", "t", "yes", "y") else (
        False if word in ("0", "false", "f", "no", "n") else None)


TEXT = st.one_of(st.none(), st.text(alphabet=" +-.0123456789eExTtrRuUfFaAlsSyYnN\t", max_size=8),
                 st.integers(-10**20, 10**20).map(str))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=300))
def test_lenient_integer_and_boolean_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(text_to_bigint("v").alias("i"), text_to_boolean("v").alias("b")).collect()
    assert [r["i"] for r in rows] == [_bigint(v) for v in values]
    assert [r["b"] for r in rows] == [_boolean(v) for v in values]


def _site(folder, total, sizes):
    os.makedirs(folder, exist_ok=True)
    recs = [{"id": i, "year": 2000 + i % 20, "deaths_a": i % 7} for i in range(total)]
    for size in set(sizes) | {1}:
        for p in range(max(1, -(-total // size))):
            with open(f"{folder}/p-{size}-{p}.json", "w") as f:
                json.dump({"TotalCount": total, "Result": recs[p * size:(p + 1) * size]}, f)


def test_page_size_does_not_change_the_landed_records(spark, scratch):
    sizes = [3, 7, 10, 31]
    _site(f"{scratch}/site", 31, sizes)
    url = "file://" + scratch + "/site/p-{page_size}-{page}.json"
    landed = []
    for size in sizes:
        lake = f"{scratch}/lake-{size}"
        land_history(fetch_pages(spark, url, "9.9", page_size=size), lake, "9.9")
        rows = read_history_lake(spark, lake).select("id", "year", "deaths_a").collect()
        landed.append(sorted(tuple(r) for r in rows))
    assert all(rows == landed[0] for rows in landed) and len(landed[0]) == 31
