"""Version merge idempotence and change classification on hand-built rows.

The hand-built event rows are made up for the tests.
"""

from __future__ import annotations

from conflictlake.operators.versions import merge_versions, version_changes
from conflictlake.schema import HISTORY_SCHEMA


def _rows(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(HISTORY_SCHEMA.names)
        d.update(r)
        full.append(tuple(d[n] for n in HISTORY_SCHEMA.names))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_numeric_version_order_and_page_ties(spark):
    rows = _rows(spark, [
        dict(id=1, api_version="22.9", page=0, deaths_a=1, date_start="2020-01-01T00:00:00"),
        dict(id=1, api_version="22.10", page=0, deaths_a=2),
        dict(id=2, api_version="22.1", page=3, deaths_a=5),
        dict(id=2, api_version="22.1", page=7, deaths_a=6),
        dict(id=None, api_version="99.9", page=0, deaths_a=9),
    ])
    got = {r["id"]: (r["api_version"], r["page"], r["deaths_a"])
           for r in merge_versions(rows, rows.limit(0)).collect()}
    assert got == {1: ("22.10", 0, 2), 2: ("22.1", 7, 6)}


def test_version_change_statuses(spark):
    rows = _rows(spark, [
        dict(id=1, api_version="21.1", page=0, deaths_a=1),
        dict(id=1, api_version="22.1", page=4, deaths_a=1),
        dict(id=2, api_version="21.1", page=0, deaths_a=1),
        dict(id=2, api_version="22.1", page=0, deaths_a=3),
        dict(id=3, api_version="21.1", page=0, deaths_b=2),
        dict(id=4, api_version="22.1", page=0, deaths_civilians=4),
        dict(id=5, api_version="22.1", page=0, deaths_a=1),
        dict(id=5, api_version="22.1", page=0, deaths_a=2),
        dict(id=6, api_version="21.1", page=0, country=None),
        dict(id=6, api_version="21.1", page=0, country=None),
        dict(id=6, api_version="22.1", page=1, country=None),
    ])
    got = {r["id"]: (r["status"], r["old_fatalities"], r["new_fatalities"])
           for r in version_changes(rows, "21.1", "22.1").collect()}
    assert got == {1: ("same", 1, 1), 2: ("changed", 1, 3), 3: ("removed", 2, None),
                   4: ("added", None, 4), 5: ("ambiguous", None, None), 6: ("same", 0, 0)}
