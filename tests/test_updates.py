"""Fetching, mirroring, confirming and publishing again. All events and responses here are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from conflictlake.operators import current, matching, places


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("max_days,max_km", [(0, 1.0), (7, 50.0), (3, 3000.0), (400, 30_000.0)])
def test_nearest_matches_equal_all_pairs(spark, max_days, max_km):
    rng = random.Random(5)
    spots = [(0.0, 0.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.8), (10.0, -179.9), (90.0, 10.0), (89.9, -170.0), (-90.0, 0.0)]
    spots += [(10 + i * 0.4491576, 20.0) for i in range(4)] + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(8)]

    def events(n, first):
        return [(first + i, rng.choice([1, 2]), rng.randrange(30), *rng.choice(spots)) for i in range(n)]

    left, right = events(80, 0), events(120, 1000)
    schema = "key long, dyad long, day int, lat double, lon double"
    got = {r["key"]: (r["match"], r["days"], r["km"]) for r in matching.nearest_matches(
        spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), max_days, max_km).collect()}
    want = {}
    for a in left:
        near = [(abs(a[2] - b[2]), _km(*a[3:], *b[3:]), b[0]) for b in right if a[1] == b[1]]
        near = [x for x in near if x[0] <= max_days and x[1] <= max_km]
        if near:
            want[a[0]] = min(near)
    assert got.keys() == want.keys()
    for key, (days, km, _) in want.items():
        assert got[key][1] == days and math.isclose(got[key][2], km, abs_tol=1e-6)


def test_nearest_matches_broadcast_no_events(spark, scratch, capsys):
    spark.createDataFrame([(1, 1, 3, 10.0, 20.0)], "key long, dyad long, day int, lat double, lon double").write.parquet(f"{scratch}/events")
    events = spark.read.parquet(f"{scratch}/events")  # small files, as those of compressed text are
    matching.nearest_matches(events, events, 7, 50.0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


STATE = "id long, release string, year long, type_of_violence long, conflict_name string, country string, region string, " \
        "date_start string, date_end string, deaths_a long, deaths_b long, deaths_civilians long, deaths_unknown long"


def _state(i, release, year=2022, deaths=1, day="2022-05-04", conflict="X"):
    return (i, release, year, 1, conflict, "C", "R", day, day, deaths, None, None, None)


def test_current_events_take_the_latest_release(spark):
    official = [_state(1, "22.9", 2021), _state(1, "22.10", 2021, 2), _state(1, "22.10", 2021, 3), _state(1, "22.10", 2021, 3),
                _state(2, "22.9", 2022)]
    candidates = [_state(7, "22_12"), _state(8, "22_full"), _state(9, "23_9", 2023), _state(9, "23_10", 2023, 5),
                  _state(10, "23_12", 2023), _state(10, "23_full", 2023, 6)]
    rows = current.current_events(spark.createDataFrame(official, STATE), spark.createDataFrame(candidates, STATE))
    assert sorted((r["id"], r["source"], r["release"], r["deaths_a"]) for r in rows.collect()) == [
        (1, "official", "22.10", 2), (1, "official", "22.10", 3), (2, "official", "22.9", 1),
        (9, "candidate", "23_10", 5), (10, "candidate", "23_full", 6)]


def test_revision_history_ends_a_run_where_a_state_is_missing(spark):
    rows = [_state(1, v) for v in ("21.1", "22.9", "22.10", "24.1")] + [_state(1, "23.1", deaths=2), _state(2, "23.1")]
    got = current.revision_history(spark.createDataFrame(rows, STATE))
    assert sorted((r["id"], r["first_release"], r["last_release"], r["deaths_a"]) for r in got.collect()) == [
        (1, "21.1", "22.10", 1), (1, "23.1", "23.1", 2), (1, "24.1", "24.1", 1), (2, "23.1", "23.1", 1)]


def test_escalation_needs_a_month_above_the_year_before(spark):
    rows = [_state(1, "1.1", deaths=5, day="2022-05-04", conflict="up"), _state(2, "1.1", deaths=4, day="2021-05-31", conflict="up"),
            _state(3, "1.1", deaths=9, day="2021-04-30", conflict="up"), _state(4, "1.1", deaths=5, conflict="equal"),
            _state(5, "1.1", deaths=5, day="2022-01-01", conflict="equal"), _state(6, "1.1", deaths=0, conflict="none"),
            _state(7, "1.1", deaths=3, day="2022-02-30", conflict="no date"), _state(8, "1.1", deaths=1, conflict="new")]
    events = spark.createDataFrame(rows, STATE)
    got = sorted(map(tuple, current.escalating_conflicts(events).collect()))
    assert got == [("new", "2022-05", 1, 1, 0), ("up", "2022-05", 1, 5, 4)]
    assert [r["conflict_name"] for r in current.escalating_conflicts(events, "2022-01").collect()] == ["equal"]


def test_busiest_spot_breaks_ties_to_the_south_west(spark):
    points = [(90.0, 180.0), (-10.0, 5.0), (-10.0, 4.9), (0.0, 0.0), (0.0, 0.0), (95.0, 1.0)]
    events = spark.createDataFrame(points, "latitude double, longitude double")
    assert places.busiest_spot(events) == (-9.75, 4.75)
    assert places.busiest_spot(events.filter("latitude = 90")) == (89.75, 179.75)
    assert places.busiest_spot(events.limit(0)) is None
