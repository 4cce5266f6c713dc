"""Graph components, hotspot clusters, quantiles and forecasts against
brute-force versions and held-out data; plan checks for the report."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from conflictlake.operators import forecast as fc
from conflictlake.operators.graph import connected_components
from conflictlake.operators.history import exact_quantiles
from conflictlake.operators.spatial import cluster_events
from conflictlake.plans import history, networks, report
from conflictlake.sources.tables import read_table


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(200))
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(120)]
    edges += [(i, i + 1) for i in range(300, 340)]
    nodes += list(range(300, 341))
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(
        df, spark.createDataFrame([(n,) for n in nodes], "id long")).collect()}
    assert got == _components(nodes, edges)


def test_hotspot_clusters_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        lat, lon = rnd.uniform(0, 4), rnd.uniform(10, 14)
        day = f"2020-{rnd.randrange(1, 4):02d}-{rnd.randrange(1, 28):02d}"
        rows.append((i, lat, lon, day, 1, 0, 0, 0))
    rows.append((999, 95.0, 0.0, "2020-01-01", 1, 0, 0, 0))
    ev = spark.createDataFrame(rows, "id long, latitude double, longitude double, "
                               "date_start string, deaths_a long, deaths_b long, "
                               "deaths_civilians long, deaths_unknown long")
    got = {r["id"]: r["cluster"] for r in cluster_events(ev, 0.5, 30, 3).collect()}
    cells = defaultdict(list)
    for r in rows:
        if abs(r[1]) > 90:
            continue
        days = (np.datetime64(r[3]) - np.datetime64("1970-01-01")).astype(int)
        cells[(int(np.floor(r[1] / 0.5)), int(np.floor(r[2] / 0.5)), int(days // 30))].append(r[0])
    dense = [c for c, ids in cells.items() if len(ids) >= 3]
    dset = set(dense)
    edges = [(a, tuple(x + d for x, d in zip(a, off))) for a in dense
             for off in product((-1, 0, 1), repeat=3)
             if tuple(x + d for x, d in zip(a, off)) in dset and off != (0, 0, 0)]
    comp = _components(dense, edges)
    expect = {i: comp[c] for c in dense for i in cells[c]}
    assert {k: (v["lat_i"], v["lon_i"], v["t_i"]) for k, v in got.items()} == expect


def test_exact_quantiles_match_numpy_definition(spark):
    rnd = random.Random(3)
    data = [(rnd.choice([1, 2, None]), int(rnd.paretovariate(1.2))) for _ in range(3000)]
    df = spark.createDataFrame(data, "k long, v long")
    got = {r["k"]: r for r in exact_quantiles(df, "k", "v", {"median": 0.5, "p90": 0.9}).collect()}
    for k in (1, 2, None):
        vals = np.sort([v for kk, v in data if kk == k])
        n = len(vals)
        for name, q in (("median", 0.5), ("p90", 0.9)):
            expect = next(v for v in vals if np.sum(vals <= v) * 10 >= n * q * 10)
            assert got[k][name] == expect
        assert got[k]["events"] == n and got[k]["max"] == vals[-1]


def test_approximate_quantiles_within_rank_error(spark, odd):
    exact = {r["type_of_violence"]: r for r in history.event_fatality_quantiles(spark, odd).collect()}
    approx = {r["type_of_violence"]: r for r in
              history.approx_event_fatality_quantiles(spark, odd).collect()}
    ev = history._with_fat(spark, odd, ["type_of_violence"])
    values = defaultdict(list)
    for r in ev.select("type_of_violence", "fatalities").collect():
        values[r[0]].append(r[1])
    for k, r in approx.items():
        vals = np.array(values[k])
        n = len(vals)
        assert r["events"] == exact[k]["events"] and r["max"] == exact[k]["max"]
        for name, q in (("median", 0.5), ("p90", 0.9)):
            rank = np.sum(vals <= r[name])
            assert abs(rank - q * n) <= 0.01 * n + 1 or exact[k][name] == r[name]


def test_approximate_distinct_conflicts_within_error(spark, odd):
    ev = history._events(spark, odd, ["country", "conflict_new_id"])
    exact = {r[0]: r[1] for r in ev.groupBy("country").agg(
        F.count_distinct("conflict_new_id")).collect()}
    for r in history.approx_distinct_conflicts_by_country(spark, odd).collect():
        e = exact[r["country"]]
        assert abs(r["conflicts"] - e) <= max(1, 0.05 * e)


def test_forecast_beats_baselines_on_held_out_years(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    yearly = networks.country_year_fatalities(spark, tables).persist()
    errors = defaultdict(list)
    for year in range(2012, 2022):
        for r in fc.backtest(yearly, "country", year).collect():
            errors["model"].append(abs(r["forecast"] - r["actual"]))
            errors["last"].append(abs((r["last_value"] or 0) - r["actual"]))
            errors["mean"].append(abs(r["recent_mean"] - r["actual"]))
    yearly.unpersist()
    mae = {k: float(np.mean(v)) for k, v in errors.items()}
    assert mae["model"] < mae["last"] and mae["model"] < mae["mean"]


def test_rolling_backtest_equals_one_backtest_per_year(spark, sf0001):
    yearly = networks.country_year_fatalities(spark, sf0001).persist()
    rolled = {r["year"]: r for r in fc.rolling_backtest(yearly, "country").collect()}
    for year in (2005, 2013, 2021):
        one = fc.backtest(yearly, "country", year).collect()
        errors = [abs(r["forecast"] - r["actual"]) for r in one]
        assert rolled[year]["scored"] == len(one)
        assert abs(rolled[year]["mae_forecast"] - float(np.mean(errors))) < 1e-9
    yearly.unpersist()


def test_report_plan_prunes_columns_and_stays_in_the_jvm(spark, sf0001):
    plan = report.report_frame(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 2 and all(len(cols.split(",")) == 8 for cols in scans)
    assert len(read_table(spark, sf0001, "ged_events").columns) > 40
    assert plan.count("partial_sum") == 4


def test_history_jobs_push_the_version_filter_to_the_scan(spark, sf0001):
    for job in (history.events_per_year_by_type, history.monthly_event_counts,
                history.conflicts_active_per_country_year):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(api_version,22.1)" in plan
        assert "Python" not in plan


def test_hotspot_summary_rolls_up_clustered_events(spark, odd):
    from conflictlake.operators.history import history_events
    from conflictlake.operators.spatial import cluster_events, hotspots
    ev = history_events(read_table(spark, odd, "ged_events"),
                        ["id", "latitude", "longitude", "date_start", "deaths_a", "deaths_b",
                         "deaths_civilians", "deaths_unknown"]).persist()
    per_event = cluster_events(ev, 1.0, 60, 2).collect()
    summary = {r["cluster_id"]: r for r in hotspots(ev, 1.0, 60, 2).collect()}
    groups = defaultdict(list)
    for r in per_event:
        c = r["cluster"]
        groups[f"{c['lat_i']}:{c['lon_i']}:{c['t_i']}"].append(r)
    assert set(groups) == set(summary) and groups
    for key, rows in groups.items():
        s = summary[key]
        assert s["events"] == len(rows)
        assert s["cells"] == len({tuple(r["cell"]) for r in rows})
        assert s["fatalities"] == sum(sum(r[c] or 0 for c in ("deaths_a", "deaths_b",
                                                          "deaths_civilians", "deaths_unknown"))
                                      for r in rows)
        assert s["first_day"] == min(r["date_start"] for r in rows)
        assert s["max_latitude"] == max(r["latitude"] for r in rows)
    ev.unpersist()


def test_forecast_has_one_row_for_each_country_and_whole_years(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = networks.country_year_fatalities(spark, tables).collect()
    keys = [(r["country"].strip().lower(), r["year"]) for r in rows]
    assert len(keys) == len(set(keys)) and max(r["year"] for r in rows) == 2023
