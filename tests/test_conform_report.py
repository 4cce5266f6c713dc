"""Lenient casts, schema conformance and the report on hand-built rows.

The countries, conflicts and counts here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from conflictlake.functions.casts import text_to_bigint, text_to_boolean, text_to_double
from conflictlake.operators.conform import conform, project_events, union_conformed
from conflictlake.operators.report import conflict_report, fatalities_total, reconcile
from conflictlake.schema import EVENT_COLUMNS, HISTORY_SCHEMA


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = [" 3 ", "3.0", "-3.7", "x", "", "+4", ".5", "3.", "-", "NA", None,
                  "99999999999999999999", "1e3", "0.9"]
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(text_to_bigint("v")).collect()]
        assert got == [3, 3, -3, None, None, 4, None, 3, None, None, None, None, None, 0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_decimal_and_boolean_text(spark):
    df = spark.createDataFrame([(" 1.5 ", "True"), ("-2e3", " no "), ("NaN", "1"),
                                (".25", "maybe"), ("x", None)], "d string, b string")
    rows = df.select(text_to_double("d"), text_to_boolean("b")).collect()
    assert [r[0] for r in rows] == [1.5, -2000.0, None, 0.25, None]
    assert [r[1] for r in rows] == [True, False, True, None, None]


def _history(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(HISTORY_SCHEMA.names)
        d.update(r)
        full.append(tuple(d[n] for n in HISTORY_SCHEMA.names))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def _hand_worked(spark):
    hist = _history(spark, [
        dict(id=1, country="Aland", year=2020, conflict_name="North", type_of_violence=1,
             deaths_a=2, deaths_b=3, deaths_civilians=1, deaths_unknown=0),
        dict(id=1, country="Aland", year=2020, conflict_name="North", type_of_violence=1,
             deaths_a=2, deaths_b=3, deaths_civilians=1, deaths_unknown=0),
        dict(id=2, country="Aland", year=2021, conflict_name="North", type_of_violence=1,
             deaths_a=1, deaths_b=None, deaths_civilians=0, deaths_unknown=4),
        dict(id=3, country="Borea", year=2021, conflict_name="River", type_of_violence=2,
             deaths_a=5, deaths_b=0, deaths_civilians=None, deaths_unknown=None),
        dict(id=4, country=None, year=None, conflict_name="Coast", type_of_violence=None,
             deaths_a=0, deaths_b=0, deaths_civilians=7, deaths_unknown=0),
    ])
    schema = ("Country string, YEAR string, conflict_name string, type_of_violence string, "
              "deaths_a string, deaths_b string, deaths_civilians string, review_status string")
    cand = spark.createDataFrame([
        ("Aland", "2021", "North", "1", "3.0", "2", "x", "open"),
        ("Borea", "2022", "River", "3", "0", "0", "9.7", "open"),
        ("Borea", "2022", "River", "4", "1", "1", "0", "done"),
    ], schema)
    return hist, cand


def test_report_hand_worked(spark):
    hist, cand = _hand_worked(spark)
    got = [tuple(r) for r in conflict_report(hist, cand).collect()]
    assert got == [
        ("Borea", 2022, "River", "4", None, 0, 1, 1),
        ("Borea", 2022, "River", "one-sided", None, 9, 0, 0),
        ("Aland", 2021, "North", "state-based", 4, 0, 4, 2),
        ("Borea", 2021, "River", "non-state", None, None, 5, 0),
        ("Aland", 2020, "North", "state-based", 0, 2, 4, 6),
        (None, None, "Coast", None, 0, 7, 0, 0),
    ]


def test_report_totals_equal_event_totals(spark):
    hist, cand = _hand_worked(spark)
    events = project_events(union_conformed(hist, cand))
    report = conflict_report(hist, cand)
    assert all(r["matches"] for r in reconcile(events, report).collect())
    total = fatalities_total(report).first()
    assert total["report_rows"] == 6 and total["fatalities"] == 29 + 16


def test_conform_names_types_order(spark):
    hist, cand = _hand_worked(spark)
    out = conform(cand, HISTORY_SCHEMA)
    assert out.schema == HISTORY_SCHEMA
    rows = out.select("country", "year", "source_original", "deaths_b", "deaths_civilians").collect()
    assert tuple(rows[0]) == ("Aland", 2021, None, 2, None)
    assert "review_status" not in out.columns


def test_conform_is_idempotent(spark):
    hist, _ = _hand_worked(spark)
    again = conform(hist, HISTORY_SCHEMA)
    assert again.schema == hist.schema
    assert again.subtract(hist).count() == 0 and hist.subtract(again).count() == 0


def test_conform_rejects_names_equal_ignoring_case(spark):
    df = spark.createDataFrame([(1, 2)], "year long, YEAR long")
    with pytest.raises(ValueError, match="differ only in case"):
        conform(df, HISTORY_SCHEMA)


def test_union_counts_add_and_projection_checks(spark):
    hist, cand = _hand_worked(spark)
    events = project_events(union_conformed(hist, cand))
    assert events.columns == EVENT_COLUMNS
    assert events.count() == hist.count() + cand.count()
    with pytest.raises(ValueError, match="region"):
        project_events(hist.drop("region"))


def test_conform_target_types_beyond_text(spark):
    target = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("d", T.DateType()),
                           T.StructField("x", T.DecimalType(10, 2))])
    df = spark.createDataFrame([Row(N="7.9", D="2021-02-03", X="1.239"),
                                Row(N="q", D="2021-02-30", X="z")])
    rows = conform(df, target).collect()
    assert rows[0]["n"] == 7 and str(rows[0]["d"]) == "2021-02-03"
    assert rows[1]["n"] is None and rows[1]["d"] is None and rows[1]["x"] is None


def test_release_folders_with_different_types_combine(spark, scratch):
    from conflictlake.sources.tables import read_each
    from conflictlake.operators.conform import union_conformed
    hist, _ = _hand_worked(spark)
    spark.createDataFrame([("Aland", 2021, 3)], "Country string, YEAR long, deaths_a long") \
        .write.parquet(f"{scratch}/23_1")
    spark.createDataFrame([("Aland", 2021.0, 2.7)], "Country string, YEAR double, deaths_a double") \
        .write.parquet(f"{scratch}/23_2")
    parts = read_each(spark, [f"{scratch}/23_1", f"{scratch}/23_2"])
    events = union_conformed(hist, *parts)
    rows = events.filter("id IS NULL").select("country", "year", "deaths_a").collect()
    assert sorted(tuple(r) for r in rows) == [("Aland", 2021, 2), ("Aland", 2021, 3)]
