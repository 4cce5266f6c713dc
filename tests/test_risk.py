"""The risk map predicts years it has not seen, better than one rate for all cells."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conflictlake.operators.risk import yearly_risk
from conflictlake.plans.history import cell_violence_risk
from tests.conftest import data_dir


def test_risk_beats_the_overall_rate(spark):
    rows = cell_violence_risk(spark, os.path.join(data_dir(), "sf0.1")).collect()
    share = sum(r["happened"] for r in rows) / len(rows)
    assert sum(r["happened"] for r in rows) >= 100 and all(0 <= r["risk"] <= 1 for r in rows)
    error = sum((r["risk"] - r["happened"]) ** 2 for r in rows) / len(rows)
    assert error < share * (1 - share)


def test_later_years_change_no_risk(spark):
    active = spark.createDataFrame([(c, y) for c in range(9) for y in range(1990, 2012) if (c * y) % (c + 2) < 2], "cell long, year long")
    whole = sorted(map(tuple, yearly_risk(active, "cell", 2005).collect()))
    assert whole == sorted(map(tuple, yearly_risk(active.filter(F.col("year") < 2005), "cell", 2005).collect()))
    assert [c for c, _ in whole] == sorted({r["cell"] for r in active.filter("year < 2005").collect()})
    assert yearly_risk(active.limit(0), "cell", 2005).collect() == []
