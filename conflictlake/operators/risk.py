"""The risk that a place sees violence in a year, from how often and how lately it did before.

Each place and year falls into a class by the active years before it. A class's
risk is how often its members of earlier years were active, drawn towards the
overall rate where there were few. Nothing of the year itself or later is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Earlier years from which the risk of a class is learned.
LEARNED_YEARS = 12
#: Years looked back on: the last few, and those before them.
RECENT, PAST = 5, 20
#: Members at the overall rate that each class is given to begin with.
PRIOR = 10


def yearly_risk(active: DataFrame, key: str, year: int) -> DataFrame:
    """(key, risk) for each key active before ``year``; ``active`` has one row for each key and active year."""
    before = active.filter(F.col("year") < year).select(key, "year").distinct()
    first = F.greatest(F.col("first") + 1, F.lit(year - LEARNED_YEARS))
    places = (before.groupBy(key).agg(F.min("year").alias("first"))
              .select(key, F.explode(F.sequence(first, F.lit(year).cast("bigint"))).alias("at")))
    reach = F.sequence(F.col("year") + 1, F.least(F.col("year") + PAST, F.lit(year)))
    gap = F.col("at") - F.col("year")
    seen = before.select(key, "year", F.explode(reach).alias("at")).groupBy(key, "at").agg(
        F.min(gap).alias("gap"), F.count_if(gap <= RECENT).alias("recent"), F.count_if(gap > RECENT).alias("past"))
    classes = ["gap", "recent", "past"]
    rows = places.join(seen, [key, "at"], "left").select(
        key, "at", F.least(F.coalesce("gap", F.lit(PAST)), F.lit(RECENT + 1)).alias("gap"),
        F.coalesce("recent", F.lit(0)).alias("recent"), F.floor(F.coalesce("past", F.lit(0)) / 4).alias("past"))
    learned = rows.filter(F.col("at") < year).join(
        before.select(key, F.col("year").alias("at"), F.lit(1).alias("hit")), [key, "at"], "left")
    overall = learned.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(0.5)).alias("rate"))
    rates = learned.groupBy(*classes).agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits"))
    # There are at most a few dozen classes.
    return (rows.filter(F.col("at") == year).join(F.broadcast(rates), classes, "left").crossJoin(F.broadcast(overall))
            .select(key, ((F.coalesce("hits", F.lit(0)) + PRIOR * F.col("rate"))
                          / (F.coalesce("n", F.lit(0)) + PRIOR)).alias("risk")))
