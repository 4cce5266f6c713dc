"""One event table from official and candidate releases, and what follows from it.

Every record names its release. Which release holds an event now, and how long
a state lasted, are aggregates over ids and releases: no step gathers an
event's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflictlake.functions.events import fatalities, iso_date, release_order, version_order
from conflictlake.operators.conform import conform
from conflictlake.schema import DEATHS, HISTORY_FIELDS

# What an event says of itself; two records with equal values are the same state.
STATE_COLUMNS = ["year", "type_of_violence", "conflict_name", "country", "region", "date_start", "date_end", *DEATHS]
CURRENT_COLUMNS = ["id", "source", "release", *STATE_COLUMNS]
_STATE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in HISTORY_FIELDS if n in ["id", *STATE_COLUMNS]])


def states(records: DataFrame, release: Column) -> DataFrame:
    """(id, release, state) of every record with an id; times are cut from dates."""
    named = conform(records.withColumn("__release", release),
                    T.StructType([*_STATE_SCHEMA, T.StructField("__release", T.StringType())]))
    return named.filter(F.col("id").isNotNull()).withColumns(
        {c: F.substring(c, 1, 10) for c in ("date_start", "date_end")}).withColumnRenamed("__release", "release")


def latest_states(rows: DataFrame, order: Column) -> DataFrame:
    """The distinct states of each id in its latest release."""
    rows = rows.distinct()
    latest = rows.groupBy(F.col("id").alias("_id")).agg(F.max(F.struct(order.alias("o"), "release")).alias("_latest"))
    return rows.join(latest, (F.col("id") == F.col("_id")) & (F.col("release") == F.col("_latest.release"))).drop("_id", "_latest")


def current_events(official: DataFrame, candidates: DataFrame) -> DataFrame:
    """Official events, and candidate events of the years that no official release covers yet.

    Both frames come from :func:`states`. An id keeps only the rows of its latest
    release, all of them where they differ.
    """
    newest = official.agg(F.max("year").alias("y"))
    open_years = candidates.join(F.broadcast(newest), (release_order()["y"] + 2000 > F.col("y")) | F.col("y").isNull()).drop("y")
    both = [latest_states(rows, order).withColumn("source", F.lit(source)) for rows, order, source in (
        (official, version_order("release"), "official"), (open_years, release_order(), "candidate"))]
    return both[0].unionByName(both[1]).select(CURRENT_COLUMNS)


def revision_history(official: DataFrame) -> DataFrame:
    """Each state of each id with the first and last release of every unbroken run that holds it.

    Releases are numbered in order; along a run, a release's number and the
    row's number within its state grow together.
    """
    releases = official.select("release").distinct().select(
        F.col("release").alias("_name"), F.row_number().over(Window.orderBy(version_order("release"), "release")).alias("_n"))
    rows = official.distinct().join(F.broadcast(releases), F.col("release") == F.col("_name"))
    state = ["id", *STATE_COLUMNS]
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*state).orderBy("_n"))
    return (rows.withColumn("_run", run).groupBy(*state, "_run")
            .agg(F.min_by("release", "_n").alias("first_release"), F.max_by("release", "_n").alias("last_release"))
            .select("id", "first_release", "last_release", *STATE_COLUMNS))


def escalating_conflicts(events: DataFrame, month: str | None = None) -> DataFrame:
    """Conflicts whose fatalities in ``month`` exceed those of each of the twelve months before.

    Without a month, the latest one with an event counts. Months without events have none.
    """
    day = iso_date("date_start")
    dated = events.filter(F.col("conflict_name").isNotNull() & day.isNotNull()).select(
        "conflict_name", F.trunc(day, "month").alias("_month"), fatalities().alias("f"))
    monthly = dated.groupBy("conflict_name", "_month").agg(F.count(F.lit(1)).alias("n"), F.sum("f").alias("f"))
    last = monthly.agg(F.max("_month").alias("_at")) if month is None else monthly.sparkSession.range(1).select(
        F.to_date(F.lit(f"{month}-01")).alias("_at"))
    now, before = F.col("_month") == F.col("_at"), (F.col("_month") < F.col("_at")) & (
        F.col("_month") >= F.add_months("_at", -12))
    zero = F.lit(0).cast("bigint")
    return (monthly.join(F.broadcast(last), now | before).groupBy("conflict_name").agg(
        F.date_format(F.max("_at"), "yyyy-MM").alias("month"),
        F.coalesce(F.sum(F.when(now, F.col("n"))), zero).alias("events"),
        F.coalesce(F.sum(F.when(now, F.col("f"))), zero).alias("fatalities"),
        F.greatest(zero, F.coalesce(F.max(F.when(before, F.col("f"))), zero)).alias("previous_peak"))
            .filter(F.col("fatalities") > F.col("previous_peak")))
