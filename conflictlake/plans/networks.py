"""Structure in the history: actor networks, space-time hotspots, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.functions.events import fatalities, release_order
from conflictlake.operators import forecast as fc
from conflictlake.operators import spatial
from conflictlake.operators.conform import conform
from conflictlake.operators.graph import connected_components, with_component_size
from conflictlake.operators.history import history_events
from conflictlake.operators.quality import latest_per_key, name_key_udf
from conflictlake.plans.sql import HISTORY_EVENTS
from conflictlake.session import checkpointed
from conflictlake.sources.tables import read_table


def actor_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Actors grouped into networks of opponents: connected components of the
    graph whose edges are state-based and non-state events between two actors.

    The nodes are the actors of those edges; one-sided events and events
    missing a side add neither edges nor nodes.
    """
    ev = history_events(read_table(spark, tables, "ged_events"),
                        ["type_of_violence", "side_a_new_id", "side_b_new_id"])
    # One row per distinct pair of opponents: small, and computed once.
    edges = checkpointed(ev.filter(F.col("type_of_violence").isin(1, 2)
                       & F.col("side_a_new_id").isNotNull() & F.col("side_b_new_id").isNotNull())
             .select(F.col("side_a_new_id").alias("src"), F.col("side_b_new_id").alias("dst"))
             .distinct())
    nodes = (edges.select(F.col("src").alias("id"))
             .unionByName(edges.select(F.col("dst").alias("id"))))
    comps = connected_components(edges, nodes)
    return with_component_size(comps).select(F.col("id").alias("actor_id"), "component",
                                             "component_size")


def spatial_event_clusters(spark: SparkSession, tables: str, cell_degrees: float = 0.5,
                           window_days: int = 30, min_events: int = 3) -> DataFrame:
    """Hotspots: clusters of touching dense space-time cells, one row per cluster."""
    ev = history_events(read_table(spark, tables, "ged_events"),
                        ["id", "latitude", "longitude", "date_start", "deaths_a", "deaths_b",
                         "deaths_civilians", "deaths_unknown"])
    return spatial.hotspots(ev, cell_degrees, window_days, min_events)


def country_year_fatalities(spark: SparkSession, tables: str) -> DataFrame:
    """(country, year, fatalities) of whole years from the 22.1 history and the candidates, each
    candidate event counted once, from its latest release.

    Spellings of one country count together, under the first of them. A year
    is whole once events of its December, or of a later year, are known."""
    ged = read_table(spark, tables, "ged_events")
    cols = ["country", "year", "deaths_a", "deaths_b", "deaths_civilians", "deaths_unknown",
            "date_start"]
    hist = history_events(ged, ["id"] + cols).drop("id")
    cand = read_table(spark, tables, "candidate_events")
    latest = latest_per_key(cand, "id", [release_order()])
    conformed = conform(latest, ged.schema).select(*cols)
    events = hist.unionByName(conformed)
    december = F.substring("date_start", 6, 2) == "12"
    spelled = checkpointed(
        events.filter(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year").agg(F.sum(fatalities()).alias("fatalities"),
                                        F.max(F.coalesce(december, F.lit(False))).alias("ended")))
    names = spelled.select("country").distinct().withColumn("key", name_key_udf()("country"))
    first = names.groupBy("key").agg(F.min(F.trim("country")).alias("name"))
    whole = spelled.agg(F.max(F.when(F.col("ended"), F.col("year"))).alias("last_whole"))
    return (spelled.join(names, "country").join(first, "key").join(F.broadcast(whole))
            .filter(F.col("year") <= F.col("last_whole"))
            .groupBy(F.col("name").alias("country"), "year")
            .agg(F.sum("fatalities").alias("fatalities")))


def fatality_forecast(spark: SparkSession, tables: str, last_year: int | None = None) -> DataFrame:
    """Forecast of each country's fatalities in the year after ``last_year``
    (default: the latest year with events), from history and candidates."""
    # One row per country and year, read several times: checkpointed once.
    yearly = checkpointed(country_year_fatalities(spark, tables))
    if last_year is None:
        last_year = yearly.agg(F.max("year")).first()[0]
    if last_year is None:
        # No dated events at all: nothing to forecast, same columns.
        return fc.forecast_next_year(yearly.filter(F.lit(False)), "country", 0)
    return fc.forecast_next_year(yearly, "country", int(last_year))


def fatality_forecast_backtest(spark: SparkSession, tables: str, window: int = 5) -> DataFrame:
    """Per year, the held-out error of the forecast against the last value and
    the recent mean, over every country with earlier years."""
    yearly = checkpointed(country_year_fatalities(spark, tables))
    return fc.rolling_backtest(yearly, "country", window)


def _components_sql() -> str:
    h = f"({HISTORY_EVENTS})"
    return (
        f"WITH RECURSIVE h AS (SELECT * FROM {h}), "
        "e AS (SELECT side_a_new_id AS a, side_b_new_id AS b FROM h WHERE type_of_violence IN "
        "(1, 2) AND side_a_new_id IS NOT NULL AND side_b_new_id IS NOT NULL UNION "
        "SELECT side_b_new_id, side_a_new_id FROM h WHERE type_of_violence IN (1, 2) AND "
        "side_a_new_id IS NOT NULL AND side_b_new_id IS NOT NULL), "
        "nodes AS (SELECT a AS n FROM e UNION SELECT b FROM e), "
        "reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, e.b FROM reach "
        "JOIN e ON reach.r = e.a), "
        "c AS (SELECT n, min(r) AS component FROM reach GROUP BY n) "
        "SELECT n AS actor_id, component, count(*) OVER (PARTITION BY component) "
        "AS component_size FROM c")


# Reference SQL: reachability closure, then the smallest reachable id.
ACTOR_NETWORK_COMPONENTS_SQL = _components_sql()
