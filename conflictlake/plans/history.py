"""Analytics over the landed history (API release 22.1, exact repeats counted once).

Each job reads ``ged_events`` from a folder of tables, keeps only the columns
it needs next to a row digest (so exact repeats collapse without shuffling
wide text), and aggregates. Grouped measures use partial aggregation before
the shuffle, which keeps a country holding a large share of all events from
landing in one task; windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflictlake.functions.events import fatalities, iso_date
from conflictlake.session import checkpointed, work_dir
from conflictlake.functions.geo import great_circle_km, valid_location, within_box
from conflictlake.operators import history as ops
from conflictlake.operators.history import sum0
from conflictlake.operators.places import busiest_spot, known_location, repair_locations
from conflictlake.operators.risk import yearly_risk
from conflictlake.plans.sql import HISTORY_EVENTS, sql_fatalities, sql_iso_date
from conflictlake.sources.tables import read_table


def _events(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    return ops.history_events(read_table(spark, tables, "ged_events"), columns)


def _with_fat(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    deaths = ["deaths_a", "deaths_b", "deaths_civilians", "deaths_unknown"]
    ev = _events(spark, tables, list(dict.fromkeys(columns + deaths)))
    return ev.withColumn("fatalities", fatalities())


def _rows():
    return F.count(F.lit(1))


def conflicts_active_per_country_year(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct conflicts and dyads active per country and year."""
    ev = _events(spark, tables, ["country", "year", "conflict_new_id", "dyad_new_id"])
    return (ev.filter(F.col("country").isNotNull() & F.col("year").isNotNull())
            .groupBy("country", "year")
            .agg(_rows().alias("events"), F.count_distinct("conflict_new_id").alias("conflicts"),
                 F.count_distinct("dyad_new_id").alias("dyads")))


def dyad_fatalities(spark: SparkSession, tables: str) -> DataFrame:
    """Events and deaths per dyad over the whole history."""
    ev = _with_fat(spark, tables, ["dyad_new_id", "dyad_name", "year"])
    return (ev.filter(F.col("dyad_new_id").isNotNull()).groupBy("dyad_new_id")
            .agg(F.min("dyad_name").alias("dyad_name"), _rows().alias("events"),
                 sum0("deaths_a").alias("deaths_a"), sum0("deaths_b").alias("deaths_b"),
                 F.sum("fatalities").alias("fatalities"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year")))


def actor_involvement(spark: SparkSession, tables: str) -> DataFrame:
    """Per actor, events as side A and side B, and deaths in its events (each event once)."""
    ev = _with_fat(spark, tables, ["side_a_new_id", "side_a", "side_b_new_id", "side_b"])
    actors = F.array_distinct(F.filter(F.array("side_a_new_id", "side_b_new_id"),
                                       lambda x: x.isNotNull()))
    per = ev.select("*", F.explode(actors).alias("actor_id"))
    is_a = F.col("actor_id") == F.col("side_a_new_id")
    is_b = F.col("actor_id") == F.col("side_b_new_id")
    name = F.least(F.when(is_a, F.col("side_a")), F.when(is_b, F.col("side_b")))
    return (per.groupBy("actor_id")
            .agg(F.min(name).alias("actor_name"),
                 F.sum(F.when(is_a, 1).otherwise(0)).cast("bigint").alias("events_as_a"),
                 F.sum(F.when(is_b, 1).otherwise(0)).cast("bigint").alias("events_as_b"),
                 _rows().alias("events"), F.sum("fatalities").alias("fatalities")))


def one_sided_violence_by_actor(spark: SparkSession, tables: str) -> DataFrame:
    """Civilians killed in one-sided violence per perpetrating actor."""
    ev = _events(spark, tables, ["type_of_violence", "side_a_new_id", "side_a",
                                 "deaths_civilians", "country"])
    return (ev.filter((F.col("type_of_violence") == 3) & F.col("side_a_new_id").isNotNull())
            .groupBy("side_a_new_id")
            .agg(F.min("side_a").alias("side_a"), _rows().alias("events"),
                 sum0("deaths_civilians").alias("civilians"),
                 F.count_distinct("country").alias("countries")))


def top_deadliest_events(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k deadliest events, ranked by fatalities, then id, then page."""
    ev = _with_fat(spark, tables, ["id", "page", "country", "year", "conflict_name",
                                   "type_of_violence"])
    # Rows still tied (one id on one page with different values) are ordered
    # by their remaining columns so the ranking is repeatable.
    order = [F.col("fatalities").desc(), F.col("id").asc(), F.col("page").asc(),
             *[F.col(c).asc_nulls_last() for c in ("country", "year", "conflict_name",
                                                   "type_of_violence")]]
    return ops.top_ranked(ev, k, order).select(
        "rank", "id", "country", "year", "conflict_name", "type_of_violence", "fatalities")


def deadliest_day_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Per country, the start day whose events caused the most deaths (earliest on ties)."""
    ev = _with_fat(spark, tables, ["country", "date_start"])
    days = (ev.filter(F.col("country").isNotNull() & iso_date("date_start").isNotNull())
            .groupBy("country", F.col("date_start").alias("day"))
            .agg(F.sum("fatalities").alias("fatalities"), _rows().alias("events")))
    w = Window.partitionBy("country").orderBy(F.col("fatalities").desc(), F.col("day").asc())
    return (days.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("country", "day", "fatalities", "events"))


def fatalities_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Events and deaths per first-level administrative area of each country."""
    ev = _with_fat(spark, tables, ["country", "adm_1"])
    return ev.groupBy("country", "adm_1").agg(
        _rows().alias("events"), F.sum("fatalities").alias("fatalities"),
        sum0("deaths_civilians").alias("civilians"))


def priogrid_hotspots(spark: SparkSession, tables: str, k: int = 50) -> DataFrame:
    """The k half-degree grid cells with the most deaths."""
    ev = _with_fat(spark, tables, ["priogrid_gid"])
    cells = (ev.filter(F.col("priogrid_gid").isNotNull()).groupBy("priogrid_gid")
             .agg(_rows().alias("events"), F.sum("fatalities").alias("fatalities")))
    order = [F.col("fatalities").desc(), F.col("priogrid_gid").asc()]
    return ops.top_ranked(cells, k, order).select("rank", "priogrid_gid", "events", "fatalities")


def spatial_grid_fatalities(spark: SparkSession, tables: str) -> DataFrame:
    """Events and fatalities per one-degree cell and year from event coordinates."""
    ev = _with_fat(spark, tables, ["latitude", "longitude", "year"])
    return (ev.filter(valid_location())
            .groupBy(F.floor("latitude").cast("bigint").alias("cell_lat"),
                     F.floor("longitude").cast("bigint").alias("cell_lon"), "year")
            .agg(_rows().alias("events"), F.sum("fatalities").alias("fatalities")))


def country_event_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Mean location and bounding box of each country's located events."""
    ev = _events(spark, tables, ["country", "latitude", "longitude"])
    return (ev.filter(valid_location()).groupBy("country")
            .agg(_rows().alias("events"), F.avg("latitude").alias("mean_latitude"),
                 F.avg("longitude").alias("mean_longitude"),
                 F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
                 F.min("longitude").alias("min_longitude"),
                 F.max("longitude").alias("max_longitude")))


def events_near_point(spark: SparkSession, tables: str, latitude: float = 0.0,
                      longitude: float = 0.0, radius_km: float = 50.0) -> DataFrame:
    """Events and deaths per year within ``radius_km`` of a point.

    The default point (0, 0) is where records with unknown coordinates
    written as 0/0 pile up, so by default the job measures that defect.
    """
    ev = _with_fat(spark, tables, ["latitude", "longitude", "year"])
    dist = great_circle_km("latitude", "longitude", latitude, longitude)
    # A bounding box holding the whole circle, pushed down to the Parquet
    # scan, skips row groups before any trigonometry.
    near = within_box(latitude, longitude, float(radius_km))
    return (ev.filter(near & valid_location()).withColumn("_km", dist)
            .filter(F.col("_km") <= float(radius_km)).groupBy("year")
            .agg(_rows().alias("events"), F.sum("fatalities").alias("fatalities"),
                 F.min("_km").alias("nearest_km")))


def events_near_point_default(spark: SparkSession, tables: str, radius_km: float = 50.0) -> DataFrame:
    """Events and deaths per year around the busiest half-degree cell; 0/0 stands for an unknown place."""
    ev = _with_fat(spark, tables, ["latitude", "longitude", "year"]).filter(known_location())
    latitude, longitude = busiest_spot(ev) or (0.0, 0.0)
    near = ev.filter(within_box(latitude, longitude, float(radius_km))).withColumn(
        "_km", great_circle_km("latitude", "longitude", latitude, longitude))
    return (near.filter(F.col("_km") <= float(radius_km)).groupBy("year")
            .agg(_rows().alias("events"), F.sum("fatalities").alias("fatalities"), F.min("_km").alias("nearest_km")))


def repair_event_locations(spark: SparkSession, tables: str, max_km: float = 100.0,
                           output: str | None = None) -> DataFrame:
    """The history with missing, placeholder and swapped coordinates repaired; written whole, returned in brief."""
    output = output or f"{work_dir(spark, 'repaired_history')}/events"
    repair_locations(ops.history_events(read_table(spark, tables, "ged_events")), max_km).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select("id", "latitude", "longitude", "repair")


def cell_violence_risk(spark: SparkSession, tables: str, year: int | None = None) -> DataFrame:
    """Per grid cell with earlier events, the risk of an event in ``year`` and whether there was one.

    The default is the year before the history's latest, which may be incomplete.
    """
    active = checkpointed(_events(spark, tables, ["priogrid_gid", "year"]).dropna().distinct())
    if year is None:
        year = (active.agg(F.max("year")).first()[0] or 1) - 1
    now = active.filter(F.col("year") == year).select("priogrid_gid", F.lit(True).alias("hit"))
    happened = F.lit(None).cast("boolean") if now.isEmpty() else F.coalesce("hit", F.lit(False))
    return (yearly_risk(active, "priogrid_gid", year).join(now, "priogrid_gid", "left")
            .select("priogrid_gid", "risk", happened.alias("happened")))


def event_fatality_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median, 90th percentile and maximum of deaths per event, by type."""
    ev = _with_fat(spark, tables, ["type_of_violence"])
    return ops.exact_quantiles(ev, "type_of_violence", "fatalities",
                               {"median": 0.5, "p90": 0.9}).select(
        "type_of_violence", "events", "median", "p90", "max")


def approx_event_fatality_quantiles(spark: SparkSession, tables: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 per type (rank error at most events / accuracy)."""
    ev = _with_fat(spark, tables, ["type_of_violence"])
    q = F.percentile_approx("fatalities", [0.5, 0.9], accuracy)
    return (ev.groupBy("type_of_violence")
            .agg(_rows().alias("events"), q.alias("_q"), F.max("fatalities").alias("max"))
            .select("type_of_violence", "events", F.col("_q")[0].alias("median"),
                    F.col("_q")[1].alias("p90"), "max"))


def approx_distinct_conflicts_by_country(spark: SparkSession, tables: str,
                                         rsd: float = 0.01) -> DataFrame:
    """Exact event counts and a HyperLogLog++ estimate of distinct conflicts per country."""
    ev = _events(spark, tables, ["country", "conflict_new_id"])
    return ev.groupBy("country").agg(
        _rows().alias("events"), F.approx_count_distinct("conflict_new_id", rsd).alias("conflicts"))


def approx_top_conflicts_by_events(spark: SparkSession, tables: str,
                                   share: float = 0.01) -> DataFrame:
    """Conflicts holding at least ``share`` of all events.

    Counting per conflict is one partially aggregated shuffle whose output
    is one row per conflict, so the counts here are exact, which is within
    any error bound; the total is a scalar subquery, not a join.
    """
    ev = _events(spark, tables, ["conflict_new_id"])
    # One row per conflict, read twice (total and filter): checkpointed once.
    counts = checkpointed(ev.groupBy("conflict_new_id").agg(_rows().alias("events")))
    total = counts.select(F.sum("events")).scalar()
    return counts.filter(F.col("events") >= F.lit(float(share)) * total)


def events_per_year_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Events and fatalities per year and type of violence."""
    ev = _with_fat(spark, tables, ["year", "type_of_violence"])
    return ev.groupBy("year", "type_of_violence").agg(
        _rows().alias("events"), F.sum("fatalities").alias("fatalities"))


def fatalities_by_region_year(spark: SparkSession, tables: str) -> DataFrame:
    """Events, fatalities and civilian deaths per region and year."""
    ev = _with_fat(spark, tables, ["region", "year"])
    return ev.groupBy("region", "year").agg(
        _rows().alias("events"), F.sum("fatalities").alias("fatalities"),
        sum0("deaths_civilians").alias("civilians"))


def fatality_estimate_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Low, best and high estimates per country and year, with rows lacking best."""
    ev = _events(spark, tables, ["country", "year", "low", "best", "high"])
    return ev.groupBy("country", "year").agg(
        _rows().alias("events"), F.sum("low").alias("low"), F.sum("best").alias("best"),
        F.sum("high").alias("high"),
        F.sum(F.when(F.col("best").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_best"))


def civilian_share_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Share of deaths that were civilians per country (NULL when there were none)."""
    ev = _with_fat(spark, tables, ["country"])
    agg = ev.groupBy("country").agg(_rows().alias("events"), F.sum("fatalities").alias("fatalities"),
                                    sum0("deaths_civilians").alias("civilians"))
    share = F.when(F.col("fatalities") != 0, F.col("civilians") / F.col("fatalities"))
    return agg.withColumn("civilian_share", share)


def violence_type_mix_by_region_year(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each violence type among the events of each region and year."""
    ev = _events(spark, tables, ["region", "year", "type_of_violence"])
    agg = ev.groupBy("region", "year", "type_of_violence").agg(_rows().alias("events"))
    total = F.sum("events").over(Window.partitionBy("region", "year"))
    return agg.withColumn("share", F.col("events") / total)


def precision_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Events by year and location and date precision codes, with the share of the year."""
    ev = _events(spark, tables, ["year", "where_prec", "date_prec"])
    agg = ev.groupBy("year", "where_prec", "date_prec").agg(_rows().alias("events"))
    return agg.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("year")))


def source_office_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """News outlets cited by events: events, years covered and deaths reported."""
    ev = _with_fat(spark, tables, ["source_office", "year"])
    parts = F.transform(F.split("source_office", ";"),
                        lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    outlets = F.array_distinct(F.filter(parts, lambda x: x != ""))
    per = ev.select(F.explode(outlets).alias("outlet"), "year", "fatalities")
    return per.groupBy("outlet").agg(
        _rows().alias("events"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.sum("fatalities").alias("fatalities"))


def event_duration_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Events per type of violence and duration in days (end minus start)."""
    ev = _events(spark, tables, ["type_of_violence", "date_start", "date_end"])
    start, end = iso_date("date_start"), iso_date("date_end")
    return (ev.filter(start.isNotNull() & end.isNotNull())
            .groupBy("type_of_violence",
                     F.datediff(end, start).cast("bigint").alias("duration_days"))
            .agg(_rows().alias("events")))


def country_year_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Every country by every year of the history, zero where nothing happened."""
    yearly = ops.yearly_totals(_events(spark, tables, ["country", "year", "deaths_a", "deaths_b",
                                                       "deaths_civilians", "deaths_unknown"]),
                               "country")
    # The grid, the year bounds and the join all read these totals (one row
    # per country and year): checkpointed, the history is scanned once.
    return ops.complete_panel(checkpointed(yearly), "country").select(
        "country", "year", "events", "fatalities")


def _country_years(spark: SparkSession, tables: str) -> DataFrame:
    return ops.yearly_totals(_events(spark, tables, ["country", "year", "deaths_a", "deaths_b",
                                                     "deaths_civilians", "deaths_unknown"]),
                             "country")


def fatality_change_by_country_year(spark: SparkSession, tables: str) -> DataFrame:
    """Year-on-year change in fatalities per country."""
    return ops.previous_year_change(_country_years(spark, tables), "country")


def rolling_three_year_fatalities(spark: SparkSession, tables: str) -> DataFrame:
    """Three-year moving total of fatalities per country."""
    return ops.rolling_years(_country_years(spark, tables), "country", 3)


def _conflict_years(spark: SparkSession, tables: str) -> DataFrame:
    return ops.yearly_totals(_events(spark, tables, ["conflict_new_id", "year", "deaths_a",
                                                     "deaths_b", "deaths_civilians",
                                                     "deaths_unknown"]),
                             "conflict_new_id")


def cumulative_conflict_fatalities(spark: SparkSession, tables: str) -> DataFrame:
    """Running total of fatalities per conflict over its years."""
    return ops.cumulative_years(_conflict_years(spark, tables), "conflict_new_id")


def country_rank_within_region(spark: SparkSession, tables: str) -> DataFrame:
    """Countries ranked by fatalities within their region, per year (ties share a rank)."""
    ev = _with_fat(spark, tables, ["region", "country", "year"])
    agg = (ev.filter(F.col("region").isNotNull() & F.col("country").isNotNull()
                     & F.col("year").isNotNull())
           .groupBy("region", "year", "country").agg(F.sum("fatalities").alias("fatalities")))
    w = Window.partitionBy("region", "year").orderBy(F.col("fatalities").desc())
    return agg.withColumn("rank", F.rank().over(w).cast("bigint"))


def active_conflict_years(spark: SparkSession, tables: str, threshold: int = 25) -> DataFrame:
    """Conflict-years with at least ``threshold`` deaths, labelled 'war' from 1000 on."""
    yearly = _conflict_years(spark, tables).filter(F.col("fatalities") >= threshold)
    intensity = F.when(F.col("fatalities") >= 1000, "war").otherwise("minor")
    return yearly.select("conflict_new_id", "year", "fatalities", "events",
                         intensity.alias("intensity"))


def conflict_episodes(spark: SparkSession, tables: str, threshold: int = 25) -> DataFrame:
    """Maximal runs of consecutive active years per conflict."""
    active = active_conflict_years(spark, tables, threshold)
    return ops.year_runs(active, "conflict_new_id").select(
        "conflict_new_id", "start_year", "end_year", "years", "fatalities")


def conflict_activity_span(spark: SparkSession, tables: str) -> DataFrame:
    """First and last year, years with events, events and fatalities per conflict."""
    ev = _with_fat(spark, tables, ["conflict_new_id", "conflict_name", "year"])
    return (ev.filter(F.col("conflict_new_id").isNotNull()).groupBy("conflict_new_id")
            .agg(F.min("conflict_name").alias("conflict_name"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count_distinct("year").alias("years_with_events"),
                 _rows().alias("events"), F.sum("fatalities").alias("fatalities")))


def new_conflicts_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """How many conflicts have their first recorded event in each year."""
    ev = _events(spark, tables, ["conflict_new_id", "year"])
    first = (ev.filter(F.col("conflict_new_id").isNotNull() & F.col("year").isNotNull())
             .groupBy("conflict_new_id").agg(F.min("year").alias("year")))
    return first.groupBy("year").agg(_rows().alias("new_conflicts"))


def monthly_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events and fatalities per country and calendar month of the start date."""
    ev = _with_fat(spark, tables, ["country", "date_start"])
    return (ev.filter(iso_date("date_start").isNotNull())
            .groupBy("country", F.substring("date_start", 1, 7).alias("month"))
            .agg(_rows().alias("events"), F.sum("fatalities").alias("fatalities")))


# Reference SQL for the jobs above.
_H = f"({HISTORY_EVENTS})"
_F = sql_fatalities()


def _sum0_sql(c: str) -> str:
    return f"CAST(sum(coalesce({c}, 0)) AS BIGINT)"


_VALID_LOC = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

CONFLICTS_ACTIVE_PER_COUNTRY_YEAR_SQL = (
    f"SELECT country, year, count(*) AS events, count(DISTINCT conflict_new_id) AS conflicts, "
    f"count(DISTINCT dyad_new_id) AS dyads FROM {_H} "
    "WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2")
DYAD_FATALITIES_SQL = (
    f"SELECT dyad_new_id, min(dyad_name) AS dyad_name, count(*) AS events, "
    f"{_sum0_sql('deaths_a')} AS deaths_a, {_sum0_sql('deaths_b')} AS deaths_b, "
    f"CAST(sum({_F}) AS BIGINT) AS fatalities, min(year) AS first_year, max(year) AS last_year "
    f"FROM {_H} WHERE dyad_new_id IS NOT NULL GROUP BY 1")
ACTOR_INVOLVEMENT_SQL = (
    f"WITH h AS (SELECT *, {_F} AS f FROM {_H}), inv AS ("
    "SELECT side_a_new_id AS actor_id, 1 AS is_a, "
    "CASE WHEN side_b_new_id = side_a_new_id THEN 1 ELSE 0 END AS is_b, "
    "CASE WHEN side_b_new_id = side_a_new_id THEN (CASE WHEN side_a IS NULL THEN side_b "
    "WHEN side_b IS NULL THEN side_a ELSE least(side_a, side_b) END) ELSE side_a END AS name, f "
    "FROM h WHERE side_a_new_id IS NOT NULL UNION ALL "
    "SELECT side_b_new_id, 0, 1, side_b, f FROM h WHERE side_b_new_id IS NOT NULL "
    "AND side_b_new_id IS DISTINCT FROM side_a_new_id) "
    "SELECT actor_id, min(name) AS actor_name, CAST(sum(is_a) AS BIGINT) AS events_as_a, "
    "CAST(sum(is_b) AS BIGINT) AS events_as_b, count(*) AS events, "
    "CAST(sum(f) AS BIGINT) AS fatalities FROM inv GROUP BY 1")
ONE_SIDED_VIOLENCE_BY_ACTOR_SQL = (
    f"SELECT side_a_new_id, min(side_a) AS side_a, count(*) AS events, "
    f"{_sum0_sql('deaths_civilians')} AS civilians, count(DISTINCT country) AS countries FROM {_H} "
    "WHERE type_of_violence = 3 AND side_a_new_id IS NOT NULL GROUP BY 1")
TOP_DEADLIEST_EVENTS_SQL = (
    f"SELECT * FROM (SELECT row_number() OVER (ORDER BY f DESC, id, page, "
    "country NULLS LAST, year NULLS LAST, conflict_name NULLS LAST, "
    "type_of_violence NULLS LAST) AS rank, id, country, "
    f"year, conflict_name, type_of_violence, f AS fatalities FROM "
    f"(SELECT *, {_F} AS f FROM {_H})) WHERE rank <= 100")
DEADLIEST_DAY_PER_COUNTRY_SQL = (
    f"SELECT country, day, fatalities, events FROM (SELECT *, row_number() OVER "
    "(PARTITION BY country ORDER BY fatalities DESC, day) AS r FROM "
    f"(SELECT country, date_start AS day, CAST(sum({_F}) AS BIGINT) AS fatalities, "
    f"count(*) AS events FROM {_H} WHERE country IS NOT NULL AND "
    f"{sql_iso_date('date_start')} IS NOT NULL GROUP BY 1, 2)) WHERE r = 1")
FATALITIES_BY_PROVINCE_SQL = (
    f"SELECT country, adm_1, count(*) AS events, CAST(sum({_F}) AS BIGINT) AS fatalities, "
    f"{_sum0_sql('deaths_civilians')} AS civilians FROM {_H} GROUP BY 1, 2")
PRIOGRID_HOTSPOTS_SQL = (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY fatalities DESC, priogrid_gid) AS rank, "
    f"priogrid_gid, events, fatalities FROM (SELECT priogrid_gid, count(*) AS events, "
    f"CAST(sum({_F}) AS BIGINT) AS fatalities FROM {_H} WHERE priogrid_gid IS NOT NULL "
    "GROUP BY 1)) WHERE rank <= 50")
SPATIAL_GRID_FATALITIES_SQL = (
    "SELECT CAST(floor(latitude) AS BIGINT) AS cell_lat, CAST(floor(longitude) AS BIGINT) "
    f"AS cell_lon, year, count(*) AS events, CAST(sum({_F}) AS BIGINT) AS fatalities "
    f"FROM {_H} WHERE {_VALID_LOC} GROUP BY 1, 2, 3")
COUNTRY_EVENT_CENTROIDS_SQL = (
    "SELECT country, count(*) AS events, avg(latitude) AS mean_latitude, "
    "avg(longitude) AS mean_longitude, min(latitude) AS min_latitude, "
    "max(latitude) AS max_latitude, min(longitude) AS min_longitude, "
    f"max(longitude) AS max_longitude FROM {_H} WHERE {_VALID_LOC} GROUP BY 1")
_KM = ("2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(latitude) / 2), 2) + "
       "cos(radians(latitude)) * pow(sin(radians(longitude) / 2), 2))))")
EVENTS_NEAR_POINT_SQL = (
    f"SELECT year, count(*) AS events, CAST(sum({_F}) AS BIGINT) AS fatalities, "
    f"min(km) AS nearest_km FROM (SELECT *, {_KM} AS km FROM {_H} WHERE {_VALID_LOC}) "
    "WHERE km <= 50 GROUP BY 1")
_KNOWN = f"{_VALID_LOC} AND NOT (latitude = 0 AND longitude = 0)"


def _km_sql(lat: str, lon: str, to_lat: str, to_lon: str) -> str:
    return (f"2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians({to_lat} - {lat}) / 2), 2) + cos(radians({lat})) * "
            f"cos(radians({to_lat})) * pow(sin(radians({to_lon} - {lon}) / 2), 2))))")


EVENTS_NEAR_POINT_DEFAULT_SQL = (
    f"WITH e AS (SELECT * FROM {_H} WHERE {_KNOWN}), top AS (SELECT (y + 0.5) / 2 AS lat, (x + 0.5) / 2 AS lon FROM "
    "(SELECT least(floor(latitude * 2), 179) AS y, least(floor(longitude * 2), 359) AS x, count(*) AS n FROM e "
    "GROUP BY 1, 2 ORDER BY n DESC, y, x LIMIT 1)) "
    f"SELECT year, count(*) AS events, CAST(sum({_F}) AS BIGINT) AS fatalities, min(km) AS nearest_km FROM "
    f"(SELECT e.*, {_km_sql('latitude', 'longitude', 'lat', 'lon')} AS km FROM e, top) WHERE km <= 50 GROUP BY 1")
REPAIR_EVENT_LOCATIONS_SQL = (
    f"WITH h AS (SELECT *, coalesce({_KNOWN}, false) AS ok FROM {_H}), "
    "p AS (SELECT country_id, where_coordinates, median(latitude) AS la, median(longitude) AS lo FROM h "
    "WHERE ok AND country_id IS NOT NULL AND where_coordinates IS NOT NULL GROUP BY 1, 2), "
    f"d AS (SELECT h.*, la, lo, coalesce({_km_sql('latitude', 'longitude', 'la', 'lo')} <= 100, false) AS near, "
    "coalesce(longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AND "
    f"{_km_sql('longitude', 'latitude', 'la', 'lo')} <= 100, false) AS turned FROM h LEFT JOIN p USING (country_id, where_coordinates)), "
    "r AS (SELECT *, CASE WHEN ok AND (near OR la IS NULL) THEN 'kept' WHEN turned THEN 'swapped' WHEN ok THEN 'doubtful' "
    "WHEN la IS NOT NULL THEN 'placed' ELSE 'unknown' END AS repair FROM d) "
    "SELECT id, CASE repair WHEN 'swapped' THEN longitude WHEN 'placed' THEN la WHEN 'unknown' THEN NULL ELSE latitude END "
    "AS latitude, CASE repair WHEN 'swapped' THEN latitude WHEN 'placed' THEN lo WHEN 'unknown' THEN NULL ELSE longitude END "
    "AS longitude, repair FROM r")
EVENT_FATALITY_QUANTILES_SQL = (
    f"WITH c AS (SELECT type_of_violence AS t, {_F} AS f, count(*) AS n FROM {_H} GROUP BY 1, 2), "
    "cum AS (SELECT t, f, sum(n) OVER (PARTITION BY t ORDER BY f) AS cnt, "
    "sum(n) OVER (PARTITION BY t) AS total FROM c) "
    "SELECT t AS type_of_violence, CAST(total AS BIGINT) AS events, "
    "CAST(min(f) FILTER (WHERE cnt * 10 >= total * 5) AS BIGINT) AS median, "
    "CAST(min(f) FILTER (WHERE cnt * 10 >= total * 9) AS BIGINT) AS p90, "
    "CAST(max(f) AS BIGINT) AS max FROM cum GROUP BY t, total")
APPROX_TOP_CONFLICTS_BY_EVENTS_SQL = (
    f"SELECT conflict_new_id, count(*) AS events FROM {_H} GROUP BY 1 "
    f"HAVING count(*) >= 0.01 * (SELECT count(*) FROM {_H})")
EVENTS_PER_YEAR_BY_TYPE_SQL = (
    f"SELECT year, type_of_violence, count(*) AS events, CAST(sum({_F}) AS BIGINT) AS fatalities "
    f"FROM {_H} GROUP BY 1, 2")
FATALITIES_BY_REGION_YEAR_SQL = (
    f"SELECT region, year, count(*) AS events, CAST(sum({_F}) AS BIGINT) AS fatalities, "
    f"{_sum0_sql('deaths_civilians')} AS civilians FROM {_H} GROUP BY 1, 2")
FATALITY_ESTIMATE_RANGES_SQL = (
    "SELECT country, year, count(*) AS events, CAST(sum(low) AS BIGINT) AS low, "
    "CAST(sum(best) AS BIGINT) AS best, CAST(sum(high) AS BIGINT) AS high, "
    f"count(*) FILTER (WHERE best IS NULL) AS missing_best FROM {_H} GROUP BY 1, 2")
CIVILIAN_SHARE_BY_COUNTRY_SQL = (
    "SELECT *, CASE WHEN fatalities <> 0 THEN civilians / fatalities END AS civilian_share FROM "
    f"(SELECT country, count(*) AS events, CAST(sum({_F}) AS BIGINT) AS fatalities, "
    f"{_sum0_sql('deaths_civilians')} AS civilians FROM {_H} GROUP BY 1)")
VIOLENCE_TYPE_MIX_BY_REGION_YEAR_SQL = (
    "SELECT *, events / sum(events) OVER (PARTITION BY region, year) AS share FROM "
    f"(SELECT region, year, type_of_violence, count(*) AS events FROM {_H} GROUP BY 1, 2, 3)")
PRECISION_PROFILE_SQL = (
    "SELECT *, events / sum(events) OVER (PARTITION BY year) AS share FROM "
    f"(SELECT year, where_prec, date_prec, count(*) AS events FROM {_H} GROUP BY 1, 2, 3)")
SOURCE_OFFICE_FREQUENCY_SQL = (
    "SELECT outlet, count(*) AS events, min(year) AS first_year, max(year) AS last_year, "
    "CAST(sum(f) AS BIGINT) AS fatalities FROM (SELECT unnest(list_distinct(list_filter("
    "list_transform(string_split(source_office, ';'), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), "
    f"lambda x: x <> ''))) AS outlet, year, {_F} AS f FROM {_H}) GROUP BY 1")
EVENT_DURATION_PROFILE_SQL = (
    f"SELECT type_of_violence, CAST(date_diff('day', {sql_iso_date('date_start')}, "
    f"{sql_iso_date('date_end')}) AS BIGINT) AS duration_days, count(*) AS events FROM {_H} "
    f"WHERE {sql_iso_date('date_start')} IS NOT NULL AND {sql_iso_date('date_end')} IS NOT NULL "
    "GROUP BY 1, 2")
_CY = (f"(SELECT country, year, CAST(sum({_F}) AS BIGINT) AS fatalities, count(*) AS events "
       f"FROM {_H} WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)")
COUNTRY_YEAR_PANEL_SQL = (
    f"WITH a AS {_CY}, y AS (SELECT unnest(generate_series((SELECT min(year) FROM a), "
    "(SELECT max(year) FROM a))) AS year), c AS (SELECT DISTINCT country FROM a) "
    "SELECT c.country, y.year, coalesce(a.events, 0) AS events, "
    "coalesce(a.fatalities, 0) AS fatalities FROM c CROSS JOIN y LEFT JOIN a "
    "ON a.country = c.country AND a.year = y.year")
FATALITY_CHANGE_BY_COUNTRY_YEAR_SQL = (
    f"WITH a AS {_CY} SELECT a.country, a.year, a.fatalities, "
    "coalesce(p.fatalities, 0) AS previous, a.fatalities - coalesce(p.fatalities, 0) AS change "
    "FROM a LEFT JOIN a p ON p.country = a.country AND p.year = a.year - 1")
ROLLING_THREE_YEAR_FATALITIES_SQL = (
    f"WITH a AS {_CY} SELECT a.country, a.year, a.fatalities, "
    "CAST(sum(b.fatalities) AS BIGINT) AS fatalities_3y, count(*) AS years_with_events "
    "FROM a JOIN a b ON b.country = a.country AND b.year BETWEEN a.year - 2 AND a.year "
    "GROUP BY 1, 2, 3")
_KY = (f"(SELECT conflict_new_id, year, CAST(sum({_F}) AS BIGINT) AS fatalities, "
       f"count(*) AS events FROM {_H} WHERE conflict_new_id IS NOT NULL AND year IS NOT NULL "
       "GROUP BY 1, 2)")
CUMULATIVE_CONFLICT_FATALITIES_SQL = (
    "SELECT conflict_new_id, year, fatalities, CAST(sum(fatalities) OVER (PARTITION BY "
    f"conflict_new_id ORDER BY year) AS BIGINT) AS cumulative FROM {_KY}")
COUNTRY_RANK_WITHIN_REGION_SQL = (
    "SELECT *, rank() OVER (PARTITION BY region, year ORDER BY fatalities DESC) AS rank FROM "
    f"(SELECT region, year, country, CAST(sum({_F}) AS BIGINT) AS fatalities FROM {_H} "
    "WHERE region IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3)")
ACTIVE_CONFLICT_YEARS_SQL = (
    "SELECT conflict_new_id, year, fatalities, events, CASE WHEN fatalities >= 1000 "
    f"THEN 'war' ELSE 'minor' END AS intensity FROM {_KY} WHERE fatalities >= 25")
CONFLICT_EPISODES_SQL = (
    "SELECT conflict_new_id, min(year) AS start_year, max(year) AS end_year, "
    "count(*) AS years, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM "
    "(SELECT *, year - row_number() OVER (PARTITION BY conflict_new_id ORDER BY year) AS g "
    f"FROM {_KY} WHERE fatalities >= 25) GROUP BY conflict_new_id, g")
CONFLICT_ACTIVITY_SPAN_SQL = (
    "SELECT conflict_new_id, min(conflict_name) AS conflict_name, min(year) AS first_year, "
    "max(year) AS last_year, count(DISTINCT year) AS years_with_events, count(*) AS events, "
    f"CAST(sum({_F}) AS BIGINT) AS fatalities FROM {_H} WHERE conflict_new_id IS NOT NULL "
    "GROUP BY 1")
NEW_CONFLICTS_PER_YEAR_SQL = (
    "SELECT year, count(*) AS new_conflicts FROM (SELECT conflict_new_id, min(year) AS year "
    f"FROM {_H} WHERE conflict_new_id IS NOT NULL AND year IS NOT NULL GROUP BY 1) GROUP BY 1")
MONTHLY_EVENT_COUNTS_SQL = (
    f"SELECT country, substr(date_start, 1, 7) AS month, count(*) AS events, "
    f"CAST(sum({_F}) AS BIGINT) AS fatalities FROM {_H} "
    f"WHERE {sql_iso_date('date_start')} IS NOT NULL GROUP BY 1, 2")
