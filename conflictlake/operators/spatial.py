"""Space-time hotspot clustering on a grid.

Events are binned into cells of ``cell_degrees`` by ``cell_degrees`` by
``window_days``. A cell holding at least ``min_events`` events is dense;
dense cells that touch (also diagonally, in space and time) form one
cluster, found as connected components of the cell graph. Work scales with
the number of occupied cells, not with pairs of events: a cell never
compares its events with each other, however many it holds, and each dense
cell looks at only its 26 neighbouring cell keys. Events in cells that are
not dense are noise and get no cluster.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflictlake.functions.events import fatalities, iso_date
from conflictlake.session import checkpointed
from conflictlake.functions.geo import valid_location
from conflictlake.operators.graph import connected_components


def assign_cells(events: DataFrame, cell_degrees: float, window_days: int) -> DataFrame:
    """Located, dated events with their cell key (lat_i, lon_i, t_i) as ``cell``."""
    day = iso_date("date_start")
    located = events.filter(valid_location() & day.isNotNull())
    return located.withColumn("cell", F.struct(
        F.floor(F.col("latitude") / cell_degrees).cast("bigint").alias("lat_i"),
        F.floor(F.col("longitude") / cell_degrees).cast("bigint").alias("lon_i"),
        F.floor(F.unix_date(day) / window_days).cast("bigint").alias("t_i")))


def cluster_cells(cells: DataFrame, min_events: int) -> DataFrame:
    """(cell, cluster) for every dense cell; ``cells`` has (cell, events)."""
    dense = cells.filter(F.col("events") >= min_events).select("cell")
    offsets = [o for o in product((-1, 0, 1), repeat=3) if o != (0, 0, 0)]
    shift = F.explode(F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db"),
                                         F.lit(c).alias("dc")) for a, b, c in offsets]))
    near = dense.select("cell", shift.alias("d")).select(
        F.col("cell").alias("src"),
        F.struct((F.col("cell.lat_i") + F.col("d.da")).alias("lat_i"),
                 (F.col("cell.lon_i") + F.col("d.db")).alias("lon_i"),
                 (F.col("cell.t_i") + F.col("d.dc")).alias("t_i")).alias("dst"))
    edges = near.join(dense.select(F.col("cell").alias("dst")), "dst").select("src", "dst")
    comps = connected_components(edges, dense.select(F.col("cell").alias("id")))
    return comps.select(F.col("id").alias("cell"), F.col("component").alias("cluster"))


def cluster_events(events: DataFrame, cell_degrees: float = 0.5, window_days: int = 30,
                   min_events: int = 3) -> DataFrame:
    """Events in dense cells with their ``cluster`` key (the smallest cell of the cluster)."""
    binned = assign_cells(events, cell_degrees, window_days)
    cells = checkpointed(binned.groupBy("cell").agg(F.count(F.lit(1)).alias("events")))
    clusters = cluster_cells(cells, min_events)
    return binned.join(clusters, "cell")


def cell_summary(binned: DataFrame) -> DataFrame:
    """Per occupied cell: events, fatalities and extent in space and time."""
    return (binned.withColumn("fatalities", fatalities()).groupBy("cell")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("fatalities").alias("fatalities"),
                 F.min("date_start").alias("first_day"), F.max("date_start").alias("last_day"),
                 F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
                 F.min("longitude").alias("min_longitude"),
                 F.max("longitude").alias("max_longitude")))


def hotspots(events: DataFrame, cell_degrees: float = 0.5, window_days: int = 30,
             min_events: int = 3) -> DataFrame:
    """One row per cluster: extent in space and time, cells, events and fatalities.

    Events are read once: they are summarised per cell, the cell table (one
    row per occupied cell) is checkpointed, and clusters roll up cell summaries.
    """
    cells = checkpointed(cell_summary(assign_cells(events, cell_degrees, window_days)))
    clusters = cluster_cells(cells.select("cell", "events"), min_events)
    key = F.format_string("%d:%d:%d", F.col("cluster.lat_i"), F.col("cluster.lon_i"),
                          F.col("cluster.t_i"))
    return (cells.join(clusters, "cell").groupBy(key.alias("cluster_id"))
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("events").alias("events"),
                 F.sum("fatalities").alias("fatalities"), F.min("first_day").alias("first_day"),
                 F.max("last_day").alias("last_day"), F.min("min_latitude").alias("min_latitude"),
                 F.max("max_latitude").alias("max_latitude"),
                 F.min("min_longitude").alias("min_longitude"),
                 F.max("max_longitude").alias("max_longitude")))
