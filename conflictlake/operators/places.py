"""Places of events: the busiest spot, and coordinates repaired from other events at the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflictlake.functions.geo import great_circle_km, valid_location


def known_location(lat: str = "latitude", lon: str = "longitude") -> Column:
    """A valid location other than 0/0, which stands for an unknown place."""
    return F.coalesce(valid_location(lat, lon) & ~((F.col(lat) == 0) & (F.col(lon) == 0)), F.lit(False))


def busiest_spot(events: DataFrame, size: float = 0.5) -> tuple[float, float] | None:
    """The centre (latitude, longitude) of the grid cell with the most located events.

    Cells include their southern and western edges; the northernmost and
    easternmost ones their far edges too. Ties go to the southernmost, then the
    westernmost cell. None without located events.
    """
    lat = F.least(F.floor(F.col("latitude") / size), F.lit(int(90 / size) - 1))
    lon = F.least(F.floor(F.col("longitude") / size), F.lit(int(180 / size) - 1))
    top = (events.filter(known_location()).groupBy(lat.alias("y"), lon.alias("x")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "y", "x").first())
    return None if top is None else ((top["y"] + 0.5) * size, (top["x"] + 0.5) * size)


def repair_locations(events: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Events with their coordinates repaired from their place's centre, and ``repair`` saying how.

    A place is a country with a place text; its centre is the median of its
    events' known coordinates. ``kept``: known, and near the centre or without
    one. ``swapped``: near once exchanged. ``doubtful``: known but far.
    ``placed``: unknown, so the centre is taken. ``unknown``: no centre either.
    """
    place = ["country_id", "where_coordinates"]
    # Repeated coordinates are counted, not gathered, so a busy place stays small.
    spots = (events.filter(known_location()).dropna(subset=place).groupBy(*place)
             .agg(F.median("latitude").alias("_lat"), F.median("longitude").alias("_lon")))
    rows = events.join(spots, place, "left")
    near = F.coalesce(great_circle_km("latitude", "longitude", "_lat", "_lon") <= max_km, F.lit(False))
    turned = known_location("longitude", "latitude") & F.coalesce(
        great_circle_km("longitude", "latitude", "_lat", "_lon") <= max_km, F.lit(False))
    centre = F.col("_lat").isNotNull()
    repair = (F.when(known_location() & (near | ~centre), "kept").when(turned, "swapped")
              .when(known_location(), "doubtful").when(centre, "placed").otherwise("unknown"))

    def repaired(own: str, other: str, middle: str) -> Column:
        return (F.when(F.col("repair") == "swapped", F.col(other)).when(F.col("repair") == "placed", F.col(middle))
                .when(F.col("repair") != "unknown", F.col(own)))

    return (rows.withColumn("repair", repair)
            .withColumns({"latitude": repaired("latitude", "longitude", "_lat"),
                          "longitude": repaired("longitude", "latitude", "_lon")}).select(*events.columns, "repair"))
