"""Nearest matches between two sets of events, in space and time.

Points are placed in a grid of cubes around the Earth's centre, twice as wide
as the greatest distance, and in equally wide spans of days. A point's reach
touches few cubes, poles and the date line included, so candidates meet only
events that can match. Equal places and days are compared once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflictlake.functions.events import iso_date
from conflictlake.functions.geo import EARTH_RADIUS_KM, great_circle_km, valid_location

_SPOT = ["dyad", "day", "lat", "lon"]
_CELL = ["dyad", "_t", "_x", "_y", "_z"]


def located(events: DataFrame, key: Column) -> DataFrame:
    """(key, dyad, day, lat, lon) of the events that have a dyad, a real start date and a valid place."""
    day = F.unix_date(iso_date(F.substring("date_start", 1, 10)))
    return (events.filter(valid_location() & F.col("dyad_new_id").isNotNull())
            .select(key.alias("key"), F.col("dyad_new_id").alias("dyad"), day.alias("day"),
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).filter("day is not null"))


def _cube_axes() -> dict[str, Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}


def nearest_matches(left: DataFrame, right: DataFrame, max_days: int, max_km: float) -> DataFrame:
    """For each key of ``left`` with a match: (key, match, days, km).

    Matches share the dyad and lie within both limits. The fewest days decide,
    then the shortest distance, then the smallest key of ``right``.

    The joins are merge joins by hint: events parsed from compressed text, and
    spots repeated for each cube, are many times larger than Spark estimates
    from their files, and would be broadcast through the driver.
    """
    reach = min(2.0, 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-9)
    width, days = 2 * reach, 2 * max_days + 1
    events = right.groupBy(*_SPOT).agg(F.min("key").alias("match"))
    events = events.withColumns({"_t": F.floor(F.col("day") / days), **{
        name: F.floor(at / width) for name, at in _cube_axes().items()}}).withColumnsRenamed(
        {c: f"_{c}" for c in _SPOT[1:]})
    spots = left.select(*_SPOT).distinct()
    near = spots.withColumn("_t", F.explode(F.sequence(
        F.floor((F.col("day") - max_days) / days), F.floor((F.col("day") + max_days) / days))))
    for name, at in _cube_axes().items():
        near = near.withColumn(name, F.explode(F.sequence(F.floor((at - reach) / width), F.floor((at + reach) / width))))
    apart = F.abs(F.col("day") - F.col("_day")).cast("bigint")
    pairs = (near.hint("merge").join(events, _CELL).withColumns({"days": apart, "km": great_circle_km("lat", "lon", "_lat", "_lon")})
             .filter((F.col("days") <= max_days) & (F.col("km") <= max_km)))
    best = pairs.groupBy(*_SPOT).agg(F.min(F.struct("days", "km", "match")).alias("best"))
    return (left.hint("merge").join(best, _SPOT).groupBy("key").agg(F.min("best").alias("best"))
            .select("key", "best.match", "best.days", "best.km"))
