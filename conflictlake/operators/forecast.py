"""Next-year fatality forecasts per country from yearly totals.

Yearly fatalities are heavy-tailed: most country-years are quiet and a few
spike. Under absolute error the best constant forecast of such a series is
its median, and held-out years bear that out against the last value and
recent means, so the forecast for year T + 1 is the median of the last
``window`` years up to T, with years without events counted as 0 from the
country's first year on. The recent mean and the last value are reported
beside it. Everything is one grouped aggregate per country over at most
``window`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zero_filled(yearly: DataFrame, key: str, last_year: int) -> DataFrame:
    """(key, year, fatalities) from each key's first year to ``last_year``, 0 where missing."""
    first = yearly.filter(F.col("year") <= last_year).groupBy(key).agg(
        F.min("year").alias("first"))
    grid = first.select(key, F.explode(F.sequence("first", F.lit(last_year).cast("bigint")))
                        .alias("year"))
    return (grid.join(yearly.select(key, "year", "fatalities"), [key, "year"], "left")
            .select(key, "year", F.coalesce("fatalities", F.lit(0).cast("bigint"))
                    .alias("fatalities")))


def forecast_next_year(yearly: DataFrame, key: str, last_year: int,
                       window: int = 5) -> DataFrame:
    """(key, forecast_year, forecast, recent_mean, last_value) from data up to ``last_year``."""
    series = zero_filled(yearly, key, last_year).filter(F.col("year") > last_year - window)
    y = F.col("fatalities").cast("double")
    return series.groupBy(key).agg(
        F.lit(last_year + 1).cast("bigint").alias("forecast_year"),
        F.median(y).alias("forecast"), F.avg(y).alias("recent_mean"),
        F.max(F.when(F.col("year") == last_year, F.col("fatalities"))).alias("last_value"))


def backtest(yearly: DataFrame, key: str, target_year: int, **params) -> DataFrame:
    """Forecast ``target_year`` from earlier years only and set it against the actual value."""
    fc = forecast_next_year(yearly.filter(F.col("year") < target_year), key, target_year - 1,
                            **params)
    actual = yearly.filter(F.col("year") == target_year).select(key, F.col("fatalities")
                                                                .alias("actual"))
    return (fc.join(actual, key, "left")
            .withColumn("actual", F.coalesce("actual", F.lit(0).cast("bigint"))))


def _middle(values):
    """Median of a sorted array: the middle value, or the mean of the two middle values."""
    n = F.size(values)
    lower = F.try_element_at(values, F.floor((n + 1) / 2).cast("int"))
    upper = F.try_element_at(values, F.floor(n / 2 + 1).cast("int"))
    return F.when(n > 0, (lower + upper) / 2)


def rolling_backtest(yearly: DataFrame, key: str, window: int = 5) -> DataFrame:
    """Held-out error of the forecast for every year, in one pass.

    Each key's series is zero-filled from its first year to the last year
    overall; a window over the ``window`` preceding years gives, for every
    year, the forecast that would have been made without it (their median),
    beside the last value and the recent mean. Per year: keys scored and the
    mean absolute error of each forecast.
    """
    last_year = yearly.select(F.max("year")).scalar()
    first = yearly.groupBy(key).agg(F.min("year").alias("first"))
    grid = first.select(key, F.explode(F.sequence("first", last_year)).alias("year"))
    series = (grid.join(yearly.select(key, "year", "fatalities"), [key, "year"], "left")
              .withColumn("fatalities", F.coalesce("fatalities", F.lit(0).cast("bigint"))))
    w = Window.partitionBy(key).orderBy("year").rowsBetween(-window, -1)
    y = F.col("fatalities").cast("double")
    scored = (series.select(key, "year", "fatalities",
                            _middle(F.array_sort(F.collect_list(y).over(w))).alias("forecast"),
                            F.avg(y).over(w).alias("recent_mean"),
                            F.lag("fatalities").over(Window.partitionBy(key).orderBy("year"))
                            .alias("last_value"))
              .filter(F.col("forecast").isNotNull()))
    return scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(F.col("forecast") - F.col("fatalities"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("last_value") - F.col("fatalities"))).alias("mae_last_value"),
        F.avg(F.abs(F.col("recent_mean") - F.col("fatalities"))).alias("mae_recent_mean"))
