"""Conflict event analytics on Spark.

Ingests paged API responses and CSV candidate releases of organized-violence
events into a partitioned Parquet lake, forces drifting schemas into the
history's, and reports fatalities and activity by country, year, conflict,
actor, place and time. Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
