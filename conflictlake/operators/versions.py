"""Operators across API releases: upsert the newest version, classify changes.

Per-id work shuffles rows on ``id``. Every per-id step is an aggregate
(counts, minimum digests, the largest struct for the upsert), so even an id
with very many copies is reduced on the map side before the shuffle instead
of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflictlake.functions.events import fatalities, row_digest, version_order
from conflictlake.operators.conform import conform
from conflictlake.schema import HISTORY_FIELDS

# Columns kept by the merged history, in order.
MERGED_COLUMNS = [
    "id", "api_version", "page", "year", "type_of_violence", "conflict_new_id",
    "conflict_name", "country", "region", "date_start", "date_end", "deaths_a",
    "deaths_b", "deaths_civilians", "deaths_unknown", "best", "low", "high",
]
_TYPES = dict(HISTORY_FIELDS)
MERGED_SCHEMA = T.StructType([T.StructField(c, _TYPES[c], True) for c in MERGED_COLUMNS])


def merge_versions(history: DataFrame, newer: DataFrame) -> DataFrame:
    """Upsert ``newer`` records into ``history``: one row per id, from its
    highest API version (numeric major, minor), then highest page.

    Dates are cut to their first 10 characters ('YYYY-MM-DDT00:00:00' reads
    'YYYY-MM-DD'); rows without an id are dropped. Remaining ties are broken
    by the row's own values, so merging the output again with the same newer
    release returns the same rows.
    """
    both = conform(history, MERGED_SCHEMA).unionByName(conform(newer, MERGED_SCHEMA))
    both = (both.filter(F.col("id").isNotNull())
            .withColumn("date_start", F.substring("date_start", 1, 10))
            .withColumn("date_end", F.substring("date_end", 1, 10)))
    # The largest struct led by (version, page, remaining values) is the row
    # kept; as an aggregate it collapses an id's copies before the shuffle.
    rest = [c for c in MERGED_COLUMNS if c not in ("id", "api_version", "page")]
    latest = F.max(F.struct(version_order().alias("_v"), "page", *rest, "api_version"))
    return (both.groupBy("id").agg(latest.alias("m"))
            .select("id", *[F.col(f"m.{c}").alias(c) for c in MERGED_COLUMNS if c != "id"]))


def _per_id(rows: DataFrame, compare: list[str]) -> DataFrame:
    """Per id: how many distinct rows it has, and the digest and fatalities of one."""
    distinct = rows.select("id", row_digest(rows.columns).alias("_row"),
                           row_digest(compare).alias("_cmp"),
                           fatalities().alias("_fat")).distinct()
    return distinct.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.min("_cmp").alias("cmp"), F.min("_fat").alias("fat"))


def version_changes(history: DataFrame, old: str, new: str) -> DataFrame:
    """Classify each id of two landed versions as added, removed, same, changed
    or ambiguous (two different rows in one version).

    Rows are compared in every column but api_version and page, NULL equal
    to NULL; fatalities are given for a side when the id has exactly one row there.
    """
    compare = [c for c in history.columns if c not in ("api_version", "page")]
    o = _per_id(history.filter(F.col("api_version") == old), compare).alias("o")
    n = _per_id(history.filter(F.col("api_version") == new), compare).alias("n")
    j = o.join(n, F.col("o.id") == F.col("n.id"), "full_outer")
    ambiguous = (F.col("o.n") > 1) | (F.col("n.n") > 1)
    status = (F.when(F.coalesce(ambiguous, F.lit(False)), "ambiguous")
              .when(F.col("o.id").isNull(), "added")
              .when(F.col("n.id").isNull(), "removed")
              .when(F.col("o.cmp") == F.col("n.cmp"), "same")
              .otherwise("changed"))
    return j.select(F.coalesce("o.id", "n.id").alias("id"), status.alias("status"),
                    F.when(F.col("o.n") == 1, F.col("o.fat")).alias("old_fatalities"),
                    F.when(F.col("n.n") == 1, F.col("n.fat")).alias("new_fatalities"))


def revision_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """How ``new`` revises ids that have exactly one distinct row on each side."""
    def single(rows: DataFrame) -> DataFrame:
        rows = rows.filter(F.col("id").isNotNull())
        d = rows.select("id", "type_of_violence", "country", fatalities().alias("fat"),
                        row_digest(rows.columns).alias("_row")).distinct()
        return (d.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first("fat").alias("fat"),
                                     F.first("type_of_violence").alias("type_of_violence"),
                                     F.first("country").alias("country"))
                .filter("n = 1"))

    o, n = single(old).alias("o"), single(new).alias("n")
    return o.join(n, "id").select(
        "id", F.col("o.fat").alias("old_fatalities"), F.col("n.fat").alias("new_fatalities"),
        (F.col("n.fat") - F.col("o.fat")).alias("delta"),
        (~F.col("o.type_of_violence").eqNullSafe(F.col("n.type_of_violence"))).alias("type_changed"),
        (~F.col("o.country").eqNullSafe(F.col("n.country"))).alias("country_changed"))
