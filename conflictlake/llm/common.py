"""Helpers shared by the corpus operators: words, small frames, checked broadcasts."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from conflictlake.session import checkpointed

#: Words are runs of characters other than the ASCII white space characters.
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"

#: Rows a frame may hold to be copied to every executor (some tens of megabytes).
BROADCAST_ROWS = 1_000_000


def text_of(column: str | Column) -> Column:
    """The text, a missing one read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def small_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A DataFrame of a few driver-side rows, built inside the JVM."""
    data = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(data))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark the frame for broadcast if counting shows at most ``rows`` rows.

    A larger frame comes back unmarked and joins by shuffle. The frame is read
    once more for the count, so pass one that is cheap to read.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def in_order(rows: DataFrame, group: str, *keys: Column) -> DataFrame:
    """Add each row's ``position`` from 0 in its group, sorted by the keys, and the group's ``size``.

    The rows are cut into ranges of group and keys and sorted there, so a group
    of any size spreads over many tasks; equal rows keep some order. ``group``
    must not be null. Only one count for each range and group is joined back.
    """
    by = [F.col(group), *keys, F.col("__row")]
    placed = checkpointed(
        rows.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(*by)
        .sortWithinPartitions(*by).drop("__row").withColumn("__at", F.monotonically_increasing_id()))
    task = F.shiftright("__at", 33).alias("__task")
    counts = placed.groupBy(group, task).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    whole = W.partitionBy(group)
    starts = checkpointed(counts.select(
        group, "__task", F.sum("__n").over(whole).alias("size"),
        (F.sum("__n").over(whole.orderBy("__task")) - F.col("__n") - F.col("__first")).alias("__shift")))
    return (placed.withColumn("__task", task).join(broadcast_if_small(starts), [group, "__task"])
            .withColumn("position", F.col("__at") + F.col("__shift")).drop("__at", "__task", "__shift"))


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python tasks at most so many rows at once, for actions run inside.

    Whole texts are long, and a batch of the usual size can fill a worker.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
