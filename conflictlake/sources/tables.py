"""Parquet inputs: named tables in a folder and partitioned lakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{tables}/{name}.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, paths: str | Sequence[str],
                 schema: T.StructType | None = None, merge_schema: bool = False) -> DataFrame:
    """Read every Parquet file under the paths or globs as one table."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*paths)


def read_each(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """One frame per path, each with the schema of its own files.

    Folders written at different times may disagree on a column's type (a
    count landed as BIGINT in one release and DOUBLE in another), which no
    single Parquet read can merge. Read apart, each can be conformed to the
    target schema and the results unioned (see
    :func:`conflictlake.operators.conform.union_conformed`).
    """
    return [spark.read.parquet(p) for p in paths]


def read_lake(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned lake with an explicit schema.

    The schema fixes the partition columns' types too, so a key written as
    text ('22.10', '23_1') reads back as that text rather than a number.
    Columns come back in the schema's order (Spark would otherwise put the
    partition columns last).
    """
    return spark.read.schema(schema).parquet(root).select(*schema.names)


def filter_versions(df: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Rows whose api_version is one of ``versions``, compared as exact text.

    On a lake partitioned by api_version this prunes every other partition.
    """
    return df.filter(F.col("api_version").isin(*list(versions)))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder's rows, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _landings(spark: SparkSession, root: str) -> dict[str, int]:
    """Pages of each api_version after its last complete landing, from the lake's own record."""
    record = read_if_written(spark, f"{root.rstrip('/')}/_landings")
    if record is None:
        return {}
    last = record.groupBy("api_version").agg(F.max_by("pages", "landed_at").alias("pages"))
    return {r["api_version"]: r["pages"] for r in last.collect()}


def record_landing(spark: SparkSession, root: str, version: str, pages: int) -> None:
    """Note that the release ``version`` in the lake ``root`` now consists of its first ``pages`` pages."""
    if _landings(spark, root).get(version) != pages:
        (spark.range(1, numPartitions=1).select(F.lit(version).alias("api_version"), F.lit(pages).cast("bigint").alias("pages"),
                                                F.current_timestamp().alias("landed_at"))
         .write.mode("append").parquet(f"{root.rstrip('/')}/_landings"))


def valid_pages(rows: DataFrame, root: str) -> DataFrame:
    """The rows of a lake without pages that a later, shorter landing of their release no longer has.

    Such pages stay in storage; the condition prunes their partitions. A
    release without a record keeps all its pages.
    """
    for version, pages in _landings(rows.sparkSession, root).items():
        rows = rows.filter(~(F.col("api_version").eqNullSafe(version) & (F.col("page") >= pages)))
    return rows
