"""Each step of the report job on its own, over a folder of tables.

The flagship report chains these steps in one plan; run one at a time they
show what each contributes and let a caller stop at any stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.operators import report as ops
from conflictlake.functions.casts import lenient_cast
from conflictlake.operators.conform import conform, fields_by_lower_name, project_events, quoted
from conflictlake.plans.sql import (
    CANDIDATE_SPELLING, CONFORMED_CANDIDATES, REPORT, conformed_parts, sql_violence,
)
from conflictlake.schema import EVENT_COLUMNS, HISTORY_COLUMNS
from conflictlake.session import work_dir
from conflictlake.sinks.lake import land_partitions, write_files, write_table
from conflictlake.sources.tables import read_lake, read_parquet, read_table


def parquet_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every Parquet file under the history path (a file, folder or glob) as one table."""
    return read_parquet(spark, f"{tables.rstrip('/')}/ged_events.parquet")


def cast_to_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The candidate columns that match a history column ignoring case, converted
    to the history's type and spelled as the history spells them."""
    ged = read_table(spark, tables, "ged_events")
    cand = read_table(spark, tables, "candidate_events")
    fields = fields_by_lower_name(cand.schema)
    cols = [lenient_cast(quoted(fields[t.name.lower()].name), fields[t.name.lower()].dataType,
                         t.dataType).alias(t.name)
            for t in ged.schema.fields if t.name.lower() in fields]
    return cand.select(*cols)


def fill_missing_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The candidates, with each history column that they lack added as a typed NULL."""
    ged = read_table(spark, tables, "ged_events")
    cand = read_table(spark, tables, "candidate_events")
    have = fields_by_lower_name(cand.schema)
    missing = [f for f in ged.schema.fields if f.name.lower() not in have]
    return cand.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def align_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates in the history's column order, extra columns dropped."""
    ged = read_table(spark, tables, "ged_events")
    return conform(read_table(spark, tables, "candidate_events"), ged.schema)


def project_history_events(spark: SparkSession, tables: str) -> DataFrame:
    """The history cut to the 19 analysis columns."""
    return project_events(read_table(spark, tables, "ged_events"))


def union_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """History rows plus conformed candidate rows, every history column, repeats kept."""
    ged = read_table(spark, tables, "ged_events")
    return ged.unionByName(conform(read_table(spark, tables, "candidate_events"), ged.schema))


def code_to_string(spark: SparkSession, tables: str) -> DataFrame:
    """The violence code of every event written as text, before names replace codes."""
    events = ops.union_events(read_table(spark, tables, "ged_events"),
                              read_table(spark, tables, "candidate_events"))
    return events.select("type_of_violence",
                         F.col("type_of_violence").cast("string").alias("violence"))


def recode_values(spark: SparkSession, tables: str) -> DataFrame:
    """The violence code of every event with 1, 2, 3 replaced by their names."""
    events = ops.union_events(read_table(spark, tables, "ged_events"),
                              read_table(spark, tables, "candidate_events"))
    return ops.label_violence(events.select("type_of_violence"))


def fatality_sums(spark: SparkSession, tables: str) -> DataFrame:
    """The four death counts summed per report key, not yet sorted."""
    events = ops.union_events(read_table(spark, tables, "ged_events"),
                              read_table(spark, tables, "candidate_events"))
    return ops.fatality_report(events)


def order_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """The report sorted newest year first, ties by country, conflict and violence."""
    return ops.order_report(fatality_sums(spark, tables))


def land_parquet(spark: SparkSession, tables: str, lake: str | None = None) -> DataFrame:
    """Land the candidate rows partitioned by release and read them back."""
    cand = read_table(spark, tables, "candidate_events")
    lake = lake or f"{work_dir(spark, 'land_parquet')}/lake"
    land_partitions(cand, lake, ["release"])
    return read_lake(spark, lake, cand.schema)


def single_file_sink(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the sorted report as one Parquet file and read that file back."""
    output = output or f"{work_dir(spark, 'single_file_sink')}/report"
    write_files(order_by_year(spark, tables), output, 1)
    return spark.read.parquet(output)


def table_sink(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Publish the report as a catalog table and read the table back."""
    base = work_dir(spark, "table_sink")
    name = table or f"report_{uuid.uuid4().hex[:12]}"
    write_table(fatality_sums(spark, tables), name, path=None if table else f"{base}/table")
    return spark.table(name)


# Reference SQL for the steps above.
PARQUET_SCAN_SQL = "SELECT * FROM ged_events"
CAST_TO_SCHEMA_SQL = ("SELECT " + ", ".join(
    item for _, item, missing in conformed_parts(CANDIDATE_SPELLING) if not missing)
    + " FROM candidate_events")
FILL_MISSING_COLUMNS_SQL = ("SELECT " + ", ".join(
    ["*", *(item for _, item, missing in conformed_parts(CANDIDATE_SPELLING) if missing)])
    + " FROM candidate_events")
ALIGN_COLUMNS_SQL = CONFORMED_CANDIDATES
PROJECT_HISTORY_EVENTS_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM ged_events"
UNION_BY_NAME_SQL = (f"SELECT {', '.join(HISTORY_COLUMNS)} FROM ged_events UNION ALL "
                     f"{CONFORMED_CANDIDATES}")
_UNION = (f"SELECT type_of_violence FROM ged_events UNION ALL "
          f"SELECT type_of_violence FROM ({CONFORMED_CANDIDATES})")
CODE_TO_STRING_SQL = (f"SELECT type_of_violence, CAST(type_of_violence AS VARCHAR) AS violence "
                      f"FROM ({_UNION})")
RECODE_VALUES_SQL = f"SELECT type_of_violence, {sql_violence()} AS violence FROM ({_UNION})"
FATALITY_SUMS_SQL = REPORT
ORDER_BY_YEAR_SQL = REPORT
LAND_PARQUET_SQL = "SELECT * FROM candidate_events"
SINGLE_FILE_SINK_SQL = REPORT
TABLE_SINK_SQL = REPORT
