"""Column names and types shared by every job.

The landed history owns the schema: its names, types and order are the
target that candidate releases, API records and CSV files are forced into.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _B = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()

# Columns of one landed history event, in order, with their types.
HISTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _L), ("api_version", _S), ("page", _L), ("relid", _S), ("year", _L),
    ("active_year", _B), ("code_status", _S), ("type_of_violence", _L),
    ("conflict_new_id", _L), ("conflict_name", _S), ("dyad_new_id", _L),
    ("dyad_name", _S), ("side_a_new_id", _L), ("gwnoa", _S), ("side_a", _S),
    ("side_b_new_id", _L), ("gwnob", _S), ("side_b", _S), ("number_of_sources", _L),
    ("source_article", _S), ("source_office", _S), ("source_date", _S),
    ("source_headline", _S), ("source_original", _S), ("where_prec", _L),
    ("where_coordinates", _S), ("where_description", _S), ("adm_1", _S),
    ("adm_2", _S), ("latitude", _D), ("longitude", _D), ("geom_wkt", _S),
    ("priogrid_gid", _L), ("country", _S), ("country_id", _L), ("region", _S),
    ("event_clarity", _L), ("date_prec", _L), ("date_start", _S), ("date_end", _S),
    ("deaths_a", _L), ("deaths_b", _L), ("deaths_civilians", _L),
    ("deaths_unknown", _L), ("best", _L), ("high", _L), ("low", _L),
]
HISTORY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HISTORY_FIELDS])
HISTORY_COLUMNS = [n for n, _ in HISTORY_FIELDS]

# The 19 analysis columns the report job keeps, in its order.
EVENT_COLUMNS = [
    "year", "active_year", "type_of_violence", "conflict_name", "side_a",
    "side_b", "number_of_sources", "source_original", "where_coordinates",
    "latitude", "longitude", "country", "region", "date_start", "date_end",
    "deaths_a", "deaths_b", "deaths_civilians", "deaths_unknown",
]

# The four fatality counts, in report order.
DEATH_COLUMNS = ["deaths_unknown", "deaths_civilians", "deaths_a", "deaths_b"]
# The same counts in the order of the history schema.
DEATHS = ["deaths_a", "deaths_b", "deaths_civilians", "deaths_unknown"]
# Report grouping keys.
REPORT_KEYS = ["country", "year", "conflict_name", "violence"]

# Text names of the violence type codes.
VIOLENCE_LABELS = {"1": "state-based", "2": "non-state", "3": "one-sided"}

# Fields of an event record in a paged API response (no article text), in order.
API_RECORD_COLUMNS = [c for c in HISTORY_COLUMNS if c not in ("api_version", "page", "source_article")]
API_RECORD_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in HISTORY_FIELDS if n in API_RECORD_COLUMNS]
)
# Landed API rows: the record fields, then the partition columns.
LANDED_API_SCHEMA = T.StructType(
    list(API_RECORD_SCHEMA.fields)
    + [T.StructField("api_version", _S, True), T.StructField("page", _L, True)]
)

# Columns of a candidate CSV release, lower-cased, in output order (all text).
RELEASE_COLUMNS = [
    "id", "relid", "year", "active_year", "code_status", "type_of_violence",
    "conflict_new_id", "conflict_name", "dyad_new_id", "dyad_name", "side_a_new_id",
    "side_a", "side_b_new_id", "side_b", "number_of_sources", "source_original",
    "source_headline", "where_prec", "where_coordinates", "where_description",
    "adm_1", "latitude", "longitude", "priogrid_gid", "country", "country_id",
    "region", "event_clarity", "date_prec", "date_start", "date_end", "deaths_a",
    "deaths_b", "deaths_civilians", "deaths_unknown", "best", "high", "low",
    "review_status",
]
RELEASE_RECORD_SCHEMA = T.StructType(
    [T.StructField(n, _S, True) for n in RELEASE_COLUMNS + ["release", "file_path"]]
)

# Field text that a CSV release uses for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Stored response of one fetch attempt of one API page.
API_PAGE_SCHEMA = T.StructType([
    T.StructField("response_id", _L), T.StructField("api_version", _S),
    T.StructField("page", _L), T.StructField("page_size", _L),
    T.StructField("attempt", _L), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", _L), T.StructField("request_url", _S),
    T.StructField("body", _S),
])

# One downloaded release file, not yet parsed.
RELEASE_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", _S), T.StructField("release", _S),
    T.StructField("file_name", _S), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("declared_rows", _L), T.StructField("body", _S),
])
