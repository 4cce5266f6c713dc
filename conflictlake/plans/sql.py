"""Reference SQL in DuckDB's dialect for checking the jobs.

Each job module keeps, beside its code, a constant holding SQL that states
the same result over the same tables registered as views under their names.
These helpers write the shared pieces of that SQL (lenient conversions,
fatalities, labels) once, so every statement spells them the same way.
"""

from __future__ import annotations

from conflictlake.functions.casts import DECIMAL_TEXT, FALSE_WORDS, INTEGER_TEXT, TRUE_WORDS
from conflictlake.schema import DEATHS, HISTORY_FIELDS, VIOLENCE_LABELS
from pyspark.sql import types as T


def sql_literal(text: str) -> str:
    """``text`` as a quoted SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def sql_bigint(expr: str) -> str:
    """Lenient text-to-BIGINT: the integer part of sign, digits and optional fraction."""
    return (f"CASE WHEN regexp_matches({expr}, {sql_literal(INTEGER_TEXT)}) THEN "
            f"TRY_CAST(regexp_extract({expr}, {sql_literal(INTEGER_TEXT)}, 1) AS BIGINT) END")


def sql_double(expr: str) -> str:
    """Lenient text-to-DOUBLE for decimal or exponent notation."""
    return (f"CASE WHEN regexp_matches({expr}, {sql_literal(DECIMAL_TEXT)}) THEN "
            f"TRY_CAST(regexp_extract({expr}, {sql_literal(DECIMAL_TEXT)}, 1) AS DOUBLE) END")


def sql_boolean(expr: str) -> str:
    """Lenient text-to-BOOLEAN over the accepted true and false words."""
    word = f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
    trues = ", ".join(sql_literal(w) for w in TRUE_WORDS)
    falses = ", ".join(sql_literal(w) for w in FALSE_WORDS)
    return f"CASE WHEN {word} IN ({trues}) THEN true WHEN {word} IN ({falses}) THEN false END"


def sql_fatalities(prefix: str = "") -> str:
    """The four death counts summed with NULL as 0."""
    return " + ".join(f"coalesce({prefix}{c}, 0)" for c in DEATHS)


def sql_violence(expr: str = "type_of_violence") -> str:
    """The violence code as text with 1, 2, 3 named."""
    whens = " ".join(f"WHEN {sql_literal(k)} THEN {sql_literal(v)}" for k, v in VIOLENCE_LABELS.items())
    return f"CASE CAST({expr} AS VARCHAR) {whens} ELSE CAST({expr} AS VARCHAR) END"


def sql_iso_date(expr: str) -> str:
    """The date written as YYYY-MM-DD, NULL when it is not a real calendar date."""
    return (f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST({expr} AS DATE) END")


def sql_convert(expr: str, dtype: T.DataType) -> str:
    """Lenient conversion of text ``expr`` to ``dtype`` (text stays as it is)."""
    if isinstance(dtype, T.LongType):
        return sql_bigint(expr)
    if isinstance(dtype, T.DoubleType):
        return sql_double(expr)
    if isinstance(dtype, T.BooleanType):
        return sql_boolean(expr)
    return expr


_DUCK_TYPES = {T.LongType: "BIGINT", T.DoubleType: "DOUBLE", T.BooleanType: "BOOLEAN",
               T.StringType: "VARCHAR"}


def conformed_parts(candidate_columns: dict[str, str]) -> list[tuple[str, str, bool]]:
    """(history name, SELECT item, whether the candidates lack it) per history column."""
    parts = []
    for name, dtype in HISTORY_FIELDS:
        src = candidate_columns.get(name)
        if src is None:
            parts.append((name, f"CAST(NULL AS {_DUCK_TYPES[type(dtype)]}) AS {name}", True))
        else:
            parts.append((name, f"{sql_convert(chr(34) + src + chr(34), dtype)} AS {name}", False))
    return parts


def sql_conformed(candidate_columns: dict[str, str], table: str = "candidate_events") -> str:
    """SELECT of ``table`` forced into the history schema.

    ``candidate_columns`` maps lower-cased names to their spelling in the
    candidate table (all text); history columns without a match are NULL.
    """
    items = ", ".join(item for _, item, _ in conformed_parts(candidate_columns))
    return f"SELECT {items} FROM {table}"


# Spelling of the candidate columns in the landed candidate table.
CANDIDATE_SPELLING = {
    "id": "id", "relid": "relid", "year": "YEAR", "active_year": "active_year",
    "code_status": "code_status", "type_of_violence": "type_of_violence",
    "conflict_new_id": "conflict_new_id", "conflict_name": "conflict_name",
    "dyad_new_id": "dyad_new_id", "dyad_name": "dyad_name",
    "side_a_new_id": "side_a_new_id", "side_a": "side_a",
    "side_b_new_id": "side_b_new_id", "side_b": "side_b",
    "number_of_sources": "number_of_sources", "source_headline": "source_headline",
    "where_prec": "where_prec", "where_coordinates": "where_coordinates",
    "where_description": "where_description", "adm_1": "adm_1",
    "latitude": "latitude", "longitude": "longitude", "priogrid_gid": "priogrid_gid",
    "country": "Country", "country_id": "country_id", "region": "region",
    "event_clarity": "event_clarity", "date_prec": "date_prec",
    "date_start": "date_start", "date_end": "date_end", "deaths_a": "deaths_a",
    "deaths_b": "deaths_b", "deaths_civilians": "deaths_civilians",
    "deaths_unknown": "deaths_unknown", "best": "best", "high": "high", "low": "low",
}

# History conformed candidates as one SELECT.
CONFORMED_CANDIDATES = sql_conformed(CANDIDATE_SPELLING)

# The 19 analysis columns of the history plus conformed candidates.
_EV = ("year, active_year, type_of_violence, conflict_name, side_a, side_b, "
       "number_of_sources, source_original, where_coordinates, latitude, longitude, "
       "country, region, date_start, date_end, deaths_a, deaths_b, deaths_civilians, "
       "deaths_unknown")
UNION_EVENTS = (f"SELECT {_EV} FROM ged_events UNION ALL "
                f"SELECT {_EV} FROM ({CONFORMED_CANDIDATES})")

# History events of release 22.1 with exact repeats counted once.
HISTORY_EVENTS = "SELECT DISTINCT * FROM ged_events WHERE api_version = '22.1'"

# The fatality report over the union of history and candidates.
REPORT = (f"SELECT country, year, conflict_name, {sql_violence()} AS violence, "
          "CAST(sum(deaths_unknown) AS BIGINT) AS deaths_unknown, "
          "CAST(sum(deaths_civilians) AS BIGINT) AS deaths_civilians, "
          "CAST(sum(deaths_a) AS BIGINT) AS deaths_a, CAST(sum(deaths_b) AS BIGINT) AS deaths_b "
          f"FROM ({UNION_EVENTS}) GROUP BY 1, 2, 3, 4")
