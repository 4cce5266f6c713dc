"""Force drifting inputs into one schema, union them and keep the analysis columns.

Candidate releases spell names in other cases (YEAR, Country), carry every
value as text, lack some history columns and add their own. ``conform`` fixes
all of that in one ``select``: one expression per target column, which
Catalyst collapses into the scan's projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflictlake.functions.casts import lenient_cast
from conflictlake.schema import EVENT_COLUMNS


def quoted(name: str):
    """A column reference that survives dots and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def fields_by_lower_name(schema: T.StructType) -> dict[str, T.StructField]:
    """Map lower-cased column names to fields; two names equal ignoring case fail."""
    out: dict[str, T.StructField] = {}
    for field in schema.fields:
        key = field.name.lower()
        if key in out:
            raise ValueError(
                f"columns {out[key].name!r} and {field.name!r} differ only in case")
        out[key] = field
    return out


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` with exactly the names, types and order of ``schema``.

    Each target column takes the source column of the same name ignoring case,
    converted leniently (see :mod:`conflictlake.functions.casts`); a target the
    source lacks is a typed NULL; source-only columns are dropped. Conforming
    a frame that already has the schema leaves it unchanged.
    """
    source = fields_by_lower_name(df.schema)
    columns = []
    for target in schema.fields:
        field = source.get(target.name.lower())
        if field is None:
            columns.append(F.lit(None).cast(target.dataType).alias(target.name))
        else:
            columns.append(
                lenient_cast(quoted(field.name), field.dataType, target.dataType)
                .alias(target.name))
    return df.select(*columns)


def union_conformed(base: DataFrame, *others: DataFrame) -> DataFrame:
    """UNION ALL of ``base`` and every other frame conformed to its schema.

    Nothing is deduplicated: an event in a monthly and a full-year release,
    or in two API versions, appears once per copy.
    """
    out = base
    for other in others:
        out = out.unionByName(conform(other, base.schema))
    return out


def project_events(df: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Keep the analysis columns in their order; fail naming any that is missing."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"input lacks analysis columns: {', '.join(missing)}")
    return df.select(*[quoted(present[c.lower()]).alias(c) for c in columns])


def schema_drift(history: T.StructType, candidates: T.StructType) -> list[tuple]:
    """Compare two schemas by name ignoring case.

    Returns one tuple per history column and per unmatched candidate column:
    (history_name, history_type, candidate_name, candidate_type, status,
    case_differs, type_differs), with status 'matched', 'missing' or 'extra'.
    """
    cand = fields_by_lower_name(candidates)
    hist_keys = set()
    rows = []
    for field in history.fields:
        key = field.name.lower()
        hist_keys.add(key)
        other = cand.get(key)
        if other is None:
            rows.append((field.name, field.dataType.simpleString(), None, None,
                         "missing", False, False))
        else:
            rows.append((field.name, field.dataType.simpleString(), other.name,
                         other.dataType.simpleString(), "matched",
                         other.name != field.name, other.dataType != field.dataType))
    for field in candidates.fields:
        if field.name.lower() not in hist_keys:
            rows.append((None, None, field.name, field.dataType.simpleString(),
                         "extra", False, False))
    return rows
