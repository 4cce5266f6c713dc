"""Column expressions over event rows: fatalities, labels, dates, row identity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from conflictlake.schema import DEATHS, VIOLENCE_LABELS

#: Column of stored row digests; a frame that has it holds every row once.
ROW_DIGEST = "row_digest"

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fatalities(columns: Iterable[str] = DEATHS) -> Column:
    """Sum of the four death counts with NULL counted as 0."""
    total = None
    for name in columns:
        term = F.coalesce(F.col(name), F.lit(0).cast("bigint"))
        total = term if total is None else total + term
    return total


def violence_label(c="type_of_violence") -> Column:
    """The violence code as text, with 1, 2, 3 replaced by their names.

    Other codes keep their text ('4' stays '4'); NULL stays NULL.
    """
    text = _c(c).cast("string")
    out = None
    for code, name in VIOLENCE_LABELS.items():
        out = (F.when(text == code, F.lit(name)) if out is None
               else out.when(text == code, F.lit(name)))
    return out.otherwise(text)


def iso_date(c) -> Column:
    """The date written as YYYY-MM-DD, or NULL when it is not a real calendar date."""
    c = _c(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def row_digest(columns: Iterable[str]) -> Column:
    """A 256-bit content address of the whole row over ``columns``.

    Exact-duplicate removal groups on this digest plus the columns a job
    needs, so the shuffle carries 32 bytes instead of every wide text column
    (article text can run to tens of kilobytes). SHA-256 over an unambiguous
    JSON encoding (field names included, NULL fields omitted) makes two rows
    share a digest only when they are equal in every column.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def version_order(c="api_version") -> Column:
    """Sort key of an API version: (major, minor) compared numerically ('22.10' > '22.9')."""
    parts = F.split(_c(c), r"\.")
    return F.struct(
        F.try_element_at(parts, F.lit(1)).try_cast("bigint").alias("major"),
        F.try_element_at(parts, F.lit(2)).try_cast("bigint").alias("minor"),
    )


def release_order(c="release") -> Column:
    """Sort key of a candidate release key '{yy}_{month}' or '{yy}_full':
    (year, month), the full-year release ordered after December."""
    parts = F.split(_c(c), "_")
    second = F.try_element_at(parts, F.lit(2))
    month = F.when(second == "full", F.lit(13)).otherwise(second.try_cast("int"))
    return F.struct(F.try_element_at(parts, F.lit(1)).try_cast("int").alias("y"),
                    month.alias("m"))
