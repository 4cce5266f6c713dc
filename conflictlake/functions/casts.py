"""Lenient text-to-type conversions that never raise, ANSI mode or not.

Candidate releases arrive as CSV text written by hand-edited spreadsheets:
integers as '3.0' or ' 3 ', booleans as '1' or 'True', junk such as 'x' or
'-'. These conversions keep every readable value and turn the rest into
NULL, entirely as JVM expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign and digits with an optional fraction; group 1 is the integer part.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# Decimal or exponent notation; group 1 is the number without surrounding space.
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# Integer text whose fraction has a non-zero digit, which a conversion drops.
FRACTION_TEXT = r"^\s*[+-]?[0-9]+\.[0-9]*[1-9][0-9]*\s*$"
# Accepted spellings of true and false, compared after trimming and lower-casing.
TRUE_WORDS = ("1", "true", "t", "yes", "y")
FALSE_WORDS = ("0", "false", "f", "no", "n")

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_FRACTIONAL = (T.DoubleType, T.FloatType)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_bigint(c) -> Column:
    """'3.0' -> 3, ' 3 ' -> 3, '-3.7' -> -3; anything else, '' included, -> NULL."""
    c = _c(c)
    return F.when(c.rlike(INTEGER_TEXT), F.regexp_extract(c, INTEGER_TEXT, 1).try_cast("bigint"))


def text_to_double(c) -> Column:
    """Trimmed decimal or exponent notation -> that number; else NULL (NaN included)."""
    c = _c(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("double"))


def text_to_boolean(c) -> Column:
    """Trimmed '1', 'true', 't', 'yes', 'y' -> true; '0', 'false', 'f', 'no', 'n' -> false."""
    word = F.lower(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def has_dropped_fraction(c) -> Column:
    """True for integer text with a non-zero fraction that a conversion would drop."""
    return _c(c).rlike(FRACTION_TEXT)


def lenient_cast(c, source: T.DataType, target: T.DataType) -> Column:
    """Convert a column of type ``source`` to ``target`` without ever failing.

    Same types pass through untouched, so filters on them still push down to
    the scan. Text follows the rules above; other pairs use ``try_cast``.
    """
    c = _c(c)
    if source == target:
        return c
    if isinstance(source, T.StringType):
        if isinstance(target, _INTEGRAL):
            out = text_to_bigint(c)
            return out if isinstance(target, T.LongType) else out.try_cast(target)
        if isinstance(target, _FRACTIONAL):
            out = text_to_double(c)
            return out if isinstance(target, T.DoubleType) else out.try_cast(target)
        if isinstance(target, T.BooleanType):
            return text_to_boolean(c)
    if isinstance(target, T.StringType):
        return c.cast(target)
    return c.try_cast(target)


def conversion_lost(c, source: T.DataType, target: T.DataType) -> Column:
    """True where a non-NULL value becomes NULL under :func:`lenient_cast`."""
    c = _c(c)
    return c.isNotNull() & lenient_cast(c, source, target).isNull()
