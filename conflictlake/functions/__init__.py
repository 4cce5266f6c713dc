"""Column expressions: lenient casts, event measures, spatial helpers."""

from conflictlake.functions.casts import (
    conversion_lost, has_dropped_fraction, lenient_cast, text_to_bigint,
    text_to_boolean, text_to_double,
)
from conflictlake.functions.events import (
    fatalities, iso_date, row_digest, version_order, violence_label,
)

__all__ = [
    "conversion_lost", "has_dropped_fraction", "lenient_cast", "text_to_bigint",
    "text_to_boolean", "text_to_double", "fatalities", "iso_date", "row_digest",
    "version_order", "violence_label",
]
