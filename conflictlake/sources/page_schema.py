"""One schema for an API release, worked out from all of its pages.

Every field of every record counts, so a field that only one page has still
becomes a column. What a field's values look like is summed up over all
records, in any order; the sums are merged like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflictlake.sources.api_pages import attempt_facts

_WHOLE, _NUMBER = r"^-?[0-9]+$", r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def page_records(pages: DataFrame) -> DataFrame:
    """(page, record) of each page's first good response, records with all their keys."""
    first = (attempt_facts(pages).filter("ok").groupBy("api_version", "page")
             .agg(F.min(F.struct("attempt", "response_id")).alias("c")).select("c.response_id"))
    body = F.try_parse_json("body")
    return pages.join(first, "response_id", "left_semi").select(
        "page", F.explode(F.try_variant_get(body, "$.Result", "array<variant>")).alias("record"))


def inferred_fields(records: DataFrame) -> DataFrame:
    """(field, type, records, filled, pages) for each key in any record, spelled as sent.

    The type is the first of boolean, bigint and double that fits all values
    that aren't null, else string. Numbers sent as text count as numbers where
    another record sends the field as a number.
    """
    values = records.select("page", F.explode(F.try_variant_get("record", "$", "map<string,variant>")).alias("field", "value"))
    kind, text = F.schema_of_variant("value"), F.try_variant_get("value", "$", "string")
    null = F.col("value").isNull() | F.is_variant_null("value")
    is_text = kind == "STRING"
    whole = (kind == "BIGINT") | (is_text & text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull())
    sent = kind.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    told = values.select("page", "field", (~null).alias("filled"), (kind == "BOOLEAN").alias("boolean"), whole.alias("whole"),
                         (sent | (is_text & text.rlike(_NUMBER))).alias("number"), sent.alias("sent"))

    def every(name: str) -> Column:
        return F.count_if(F.col("filled") & F.coalesce(F.col(name), F.lit(False))) == F.count_if("filled")

    numbers = F.count_if(F.col("filled") & F.col("sent")) > 0
    kinds = (F.when(F.count_if("filled") == 0, "string").when(every("boolean"), "boolean")
             .when(numbers & every("whole"), "bigint").when(numbers & every("number"), "double").otherwise("string"))
    return told.groupBy("field").agg(kinds.alias("type"), F.count(F.lit(1)).alias("records"),
                                     F.count_if("filled").alias("filled"), F.count_distinct("page").alias("pages"))


def typed_records(records: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """The records with a column for each (field, type), and ``page`` under a name that no field has.

    Fields whose names differ only in case get a number from the second one on.
    """
    names, taken = [], set()
    for field in [*[f for f, _ in fields], "page"]:
        name, n = field, 1
        while name.lower() in taken:
            n += 1
            name = f"{field}_{n}"
        taken.add(name.lower())
        names.append(name)
    each = F.try_variant_get("record", "$", "map<string,variant>")
    keyed = records.select("page", each.alias("r"))
    columns = [F.try_variant_get(F.try_element_at("r", F.lit(field)), "$", kind).alias(name)
               for (field, kind), name in zip(fields, names[:-1], strict=True)]
    return keyed.select(*columns, F.col("page").alias(names[-1]))
