"""Benchmark questions found in documents, even with other names and numbers.

Texts become templates: numbers, names and units turn into typed
placeholders. Windows of template words are hashed and joined with those of
the benchmark. Where enough windows of an item turn up in a document, the
placeholders' values are compared: a question asked again with other values
replaces each value by the same new one throughout, which chance matches of
the template do not. Windows that say the same word for word need no such
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.llm.common import broadcast_if_small, text_of
from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

#: Template words in a window; shorter items say too little to tell a leak from chance.
WINDOW = 8
#: Share of an item's windows that a document must hold.
SHARE = 0.5
#: Words of a window that must not be placeholders.
PLAIN_WORDS = 4

#: Units of measure and currency, matched after a number.
UNITS = ("km|m|cm|mm|miles?|feet|foot|ft|inch(?:es)?|yards?|kg|g|mg|grams?|kilograms?|pounds?|lbs?|ounces?|oz|"
         "l|ml|lit(?:er|re)s?|gallons?|hours?|hrs?|minutes?|mins?|seconds?|secs?|days?|weeks?|months?|years?|"
         "dollars?|cents?|euros?|percent|degrees?|mph|kmh")
NAME, UNIT = "\u0002", "\u0003"
#: Letters of scripts written without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def slot_words(text: Column) -> Column:
    """Words in lower case, names and units marked by a leading control character.

    A name is a capitalised word inside a sentence; a unit follows a number.
    """
    marked = F.regexp_replace(text, r"(?<=[\p{Ll}0-9,;] )(?=\p{Lu}\p{Ll})", NAME)
    marked = F.regexp_replace(marked, rf"(?<=[0-9] ?)(?=(?i:{UNITS})(?![\p{{L}}0-9]))", UNIT)
    return F.regexp_extract_all(F.lower(marked), F.lit(
        rf"[0-9]+(?:[.,:/][0-9]+)*|[\p{{L}}&&[{UNSPACED}]]\p{{M}}*|[{NAME}{UNIT}]?[\p{{L}}&&[^{UNSPACED}]]+|[$€£¥%]"), F.lit(0))


def placeholder(word: Column) -> Column:
    """The type of a marked word's placeholder, or null for a plain word."""
    code = F.ascii(word)
    return (F.when(code >= 97, F.lit(None)).when(code.between(48, 57), "0").when(code == 2, NAME)
            .when((code == 3) | word.isin("$", "€", "£", "¥", "%"), UNIT))


def _said(words: Column) -> Column:
    """The words without their marks."""
    return F.transform(words, lambda x: F.translate(x, NAME + UNIT, ""))


def _sentences(text: Column) -> Column:
    """The words of each sentence or line that has any, without marks."""
    parts = F.split(text, r"[.!?]+(?=\s|$)|[\u3002\uFF01\uFF1F\n]")
    return F.filter(F.transform(parts, lambda x: _said(slot_words(x))), lambda x: F.size(x) > 0)


def _hashes(template: Column, size: Column | int = WINDOW) -> Column:
    """A hash for each window of the template; none if it is too short."""
    each = F.transform(F.sequence(F.lit(1), F.size(template) - size + 1),
                       lambda i: F.xxhash64(F.slice(template, i, size)))
    return F.when(F.size(template) >= size, each).otherwise(F.array().cast("array<bigint>"))


def _templates(rows: DataFrame, keep: list[str], text: str) -> DataFrame:
    """``keep``, the marked words ``w``, their template ``t``, and ``named``, the template with names as words.

    Names are known by their capitals, so a copy in other case agrees in ``named`` only.
    """
    return rows.select(*keep, slot_words(text_of(text)).alias("w")).select(
        *keep, "w", F.transform("w", lambda x: F.coalesce(placeholder(x), x)).alias("t"),
        F.transform("w", lambda x: F.when(F.ascii(x) == 2, F.substring(x, 2, 1 << 30)).otherwise(
            F.coalesce(placeholder(x), x))).alias("named"))


def _aligned(rows: DataFrame, keep: list[str], tag: str) -> DataFrame:
    """Rows for each window and form of template: its hash ``h``, the window's own ``of``, place and words."""
    both = F.arrays_zip(_hashes(F.col("t")).alias("a"), _hashes(F.col("named")).alias("b"))
    return (rows.select(*keep, "w", F.posexplode(both).alias(f"{tag}_at", "x"))
            .select(*keep, "w", f"{tag}_at", F.col("x.a").alias(f"{tag}_of"),
                    F.explode(F.array_distinct(F.array("x.a", "x.b"))).alias("h"))
            .select(*keep, "h", f"{tag}_of", f"{tag}_at", F.slice("w", F.col(f"{tag}_at") + 1, WINDOW).alias(f"{tag}_words"),
                    F.get("w", F.col(f"{tag}_at") + WINDOW).alias(f"{tag}_next")))


def _slots(item_words: Column, item_next: Column, doc_words: Column) -> Column:
    """The window's replaced values as (old, new).

    Equal numbers of different things are different quantities, so a number
    is named with the word after it.
    """
    after = F.concat(F.slice(item_words, 2, WINDOW - 1), F.array(F.coalesce(item_next, F.lit(""))))
    each = F.zip_with(F.arrays_zip(item_words.alias("word"), after.alias("after")), doc_words, lambda x, y: F.struct(
        F.when(placeholder(x["word"]) == "0", F.concat_ws(" ", x["word"], x["after"])).when(
            placeholder(x["word"]).isNotNull(), x["word"]).alias("old"), F.translate(y, NAME + UNIT, "").alias("new")))
    return F.filter(each, lambda x: x["old"].isNotNull())


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: (row_hash, id, item, windows, item_windows, reworded).

    ``row_hash`` is the hash of the id and text, by which rows without an id or
    with a repeated one are told apart. ``reworded`` says that the item's
    names, numbers or units were replaced. Items too short for windows, or with
    too few plain words in them, are found where they are whole sentences or
    lines of a document, as one window. Missing texts match nothing.
    """
    shared_root(docs.sparkSession)
    row_hash = F.xxhash64(F.col(id_col), text_of(text_col))
    item_rows = _templates(items.select(F.col(item_col).alias("item"), F.col(item_text).alias("__t")),
                           ["item", "__t"], "__t")
    plain = F.size(F.filter("item_words", lambda x: placeholder(x).isNull())) >= PLAIN_WORDS
    item_windows = _aligned(item_rows, ["item"], "item").filter(plain).checkpoint()
    sizes = item_windows.groupBy("item").agg(F.count_distinct("item_of").alias("item_windows"))
    lookup = item_windows.select("h", "item_of", "item").distinct().join(sizes, "item").checkpoint()

    rows = docs.select(row_hash.alias("row_hash"), F.col(id_col).alias("id"), text_of(text_col).alias("__t"))
    # Most documents hold no names, so both forms of their template are the same.
    other = F.when(F.col("t") != F.col("named"), _hashes(F.col("named"))).otherwise(F.array().cast("array<bigint>"))
    hashed = _templates(rows, ["row_hash"], "__t").select("row_hash", F.explode(F.array_distinct(
        F.concat(_hashes(F.col("t")), other))).alias("h"))
    pairs = (hashed.join(broadcast_if_small(lookup), "h").groupBy("row_hash", "item")
             .agg(F.count_distinct("item_of").alias("n"), F.first("item_windows").alias("item_windows"))
             .filter(F.col("n") >= SHARE * F.col("item_windows")).drop("n").checkpoint())

    suspects = rows.join(broadcast_if_small(pairs.select("row_hash").distinct()), "row_hash", "left_semi")
    # Windows of one copy lie at one distance from the item's; each copy has its own replacements.
    copy = ["row_hash", "item", "shift"]
    found = (_aligned(_templates(suspects, ["row_hash", "id"], "__t"), ["row_hash", "id"], "doc")
             .join(broadcast_if_small(item_windows), "h")
             .join(broadcast_if_small(pairs), ["row_hash", "item"])
             .select(*copy[:2], (F.col("doc_at") - F.col("item_at")).alias("shift"), "id", "item_of", "item_windows",
                     (_said(F.col("item_words")) != _said(F.col("doc_words"))).alias("reworded"),
                     _slots(F.col("item_words"), F.col("item_next"), F.col("doc_words")).alias("slots")).checkpoint())
    torn = (found.filter("reworded").select(*copy, F.explode("slots").alias("v")).groupBy(*copy, "v.old")
            .agg(F.count_distinct("v.new").alias("n")).filter("n > 1").groupBy(*copy).agg(F.collect_set("old").alias("torn")))
    holds = ~F.col("reworded") | F.col("torn").isNull() | ~F.arrays_overlap("slots.old", "torn")
    leaks = (found.join(torn, copy, "left").filter(holds).groupBy("row_hash", "id", "item")
             .agg(F.count_distinct("item_of").alias("windows"), F.first("item_windows").alias("item_windows"),
                  F.max("reworded").alias("reworded"))
             .filter(F.col("windows") >= SHARE * F.col("item_windows")))
    return _with_whole_items(leaks, rows, item_rows.join(sizes, "item", "left_anti"))


def _with_whole_items(leaks: DataFrame, rows: DataFrame, items: DataFrame) -> DataFrame:
    """Add the documents in which one of these items is a whole sentence or line, or several, values included."""
    whole = items.select("item", _sentences(text_of("__t")).alias("s")).filter("size(s) > 0").select(
        "item", F.size("s").alias("sentences"), F.size(F.flatten("s")).alias("n"),
        F.xxhash64(F.flatten("s")).alias("h")).checkpoint()
    lengths = [r["n"] for r in whole.select("n").distinct().collect()]
    if not lengths:
        return leaks
    said = rows.select("row_hash", "id", _said(slot_words(F.col("__t"))).alias("s"))
    runs = F.flatten(F.transform(F.array(*map(F.lit, lengths)), lambda n: _hashes(F.col("s"), n)))
    near = (said.select("row_hash", F.explode(F.array_distinct(runs)).alias("h"))
            .join(broadcast_if_small(whole), "h").groupBy("row_hash").agg(
                F.collect_set(F.struct("item", "sentences", "h")).alias("near")).checkpoint())
    # The words stand together; a document holds the item only if its sentences begin and end there too.
    told = rows.join(broadcast_if_small(near), "row_hash").select("row_hash", "id", "near", _sentences(F.col("__t")).alias("s"))
    is_whole = F.exists(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("s"))), lambda i: F.xxhash64(
        F.flatten(F.slice("s", i, F.col("sentences")))) == F.col("h"))
    held = told.select("row_hash", "id", "s", F.inline("near")).filter(is_whole)
    return leaks.unionByName(held.select("row_hash", "id", "item", F.lit(1).cast("long").alias("windows"),
                                         F.lit(1).cast("long").alias("item_windows"), F.lit(False).alias("reworded")).distinct())


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""
    leaks = benchmark_leaks(docs, items).select("row_hash").distinct().checkpoint()
    return (docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text_of("text")).alias("row_hash"))
            .join(broadcast_if_small(leaks), "row_hash", "left_anti").select("row.*"))


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    leaks = benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return leaks.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"),
                        "windows", "item_windows", "reworded")
