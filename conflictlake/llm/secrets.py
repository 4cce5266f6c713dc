"""Secret scans over every version of every file, each content scanned once.

A ledger keeps what was found in each blob, a text named by its SHA-256, under
each version of the rules. A scan reads only the blobs that the ledger lacks
under the present rules, adds them, and joins the findings back to every path
that holds the blob.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.llm.common import text_of
from conflictlake.session import work_dir
from conflictlake.sources.tables import read_table

#: Kind, pattern with the value as its group, and least characters of the value.
RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]
#: Texts without a match of these have no finding under the rule; other rules look for their own pattern.
HINTS = {RULES[1]: r"AKIA[A-Z0-9]{14}", RULES[2]: r"[0-9a-f]{16}"}
FINDINGS = "array<struct<start:bigint,kind:int,end:bigint>>"


def rules_version(rules: list[tuple[str, str, int]]) -> str:
    """A name that changes with any rule."""
    return sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(text: Column, number: int, pattern: str, least: int) -> Column:
    """The spans of all matches, leftmost first, whose value is long enough.

    Each match also takes the text since the one before, so the lengths of
    both add up to positions.
    """
    whole = F.lit(rf"\G((?s:.*?))({pattern})")
    gap, hit, value = (F.regexp_extract_all(text, whole, F.lit(g)) for g in (1, 2, 3))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FINDINGS).alias("found"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["gap"])
        end = begin + F.length(m["hit"])
        one = F.array(F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= least, F.concat(
            state["found"], one)).otherwise(state["found"]).alias("found"))

    matches = F.arrays_zip(gap.alias("gap"), hit.alias("hit"), value.alias("value"))
    return F.aggregate(matches, start, add, lambda state: state["found"])


def find_secrets(text: Column, rules: list[tuple[str, str, int]] = RULES) -> Column:
    """All findings in a text as (start, kind, end), ordered by start, then kind.

    Positions count characters (code points) from 0, the end excluded.
    """
    none = F.array().cast(FINDINGS)
    return F.array_sort(F.concat(*[
        F.when(text.rlike(HINTS.get(rule, rule[1])), _spans(text, i, *rule[1:])).otherwise(none)
        for i, rule in enumerate(rules)]))


def _read_ledger(spark: SparkSession, ledger: str, version: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger).filter(F.col("rules") == version).dropDuplicates(["blob"])
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan_versions(docs: DataFrame, ledger: str, path_col: str = "doc_id", text_col: str = "text",
                  rules: list[tuple[str, str, int]] = RULES) -> DataFrame:
    """The findings of every row of ``docs``: (path, blob, findings).

    Blobs new to the folder ``ledger`` are scanned and added to it. A missing
    text is an empty blob; repeated rows and rows without a path are kept. A
    run that was stopped leaves the ledger as it was.
    """
    spark, version = docs.sparkSession, rules_version(rules)
    rows = docs.select(F.col(path_col).alias("path"), text_of(text_col).alias("text")).withColumn(
        "blob", F.unhex(F.sha2(F.col("text"), 256)))
    unseen = rows.groupBy("blob").agg(F.min("path").alias("first"))
    before = _read_ledger(spark, ledger, version)
    if before is not None:
        unseen = unseen.join(before.select("blob"), "blob", "left_anti")
    one = unseen.select(F.col("blob").alias("b"), "first")
    (rows.join(one, F.col("path").eqNullSafe(F.col("first")) & (F.col("blob") == F.col("b")), "left_semi")
     .select("blob", F.lit(version).alias("rules"), find_secrets(F.col("text"), rules).alias("findings"))
     .write.mode("append").parquet(ledger))
    known = _read_ledger(spark, ledger, version)
    if known is None:
        return rows.select("path", "blob", F.array().cast(FINDINGS).alias("findings"))
    return rows.select("path", "blob").join(known.select("blob", "findings"), "blob").select(
        "path", "blob", "findings")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of the secrets in every document, from a fresh ledger."""
    found = scan_versions(read_table(spark, tables, "documents"), work_dir(spark, "secret-ledger"))
    kinds = F.array(*[F.lit(kind) for kind, _, _ in RULES])
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
    counts = [F.size(F.filter("findings", lambda x: x["kind"] == F.lit(i))).cast("long").alias(f"n_{kind}")
              for i, (kind, _, _) in enumerate(RULES)]
    return found.select(F.col("path").alias("doc_id"), *counts, spans.alias("spans")).select(
        "doc_id", *[f"n_{kind}" for kind, _, _ in RULES], F.sha2("spans", 256).alias("base_sha256"), "spans")
