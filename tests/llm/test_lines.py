"""Shared lines against a plain count over all documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from conflictlake.llm import lines


def plain_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def plain_result(docs: list[tuple]) -> Counter:
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[plain_key(line)].add((i, text))
    out = Counter()
    for i, text in docs:
        every = (text or "").split("\n")
        kept = [x for x in every if not plain_key(x) or len(holders[plain_key(x)]) < 10]
        out[(i, len(every), len(every) - len(kept), sha256("\n".join(kept).encode()).hexdigest())] += 1
    return out


def sample() -> list[tuple]:
    docs = [(i, f"  Shared BY all\r\nown line {i}\n\nin tens {i // 10}\nin nines {i // 9}\nÉcole ") for i in range(180)]
    docs += [(1000 + i, "only shared line") for i in range(12)]
    docs += [(2**62 + 1, None), (2**62, ""), (2**62 + 3, "shared by all\nhigh id"), (2002, "\n\n"), (2003, "shared by all\n" * 30_000 + "end"), (2004, "x" * 300_000),
             (None, "shared by all\nno id"), (None, "shared by all\nnor here"), (5, "shared by all\nid again")]
    return docs + [(2005, "twice\nshared by all")] * 2


def test_jobs_rows_equal_plain_count(spark, tmp_path):
    docs = sample()
    spark.createDataFrame(docs, "doc_id long, text string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = lines.line_deduplicated_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert Counter(map(tuple, got.collect())) == plain_result(docs)


def test_small_batches_and_many_ranges(spark, tmp_path):
    docs = sample()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100", "spark.sql.shuffle.partitions": "40",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert Counter(map(tuple, lines.line_deduplicated_documents(spark, str(tmp_path)).collect())) == plain_result(docs)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(i, f"same\n{i}", "en", i) for i in range(10)], "doc_id long, text string, keep string, lines int")
    out = lines.without_shared_lines(docs)
    assert sorted(map(tuple, out.collect())) == [(i, str(i), "en", i, 1) for i in range(10)]
    assert lines.without_shared_lines(docs.limit(0)).collect() == []
    assert lines.keep_bitmaps(docs.filter(F.col("doc_id") < 9)).collect() == []
