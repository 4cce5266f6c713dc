"""Importance resampling against a plain count of every run of words."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from conflictlake.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None, longest: int, buckets: int) -> list[int]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return [crc32(" ".join(words[i:i + n]).encode()) % buckets
            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


TEXTS = ["The cat, the CAT; a dog!", None, "", "?!", "École Ünïcode 42 x7 你好|pipe#1", "w" * 500 + " tail " + "w" * 500,
         "a " * 3000, "one"]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_buckets_of_runs(longest):
    found = [*resample.text_features(TEXTS, longest, 997)]
    assert [n for n, _ in found] == [len(plain_features(t, 1, 997)) for t in TEXTS]
    assert [Counter(f.tolist()) for _, f in found] == [Counter(plain_features(t, longest, 997)) for t in TEXTS]


def test_joined_checksums():
    parts = [(b"", b"a"), (b"left", b"right" * 100), (b"x" * 70, b"")]
    got = resample.joined_sums(np.array([crc32(a) for a, _ in parts], np.uint32),
                               np.array([crc32(b) for _, b in parts], np.uint32), np.array([len(b) for _, b in parts]))
    assert got.tolist() == [crc32(a + b) for a, b in parts]


def test_draw_equals_plain_draw(spark, tmp_path):
    texts = [f"{'alpha beta' if i % 4 else 'solve the sum'} number {i % 7} " * (1 + i % 9) for i in range(200)]
    docs = list(enumerate(texts + TEXTS)) + [(3, texts[3]), (None, "solve the sum of it " * 9)]
    items = [("How do you solve the sum?",), (None,), ("solve number 5",)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    s, t = Counter(), Counter()
    features = [plain_features(text, 1, 10_000) for _, text in docs]
    for f in features:
        s.update(f)
    for (text,) in items:
        t.update(plain_features(text, 1, 10_000))
    every, target = sum(s.values()), sum(t.values())
    rows = []
    for (i, _), f in zip(docs, features, strict=True):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (every + 10_000) / ((s[b] + 1) * (target + 10_000)))) for b in f)
        u = (int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = able[:len(able) * 10 // 100]
    left = Counter(rows) - Counter(drawn)
    want = Counter((*r, n) for n, r in enumerate(drawn, 1)) + Counter({(*r, None): n for r, n in left.items()})
    got = resample.benchmark_like_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == want


def test_resampled_keeps_columns_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(i, "solve it " * 20 if i < 3 else "other " * 20, "kept") for i in range(30)],
                                 "doc_id long, text string, rank string")
    items = spark.createDataFrame([("solve it " * 200,)], "text string")
    out = resample.resampled(docs, items).collect()
    assert len(out) == 3 and {r["doc_id"] for r in out} == {0, 1, 2} and {r["rank"] for r in out} == {"kept"}
    assert resample.drawn_documents(docs.limit(0), items).collect() == []
    assert resample.drawn_documents(docs, items.limit(0)).filter("rank is not null").count() == 3
