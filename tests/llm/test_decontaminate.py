"""Benchmark items in documents, against a plain search for the same windows and sentences."""

from __future__ import annotations

import re

from conflictlake.llm import decontaminate

ITEMS = {0: "Yes", 1: "What is the capital?", 2: "Is it so? Yes it is",
         3: "please count every green apple that lies beside the old wooden fence today", 4: None, 5: "?!"}


def words(text: str) -> list[str]:
    return re.findall(r"[a-z]+", text.lower())


def plain_search(docs: list[tuple]) -> set[tuple]:
    """(document, item, windows found) for plain lower-case texts without names, numbers or units."""
    out = set()
    for i, text in docs:
        told = [words(s) for s in re.split(r"[.!?]+(?=\s|$)|\n", text or "") if words(s)]
        said = words(text or "")
        for item, question in ITEMS.items():
            mine = words(question or "")
            if len(mine) >= 8:
                windows = {tuple(mine[j:j + 8]) for j in range(len(mine) - 7)}
                found = windows & {tuple(said[j:j + 8]) for j in range(len(said) - 7)}
                if 2 * len(found) >= len(windows):
                    out.add((i, item, len(found), len(windows)))
            elif mine and any(sum(told[a:b], []) == mine for a in range(len(told)) for b in range(a + 1, len(told) + 1)):
                out.add((i, item, 1, 1))
    return out


def test_leaks_equal_a_plain_search(spark, tmp_path):
    long_item = ITEMS[3]
    docs = [(0, "they said yes and left"), (1, "well.\nyes\nfine"), (2, "so, what is the capital? it is here."),
            (3, "what is the capital of trade?"), (4, "is it so? yes it is. good."), (5, f"{long_item}. {long_item}. {long_item}"),
            (6, "count every green apple that lies beside the old gate"), (7, "lies beside the old wooden fence today"),
            (8, None), (9, ""), (10, "word " * 50_000 + "\n" + long_item), (11, "yes")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = decontaminate.leaked_documents(spark, str(tmp_path))
    got = [(r["doc_id"], r["item_id"], r["windows"], r["item_windows"]) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(docs)
    assert all(r[2] <= r[3] for r in got)
    kept = decontaminate.without_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(list(ITEMS.items()), "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in docs} - {r[0] for r in got}
