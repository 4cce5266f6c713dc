"""The dataset manifest against a plain tree over the same rows."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from conflictlake.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the leaves, and each leaf's runs of siblings with a dot for the node itself."""
    paths, level, owners = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for at in run:
                for leaf in owners[at]:
                    paths[leaf].append("".join("." if j == at else level[j] for j in run))
        owners = [[leaf for j in run for leaf in owners[j]] for run in runs]
        level = [h(*[level[j] for j in run]) for run in runs]
    return level[0], paths


def expected(rows: list[tuple]) -> set[tuple]:
    def leaf(row: tuple) -> str:
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    sources: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sources[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    out = set()
    for s, top in zip(order, tops, strict=True):
        for row, path in zip(sources[s], trees[s][1], strict=True):
            now = row
            if crc32(str("" if row[0] is None else row[0]).encode()) % 5 == 0 and row[4] is not None:
                now = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            node = leaf(now)
            for run in path + top:
                node = h(run.replace(".", node))
            proof = h("".join(path + top).replace(".", ""))
            out.add((row[0], leaf(row), trees[s][0], root, proof, node, node == root))
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_addresses_keep_lower_subtrees_together():
    assert [a.tolist()[:2] for a in manifest.addresses(2)] == [[0], [1, 2]]
    places = manifest.addresses(4)
    assert sorted(x for level in places for x in level) == list(range(1 + 16 + 256 + 4096))
    # A node two levels above the leaves is followed by its own sixteen children.
    assert places[3][:16].tolist() == list(range(places[2][0] + 1, places[2][0] + 17))


def test_block_is_a_plain_tree():
    for n in (1, 2, 16, 17, 300):
        leaves = [h(str(i)) for i in range(n)]
        nodes = manifest.block_nodes([x.encode() for x in leaves], n)
        assert nodes[0].decode() == plain_tree(leaves)[0]


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_equal_a_plain_tree(spark, tmp_path, height, monkeypatch):
    rows = [(i, f"s{i % 3}" if i % 11 else None, "en", i, f"Text {i} É") for i in range(330)]
    rows += [(1000 + i, "large", None, None, "Same Text" if i % 2 else None) for i in range(600)]
    rows += [(None, "s1", "en", 3, "No id"), (None, "s1", "en", 3, "No id"), (7, "s1", "en", 3, "Id again"), (2**62 + 1, "s1", "en", 3, "High id"),
             (5000, "", "", 0, ""), (5001, "lone", "en", 1, "Long " * 100_000)]
    rows += [(6000 + i, f"source {i}", "en", 1, "A") for i in range(40)]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    for name in ("write_manifest", "check_rows"):
        whole = getattr(manifest, name)
        monkeypatch.setattr(manifest, name, lambda *a, whole=whole: whole(*a, height=height))
    found = [tuple(r) for r in manifest.document_proofs(spark, folder).collect()]
    assert len(found) == len(rows)
    assert set(found) == expected(rows)
    assert {r[6] for r in found} == {True, False}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.document_proofs(spark, str(tmp_path)).collect() == []
