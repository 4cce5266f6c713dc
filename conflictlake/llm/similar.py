"""Documents joined by the Jaccard similarity of their word shingles.

A size-aware join. Two similar small sets have a large subset in common, so a
small set is listed under all its subsets of the sizes that matter and no
comparison is needed. A large set has too many subsets; it is listed under its
rarest shingles instead, and those inverted lists are scanned for partners.
The size at which one way gives place to the other follows from their costs.

Equal sets count once. Within a list every set is first compared with the
list's leader only; what that links needs no further comparison, so a list of
very many near copies costs its length and not its square. Sets that stay
apart from their leader are then compared with the rest of the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.llm.common import broadcast_if_small, rows_per_batch, text_of
from conflictlake.llm.hashing import mix, shingle_sets, sums_of
from conflictlake.operators.graph import connected_components
from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

#: Counters for how common shingles are; they only order the shingles of a set.
COUNTERS, SLICES = 1 << 19, 16
#: 64-bit words in a set's parity sketch.
SKETCH = 32
#: Documents whose sets a task holds in memory together.
TASK_ROWS = 500


def _set_key(hashes: np.ndarray) -> np.ndarray:
    """A sum that names a set; leaving a member out subtracts it."""
    return mix(hashes ^ np.uint64(0x5851F42D4C957F2D))


def least_overlap(n: int, similar: tuple[int, int]) -> int:
    """Members that a set of size ``n`` shares with any similar set."""
    return -(-n * similar[0] // similar[1])


def _keys(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return sums_of(_set_key(members), sizes).view(np.int64)


def _sketches(members: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """For each set, whether an odd number of its members fall on each bit.

    Two sketches differ in at most as many bits as the sets differ in members,
    so a larger distance rules a pair out without the sets themselves.
    """
    bits = 64 * SKETCH
    cells = np.repeat(np.arange(len(sizes)), sizes) * bits + (members % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(cells, minlength=len(sizes) * bits) & 1
    return list(np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH))


def _summaries(size: int):
    """Each row's set size, key and sketch, and at the end how often shingles occurred."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            members, sizes = shingle_sets(batch["data"], size)
            np.add.at(counts, members & np.uint64(COUNTERS - 1), np.uint32(1))
            yield pd.DataFrame({"row_hash": batch["row_hash"].to_numpy(), "id": batch["id"].to_numpy(), "n": sizes,
                                "key": _keys(members, sizes), "sketch": _sketches(members, sizes),
                                "slice": None, "counts": None})
        for i, part in enumerate(np.split(counts, SLICES)):
            yield pd.DataFrame({"row_hash": [None], "id": [None], "n": [None], "key": [None], "sketch": [None],
                                "slice": [i], "counts": [part.tobytes()]})
    return run


def _add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, data in zip(batch["slice"], batch["counts"], strict=True):
            total[i] = total.get(i, 0) + np.frombuffer(data, np.uint32).astype(np.uint64)
    yield pd.DataFrame({"slice": list(total), "counts": [v.tobytes() for v in total.values()]})


def small_size(counts: np.ndarray, similar: tuple[int, int]) -> int:
    """The largest size up to which listing subsets costs less than scanning lists."""
    all_ = max(int(counts.sum()), 1)
    partners = max(1.0, float((counts.astype(float)**2).sum()) / all_ - all_ / COUNTERS)
    n = 0
    while True:
        size, spare = n + 1, n + 1 - least_overlap(n + 1, similar)
        subsets = sum(comb(size, d) for d in range(spare + 1))
        if subsets > (spare + 1) * (1 + partners * (spare + 1) / size) and subsets > 1:
            return n
        n += 1


def _listings(size: int, similar: tuple[int, int], small: int, counts: np.ndarray):
    """Rows (token, key, n, at, shared): where each set is listed.

    For a subset ``shared`` is its size. For a shingle it is 0, and ``at`` is
    the shingle's place in its set, rarest first; the token holds how common
    the shingle is in its high bits, so tokens sort by rarity. A task lists
    equal sets once.
    """
    level = np.minimum(255, 8 * np.log2(counts + 1.0)).astype(np.uint8)

    def subsets(s: np.ndarray, spare: int) -> Iterator[tuple[np.ndarray, int]]:
        own = _set_key(s)
        whole = own.sum(dtype=np.uint64)
        for gone in range(spare + 1):
            without = [own[list(c)].sum(dtype=np.uint64) for c in combinations(range(len(s)), gone)]
            yield mix(whole - np.array(without, np.uint64)), len(s) - gone

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            members, sizes = shingle_sets(batch["data"], size)
            common = level[members & np.uint64(COUNTERS - 1)].astype(np.uint64)
            tokens = common << np.uint64(56) | (members >> np.uint64(8))
            out, end = [], 0
            for n, key in zip(sizes.tolist(), _keys(members, sizes).tolist(), strict=True):
                start, end = end, end + n
                if key in seen:
                    continue
                seen.add(key)
                spare = n - least_overlap(n, similar)
                if 0 < n <= small:
                    out += [(t, key, n, shared) for t, shared in subsets(members[start:end], spare)]
                if n and n >= least_overlap(small + 1, similar):
                    own = tokens[start:end]
                    own.sort()
                    out.append((own[:spare + 1], key, n, 0))
            if out:
                times = np.array([len(o[0]) for o in out])
                key, n, shared = (np.repeat(np.array([o[i] for o in out]), times) for i in (1, 2, 3))
                yield pd.DataFrame({
                    "token": np.concatenate([o[0] for o in out]).view(np.int64), "key": key, "n": n,
                    "at": np.where(shared > 0, 0, np.arange(len(n)) - np.repeat(np.cumsum(times) - times, times)),
                    "shared": shared})
    return run


def _enough(shared: Column, a: Column, b: Column, similar: tuple[int, int]) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many common members are similar."""
    return shared * similar[1] >= similar[0] * (a + b - shared)


def _pairs(left: DataFrame, right: DataFrame, similar: tuple[int, int], where: Column | None = None) -> DataFrame:
    """Distinct pairs of keys in one list that may be similar; ``sure`` needs no comparison."""
    x, y = left.alias("x"), right.alias("y")
    shared = F.when(F.col("x.shared") > 0, F.col("x.shared")).otherwise(
        F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")))
    on = ((F.col("x.token") == F.col("y.token")) & (F.col("x.shared") == F.col("y.shared"))
          & (F.col("x.key") != F.col("y.key")) & _enough(shared, F.col("x.n"), F.col("y.n"), similar))
    return (x.join(y, on if where is None else on & where)
            .groupBy(F.least("x.key", "y.key").alias("src"), F.greatest("x.key", "y.key").alias("dst"))
            .agg(F.max(F.col("x.shared") > 0).alias("sure")))


def similar_documents(docs: DataFrame, size: int = 5, similar: tuple[int, int] = (4, 5),
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's set size and group: (row_hash, id, n_shingles, component_id, group_key).

    Two rows link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``similar`` (a fraction). ``component_id`` is the
    smallest id that links reach. Rows without words link with nothing; rows
    without an id take part, and carry the smallest id of their group if there
    is one. ``group_key`` tells groups apart even where ids are missing or used
    again; rows without words have none. ``row_hash`` hashes the id and text.
    """
    shared_root(docs.sparkSession)
    with rows_per_batch(docs.sparkSession, TASK_ROWS):
        return _grouped(docs, size, similar, id_col, text_col)


def _grouped(docs: DataFrame, size: int, similar: tuple[int, int], id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.xxhash64(F.col(id_col), text_of(text_col)).alias("row_hash"),
                       F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("data"))
    id_type = docs.schema[id_col].dataType.simpleString()
    summary = rows.mapInPandas(_summaries(size), f"row_hash long, id {id_type}, n long, key long, "
                                                 "sketch array<long>, slice int, counts binary").checkpoint()
    sets = summary.filter("slice is null").select("row_hash", "id", "n", "key", "sketch")
    parts = (summary.filter("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
             .mapInPandas(_add_counts, "slice int, counts binary").collect())
    counts = np.concatenate([np.frombuffer(p["counts"], np.uint64) for p in sorted(parts)] or [np.zeros(COUNTERS)])
    listed = rows.select("data").mapInPandas(
        _listings(size, similar, small_size(counts, similar), np.minimum(counts, 2**32 - 1).astype(np.uint32)),
        "token long, key long, n int, at int, shared int")

    several = (listed.groupBy("token").agg(F.min("key").alias("a"), F.max("key").alias("b"))
               .filter("a < b").select("token").checkpoint())
    # Dealt anew after the join, so that adaptive execution may split a list that very many sets share.
    lists = listed.join(several, "token").repartition("token", "key").distinct().checkpoint()
    leaders = lists.groupBy("token", "shared").agg(F.min(F.struct("at", "n", "key")).alias("m")).select(
        "token", "shared", "m.*")
    first = _verified(_pairs(leaders, lists, similar), rows, sets, size, similar)

    group = connected_components(first).select(F.col("id").alias("key"), "component")
    marked = (lists.filter("shared = 0").join(group, "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    of_leader = marked.groupBy("token").agg(F.min(F.struct("at", "n", "key", "component")).alias("m")).select(
        F.col("token").alias("t"), F.col("m.component").alias("led"))
    marked = marked.join(of_leader, F.col("token") == F.col("t")).checkpoint()
    apart = marked.filter("component != led")
    rest = _pairs(apart, marked, similar, F.col("x.component") != F.col("y.component"))
    links = _verified(rest, rows, sets, size, similar)
    for end in ("src", "dst"):
        links = links.join(group.select(F.col("key").alias(end), F.col("component").alias("of")), end, "left").withColumn(
            end, F.coalesce("of", end)).drop("of")
    joined = connected_components(links).select(F.col("id").alias("component"), F.col("component").alias("whole"))

    by_key = (sets.filter("n > 0").groupBy("key").agg(F.min("id").alias("low")).join(group, "key", "left")
              .withColumn("component", F.coalesce("component", "key")).join(joined, "component", "left")
              .select("key", "low", F.coalesce("whole", "component").alias("component")).checkpoint())
    lowest = by_key.groupBy("component").agg(F.min("low").alias("lowest"))
    named = by_key.join(lowest, "component").select(
        F.col("key").alias("k"), "lowest", F.col("component").alias("group_key"))
    return sets.join(named, (F.col("key") == F.col("k")) & (F.col("n") > 0), "left").select(
        "row_hash", "id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"), "group_key")


def _verified(pairs: DataFrame, rows: DataFrame, sets: DataFrame, size: int, similar: tuple[int, int]) -> DataFrame:
    """The pairs (src, dst) whose whole sets are similar."""
    @F.pandas_udf("struct<key:bigint,members:array<bigint>>")
    def members(texts: pd.Series) -> pd.DataFrame:
        found, sizes = shingle_sets(texts, size)
        return pd.DataFrame({"key": _keys(found, sizes),
                             "members": np.split(found.view(np.int64), np.cumsum(sizes)[:-1])})

    def ends(links: DataFrame) -> DataFrame:
        return links.select(F.explode(F.array("src", "dst")).alias("key")).distinct()

    pairs = pairs.checkpoint()
    open_ = pairs.filter("not sure")
    named = sets.join(ends(open_), "key").groupBy("key").agg(
        F.min(F.struct("row_hash", "n", "sketch")).alias("m")).select("key", "m.*").checkpoint()
    a, b = (named.select(F.col("key").alias(k), F.struct("n", "sketch").alias(f"{k}_of")) for k in ("src", "dst"))
    apart = sum((F.bit_count(F.col("src_of.sketch")[i].bitwiseXOR(F.col("dst_of.sketch")[i])) for i in range(SKETCH)),
                F.lit(0))
    total = F.col("src_of.n") + F.col("dst_of.n")
    open_ = open_.join(a, "src").join(b, "dst").filter(
        _enough((total - apart) / 2, F.col("src_of.n"), F.col("dst_of.n"), similar)).select("src", "dst").checkpoint()
    wanted = named.join(ends(open_), "key", "left_semi").select("row_hash").checkpoint()
    whole = (rows.join(broadcast_if_small(wanted), "row_hash", "left_semi").select(members("data").alias("s"))
             .select("s.*").groupBy("key").agg(F.first("members").alias("members")).checkpoint())
    a, b = (whole.select(F.col("key").alias(k), F.col("members").alias(f"{k}_set")) for k in ("src", "dst"))
    both = open_.join(a, "src").join(b, "dst")
    shared = F.size(F.array_intersect("src_set", "dst_set"))
    return (both.filter(_enough(shared, F.size("src_set"), F.size("dst_set"), similar)).select("src", "dst")
            .unionByName(pairs.filter("sure").select("src", "dst")).checkpoint())


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies, that of the smallest id.

    Documents without words stay. Of rows that repeat an id and text, one stays.
    """
    found = similar_documents(docs).filter("n_shingles > 0").checkpoint()
    first = found.groupBy("group_key").agg(F.min(F.struct(F.isnull("id"), "id", "row_hash")).alias("m")).select(
        F.col("m.row_hash").alias("kept"))
    gone = found.join(first, F.col("row_hash") == F.col("kept"), "left_anti").select("row_hash").distinct()
    repeated = found.groupBy("row_hash").count().filter("count > 1").select("row_hash").checkpoint()
    left = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text_of("text")).alias("row_hash")).join(
        broadcast_if_small(gone.checkpoint()), "row_hash", "left_anti")
    again = broadcast_if_small(repeated)
    return (left.join(again, "row_hash", "left_anti").unionByName(
        left.join(again, "row_hash", "left_semi").dropDuplicates(["row_hash"])).select("row.*"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90% the same."""
    found = similar_documents(read_table(spark, tables, "documents"), 3, (9, 10))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
