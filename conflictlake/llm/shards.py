"""Shards of near equal bytes, cut at sampled splitters.

Documents are ordered by a key whose high bits hash the text and whose low
bits hash the row, so that copies of a text lie side by side and yet a text
with very many copies can be cut. A sample of keys, drawn with a chance that
grows with a document's size, gives quantiles that cut the key order into
many small ranges. Exact sizes of the ranges then place every document in the
total order of bytes, and a shard is made of stretches of that order. A text
with many copies has ranges of its own, which are placed first, so that its
copies share a shard; a text that no shard has room for is subdivided.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from conflictlake.llm.common import text_of
from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

#: Low key bits that tell copies of one text apart.
COPY_BITS = 24
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 32
#: A range holds at most about so many bytes, so more data means more ranges.
RANGE_BYTES = 4 << 30
#: Texts whose copies fill more than this share of a shard are placed first.
LARGE_SHARE = 0.02


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and 8 for its record."""
    return F.octet_length(text).cast("long") + 8


def _key(text: Column, id_col: Column) -> Column:
    low = (1 << COPY_BITS) - 1
    return (F.xxhash64(text).bitwiseAND(F.lit(~low))
            .bitwiseOR(F.xxhash64(id_col, text).bitwiseAND(F.lit(low))))


def splitters(sample: list[int], ranges: int, large: set[int] = frozenset()) -> list[int]:
    """Quantiles of the sampled keys that cut them into about ``ranges`` ranges.

    A splitter inside the copies of a text moves to their start. Only a large
    text may be divided; it also gets a splitter at its start and its end.
    """
    sample = sorted(sample)
    cuts = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []
    edges = [edge << COPY_BITS for t in large for edge in (t, t + 1)]
    return sorted({c if c >> COPY_BITS in large else c >> COPY_BITS << COPY_BITS for c in cuts}
                  | {e for e in edges if e < 2**63})


def stretches(large: list[tuple[int, int, int]], total: int, shards: int) -> list[tuple[int, int]]:
    """Start and shard of each stretch that the order of ``total`` bytes is cut into.

    ``large`` holds the start, number and size of the copies of each large
    text. The largest go first, each to the shard with the most room, and are
    cut between copies only when they exceed that room. All that lies between
    them then fills the shards in proportion to the room left.
    """
    room = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
    most = [(-r, s) for s, r in enumerate(room)]
    heapq.heapify(most)
    out = []
    for start, copies, size in sorted(large, key=lambda t: (-t[1] * t[2], t[0])):
        while copies:
            shard = most[0][1]
            take = min(copies, max(1, room[shard] // size))
            out.append((start, shard))
            start, copies, room[shard] = start + take * size, copies - take, room[shard] - take * size
            heapq.heapreplace(most, (-room[shard], shard))
    rest = total - sum(copies * size for _, copies, size in large)
    free, open_room, filled, shard = sum(r for r in room if r > 0), 0, 0, -1
    at = 0
    for start, copies, size in [*sorted(large), (total, 0, 0)]:
        while at < start:
            while filled >= open_room * rest // max(free, 1):
                shard += 1
                open_room += max(room[shard], 0)
            take = min(start - at, open_room * rest // free - filled)
            out.append((at, shard))
            at, filled = at + take, filled + take
        at = start + copies * size
    return sorted(out)


def range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts are at or below the key, by binary search."""
    bits = max(1, len(cuts).bit_length())
    padded = cuts + [2**63 - 1] * (2**bits - 1 - len(cuts))
    table = F.expr(f"array({','.join(f'{c + 1}L - 1L' if c == -2**63 else f'{c}L' for c in padded)})")
    steps = F.array(*[F.lit(2**b) for b in reversed(range(bits))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        key >= F.element_at(table, at + step), at + step).otherwise(at))
    return F.least(found, F.lit(len(cuts)))


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Shards are near equal in bytes: they differ by about one document or a
    small text's copies. Equal texts share a shard unless no shard has room for
    all of them. Missing texts count as empty, missing ids as equal; repeated
    rows are placed one by one. Columns already called ``shard`` or ``slot``
    are replaced. An empty table gives an empty result.

    The driver holds the large texts' hashes, the sampled keys and the sizes of
    the ranges: a few for each shard, or for each ``RANGE_BYTES`` if those are more.
    """
    shared_root(docs.sparkSession)
    keyed = (docs.drop("shard", "slot")
             .withColumn("__size", document_bytes(text_of(text_col)))
             .withColumn("__key", _key(text_of(text_col), F.col(id_col))))
    narrow = keyed.select("__size", "__key").checkpoint()
    n, total = narrow.agg(F.count(F.lit(1)), F.coalesce(F.sum("__size"), F.lit(0))).first()
    if not n:
        return keyed.drop("__size", "__key").withColumns(
            {"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    few = int(LARGE_SHARE * total / shards)
    text_hash = F.shiftright("__key", COPY_BITS)
    copies_of = {r[0]: (r[1], r[2] // r[1]) for r in narrow.groupBy(text_hash).agg(
        F.count(F.lit(1)), F.sum("__size").alias("b")).filter(F.col("b") > few).collect()}
    ranges = max(RANGES_PER_SHARD * shards, total // RANGE_BYTES)
    chance = (F.col("__size") / F.lit(total) + F.lit(1 / n)) * (ranges * SAMPLES_PER_RANGE / 2)
    sample = [r[0] for r in narrow.filter(F.rand(17) < chance).select("__key").collect()]
    cuts = splitters(sample, ranges, set(copies_of))
    of_range = {r[0]: (r[1], r[2]) for r in narrow.groupBy(range_of(F.col("__key"), cuts)).agg(
        F.count(F.lit(1)), F.sum("__size")).collect()}
    row_start, byte_start, rows, size = [], [], 0, 0
    for i in range(len(cuts) + 1):
        row_start.append(rows)
        byte_start.append(size)
        rows, size = rows + of_range.get(i, (0, 0))[0], size + of_range.get(i, (0, 0))[1]
    first_range = {c >> COPY_BITS: i for i, c in reversed(list(enumerate(cuts, 1)))}
    pieces = stretches([(byte_start[first_range[t]], *c) for t, c in copies_of.items()], total, shards)

    def at(values: list[int], index: Column) -> Column:
        return F.element_at(F.expr(f"array({','.join(f'{v}L' for v in values)})"),
                            index.cast("int") + 1)

    def placed(df: DataFrame) -> DataFrame:
        in_order = W.partitionBy("__range").orderBy("__key", "__size")
        copies = W.partitionBy("__range", "__text")
        bytes_of_copies = F.sum("__size").over(copies)
        middle = F.when(bytes_of_copies <= few, F.min("__start").over(copies) + F.floor(bytes_of_copies / 2)
                        ).otherwise(F.col("__start") + F.floor(F.col("__size") / 2))
        return (df.withColumn("__range", range_of(F.col("__key"), cuts))
                .withColumn("__text", text_hash)
                .withColumn("__row", at(row_start, F.col("__range"))
                            + F.row_number().over(in_order) - 1)
                .withColumn("__start", at(byte_start, F.col("__range")) + F.sum("__size").over(
                    in_order.rowsBetween(W.unboundedPreceding, 0)) - F.col("__size"))
                .withColumn("__piece", range_of(middle, [start for start, _ in pieces[1:]])))

    # The rows of a piece follow one another, so its first row and its count give all slots.
    rows_of = {r[0]: (r[1], r[2]) for r in placed(narrow).groupBy("__piece").agg(
        F.min("__row"), F.count(F.lit(1))).collect()}
    shift, filled = [], [0] * shards
    for i, (_, shard) in enumerate(pieces):
        first, count = rows_of.get(i, (0, 0))
        shift.append(filled[shard] - first)
        filled[shard] += count
    inner = ["__size", "__key", "__range", "__text", "__row", "__start", "__piece"]
    return (placed(keyed)
            .withColumn("shard", at([shard for _, shard in pieces], F.col("__piece")).cast("int"))
            .withColumn("slot", F.col("__row") + at(shift, F.col("__piece")))
            .drop(*inner))


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, in shards of near equal bytes."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", document_bytes(text_of("text")).alias("size"),
        F.crc32(text_of("text").cast("binary")).alias("text_crc32"))
    return shard_by_size(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
