"""Long byte strings that repeat within or across documents, by sorted suffixes.

Every string of ``LENGTH`` bytes holds an anchor, the position whose next few
bytes have the smallest hash, so equal strings hold equal anchors. The suffix
at each anchor is entered once for all strings that share it. Splitters from a
sample of the entries deal them into ranges by their leading bytes; each range
is sorted by leading bytes, then by the rest, then by place, and neighbours
that are equal repeat an earlier string. What may continue in the next range
is compared in a small table of the ranges' first and last entries.

Suffixes that are alike around the anchor but not in full are entered again,
string by string, and go through the same ranges, sort and comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflictlake.llm.common import broadcast_if_small, text_of
from conflictlake.llm.hashing import TOGETHER, mix, powers, prefix_hashes
from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

LENGTH = 100
#: Bytes of an anchor, and bytes beside it that one side of any string must cover.
ANCHOR = 16
SIDE = (LENGTH - ANCHOR) // 2
#: Bytes of one document looked at in one go.
PIECE = 1 << 23
#: Documents sampled for the splitters.
SAMPLED = 2000

ENTRY = "range int, lead long, rest long, doc long, place long, more long"
PLACE_BITS, OFFSET_BITS, SIDE_BITS = 40, 7, 25


def _u(x: int) -> np.uint64:
    return np.uint64(x)


def _pieces(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents joined to about ``TOGETHER`` bytes: (bytes, lengths, row numbers, first positions).

    A very long document comes in pieces that overlap by one string less a byte.
    """
    parts: list[tuple[bytes, int, int]] = []
    held = 0
    for i, data in enumerate(batch["data"]):
        for at in range(0, max(1, len(data) - LENGTH + 1), PIECE):
            parts.append((data[at:at + PIECE + LENGTH - 1], i, at))
            held += len(parts[-1][0])
            if held >= TOGETHER:
                yield _joined(parts)
                parts, held = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(p[0] for p in parts), np.uint8), np.array([len(p[0]) for p in parts]),
            np.array([p[1] for p in parts]), np.array([p[2] for p in parts]))


def _entries(b: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each stretch of strings with one anchor: lead, rest, part, start, strings, offset, left, right."""
    window = LENGTH - ANCHOR + 1
    sums, down = prefix_hashes(b), powers(len(b))[1]

    def of(a: np.ndarray, z: np.ndarray) -> np.ndarray:
        return mix((sums[z] - sums[a]) * down[a])

    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(b) - ANCHOR + 1])
    low, wide = (grams & _u(~0xFFFFFF & 2**64 - 1)) | np.arange(len(grams), dtype=np.uint64), 1
    while wide < window:
        step = min(wide, window - wide)
        low, wide = np.minimum(low[:-step], low[step:]), wide + step
    ends = np.cumsum(lengths)
    starts = ends - lengths
    edge = np.ones(len(low) + 1, bool)
    edge[1:-1] = low[1:] != low[:-1]
    for cut in (starts, np.maximum(ends - LENGTH + 1, starts)):
        edge[cut[cut < len(low)]] = True
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:] - 1
    part = np.searchsorted(ends, first, "right")
    whole = first + LENGTH <= ends[part]
    first, last, part = first[whole], last[whole], part[whole]
    at = (low[first] & _u(0xFFFFFF)).astype(np.int64)
    rest = mix(of(first, last + LENGTH) + ((last - first) << 8 | (at - first)).astype(np.uint64))
    return (grams[at], rest, part, first - starts[part], last - first + 1, at - first,
            of(np.maximum(at - SIDE, starts[part]), at + ANCHOR),
            of(at, np.minimum(at + ANCHOR + SIDE, ends[part])))


def _ranged(lead: np.ndarray, doc: np.ndarray, place: np.ndarray, cuts: np.ndarray | None) -> np.ndarray:
    """The range of each entry; without cuts, the value that the cuts are made of.

    The low bits follow the place, so that very common leading bytes can be split.
    """
    spread = mix(doc.astype(np.uint64) ^ (place.astype(np.uint64) * _u(0x9E3779B97F4A7C15)))
    code = ((lead & _u(~0xFFFFFF & 2**64 - 1)) | (spread & _u(0xFFFFFF))).view(np.int64)
    return code if cuts is None else np.searchsorted(cuts, code, "right").astype(np.int32)


def _frame(lead, rest, doc, place, more, cuts) -> pd.DataFrame:
    where = _ranged(lead, doc, place, cuts)
    if cuts is None:
        return pd.DataFrame({"code": where})
    return pd.DataFrame({"range": where, "lead": lead.view(np.int64), "rest": rest.view(np.int64),
                         "doc": doc, "place": place, "more": more})


def _anchor_entries(cuts: np.ndarray | None):
    """One entry for each anchor; ``more`` packs its sides' hashes, strings and offset."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, tags = batch["doc"].to_numpy(), batch["tag"].to_numpy() << PLACE_BITS
            for data, lengths, row, begin in _pieces(batch):
                if len(data) < LENGTH:
                    continue
                lead, rest, part, start, n, offset, left, right = _entries(data, lengths)
                more = ((left >> _u(64 - SIDE_BITS)) << _u(SIDE_BITS + 2 * OFFSET_BITS)
                        | (right >> _u(64 - SIDE_BITS)) << _u(2 * OFFSET_BITS)
                        | (n << OFFSET_BITS | offset).astype(np.uint64)).view(np.int64)
                yield _frame(lead, rest, docs[row[part]], tags[row[part]] | (start + begin[part]), more, cuts)
    return run


def _string_entries(cuts: np.ndarray | None):
    """One entry for each string that begins in the stretches ``open`` of a document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, doc, tag, packed in zip(batch["data"], batch["doc"], batch["tag"], batch["open"], strict=True):
                first, n = np.asarray(packed) >> 8, np.asarray(packed) & 255
                start = np.unique(np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
                for begin in np.unique(start // PIECE) * PIECE:
                    own = start[(start >= begin) & (start < begin + PIECE)]
                    b = np.frombuffer(data[begin:begin + PIECE + LENGTH], np.uint8)
                    sums, at = prefix_hashes(b), own - begin
                    lead = mix((sums[at + LENGTH] - sums[at]) * powers(len(b))[1][at])
                    yield _frame(lead, lead, np.full(len(own), doc), tag << PLACE_BITS | own,
                                 np.full(len(own), 1 << OFFSET_BITS), cuts)
    return run


def _compare(find_open: bool):
    """Compare neighbours of one sorted range.

    Gives entries that repeat an earlier one (kind 0), entries to look at
    string by string (kind 1), and the first entry of the first and of the
    last run of equal ones (kind 2), which other ranges may hold too.
    """
    columns = ["lead", "rest", "doc", "place", "more"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head = last = None
        for batch in batches:
            if not len(batch):
                continue
            v = batch[columns].to_numpy()
            if last is None:
                head = last = v[0]
            joined = np.vstack([last[None], v])
            new = (joined[1:, :2] != joined[:-1, :2]).any(1)
            source = np.maximum.accumulate(np.where(new, np.arange(1, len(v) + 1), 0))
            repeat = ~new & (v[:, 2:4] != joined[source, 2:4]).any(1)
            yield _found(v[repeat], 0)
            if find_open:
                yield _found(_alike(v, ~repeat), 1)
            last = joined[source[-1]]
        if last is not None:
            yield _found(np.unique(np.stack([head, last]), axis=0), 2)

    def _found(v: np.ndarray, kind: int) -> pd.DataFrame:
        return pd.DataFrame(v, columns=columns).assign(kind=kind)

    return run


def _alike(v: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Entries with another of the same anchor and left or right side, cut to the strings at stake.

    Anchors at either end of the batch may go on outside it, so all their entries count.
    """
    edge = rows & ((v[:, 0] == v[0, 0]) | (v[:, 0] == v[-1, 0]))
    v, edge = v[rows].copy(), edge[rows]
    more = v[:, 4].view(np.uint64)
    n, offset = ((more >> _u(s) & _u(127)).astype(np.int64) for s in (OFFSET_BITS, 0))
    shared = []
    for shift in (SIDE_BITS + 2 * OFFSET_BITS, 2 * OFFSET_BITS):
        side = mix(v[:, 0].view(np.uint64) + (more >> _u(shift) & _u(2**SIDE_BITS - 1)))
        _, where, times = np.unique(side, return_inverse=True, return_counts=True)
        shared.append((times[where] > 1) | edge)
    # A string that starts over SIDE bytes before the anchor needs the same left side, others the right.
    first = np.where(shared[0], 0, np.maximum(0, offset - SIDE))
    stop = np.where(shared[1], n, np.minimum(n, offset - SIDE + 1))
    v[:, 3] += first
    v[:, 4] = np.maximum(stop - first, 0) << OFFSET_BITS
    return v[(shared[0] | shared[1]) & (stop > first)]


def _compared(rows: DataFrame, entries, find_open: bool, chance: float) -> DataFrame:
    """Deal entries into ranges at sampled splitters, sort and compare them."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.filter(F.pmod(F.xxhash64("doc", "tag"), F.lit(1_000_000)) < int(1e6 * chance) + 1)
    codes = np.sort(np.array([r[0] for r in sample.mapInPandas(entries(None), "code long").filter(
        F.rand(3) < 0.2).collect()], np.int64))
    cuts = codes[np.arange(1, ranges) * len(codes) // ranges] if len(codes) else codes
    found = (rows.mapInPandas(entries(cuts), ENTRY).repartitionById(ranges, F.col("range")).drop("range")
             .sortWithinPartitions("lead", "rest", "doc", "place")
             .mapInPandas(_compare(find_open), "lead long, rest long, doc long, place long, more long, kind int")
             .select("*", (F.shiftright("more", OFFSET_BITS).bitwiseAND(F.lit(127))).alias("n"))
             .drop("more").checkpoint())
    ends = found.filter("kind = 2")
    firsts = ends.groupBy("lead", "rest").agg(F.min(F.struct("doc", "place")).alias("f"))
    across = ends.join(firsts, ["lead", "rest"]).filter(F.struct("doc", "place") > F.col("f"))
    return found.filter("kind < 2").select("doc", "place", "n", "kind").unionByName(
        across.select("doc", "place", "n", F.lit(0).alias("kind")))


def _by_document(found: DataFrame, name: str) -> DataFrame:
    """Stretches of each document as one array of (start * 256 + strings)."""
    start = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return found.groupBy("doc", F.shiftright("place", PLACE_BITS).alias("tag")).agg(
        F.collect_list(start * 256 + F.col("n")).alias(name))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _merged(stretches: pd.Series) -> pd.Series:
    """Starts and ends of the bytes that the strings cover, one after the other."""
    def merge(packed: np.ndarray) -> np.ndarray:
        packed = np.sort(packed)
        first = packed >> 8
        end = np.maximum.accumulate(first + (packed & 255) - 1 + LENGTH)
        new = np.concatenate(([True], first[1:] > end[:-1]))
        return np.column_stack([first[new], end[np.concatenate((new[1:], [True]))]]).ravel()

    return stretches.map(merge)


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_of(text_col)
    return docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(text).bitwiseAND(F.lit(2**23 - 1)).alias("tag"), text.cast("binary").alias("data"))


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The bytes covered by strings that also start earlier: (doc, tag, cut).

    Earlier means in a document of a smaller id, or further to the front of
    the same one. Rows without an id come last; rows that share an id are
    ordered by a hash of their text, and exact repeats of a row count as one.
    ``cut`` lists starts and ends of maximal stretches; documents without any
    are left out.
    """
    shared_root(docs.sparkSession)
    rows = _numbered(docs, id_col, text_col).drop("id").filter(F.octet_length("data") >= LENGTH)
    chance = min(1.0, SAMPLED / max(1, docs.count()))
    found = _compared(rows, _anchor_entries, True, chance)
    open_ = _by_document(found.filter("kind = 1"), "open").checkpoint()
    again = _compared(rows.join(broadcast_if_small(open_), ["doc", "tag"]), _string_entries, False, chance)
    return _by_document(found.filter("kind = 0").unionByName(again), "found").select(
        "doc", "tag", _merged("found").alias("cut"))


@F.pandas_udf(T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                            T.StructField("kept", T.BinaryType())]))
def cut_bytes(data: pd.Series, cut: pd.Series) -> pd.DataFrame:
    """What is left of each text without its repeated stretches, and how much went."""
    out = []
    for text, ends in zip(data, cut, strict=True):
        ends = [] if ends is None else list(ends)
        keep = zip([0, *ends[1::2]], [*ends[::2], len(text)], strict=True)
        out.append((sum(ends[1::2]) - sum(ends[::2]), len(ends) // 2, b"".join(text[a:b] for a, b in keep)))
    return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, bytes and what is left: (id, n_bytes, n_removed, n_spans, kept)."""
    cuts = repeated_stretches(docs, id_col, text_col).checkpoint()
    return (_numbered(docs, id_col, text_col).join(broadcast_if_small(cuts), ["doc", "tag"], "left")
            .select("id", F.octet_length("data").cast("long").alias("n_bytes"), cut_bytes("data", "cut").alias("c"))
            .select("id", "n_bytes", "c.*"))


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many repeated bytes every document loses, and a digest of the rest."""
    return without_repeats(read_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
