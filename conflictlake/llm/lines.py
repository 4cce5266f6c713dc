"""Lines that many documents share, taken out of all of them.

Every line becomes the digest of its key, with its document and place. The
digests are cut into ranges and sorted by digest, then document, then place,
so a stream through a range meets the lines of one key document by document
and counts first occurrences only. The result is a compressed bitmap for each
document that says which lines stay; texts are not copied until it is applied.

A key may spread over several ranges. Only a range's first and last key can,
so these few are counted beforehand and told to the streams.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflictlake.llm.common import text_of
from conflictlake.session import checkpointed
from conflictlake.sources.tables import read_table

#: Documents in which a key must occur to lose all its lines.
LEAST_DOCUMENTS = 10
#: Characters of the shortest key that can be lost.
LEAST_CHARS = 1

_PLACE = "id string, text_hash long, lines int, place int"
_LINE = ["key", "id", "text_hash", "lines", "place"]
#: Lines handed on in one go.
_ROWS = 50_000


_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _line_digests(least_chars: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A row for each line: the digest of its key, which has A-Z in lower case and no white space around it."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        for docs in batches:
            for i, text_hash, text in docs.itertuples(index=False):
                keys = [line.strip(b" \t\n\x0b\f\r") for line in text.encode().translate(_LOWER).split(b"\n")]
                found += [(blake2b(key, digest_size=16).digest(), i, text_hash, len(keys), place)
                          for place, key in enumerate(keys)
                          if len(key) >= 4 * least_chars or len(key.decode()) >= least_chars]
                if len(found) >= _ROWS:
                    yield pd.DataFrame(found, columns=_LINE)
                    found = []
        yield pd.DataFrame(found, columns=_LINE)
    return digests


def _spread_keys(rows: DataFrame) -> DataFrame:
    """(key, documents) of each key that lies in several ranges, at most one for each range."""
    edges = rows.groupBy(F.spark_partition_id().alias("range")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    spread = checkpointed(edges.select("range", F.explode(F.array_distinct(F.array("first", "last"))).alias("key"))
                          .groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"))
    documents = rows.join(F.broadcast(spread), "key").select("key", "id", "text_hash").distinct()
    return checkpointed(documents.groupBy("key").agg(F.count(F.lit(1)).alias("documents")))


def _shared_lines(least: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pass on the lines whose key occurs in ``least`` documents or more.

    Of a key not yet that frequent, at most the lines of so many documents are held back.
    """
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, frequent = None, None
        for rows in batches:
            if held is not None:
                rows = pd.concat([held, rows], ignore_index=True)
            if rows.empty:
                continue
            key, doc = rows["key"], rows[["id", "text_hash"]]
            new_key = (key != key.shift()).to_numpy()
            same_doc = ((doc == doc.shift()) | (doc.isna() & doc.shift().isna())).all(axis=1).to_numpy()
            run = np.cumsum(new_key) - 1
            documents = np.bincount(run, new_key | ~same_doc)
            known = rows["documents"].to_numpy(float, na_value=0)[new_key]
            shared = (documents >= least) | (known >= least)
            shared[0] |= key.iloc[0] == frequent
            last = key.iloc[-1]
            frequent = last if shared[-1] else None
            held = None if shared[-1] else rows[run == run[-1]]
            yield rows.loc[shared[run], ["id", "text_hash", "lines", "place"]]
    return stream


@F.pandas_udf(T.BinaryType())
def _bitmap(lines: pd.Series, lost: pd.Series) -> pd.Series:
    def pack(n: int, places: np.ndarray) -> bytes:
        keep = np.ones(n, bool)
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pd.Series([pack(n, places) for n, places in zip(lines, lost, strict=True)], dtype=object)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """For each document that loses lines: (id, text_hash, n_dropped, keep).

    ``keep`` has one bit for each line, set where the line stays, packed and
    compressed by zlib. ``text_hash`` tells documents with missing or repeated ids
    apart; rows that repeat both id and text count as one document. A missing
    text is one empty line.
    """
    lines = (docs.select(F.col(id_col).cast("string").alias("id"), F.xxhash64(text_of(text_col)).alias("text_hash"),
                         text_of(text_col).alias("text"))
             .mapInPandas(_line_digests(least_chars), f"key binary, {_PLACE}"))
    order = ["key", "id", "text_hash"]
    rows = checkpointed(lines.repartitionByRange(*order).sortWithinPartitions(*order, "place"))
    known = rows.join(F.broadcast(_spread_keys(rows)), "key", "left")
    lost = known.mapInPandas(_shared_lines(least_documents), _PLACE)
    return (lost.groupBy("id", "text_hash").agg(F.first("lines").alias("lines"), F.collect_set("place").alias("lost"))
            .select(F.col("id").cast(docs.schema[id_col].dataType), "text_hash", F.size("lost").cast("long").alias("n_dropped"), _bitmap("lines", "lost").alias("keep")))


@F.pandas_udf(T.StringType())
def kept_text(texts: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of each text that its bitmap keeps; null where either is missing."""
    def cut(text: str, bits: bytes) -> str:
        return "\n".join(compress(text.split("\n"), np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))))
    return pd.Series([None if text is None or bits is None else cut(text, bits)
                      for text, bits in zip(texts, keep, strict=True)], dtype=object)


def without_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The documents with their shared lines taken out of the text, and ``n_dropped``; no row is lost."""
    marks = keep_bitmaps(docs, id_col, text_col, **options).select(
        F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("n_dropped").alias("__n"),
        F.col("keep").alias("__keep"))
    same = docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(text_of(docs[text_col])) == F.col("__hash"))
    cut = kept_text(F.when(F.col("__keep").isNotNull(), docs[text_col]), F.col("__keep"))
    return (docs.join(marks, same, "left").withColumn("__cut", cut)
            .withColumns({text_col: F.coalesce("__cut", F.col(text_col)), "n_dropped": F.coalesce("__n", F.lit(0))})
            .drop("__id", "__hash", "__n", "__keep", "__cut"))


def line_deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's lines, how many it shares with ten documents or more, and the digest of the rest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", F.size(F.split(text_of("text"), "\n")).cast("long").alias("n_lines"))
    return without_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_of("text"), 256).alias("kept_sha256"))
