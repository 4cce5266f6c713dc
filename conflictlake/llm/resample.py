"""Documents drawn so that the mix of their words resembles a target's.

Runs of words fall into buckets by their CRC-32. A document weighs as much as
its buckets are likelier in the target than in the corpus, and a draw without
replacement follows these weights.

Texts are scanned by an automaton of the distinct words at hand, each between
delimiters. A hit gives the word's checksum and length; the checksum of a run
of words follows from those of its neighbouring hits, without its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.llm.common import in_order, text_of
from conflictlake.session import checkpointed
from conflictlake.sources.tables import read_table

BUCKETS = 10_000
#: Words in the longest run.
LONGEST = 1
#: Words that a document needs to be drawn.
LEAST_WORDS = 20
#: Percent of those documents to draw.
PERCENT = 10
SEED = 2024

#: Bytes of words: 0-9, a-z and all beyond ASCII; A-Z is taken as a-z, the rest delimits.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))
#: Bytes of text scanned in one go.
TOGETHER = 1 << 22
#: A word longer than this enters the automaton under a short name.
_LONG = 64


@lru_cache
def _zero_bytes(power: int) -> np.ndarray:
    """What 2**power further zero bytes make of each bit of a checksum."""
    if power == 0:
        return np.array([crc32(b"\0", 1 << i) ^ crc32(b"\0") for i in range(32)], np.uint32)
    half = _zero_bytes(power - 1)
    return _apply(half, half)


def _apply(bits: np.ndarray, sums: np.ndarray) -> np.ndarray:
    out = np.zeros(len(sums), np.uint32)
    for i in range(32):
        out ^= np.where(sums >> np.uint32(i) & np.uint32(1), bits[i], np.uint32(0))
    return out


def joined_sums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of joined texts, from those of both parts and the second one's length."""
    first = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        on = np.flatnonzero(length >> power & 1)
        first[on] = _apply(_zero_bytes(power), first[on])
    return first ^ second


def _groups(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of texts, in groups of about ``TOGETHER`` bytes."""
    group, length = [], 0
    for text in texts:
        data = (text or "").encode().translate(_LETTERS)
        group.append(data.split())
        length += len(data)
        if length >= TOGETHER:
            yield group
            group, length = [], 0
    if group:
        yield group


def _scan(group: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The checksum and length of each word, in order."""
    words = [*chain.from_iterable(group)]
    distinct = [*set(words)]
    names = {word: b"#%d" % i for i, word in enumerate(distinct) if len(word) > _LONG}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(distinct):
        automaton.add_word(f" {names.get(word, word).decode('latin-1')} ", i)
    text = b" ".join(map(names.get, words, words) if names else words)
    if distinct:
        automaton.make_automaton()
    hits = np.fromiter(map(itemgetter(1), automaton.iter(f" {text.decode('latin-1')} ")) if distinct else (), np.int64)
    return (np.fromiter(map(crc32, distinct), np.uint32, len(distinct))[hits],
            np.fromiter(map(len, distinct), np.int64, len(distinct))[hits])


def text_features(texts: Iterable[str | None], longest: int = LONGEST,
                  buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, its number of words and the buckets of its runs."""
    for group in _groups(texts):
        word, length = _scan(group)
        counts = np.fromiter(map(len, group), np.int64, len(group))
        ends = np.cumsum(counts)
        runs, sums = [word], word
        after = joined_sums(np.full(len(word), crc32(b" "), np.uint32), word, length) if longest > 1 else word
        for size in range(2, longest + 1):
            sums = joined_sums(sums[:-1], after[size - 1:], length[size - 1:] + 1) if len(sums) else sums
            runs.append(sums)
        runs = [(r % buckets).astype(np.min_scalar_type(buckets - 1)) for r in runs]
        for n, end in zip(counts.tolist(), ends.tolist(), strict=True):
            yield n, np.concatenate([r[end - n:max(end - n, end - size)] for size, r in enumerate(runs)])


def with_features(docs: DataFrame, text_col: str, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """The rows without their text but with ``n_words`` and ``features``, the packed buckets of all runs; written, so texts are scanned once."""
    @F.pandas_udf("n_words long, features binary")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(n, found.tobytes()) for n, found in text_features(texts, longest, buckets)],
                            columns=["n_words", "features"])

    return checkpointed(docs.withColumn("__scan", scan(text_of(text_col))).select("*", "__scan.*").drop("__scan", text_col))


def bucket_counts(scanned: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all scanned texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed, np.min_scalar_type(buckets - 1)), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, np.int64)
    for bucket, n in scanned.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    more = (float(target.sum()), float(corpus.sum()))
    return np.array([math.floor(1000 * math.log((t + 1) * (more[1] + len(corpus)) / ((s + 1) * (more[0] + len(corpus)))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def chance(id_col: Column, seed: int = SEED) -> Column:
    """A thousand times a standard Gumbel number that follows from the id and the seed, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), text_of(id_col.cast("string"))), 256), 1, 8)
    part = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(part))).cast("long")


def drawn_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    target_text: str = "text", percent: int = PERCENT, longest: int = LONGEST,
                    least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document's (id, n_features, weight, score, rank); ``rank`` is null if it is not drawn.

    Missing texts have no words, weigh nothing and are never drawn. Equal scores
    go by id, missing ids first. The driver holds one count for each bucket.
    """
    scanned = with_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", longest, buckets)
    wanted = with_features(target.select(target_text), target_text, longest, buckets)
    gains = bucket_gains(bucket_counts(scanned, buckets), bucket_counts(wanted, buckets))

    @F.pandas_udf("long")
    def weigh(features: pd.Series) -> pd.Series:
        return pd.Series([gains[np.frombuffer(x, np.min_scalar_type(buckets - 1))].sum() for x in features], dtype="int64")

    rows = scanned.withColumn("weight", weigh("features")).select(
        "id", F.floor(F.octet_length("features") / np.min_scalar_type(buckets - 1).itemsize).alias("n_features"), "weight",
        (F.col("weight") + chance(F.col("id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).cast("string").alias("eligible"))
    placed = in_order(rows, "eligible", F.col("score").desc(), F.col("id"))
    drawn = (F.col("eligible") == "true") & (F.col("position") < F.floor(F.col("size") * percent / 100))
    return placed.select("id", "n_features", "weight", "score", F.when(drawn, F.col("position") + 1).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **options: object) -> DataFrame:
    """The drawn documents, with their columns, for a table whose ``doc_id`` names each row once."""
    drawn = drawn_documents(docs, target, **options).filter("rank is not null").select(F.col("id").alias("__id"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["__id"]), "left_semi")


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their weight towards the benchmark's words and their place in the draw."""
    return drawn_documents(read_table(spark, tables, "documents"),
                           read_table(spark, tables, "benchmark")).withColumnRenamed("id", "doc_id")
