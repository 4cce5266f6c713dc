"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector, the product of the first letter's vector rotated by
two places, the second's rotated by one and the third's. The sum of such
vectors over a text is its profile, and the sum over all texts of a language
is the language's prototype. A text gets the language whose prototype has the
highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.session import shared_root
from conflictlake.sources.tables import read_table

DIMENSIONS = 2048
#: The label of a text without letters.
UNDETERMINED = "und"
#: Bound vectors made at once, and scores of three-letter codes a task remembers.
CHUNK, REMEMBERED = 4096, 1_000_000
_SHIFT = 21  # bits of a code point


@lru_cache(maxsize=20_000)
def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a letter, the same in every task."""
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to itself where it is a letter, else to a space."""
    table = np.full(0x110000, 32, np.int64)
    found = [i for i in range(0x110000) if chr(i).isalpha()]
    table[found] = found
    return table


def letter_triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of three neighbouring letters of a text, and their counts.

    Letters count in lower case, and each run of other characters as one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points]
    if not (letters != 32).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.concatenate(([32], letters, [32]))
    letters = letters[np.concatenate(([True], (letters[1:] != 32) | (letters[:-1] != 32)))]
    return np.unique((letters[:-2] << 2 * _SHIFT) | (letters[1:-1] << _SHIFT) | letters[2:],
                     return_counts=True)


def bound_vectors(codes: np.ndarray) -> np.ndarray:
    """One row for each code: its three letters' vectors, rotated and multiplied."""
    mask = (1 << _SHIFT) - 1
    out = np.ones((len(codes), DIMENSIONS), np.int8)
    for turn, part in ((2, codes >> 2 * _SHIFT), (1, codes >> _SHIFT & mask), (0, codes & mask)):
        own, at = np.unique(part, return_inverse=True)
        out *= np.stack([np.roll(letter_vector(int(x)), turn) for x in own])[at]
    return out


def _bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.zeros(DIMENSIONS)
    for i in range(0, len(codes), CHUNK):
        total += counts[i:i + CHUNK] @ bound_vectors(codes[i:i + CHUNK]).astype(np.float32)
    return total


def _partial_prototypes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            parts = [letter_triples(t) for t in texts]
            codes, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            if len(codes):
                counts = np.bincount(at, np.concatenate([p[1] for p in parts]))
                yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS),
                                    "value": _bundle(codes, counts)})


def prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit vectors of the languages in ``docs`` (lang, text).

    Rows without a language or text are left out. The driver gets
    ``DIMENSIONS`` numbers for each language, whatever the size of the corpus.
    """
    rows = (docs.select("lang", "text").dropna()
            .mapInPandas(_partial_prototypes, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v")).collect())
    found = {r["lang"]: np.array([x["value"] for x in r["v"]]) for r in rows}
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(found.items())}


def predict_language(text: Column, learned: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score``, the cosine cut to 0..1.

    Texts that are missing or have no letters are ``und`` with score 0, and so
    is everything when nothing was learned. Ties go to the first language by name.
    The length of a profile follows from its counts: vectors of different
    letter triples are as good as orthogonal in so many dimensions.
    """
    names = list(learned)
    matrix = np.stack([learned[n] for n in names]).T.astype(np.float32) if names else None
    known = {"codes": np.empty(0, np.int64), "scores": matrix}

    def scores(codes: np.ndarray) -> np.ndarray:
        """The codes' products with each prototype; those seen before are looked up."""
        at = np.searchsorted(known["codes"], codes)
        seen = at < len(known["codes"])
        seen[seen] = known["codes"][at[seen]] == codes[seen]
        if seen.all():
            return known["scores"][at]
        keep = len(known["codes"]) <= REMEMBERED
        new = codes[~seen] if keep else codes
        made = [bound_vectors(new[i:i + CHUNK]).astype(np.float32) @ matrix for i in range(0, len(new), CHUNK)]
        old = len(known["codes"]) if keep else 0
        both = np.concatenate([known["codes"][:old], new])
        order = np.argsort(both)
        known["scores"] = np.concatenate([known["scores"][:old], *made])[order]
        known["codes"] = both[order]
        return known["scores"][np.searchsorted(known["codes"], codes)]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            codes, counts = letter_triples(text)
            if not len(codes) or matrix is None:
                out.append((UNDETERMINED, 0.0))
                continue
            cosine = counts @ scores(codes) / np.sqrt(DIMENSIONS * float(counts @ counts))
            best = int(np.argmax(cosine))
            out.append((names[best], float(np.clip(cosine[best], 0, 1))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    shared_root(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "text", held_out.alias("held_out"))
    learned = prototypes(docs.filter(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", predict_language(F.col("text"), learned).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
