"""Hashes of all words or byte strings of a text at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
#: Bytes of text hashed in one go.
TOGETHER = 1 << 20
#: A random number for each byte value, so that hashes don't follow the alphabet.
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse."""
    return _powers_to(max(1 << 16, 1 << n.bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of bytes follows."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(len(data))[0][:len(data)], out=out[1:])
    return out


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word, A-Z taken as a-z, and where the words start."""
    b = np.frombuffer(data.lower(), np.uint8)
    space = np.ones(len(b) + 2, np.int8)
    space[1:-1] = (b == 32) | ((b >= 9) & (b <= 13))
    turn = np.diff(space)
    start, end = np.flatnonzero(turn == -1), np.flatnonzero(turn == 1)
    sums = prefix_hashes(b)
    return mix((sums[end] - sums[start]) * powers(len(b))[1][start] + (end - start).astype(np.uint64)), start


def _runs(h: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    out = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for i in range(size):
        out = mix(out + h[i:len(out) + i])
    return out


def _together(texts: Sequence[bytes]) -> Iterator[list[bytes]]:
    """Texts in groups of about ``TOGETHER`` bytes."""
    group, length = [], 0
    for text in texts:
        group.append(text)
        length += len(text)
        if length >= TOGETHER:
            yield group
            group, length = [], 0
    if group:
        yield group


def shingle_sets(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of hashed runs of ``size`` words: all members in a row, and the set sizes.

    A text of fewer words is one run; a text without words has an empty set.
    Members are sorted within their set.
    """
    members, sizes = [np.empty(0, np.uint64)], []
    for group in _together(texts):
        h, start = word_hashes(b" ".join(group))
        stops = np.searchsorted(start, np.cumsum([len(t) + 1 for t in group]))
        runs, first, parts = _runs(h, size), 0, []
        for stop in stops.tolist():
            own = runs[first:stop - size + 1] if stop - first >= size else _runs(h[first:stop], max(1, stop - first))
            own.sort()
            parts.append(own)
            first = stop
        lengths = np.array([len(p) for p in parts])
        joined = np.concatenate(parts)
        new = np.ones(len(joined), bool)
        new[1:] = joined[1:] != joined[:-1]
        new[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        members.append(joined[new])
        sizes.append(np.diff(np.concatenate(([0], np.cumsum(new)))[np.concatenate(([0], np.cumsum(lengths)))]))
    return np.concatenate(members), np.concatenate([np.empty(0, np.int64), *sizes])


def sums_of(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each stretch of values, modulo 2**64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]
