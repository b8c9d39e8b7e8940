"""Vectorised 64-bit hashes of words, word sequences and byte ranges.

A text's bytes are summed as a polynomial modulo 2**64, so that the hash of
any byte range is a difference of two prefix sums. Equal ranges have equal
hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes that separate words: space and the five control characters 09 to 0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Text worked on at a time where every byte needs numbers of its own, about a hundred times its size.
TEXT_BYTES = (1 << 20) - 1


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's first ``n`` powers and their inverses, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return run(BASE), run(pow(BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """Hashes of ranges of one byte array."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(1 << max(16, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each range of ``length`` bytes, by start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the index of its first word (and the total)."""
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return RangeHash(data)(start, end), np.searchsorted(start, offsets)


def word_sequences(data: np.ndarray, offsets: np.ndarray, k: int,
                   lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words of each text, and the text of each.

    A text of fewer words gives its whole sequence as one; one without words, none.
    """
    word, first = words(data, offsets, lower)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    rest = first[1:][text] - np.arange(len(word))
    runs = np.minimum(rest, k)
    total = np.zeros(len(word), np.uint64)
    for j in range(k):
        held = np.flatnonzero(runs > j)
        total[held] += word[held + j] * np.uint64(pow(BASE, 2 * j + 1, 1 << 64))
    keep = (rest >= k) | ((count < k)[text] & (rest == count[text]))
    return mix(total[keep] + runs[keep].astype(np.uint64)), text[keep]
