"""Words of whole batches of texts as arrays: letters and digits of any script, ASCII letters lower-cased."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabstudy.llm.arrow import flat

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words: 0-9, a-z and all of UTF-8's non-ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
IN_WORD_RE = rb"0-9a-z\x80-\xff"

BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of data[start:end] for each span, equal for equal bytes wherever they stand."""
    if not len(start):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=total[1:])
    h = (total[end] - total[start]) * powers(BACK, len(data))[start]
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Bounds of all words in ``data``; words first[i] to first[i + 1] belong to text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def words_of(texts: pa.Array) -> Words:
    data, rows = flat(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = rows[:-1][rows[:-1] < len(data)]
    begins[cut] = inside[cut]  # a word never runs on into the next text
    ends = ~inside
    ends[cut] = True
    ends[1:] &= inside[:-1]
    ends[0] = False
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends), np.searchsorted(start, rows))
