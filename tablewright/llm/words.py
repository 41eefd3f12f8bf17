"""Words and word sequences of whole texts as numpy arrays, for use inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and sequences are identified by 64-bit polynomial fingerprints over
random letter values; two different ones agree with a chance below 2**-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text is hashed in pieces of this many bytes (a longer text makes a longer piece), and a
#: piece holds at most so many texts.
PIECE_BYTES, PIECE_TEXTS = 1 << 20, 4096

LETTER_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
#: The same with A-Z equal to a-z.
FOLDED_LETTERS = LETTERS.copy()
FOLDED_LETTERS[65:91] = LETTERS[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to size."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size + 1, b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(20, int(n).bit_length()))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and ends; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]: ends[-1]], ends - ends[0]


class Words:
    """The words of a few texts: fingerprint per word, and first[i]:first[i+1] for text i."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, fold_case: bool):
        self.texts = len(ends) - 1
        gap = (data == 32) | ((data - np.uint8(9)) < 5)
        before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        before[1:], after[:-1] = gap, gap
        after[:-2] = gap[1:]
        before[ends] = True
        after[ends[ends > 0] - 1] = True
        word = ~gap
        self.starts = np.flatnonzero(word & before[:-1])
        self.stops = np.flatnonzero(word & (after[:-1] if len(data) else gap)) + 1
        up, down = powers(LETTER_BASE, len(data))
        self.letters, self.down = np.zeros(len(data) + 1, np.uint64), down
        np.cumsum((FOLDED_LETTERS if fold_case else LETTERS)[data] * up[: len(data)], out=self.letters[1:])
        self.ids = self.beginnings(len(data))
        self.first = np.searchsorted(self.starts, ends)

    def beginnings(self, most: int) -> np.ndarray:
        """The fingerprint of each word's first ``most`` bytes."""
        return mix((self.letters[np.minimum(self.starts + most, self.stops)] - self.letters[self.starts]) * self.down[self.starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts)

    def totals(self, ids: np.ndarray | None = None) -> np.ndarray:
        """Running sums from which the fingerprint of any word sequence follows."""
        ids = self.ids if ids is None else ids
        total = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(ids * powers(WORD_BASE, len(ids))[0][: len(ids)], out=total[1:])
        return total

    def sequences(self, length: int, ids: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which ``length`` words of one text begin, and the fingerprints of these sequences."""
        at = np.arange(max(0, len(self.ids) - length + 1))
        last = np.repeat(self.first[1:], self.counts)[: len(at)]
        at = at[at + length <= last]
        return at, self.sequence_ids(at, at + length, ids)

    def sequence_ids(self, begin: np.ndarray, end: np.ndarray, ids: np.ndarray | None = None) -> np.ndarray:
        total = self.totals(ids)
        return mix((total[end] - total[begin]) * powers(WORD_BASE, len(self.ids))[1][begin])


def pieces(texts: pa.Array | pa.ChunkedArray, fold_case: bool) -> Iterator[tuple[int, int, Words]]:
    """Consecutive texts lo:hi with their words, a bounded number of bytes at a time."""
    data, ends = text_bytes(texts)
    lo, n = 0, len(ends) - 1
    while lo < n:
        hi = int(np.searchsorted(ends, ends[lo] + PIECE_BYTES, "right")) - 1
        hi = min(max(hi, lo + 1), lo + PIECE_TEXTS, n)
        yield lo, hi, Words(data[ends[lo]: ends[hi]], ends[lo: hi + 1] - ends[lo], fold_case)
        lo = hi
