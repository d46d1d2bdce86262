"""Words of many texts at once, as NumPy arrays of byte positions and 64-bit hashes.

A word is a run of characters other than the space and the bytes 0x09 to 0x0D.
Texts are laid end to end in one buffer, so splitting, hashing and counting are
a few array operations per batch instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
BATCH_ROWS = 60_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64; the longest table is kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BATCH_BYTES + BATCH_ROWS + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = np.multiply.accumulate(known, out=known)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice's texts take about BATCH_BYTES; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + BATCH_BYTES, side="right"))
            stop = min(max(stop, start + 1), start + BATCH_ROWS, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


class Texts:
    """Texts in one byte buffer, each followed by a line feed; null counts as empty.

    ``starts`` and ``ends`` bound each word; text i has the words
    ``first[i]`` to ``first[i + 1] - 1``. ``separators`` flags the bytes that part
    words; the line feed must be one of them.
    """

    def __init__(self, texts: pa.Array | list[str | None], separators: np.ndarray = _SPACE):
        rows = [(t or "").encode("utf-8", "surrogatepass") for t in (texts.to_pylist() if isinstance(texts, pa.Array) else texts)]
        self.raw = b"\n".join([*rows, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.text_start = np.zeros(len(rows) + 1, np.int64)
        np.cumsum([len(r) + 1 for r in rows], out=self.text_start[1:])
        space = separators[self.data]
        before = np.ones_like(space)
        before[1:] = space[:-1]
        self.starts = np.flatnonzero(before & ~space)
        self.ends = np.flatnonzero(space & ~before)
        self.space = space
        self.first = np.searchsorted(self.starts, self.text_start)
        self._sums: dict[bool, np.ndarray] = {}

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of bytes of each text for which a flag is set."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.text_start])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hash of each span of bytes; ``lower`` reads A-Z as a-z."""
        if lower not in self._sums:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            weighted = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
            weighted *= _powers_of(_BASE, len(self.data))
            np.cumsum(weighted, out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hashes(self.starts, self.ends, lower)

    def runs(self, width: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: its text, a hash of the up to ``width`` words from it on, and how many words its text has from it on."""
        words = np.concatenate([self.word_hashes(lower), np.zeros(width, np.uint64)])
        owner = self.text_of_word()
        left = self.first[owner + 1] - np.arange(len(owner))
        runs = np.zeros(len(owner), np.uint64)
        for i in range(width):
            runs += np.where(left > i, words[i : i + len(owner)], np.uint64(0)) * np.uint64(pow(_BASE, i + 1, 2**64))
        return owner, mix(runs + np.minimum(left, width).astype(np.uint64)), left

    def shingles(self, width: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(text index, hash) of each run of ``width`` words; a text with fewer words gives one run of all."""
        owner, runs, left = self.runs(width, lower)
        use = left >= width
        use[self.first[:-1][self.n_words > 0]] = True
        return owner[use], runs[use]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and end of each line that has a word."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        filled = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[filled], ends[filled]
        return np.searchsorted(self.text_start, starts, side="right") - 1, starts, ends


def _by_text(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Order by text, then value, then position."""
    order = np.argsort(values, kind="stable")
    return order[np.argsort(owner[order].astype(np.uint16), kind="stable")]


def repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the values that their text holds more than once, and of those that it held before."""
    order = _by_text(owner, values)
    same = (owner[order][1:] == owner[order][:-1]) & (values[order][1:] == values[order][:-1])
    later, any_ = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return any_, later


def distinct_per_text(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, sorted by text and value."""
    order = _by_text(owner, values)
    owner, values = owner[order], values[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[new], values[new]
