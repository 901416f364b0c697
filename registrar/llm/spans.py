"""Words of a batch of texts as arrays: where each word stands, and its hash.

Words are runs of characters other than the space and the control characters
from tab to carriage return. Upper and lower case differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from registrar.llm.words import SPAN_BYTES, _power_tables, mix, utf8_buffers

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
# A random-looking value for each byte of a word; separators add nothing.
_CODES = np.where(_SEPARATOR, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64)))


@dataclass
class Words:
    """The words of some neighbouring rows of a batch.

    ``row`` is the first row and ``bounds`` has each row's offset among the
    words, one more than rows. ``starts`` and ``ends`` are places in ``data``.
    """

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """For each word, which of the rows it belongs to."""
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def join(self, kept: np.ndarray) -> pa.Array:
        """Each row's kept words, with one space between them."""
        starts, sizes = self.starts[kept], (self.ends - self.starts)[kept]
        counts = np.concatenate([[0], np.cumsum(kept)])[self.bounds]
        spaces = np.ones(len(starts), dtype=np.int64)
        spaces[counts[1:][np.diff(counts) > 0] - 1] = 0  # none after a row's last word
        ends = np.cumsum(sizes + spaces)
        places = np.arange(ends[-1] if len(ends) else 0)
        places += np.repeat(starts - (ends - sizes - spaces), sizes + spaces)
        joined = self.data[np.minimum(places, max(len(self.data) - 1, 0))]
        joined[(ends - 1)[spaces == 1]] = 0x20
        offsets = np.concatenate([[0], ends])[counts]
        text = pa.LargeStringArray.from_buffers(self.rows, pa.py_buffer(offsets), pa.py_buffer(joined))
        return text.cast(pa.string())


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial over each word's bytes modulo 2^64, wherever the word stands."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + SPAN_BYTES, side="right")))
        codes = _CODES[data[starts[a] : ends[b - 1]]]
        up, down = _power_tables(len(codes))
        at = starts[a:b] - starts[a]
        hashes[a:b] = mix(np.add.reduceat(codes * up[: len(codes)], at) * down[at])
        a = b
    return hashes


def split_words(column: pa.Array) -> Iterator[Words]:
    """All words of a string column, a few rows or one long text at a time; null counts as empty."""
    data, offsets = utf8_buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + SPAN_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part, cuts = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        word = ~_SEPARATOR[part]
        border = np.zeros(len(part) + 1, dtype=bool)
        border[cuts] = True
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1] | border[1:-1]
        last[:-1] &= ~word[1:] | border[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Words(row, part, starts, ends, _hash(part, starts, ends), np.searchsorted(starts, cuts))
        row = stop


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of so many places lie in any of the intervals."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
