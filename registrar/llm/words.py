"""Hashes of all words of a batch of texts, computed on whole byte buffers at once.

Words are runs of characters other than the space and the control characters
from tab to carriage return; A to Z count as a to z. A word's hash is a
polynomial over its bytes modulo 2^64, taken from prefix sums, so it does not
depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once; a longer text is cut between words.
SPAN_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least n positions."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SPAN_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, _MASK + 1))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data if data is not None else b"", dtype=np.uint8), offsets


def _hash_span(data: np.ndarray, breaks: np.ndarray, prefixes: tuple[int, ...]):
    """Word hashes of one span and the words' start positions; breaks start new words.

    With prefixes, each word has one more hash for each prefix length in
    bytes (0 where the word is not longer than that).
    """
    word = ~_SEPARATOR[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    breaks = breaks[breaks < len(data)]
    first[breaks] = word[breaks]
    starts = np.flatnonzero(first)
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = breaks[breaks > 0]
    last[inner - 1] = word[inner - 1]
    ends = np.flatnonzero(last) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    back = down[starts]
    columns = [mix((sums[ends] - sums[starts]) * back)]
    for k in prefixes:
        cut = starts + k
        hashes = mix((sums[np.minimum(cut, len(data))] - sums[starts]) * back + np.uint64(k))
        columns.append(np.where(cut < ends, hashes, np.uint64(0)))
    return (np.stack(columns, axis=1) if prefixes else columns[0]), starts


def _pieces(data: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cut one long text into spans that end between words."""
    while start < end:
        stop = min(start + SPAN_BYTES, end)
        while stop < end and not _SEPARATOR[data[stop]]:
            stop += 1
        yield start, stop
        start = stop


def word_hashes(
    column: pa.Array, prefixes: tuple[int, ...] = ()
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a string column, some rows at a time.

    Yields the first row's number, the hashes of all words of these rows, and
    each row's offsets in them (one more than rows).
    """
    data, offsets = utf8_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + SPAN_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        start, end = int(offsets[row]), int(offsets[stop])
        if stop == row + 1:
            found = [
                _hash_span(data[a:b], np.zeros(0, dtype=np.int64), prefixes)[0]
                for a, b in _pieces(data, start, end)
            ]
            empty = np.zeros((0, 1 + len(prefixes)) if prefixes else 0, dtype=np.uint64)
            hashes = np.concatenate(found) if found else empty
            bounds = np.array([0, len(hashes)])
        else:
            hashes, starts = _hash_span(data[start:end], offsets[row:stop] - start, prefixes)
            bounds = np.searchsorted(starts, offsets[row : stop + 1] - start)
        yield row, hashes, bounds
        row = stop


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of so many words; fewer words count as one run."""
    if len(words) == 0:
        return words
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(min(size, len(words))):
        total += words[k : k + runs] * np.uint64(pow(_BASE, 2 * k + 1, _MASK + 1))
    return np.unique(mix(total))
