"""Vectorized word splitting over Arrow text columns.

A word is a maximal run of bytes other than separators: by default space, tab,
line feed, vertical tab, form feed and carriage return. A-Z are lower-cased
unless a caller wants them as they are. Words are identified by 64-bit hashes that are the same on every machine; among ten billion distinct
words fewer than three pairs are expected to share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes between words: ASCII white space, or all of ASCII but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_powers = np.ones((2, 1), dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: their hashes, the text each lies in, and byte bounds within ``data``."""

    first_row: int
    n_rows: int
    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    row_starts: np.ndarray

    def bounds(self) -> np.ndarray:
        """Position of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))


def _power_tables(size: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < size:
        table = np.empty((2, size), dtype=np.uint64)
        for k, base in enumerate((_BASE, _INVERSE)):
            table[k, 0] = 1
            table[k, 1:] = np.uint64(base)
            np.multiply.accumulate(table[k], out=table[k])
        if size > 4 * CHUNK_BYTES:
            return table
        _powers = table
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the bounds of its rows; null texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data, bounds


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one row."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def span_hasher(text: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function from bounds of stretches of ``text`` to their hashes; equal bytes have equal ones wherever they lie."""
    power, inverse = _power_tables(len(text) + 1)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[: len(text)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * inverse[start])


def span_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hasher(text)(start, end)


def hash_words(words: str, separators: np.ndarray = SPACE) -> np.ndarray:
    """Hashes of the words of one string."""
    return np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in split_words(pa.array([words]), separators))])


def split_words(
    column: pa.Array, separators: np.ndarray = SPACE, lower: bool = True, limit: int = CHUNK_BYTES
) -> Iterator[Words]:
    """Words of a text column, chunk by chunk."""
    data, bounds = text_buffers(column)
    for first, last in chunks(bounds, limit):
        low = int(bounds[first])
        raw = data[low : int(bounds[last])]
        starts_of_rows = bounds[first : last + 1] - low
        text = _LOWER[raw] if lower else raw
        solid = ~separators[raw]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = starts_of_rows[:-1]
        inner = inner[(inner < len(raw)) & (inner > 0)]
        begins[inner] = solid[inner]
        ends[inner - 1] = solid[inner - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = span_hashes(text, start, end)
        row = np.searchsorted(starts_of_rows[1:], start, side="right")
        yield Words(first, last - first, hashes, row, start, end, text, starts_of_rows)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within one text, and the text of each run."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(_BASE) + words.hashes[k : k + n])
    inside = words.row[:n] == words.row[size - 1 :]
    return value[inside], words.row[:n][inside]
