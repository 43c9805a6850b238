"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Words are found and hashed over
the raw UTF-8 buffer of a column, so no Python loop touches single words.

Hashes are polynomials modulo 2**64 over randomly drawn byte values, finished
by a mixing step.  They depend on the word alone: not on its place, its
document, the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20  # text hashed at once; a longer text is one chunk by itself

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


class Words(NamedTuple):
    """Words of consecutive documents, in order."""

    data: np.ndarray    # UTF-8 bytes of all texts
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # one past its last byte
    first: np.ndarray   # documents + 1: index of each document's first word
    hash: np.ndarray    # unsigned 64-bit hash of each word
    values: np.ndarray  # hash value of each byte


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each unsigned 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below size."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b & _MASK, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range."""
    up, down = _powers(base, 1 << max(10, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return (total[end] - total[start]) * down[start]


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about chunk_bytes.

    Yields (first row, end row, UTF-8 bytes, offsets from 0); null is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + chunk_bytes, "right")) - 1)
        yield row, end, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
                separators: np.ndarray = _SPACE) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]].

    fold_case hashes A-Z as a-z; the bytes stay as they are.  `separators`
    tells for each byte value whether it parts words.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (begins[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (begins[1:] | ~inside[2:])) + 1
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    hashes = mix(_range_hashes(values, start, end, _BASE) + (end - start).astype(np.uint64))
    return Words(data, start, end, np.searchsorted(start, offsets), hashes, values)


def prefix_hash(words: Words, size: int) -> np.ndarray:
    """Hash of the first `size` bytes of each word, or of all of a shorter one."""
    end = np.minimum(words.start + size, words.end)
    return mix(_range_hashes(words.values, words.start, end, _BASE) ^ np.uint64(size))


def byte_range_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] for each range."""
    return mix(_range_hashes(_BYTE_VALUES[data], start, end, _BASE) + (end - start).astype(np.uint64))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `length` words inside one document.

    Returns (index of the run's first word, unsigned 64-bit hash), in order.
    """
    counts = np.diff(words.first)
    starts = np.maximum(counts - length + 1, 0)
    total = int(starts.sum())
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    skipped = np.repeat(words.first[:-1] - (np.cumsum(starts) - starts), starts)
    at = np.arange(total) + skipped
    return at, mix(_range_hashes(words.hash, at, at + length, _WORD_BASE))


def range_windows(words: Words, length: int) -> np.ndarray:
    """Hash of every run of `length` words by its first word, also across the
    borders of documents."""
    at = np.arange(max(len(words.hash) - length + 1, 0))
    return mix(_range_hashes(words.hash, at, at + length, _WORD_BASE)) if len(at) else np.zeros(0, np.uint64)


def sequence_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash for a whole sequence of word hashes, as an array of one."""
    return mix(_range_hashes(hashes, np.array([0]), np.array([len(hashes)]), _WORD_BASE) ^ np.uint64(len(hashes)))
