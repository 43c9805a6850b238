"""Document fingerprints from improbable features.

A feature is a window of WINDOW bytes.  Its entropy falls into one of LEVELS
levels, and the fewer windows of the corpus share a level, the rarer are its
features.  In every run of RUN neighbouring windows the rarest gets a point
(the first of equals); windows with POINTS or more are selected.  This depends
on nearby text alone, so texts that share a passage select the same features
in it.  Selected features enter a Bloom filter, and when it holds
FEATURES_PER_FILTER of them, the next of a chain.  The fingerprint is the chain.

Two fingerprints are compared filter by filter: the bits they share beyond
chance, as a share of what they could have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.llm import words

WINDOW = 32
LEVELS = 1000
RUN = 32                   # a power of two
POINTS = 8
WEAK = 0.25                # windows below this share of the highest entropy say nothing
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
HASHES = 5
NOISE = 0.1                # share of the possible overlap that is put down to chance
COMPARED = 1 << 14         # pairs of filters compared at once

_SUMS = np.round(np.r_[0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))] * (1 << 12)).astype(np.int32)
_LEVEL = (np.arange(_SUMS[WINDOW] + 1) * LEVELS // _SUMS[WINDOW]).astype(np.int32)  # by sum
_GAIN = np.r_[0, np.diff(_SUMS)].astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of the window that begins at each byte, from 0 (all bytes
    differ) to LEVELS (all are the same).

    The sum behind the entropy is carried from window to window: it loses the
    first byte, counted forward in its window, and gains the next one, counted
    backward.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int32)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    sums = np.empty(n, np.int32)
    sums[0] = _SUMS[np.bincount(data[:WINDOW])].sum()
    np.subtract(_GAIN[behind[WINDOW:]], _GAIN[ahead[:n - 1]], out=sums[1:])
    np.cumsum(sums, out=sums)
    return _LEVEL[sums]


def _whole_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """Whether `size` bytes from each byte on lie in one text."""
    inside = np.ones(offsets[-1], bool)
    for d in offsets[1:]:
        inside[max(0, d - size + 1):d] = False
    return inside


def level_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many windows of the whole corpus have each entropy level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for _, _, data, offsets in words.text_chunks(batch.column(0)):
                levels = entropy_levels(data)
                total += np.bincount(levels[_whole_windows(offsets, WINDOW)[:len(levels)]], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(total)], ["level", "windows"])

    found = (docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "level long, windows long")
             .groupBy("level").agg(F.sum("windows").alias("windows")).toPandas())
    counts = np.zeros(LEVELS + 1, np.int64)
    counts[found["level"]] = found["windows"]
    return counts


def rarity(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy level, the rarest first; weak levels come last."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ranks[int((1 - WEAK) * LEVELS):] = len(counts)
    return ranks


def selected(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first byte) of the selected windows, in order.

    A text too short for a run gives its rarest window.
    """
    inside = _whole_windows(offsets, WINDOW)
    place = max(20, len(data).bit_length())  # bits of a key that hold the place
    kind = np.int32 if place == 20 else np.int64
    weak = len(ranks)
    levels = entropy_levels(data)
    key = np.full(len(data), weak, kind)
    key[:len(levels)] = ranks.astype(kind)[levels]
    key[~inside] = weak
    key <<= place
    key |= np.arange(len(data), dtype=kind)
    low, width = key, 1
    while width < RUN and len(low) > width:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    strong = lambda k: k[k < weak << place] & ((1 << place) - 1)
    runs = low[_whole_windows(offsets, WINDOW + RUN - 1)[:len(low)]] if width == RUN else low[:0]
    chosen = np.bincount(strong(runs), minlength=len(data)) >= POINTS
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        none = ~np.logical_or.reduceat(chosen, offsets[filled])
        chosen[strong(np.minimum.reduceat(key, offsets[filled])[none])] = True
    at = np.flatnonzero(chosen)
    return np.searchsorted(offsets, at, "right") - 1, at


def fingerprints(column: pa.Array, ranks: np.ndarray) -> Iterator[bytes]:
    """Fingerprint of each text: filters of FILTER_BITS bits, one after another.

    A text without any feature, as one shorter than a window, enters as a
    whole; an empty text has no filter.
    """
    for _, _, data, offsets in words.text_chunks(column):
        text, at = selected(data, offsets, ranks)
        whole = np.setdiff1d(np.flatnonzero(np.diff(offsets)), text)
        text = np.r_[text, whole]
        feature = words.byte_range_hash(data, np.r_[at, offsets[whole]], np.r_[at + WINDOW, offsets[whole + 1]])
        order = np.lexsort((np.arange(len(text)), feature, text))  # drop repeated features
        new = np.ones(len(order), bool)
        new[1:] = (text[order][1:] != text[order][:-1]) | (feature[order][1:] != feature[order][:-1])
        kept = np.sort(order[new])
        kept = kept[np.argsort(text[kept], kind="stable")]
        text, feature = text[kept], feature[kept]
        number = np.bincount(text, minlength=len(offsets) - 1)
        filters = -(-number // FEATURES_PER_FILTER)
        first = np.cumsum(filters) - filters
        place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        of = first[text] + place // FEATURES_PER_FILTER
        bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
        for h in range(HASHES):
            bits[of, (feature >> np.uint64(11 * h)).astype(np.int64) % FILTER_BITS] = True
        packed = np.packbits(bits, axis=1)
        for a, n in zip(first, filters):
            yield packed[a:a + n].tobytes()


def similarity(ones: list[bytes], others: list[bytes]) -> np.ndarray:
    """Likeness of pairs of fingerprints, from 0 to 1.

    Every filter of the shorter chain meets its best match in the longer one.
    Equal fingerprints have likeness 1.
    """
    pairs = [sorted(p, key=lambda x: (len(x), x)) for p in zip(ones, others)]
    a, b = (np.frombuffer(b"".join(p[i] for p in pairs), np.uint64).reshape(-1, FILTER_BITS // 64) for i in (0, 1))
    n, m = (np.array([len(p[i]) // (FILTER_BITS // 8) for p in pairs], np.int64) for i in (0, 1))
    size_a, size_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best, ends = np.zeros(len(a)), np.cumsum(n * m)
    for start in range(0, int(ends[-1]) if len(pairs) else 0, COMPARED):  # pairs of filters, numbered through
        at = np.arange(start, min(start + COMPARED, ends[-1]))
        pair = np.searchsorted(ends, at, "right")
        inside = at - (ends - n * m)[pair]
        i = (np.cumsum(n) - n)[pair] + inside // m[pair]
        j = (np.cumsum(m) - m)[pair] + inside % m[pair]
        most = np.minimum(size_a[i], size_b[j])
        chance = size_a[i] * size_b[j] / FILTER_BITS
        chance += NOISE * (most - chance)
        shared = np.bitwise_count(a[i] & b[j]).sum(axis=1, dtype=np.int64)
        np.maximum.at(best, i, (shared - chance) / np.maximum(most - chance, 1e-6))
    of = np.repeat(np.arange(len(pairs)), n)
    total = np.bincount(of, best * size_a, len(pairs)) / np.maximum(np.bincount(of, size_a, len(pairs)), 1)
    return np.where([x == y for x, y in pairs], 1.0, np.minimum(total, 1.0)) if pairs else total


def with_fingerprint(docs: DataFrame, ranks: np.ndarray, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the binary fingerprint of a text column, null counting as empty.

    Fingerprints can be compared if they were made with the same `ranks`.
    All other columns stay; one called `name` is replaced.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != name))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(name, pa.array(list(fingerprints(batch[text_col], ranks)), pa.binary()))

    return docs.mapInArrow(add, docs.withColumn(name, F.lit(b"")).schema)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Likeness of two fingerprint columns, 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def compare(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series(similarity(list(one), list(other)), dtype=float)

    return compare(*(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(b"")) for c in (one, other)))
