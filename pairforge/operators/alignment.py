"""Sentences of a text paired with those of another version of it.

One sentence stands for one, or for two that the other version parts.  The
pairing of least cost is taken: sides should be equally long and begin and end
with the same word.  Costs are worked out for a band around the diagonal,
which widens until the pairing keeps clear of its edges, so memory grows with
the number of sentences and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER_END = 3.0   # characters of difference that another first or last word weighs
UNEVEN = 4.0      # the same for one sentence that stands for two
BAND = 64
ROWS = 1024       # links given back at once
COLUMNS = {"clean_from": "int", "clean_count": "int", "noisy_from": "int", "noisy_count": "int",
           "clean_text": "string", "noisy_text": "string"}
_STEPS = ((1, 1), (1, 2), (2, 1))  # sentences of the left and of the right side


def _cost(left, right, i, j, step):
    """Cost of the link that ends before sentence i of the left side and each j of the right one."""
    sides = []
    for (length, first, last), end, count in ((left, i, step[0]), (right, j, step[1])):
        sides.append((length[end - 1] + (length[end - 2] + 1 if count == 2 else 0), first[end - count], last[end - 1]))
    (a, first_a, last_a), (b, first_b, last_b) = sides
    return np.abs(a - b) + OTHER_END * ((first_a != first_b) * 1.0 + (last_a != last_b)) + UNEVEN * (step != (1, 1))


def _within(left, right, n: int, m: int, band: int) -> tuple[list[tuple[int, int]], bool]:
    """Steps of the cheapest pairing inside the band, and whether it met an edge."""
    begins = [max(0, min(i * m // n - band, m - 2 * band)) for i in range(n + 1)]
    width = min(m, 2 * band) + 1
    costs = [np.full(width, np.inf) for _ in range(2)]  # of this row and the one before
    chosen = np.zeros((n + 1, width), dtype=np.int8)
    costs[1][0 - begins[0]] = 0.0
    for i in range(1, n + 1):
        j = np.arange(begins[i], begins[i] + width)
        ways = np.full((3, width), np.inf)
        for k, (down, across) in enumerate(_STEPS):
            if i < down:
                continue
            at = j - across - begins[i - down]
            ok = (at >= 0) & (at < width) & (j >= across) & (j <= m)
            ways[k, ok] = costs[-down][at[ok]] + _cost(left, right, i, j[ok], (down, across))
        chosen[i] = ways.argmin(axis=0)
        costs = [costs[-1], ways.min(axis=0)]
    if not np.isfinite(costs[-1][m - begins[n]]):
        return [], True
    steps, i, j, edge = [], n, m, False
    while i:
        at = j - begins[i]
        edge |= (at < 3 and begins[i] > 0) or (at > width - 4 and begins[i] + width <= m)
        steps.append(_STEPS[chosen[i][at]])
        i, j = i - steps[-1][0], j - steps[-1][1]
    return steps[::-1], edge


def pair_up(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """How many sentences of each side every link takes, in order.

    Empty if one side has more than twice as many sentences as the other."""
    n, m = len(left), len(right)
    if not n or not m or n > 2 * m or m > 2 * n:
        return []
    numbers: dict[str, int] = {}
    sides = []
    for texts in (left, right):
        words = [t.split() or [""] for t in texts]
        sides.append((np.array([len(t) for t in texts], dtype=float),
                      *(np.array([numbers.setdefault(w[end], len(numbers)) for w in words]) for end in (0, -1))))
    band = BAND
    while True:
        steps, edge = _within(*sides, n, m, band)
        if not edge or 2 * band >= m:
            return steps
        band *= 2


def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of batches of (key, left sentences, right sentences), at most ROWS
    in a batch.  Only one text at a time is turned into Python strings."""
    for batch in batches:
        types = [batch.schema.field(0).type, *[pa.int32()] * 4, *[pa.string()] * 2]
        names = [batch.schema.names[0], *COLUMNS]
        for name, left, right in zip(*batch.columns):
            left, right = left.as_py(), right.as_py()
            i = j = 0
            rows = []
            for a, b in pair_up(left, right):
                rows.append((name.as_py(), i, a, j, b, " ".join(left[i:i + a]), " ".join(right[j:j + b])))
                i, j = i + a, j + b
            for at in range(0, len(rows), ROWS):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[at:at + ROWS]), types)], names)


def align(texts: DataFrame, key: str, clean: str, noisy: str) -> DataFrame:
    """Links between two arrays of sentences: first sentence and number of
    sentences of each side, and their texts joined by single spaces.

    Every sentence is in exactly one link, in order.  Rows whose sides can't be
    paired so, one having over twice as many sentences as the other, give none.
    """
    columns = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
    return texts.where(F.col(clean).isNotNull() & F.col(noisy).isNotNull()).select(key, clean, noisy).mapInArrow(
        linked, f"{key} {texts.schema[key].dataType.simpleString()}, {columns}")
