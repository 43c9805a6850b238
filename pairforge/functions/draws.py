"""Seeded, partition-independent random draws.

A draw is a pure function of (seed, row key, step, slot): the 64-bit xxhash of
those values, its top 53 bits scaled into [0, 1).  No ``rand()`` is used, so a
row gets the same draw on any cluster size, after any retry and in any plan,
and every noise operator is reproducible row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 53)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def uniform(*parts) -> Column:
    """Uniform double in [0, 1) determined by ``parts`` (Columns or literals)."""
    return F.shiftrightunsigned(F.xxhash64(*[_lit(p) for p in parts]), 11).cast("double") / F.lit(_SCALE)


def randint(u: Column, lo, hi) -> Column:
    """Integer uniform in [lo, hi] (inclusive) from a uniform draw ``u``."""
    lo, hi = _lit(lo), _lit(hi)
    return (lo + F.floor(u * (hi - lo + F.lit(1)))).cast("int")


def pick(arr: Column, u: Column) -> Column:
    """Element of a non-empty array chosen by uniform draw ``u``."""
    return F.try_element_at(arr, (F.floor(u * F.size(arr)) + F.lit(1)).cast("int"))


class Draws:
    """Draw factory bound to a seed and the key columns of a row.

    ``d(step, slot)`` returns the uniform for one decision; positions inside a
    word or sentence are passed as extra parts so every position has its own
    independent coin.
    """

    def __init__(self, seed: int, *key):
        self.seed = seed
        self.key = [_lit(k) for k in key]

    def __call__(self, *slot) -> Column:
        return uniform(F.lit(self.seed), *self.key, *slot)

    def extend(self, *more) -> "Draws":
        d = Draws(self.seed)
        d.key = self.key + [_lit(m) for m in more]
        return d
