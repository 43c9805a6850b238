"""Seeded shuffles, exact-size splits and order-based selections without a
single-partition window.

Seeded order: every row gets h = xxhash64(seed, key); the permutation is the
order of (h, key), so it depends only on the seed and the key, never on the
cluster.  Exact positions 0..n-1 are computed in two passes: rows are counted
per bucket of the top 16 hash bits (at most 65,536 rows, a broadcast of proven
size), a running total over that small table gives each bucket's first
position, and rows are ranked only inside their bucket (buckets are uniform
because the hash is).  Splits need no positions: the hash at which the order is
cut is found from the same counts, and rows are compared with it.  Split sizes
are computed exactly, so that for example 0.8 of 54,807 is 43,845.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def seeded_hash(key, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed).cast("long"), k)


def with_positions(df: DataFrame, key: str, seed: int = 42, pos_col: str = "position") -> DataFrame:
    """Add the exact position (0-based) of each row in the seeded order of
    (xxhash64(seed, key), key)."""
    h = "_h"
    b = "_bucket"
    hashed = df.withColumn(h, seeded_hash(key, seed)).withColumn(
        b, (F.shiftright(F.col(h), 64 - BUCKET_BITS) + F.lit(1 << (BUCKET_BITS - 1))).cast("int"))
    counts = hashed.groupBy(b).agg(F.count(F.lit(1)).alias("_cnt"))
    w_all = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        b,
        F.coalesce(F.sum("_cnt").over(w_all), F.lit(0)).cast("long").alias("_start"),
    )
    rank = F.row_number().over(Window.partitionBy(b).orderBy(h, key))
    return (hashed.join(F.broadcast(starts), b)
            .withColumn(pos_col, (F.col("_start") + rank - 1).cast("long")).drop(h, b, "_start"))


def floor_share(n: Column, share) -> Column:
    """floor(n * share) in decimal arithmetic."""
    return F.floor(n.cast("decimal(38,0)") * F.lit(Decimal(str(share)))).cast("long")


def label_parts(df: DataFrame, key: str, parts, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Label rows by consecutive parts of the seeded order, sizes exact.

    ``parts`` is given the row count and returns (label, rows) for each part in
    order; the last one takes the rest.  Only keys are scanned to find where
    the order is cut; the rows themselves are labelled by comparing their hash
    with the cuts, without a shuffle.  ``df`` is read up to three times a cut,
    so store it first if it is costly.  Rows with equal keys stay together, in
    the later part where a cut falls among them.
    """
    keys = df.select(seeded_hash(key, seed).alias("h"), F.col(key).alias("key"))

    def counted(rows: DataFrame, bits: int) -> list:  # at most 65,536 rows
        digit = F.shiftright("h", bits).alias("digit")
        return rows.groupBy(digit).agg(F.count(F.lit(1)).alias("rows")).orderBy("digit").collect()

    def holding(found: list, place: int) -> tuple[int, int]:
        for r in found:
            if place < r["rows"]:
                return r["digit"], place
            place -= r["rows"]
        raise IndexError(place)

    coarse = counted(keys, 64 - BUCKET_BITS)
    n = sum(r["rows"] for r in coarse)
    *first, (last, _) = parts(n)
    label, place = None, 0
    for name, rows in first:
        place += rows
        if place >= n:
            before = F.lit(True)
        else:
            high, at = holding(coarse, place)
            inside = keys.where(F.shiftright("h", 64 - BUCKET_BITS) == high)
            low, at = holding(counted(inside, 64 - 2 * BUCKET_BITS), at)
            nearest = inside.where(F.shiftright("h", 64 - 2 * BUCKET_BITS) == low)  # one key in four billion
            for cut in nearest.groupBy("h", "key").agg(F.count(F.lit(1)).alias("rows")).orderBy("h", "key").collect():
                if at < cut["rows"]:
                    break
                at -= cut["rows"]
            h = seeded_hash(key, seed)
            before = (h < cut["h"]) | ((h == cut["h"]) & (F.col(key) < F.lit(cut["key"])))
        label = F.when(before, name) if label is None else label.when(before, name)
    return df.withColumn(split_col, F.lit(last) if label is None else label.otherwise(last))


def exact(share) -> Fraction:
    """A share as written: 0.8 is eight tenths."""
    return Fraction(str(share))


def split_exact(df: DataFrame, key: str, test_share=Decimal("0.2"), seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Exactly floor(n (1 - t)) rows 'train' (first in seeded order), the rest 'test'."""
    return label_parts(df, key, lambda n: [("train", floor(n * (1 - exact(test_share)))), ("test", None)], seed, split_col)


def split_ratio(df: DataFrame, key: str, test_share=Decimal("0.1"), seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Exactly ceil(n t) rows 'test', the rest 'train'."""
    return label_parts(df, key, lambda n: [("train", n - ceil(n * exact(test_share))), ("test", None)], seed, split_col)


def split_three_way(df: DataFrame, key: str, train=Decimal("0.7"), validation=Decimal("0.1"),
                    test=Decimal("0.2"), seed: int = 42, split_col: str = "split") -> DataFrame:
    """Train / validation / test with held = ceil((1 - train) n), test =
    ceil(held * test / (validation + test)), validation = held - test."""
    train, validation, test = exact(train), exact(validation), exact(test)
    if abs(train + validation + test - 1) > 1e-6:
        raise ValueError("split ratios must sum to 1")

    def parts(n: int):
        held = ceil((1 - train) * n)
        return [("train", n - held), ("validation", held - ceil(held * test / (validation + test))), ("test", None)]

    return label_parts(df, key, parts, seed, split_col)


def hold_out(df: DataFrame, key: str, share, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Exactly ceil(n share) rows 'validation' (first in seeded order), the rest 'train'."""
    return label_parts(df, key, lambda n: [("validation", ceil(n * exact(share))), ("train", None)], seed, split_col)


def seeded_sample(df: DataFrame, key: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k rows (all if fewer) with the smallest seeded hash: a distributed
    top-k (TakeOrderedAndProject), every row equally likely."""
    return df.orderBy(seeded_hash(key, seed), F.col(key)).limit(k)


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = 1024, exact_below: int = 1_000_000) -> int | None:
    """The k-th smallest value (1-based) of a unique integer column.

    Distributed selection: a histogram of the current value range in equal
    -width buckets (at most ``buckets`` rows reach the driver) locates the
    bucket holding rank k; the range narrows to that bucket until it holds at
    most ``exact_below`` rows, which are then ranked exactly.  Each pass is a
    filtered scan (the range predicate is pushed down to Parquet).
    """
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0 or k < 1 or k > stats["n"]:
        return None
    lo, hi, before = int(stats["lo"]), int(stats["hi"]), 0
    while True:
        part = df.where((F.col(col) >= lo) & (F.col(col) <= hi))
        span = hi - lo + 1
        if span <= buckets:
            width = 1
        else:
            width = -(-span // buckets)
        hist = (part.groupBy(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("long").alias("b"))
                .agg(F.count(F.lit(1)).alias("c")).orderBy("b").collect())
        run = before
        for row in hist:
            if run + row["c"] >= k:
                b_lo = lo + row["b"] * width
                b_hi = min(hi, b_lo + width - 1)
                if row["c"] <= exact_below or width == 1:
                    ranked = (part.where((F.col(col) >= b_lo) & (F.col(col) <= b_hi))
                              .orderBy(col).limit(k - run).agg(F.max(col).alias("v")).first())
                    return int(ranked["v"])
                lo, hi, before = b_lo, b_hi, run
                break
            run += row["c"]
        else:
            return None


def global_rank(df: DataFrame, order_cols, folder: str, rank_col: str = "rank") -> DataFrame:
    """Exact 1-based rank of every row in a global order, without a
    single-partition window.

    The rows are range-partitioned and sorted (balanced even when many rows
    share a leading key), tagged with ``monotonically_increasing_id`` (the
    task index in the upper bits), and written to ``folder`` so the tags are
    fixed; per-task row counts (one row per task) give each task's offset.
    """
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    tagged.write.parquet(folder)
    stored = df.sparkSession.read.parquet(folder).withColumn("_task", F.shiftright("_mid", 33))
    per_task = stored.groupBy("_task").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    offsets = per_task.select("_task", "_first", F.coalesce(F.sum("_c").over(
        Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (stored.join(F.broadcast(offsets), "_task")
            .withColumn(rank_col, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_task", "_mid", "_first", "_off"))
