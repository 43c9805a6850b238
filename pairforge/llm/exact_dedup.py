"""Exact copies found with counting quotient filters.

Every text gets a 64-bit fingerprint.  Each partition keeps its fingerprints
in counting quotient filters, one for each slice of the fingerprint range:
the high bits (the quotient) name a run, the remaining bits lie sorted in the
run, each with a count.  Filters of one slice merge without loss, since sorted
runs merge into sorted runs and counts add up.  Fingerprints counted more than
once send their texts to a comparison byte by byte; all other texts are known
to be unique and never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm import cluster


class CountingQuotientFilter:
    """Counts of 64-bit fingerprints that share their `prefix_bits` high bits."""

    def __init__(self, run_ends: np.ndarray, remainders: np.ndarray, counts: np.ndarray, prefix_bits: int):
        self.run_ends, self.remainders, self.counts, self.prefix_bits = run_ends, remainders, counts, prefix_bits

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, prefix_bits: int,
           quotient_bits: int = 8) -> CountingQuotientFilter:
        low = fingerprints << np.uint64(prefix_bits) >> np.uint64(prefix_bits)
        order = np.argsort(low, kind="stable")
        low, counts = low[order], counts[order]
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]]) if len(low) else np.zeros(0, int)
        low, counts = low[first], np.add.reduceat(counts, first) if len(first) else counts
        shift = np.uint64(64 - prefix_bits - quotient_bits)
        run_ends = np.searchsorted(low >> shift, np.arange(1 << quotient_bits, dtype=np.uint64), "right")
        return cls(run_ends.astype(np.uint32), low & ((np.uint64(1) << shift) - np.uint64(1)),
                   counts.astype(np.uint32), prefix_bits)

    def fingerprints(self) -> np.ndarray:
        """The fingerprints without their common high bits, in order."""
        runs = np.diff(self.run_ends.astype(np.int64), prepend=0)
        bits = int(len(self.run_ends)).bit_length() - 1
        quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
        return quotients << np.uint64(64 - self.prefix_bits - bits) | self.remainders

    @classmethod
    def merge(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        one = filters[0]
        return cls.of(np.concatenate([f.fingerprints() for f in filters]),
                      np.concatenate([f.counts for f in filters]), one.prefix_bits,
                      int(len(one.run_ends)).bit_length() - 1)


def repeated_fingerprints(fingerprints: DataFrame, slice_bits: int | None = None) -> DataFrame:
    """Values that occur more than once in the single long column given.

    Returns (fingerprint long).  `slice_bits` sets how many merges (2 to that
    power) share the work; by default as many as shuffle partitions.
    """
    if slice_bits is None:
        parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slice_bits = max(4, (parts - 1).bit_length())
    schema = "slice int, run_ends binary, remainders binary, counts binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not values:
            return
        values = np.sort(np.concatenate(values))
        ends = np.searchsorted(values >> np.uint64(64 - slice_bits), np.arange(1 << slice_bits, dtype=np.uint64), "right")
        rows = []
        for i, (a, b) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
            if b > a:
                f = CountingQuotientFilter.of(values[a:b], np.ones(b - a, np.uint32), slice_bits)
                rows.append((i, f.run_ends.tobytes(), f.remainders.tobytes(), f.counts.tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["slice", "run_ends", "remainders", "counts"])

    def merge(group: pa.Table) -> pa.Table:
        merged = CountingQuotientFilter.merge([
            CountingQuotientFilter(np.frombuffer(r["run_ends"], np.uint32), np.frombuffer(r["remainders"], np.uint64),
                                   np.frombuffer(r["counts"], np.uint32), slice_bits) for r in group.to_pylist()])
        high = np.uint64(group["slice"][0].as_py()) << np.uint64(64 - slice_bits)
        found = (merged.fingerprints() | high)[merged.counts > 1]
        return pa.table({"fingerprint": found.view(np.int64)})

    return (fingerprints.mapInArrow(build, schema)
            .groupBy("slice").applyInArrow(merge, "fingerprint long"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Groups of equal texts, and the bitmap that finds their members.

    Returns (text_sha256, keep_id, group_size) for each text that occurs more
    than once, and the bitmap of repeated fingerprints.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    repeated = repeated_fingerprints(docs.select(F.xxhash64(text).alias("fingerprint")))
    bits = cluster.stored(cluster.bitmap(repeated, "fingerprint"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    suspects = cluster.maybe_in(rows, F.xxhash64("text"), bits, "repeated").where("repeated")
    groups = (suspects.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return cluster.stored(groups), bits


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark the copies among documents with byte-identical texts.

    Of equal texts the row with the largest id stays.  Returns one row per
    document: the id column, keep_id, group_size, kept, text_sha256.  A null
    text counts as empty; a row without id stays only if no row of its group
    has one; rows that share id and text share their fate; an empty table
    gives an empty table.  Other columns are ignored.
    """
    groups, _ = copy_groups(docs, id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("__id"), F.sha2(text, 256).alias("text_sha256"))
    size = F.coalesce("group_size", F.lit(1))
    keep = F.when(F.col("group_size").isNull(), F.col("__id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, "text_sha256", "left")
            .select(F.col("__id").alias(id_col), keep.alias("keep_id"), size.cast("long").alias("group_size"),
                    F.col("__id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, all columns unchanged.

    Only texts whose fingerprint repeats are shuffled."""
    groups, bits = copy_groups(docs, id_col, text_col)
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = cluster.maybe_in(docs.select(F.struct("*").alias("row")), F.xxhash64(text), bits, "repeated")
    keys = groups.select(F.struct("text_sha256", "keep_id").alias("group"))
    checked = (rows.where("repeated").join(keys, F.sha2(text, 256) == F.col("group.text_sha256"), "left")
               .where(F.col("group").isNull() | F.col(f"row.{id_col}").eqNullSafe(F.col("group.keep_id"))))
    return rows.where("not repeated").select("row.*").unionByName(checked.select("row.*"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
