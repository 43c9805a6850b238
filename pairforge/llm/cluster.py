"""Shared steps of the operators: stored tables, bounded filters, ranks and
connected components, all as Spark jobs whose tasks stay small at any skew."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BITS = 1 << 15  # bits in one block of a bitmap


def shared_folder(spark: SparkSession) -> str:
    """A new folder below spark.checkpoint.dir, which all executors share.

    A local session that names none gets a temporary folder; a cluster must
    name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="pairforge-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/pairforge-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a table once to the shared folder and read it from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bitmap(keys: DataFrame, key: str, blocks: int = 1024) -> DataFrame:
    """A bitmap of hashed keys: at most `blocks` rows (block, bits) of 4 KiB.

    Its size does not depend on the number of keys.  A set bit may belong to
    another key, so whatever passes the bitmap needs an exact check.
    """
    block, bit = _place(F.col(key), blocks)
    return (keys.where(F.col(key).isNotNull()).select(block.alias("block"), bit.alias("bit"))
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))


def maybe_in(df: DataFrame, key: Column, bits: DataFrame, flag: str, blocks: int = 1024) -> DataFrame:
    """Add the boolean column `flag`: false only if the key is surely not in
    the bitmap.  The bitmap (at most 4 KiB x blocks) is broadcast."""
    block, bit = _place(key, blocks)
    held = F.conv(F.hex(F.substring(F.col("__bits.bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(held, (bit % 8).cast("int")) == 1, F.lit(False))
    table = F.broadcast(bits.select(F.struct("block", "bits").alias("__bits")))
    return (df.join(table, block == F.col("__bits.block"), "left")
            .withColumn(flag, found).drop("__bits"))


def _place(key: Column, blocks: int) -> tuple[Column, Column]:
    h = F.xxhash64(key)
    return F.pmod(h, F.lit(blocks)), F.pmod(F.shiftrightunsigned(h, 24), F.lit(BLOCK_BITS))


def ranked(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows are dealt into slices by a hash of the order columns; a running total
    over the slice counts gives each slice its first number, so a group that
    holds most rows is still ranked by many tasks.  `df` should be stored: it
    is read twice.
    """
    slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy(group, "__slice").agg(F.count("*").alias("__n"))
             .select(group, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first")))
    inside = F.row_number().over(Window.partitionBy(group, "__slice").orderBy(*order))
    return (dealt.withColumn("__at", inside).join(first, [group, "__slice"])
            .withColumn(name, (F.col("__first") + F.col("__at") - 1).cast("long"))
            .drop("__slice", "__first", "__at"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every u hangs on one v that hangs on nothing."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("root")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("root")))).alias("e")).select("e.*")
    return (ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("root").alias("root"))
            .where("leaf > 1 or leaf = 1 and root = 1").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges (a long, b long).

    Returns (node, component), component being the smallest node reached, for
    every node that has an edge.  Alternates large-star and small-star steps:
    each hangs a node's neighbours on the smallest of them, until only stars
    are left.  Edges are never gathered outside the executors.
    """
    now = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .where("u <> v").distinct())
    now = stored(now)
    while not _only_stars(now):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")
        ).select("e.*").where("u <> v").distinct()
        now = stored(small)
    leaves = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
