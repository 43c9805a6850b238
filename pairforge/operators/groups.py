"""Groups of rows that are linked by what they share, over any number of steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT = 1_000_000  # rows of one node from which on it is looked up in place


def with_lowest(links: DataFrame, node: str, other: str, name: str, hot: int = HOT) -> DataFrame:
    """Add the smallest ``other`` among all rows of the same ``node``.

    Nodes with more than ``hot`` rows are broadcast (of N rows at most
    N / hot), so their rows stay where they are instead of meeting in one task.
    """
    lowest = links.groupBy(node).agg(F.min(other).alias(name), F.count(F.lit(1)).alias("_rows"))
    frequent = lowest.where(F.col("_rows") > hot).select(node, F.col(name).alias("_hot"))
    seen = links.join(F.broadcast(frequent), node, "left")
    return (seen.where("_hot is not null").withColumnRenamed("_hot", name)
            .unionByName(seen.where("_hot is null").drop("_hot").join(lowest.drop("_rows"), node)))


def connected(links: DataFrame, stored: Callable[[DataFrame], DataFrame], hot: int = HOT) -> DataFrame:
    """(id, group_id) for every id that a link (a, b) joins to another one;
    group_id is the smallest id it reaches.

    Each pass hangs the larger neighbours of every id on its smallest one, then
    the smaller neighbours likewise, until nothing changes.  ``stored`` saves a
    table and returns it as read from there, so passes don't repeat each other.
    """
    def state(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()

    now = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct())
    before, after = None, state(now)
    while before != after:
        both = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        up = (with_lowest(both, "high", "low", "lowest", hot).where("low > high")
              .select(F.col("low").alias("high"), F.least("high", "lowest").alias("low")).distinct())
        down = with_lowest(up, "high", "low", "lowest", hot)
        now = stored(down.select(F.explode(F.array(F.struct("high", F.col("lowest").alias("low")),
                                                   F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("link"))
                     .select("link.*").where("high <> low").distinct())
        before, after = after, state(now)
    return now.select(F.col("high").alias("id"), F.col("low").alias("group_id")).unionByName(
        now.select(F.col("low").alias("id"), F.col("low").alias("group_id")).distinct())
