"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts are the indivisible items.  They are balanced by
Karmarkar-Karp differencing: of all partial partitions, the two with the
largest spread are combined, the heaviest part of one with the lightest part
of the other, until one partition is left.  Since the rule also combines
finished partitions, buckets of groups are balanced in parallel, and the few
sums of each bucket are then combined in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm import cluster

SHARDS = 16
GROUPS_PER_BUCKET = 20_000
BUCKETS_PER_RUN = 500


def difference(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions (n x shards sums) into one.

    Returns n x shards labels: where part j of partition i ends up.
    """
    n, shards = partials.shape
    labels = np.empty((n, shards), np.int8)
    sums, child, order = [], [], []
    heap = []
    for i, row in enumerate(partials):
        o = np.argsort(-row, kind="stable")
        sums.append(row[o])
        order.append(o)
        heap.append((float(row.min() - row.max()), i))
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = sums[a] + sums[b][::-1]
        o = np.argsort(-total, kind="stable")
        total = total[o]
        sums[a] = sums[b] = None
        sums.append(total)
        order.append(o)
        child.append((a, b))
        heapq.heappush(heap, (float(total[-1] - total[0]), len(sums) - 1))
    place = {len(sums) - 1: np.arange(shards, dtype=np.int8)} if n else {}
    for node in range(len(sums) - 1, n - 1, -1):
        a, b = child[node - n]
        put = np.empty(shards, np.int8)
        put[order[node]] = place.pop(node)
        place[a], place[b] = put, put[::-1]
    for i in range(n):
        labels[i, order[i]] = place[i]
    return labels


def _combined(sums: DataFrame, item: str, group: str, shards: int) -> DataFrame:
    """Labels (item, part, into) of the partitions `item` within each group."""
    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(rows[item].to_numpy(), return_inverse=True)
        table = np.zeros((len(ids), shards))
        table[at, rows["part"]] = rows["bytes"]
        return pd.DataFrame({item: np.repeat(ids, shards), "part": np.tile(np.arange(shards, dtype=np.int32), len(ids)),
                             "into": difference(table).ravel().astype(np.int32)})

    return sums.groupBy(group).applyInPandas(combine, f"{item} long, part int, into int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  groups_per_bucket: int = GROUPS_PER_BUCKET) -> DataFrame:
    """Put every document into one of `shards` shards of nearly equal bytes.

    A document weighs the UTF-8 bytes of its text plus one; a null text weighs
    one and is equal to an empty text.  Equal texts share a shard, unless
    together they hold more than a shard's share of all bytes: such a group is
    divided into pieces by a hash of the ids.  Returns the id column, size,
    text_crc32, shard and slot (the place in the shard, gapless from 0).  Null
    and repeated ids are placed like others; an empty table gives an empty
    table; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cluster.stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    groups = cluster.stored(rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")))
    total = groups.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("groups")).first()
    share = max(1, (total["bytes"] or 0) / shards)
    # fewer than `shards` groups can hold more than a shard's share
    large = groups.where((F.col("bytes") > share) & (F.col("n") > 1)).select("key", F.ceil(4 * F.col("bytes") / share).alias("pieces"))
    pieced = (rows.join(F.broadcast(large), "key", "left")
              .withColumn("key", F.when(F.col("pieces").isNull(), F.col("key")).otherwise(
                  F.xxhash64("key", F.pmod(F.xxhash64("id", F.lit(7)), "pieces")))).drop("pieces"))
    buckets = -(-total["groups"] // groups_per_bucket) or 1
    items = (pieced.groupBy("key").agg(F.sum("size").alias("bytes"))
             .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))))

    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        table = np.zeros((len(rows), shards))
        table[:, 0] = rows["bytes"]
        return rows.assign(part=difference(table)[:, 0].astype(np.int32))

    placed = cluster.stored(items.groupBy("bucket").applyInPandas(
        balance, "key long, bytes long, bucket long, part int"))
    sums = (placed.groupBy("bucket", "part").agg(F.sum("bytes").alias("bytes"))
            .withColumn("run", F.floor(F.col("bucket") / BUCKETS_PER_RUN)))
    inner = cluster.stored(_combined(sums, "bucket", "run", shards))
    outer = _combined(
        sums.join(inner, ["bucket", "part"]).groupBy("run", F.col("into").alias("part"))
        .agg(F.sum("bytes").alias("bytes")).withColumn("all", F.lit(0)), "run", "all", shards)
    shard_of = (inner.withColumn("run", F.floor(F.col("bucket") / BUCKETS_PER_RUN)).withColumnRenamed("part", "own")
                .join(outer.select("run", F.col("part").alias("into"), F.col("into").alias("shard")), ["run", "into"])
                .select("bucket", F.col("own").alias("part"), "shard"))
    labels = placed.join(shard_of, ["bucket", "part"]).select("key", "shard")
    sharded = cluster.stored(pieced.join(labels, "key").select("id", "size", "text_crc32", "shard"))
    return (cluster.ranked(sharded, "shard", ["id", "text_crc32"], "slot")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
