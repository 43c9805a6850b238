"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles.  One hash of every shingle is
enough: its high bits choose one of 128 bins, and each bin keeps its smallest
hash.  Empty bins borrow from the first non-empty bin in a random order that
is the same for all documents (optimal densification).  Groups of four bins
are bands; documents that agree in a band share a bucket.  Each bucket is a
star: its members first meet one hub only, which links most groups at a cost
that grows with the members, not with their square.  Half of the buckets take
the smallest member as hub, the others the largest.  Where this leaves a hub's
members in several groups, as in a family of texts from one template, those
outside the hub's group are compared with all others, many at a time by matrix
products.  So every two documents that share a bucket are linked or ruled out,
always on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.llm import cluster, words

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BINS = 128
BAND_BINS = 4
BLOCK_SETS = 256           # shingle sets in one side of a comparison, about
BLOCK_SHINGLES = 1 << 19   # shingles in them, about

_BIN_BITS = BINS.bit_length() - 1
_ORDER = np.argsort(np.random.Generator(np.random.PCG64(5)).random((BINS, BINS)), axis=1).argsort(axis=1)


def shingle_sets(batch_text: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text with fewer words than a shingle has its whole word sequence as its
    only one; a text without words has none.
    """
    for _, _, data, offsets in words.text_chunks(batch_text):
        found = words.split_words(data, offsets, fold_case=True)
        at, hashes = words.windows(found, length)
        ends = np.searchsorted(at, found.first)
        for i in range(len(offsets) - 1):
            own = hashes[ends[i]:ends[i + 1]]
            if not len(own) and found.first[i + 1] > found.first[i]:
                own = words.sequence_hash(found.hash[found.first[i]:found.first[i + 1]])
            own = np.sort(own)
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin, empty bins filled by densification."""
    bins = (shingles >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    filled = bins[first]
    source = filled[_ORDER[:, filled].argmin(axis=1)]
    source[filled] = filled
    out = np.empty(BINS, np.uint64)
    out[filled] = shingles[first]
    return out[source]


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for every band of a signature (documents x bands)."""
    banded = signatures.reshape(len(signatures), -1, BAND_BINS)
    keys = np.zeros(banded.shape[:2], np.uint64)
    for i in range(BAND_BINS):
        keys = words.mix(keys * np.uint64(31) + banded[:, :, i])
    return words.mix(keys + np.arange(keys.shape[1], dtype=np.uint64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> (id, n_shingles, set_key, bands)."""
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            with np.errstate(over="ignore"):
                keys.append(int(words.mix(np.array([np.bitwise_xor.reduce(words.mix(shingles)) + shingles.sum(dtype=np.uint64)
                                                    + np.uint64(len(shingles))]))[0].view(np.int64)) if len(shingles) else None)
            if len(shingles):
                signatures.append(signature(shingles))
        bands = band_keys(np.array(signatures)).view(np.int64) if signatures else np.zeros((0, BINS // BAND_BINS), np.int64)
        counts = np.array([bands.shape[1] if n else 0 for n in sizes], np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(bands.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists],
            ["id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> (id, shingles)."""
    for batch in batches:
        start = 0
        for _, end, data, offsets in words.text_chunks(batch.column(1)):
            sets = [*shingle_sets(batch.column(1).slice(start, end - start))]
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], ["id", "shingles"])
            start = end


def stars(members: DataFrame) -> DataFrame:
    """Who meets which hub, among distinct shingle sets (node, n_shingles, bands).

    Returns distinct (hub, hub_shingles, node, n_shingles).  Two sets that
    share a bucket share its hub, or one of them is the hub.
    """
    buckets = members.where("node is not null").select("node", "n_shingles", F.explode("bands").alias("bucket"))
    end = F.struct("node", "n_shingles")
    shared = cluster.stored(buckets.groupBy("bucket").agg(F.min(end).alias("low"), F.max(end).alias("high")).where("low <> high")
                            .select("bucket", F.when(F.col("bucket") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("hub")))
    return (buckets.join(shared, "bucket").where("node <> hub.node")
            .select(F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("hub_shingles"), "node", "n_shingles").distinct())


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets (sets x sets)."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    times = np.diff(np.append(first, len(values)))
    column = np.repeat(np.arange(len(first)), times)
    # shingles of few sets are counted pair by pair, the others by matrix products
    few = np.repeat(times <= 8, times)
    out = np.zeros(n * n, np.int64)
    own, at = owner[few], column[few]
    for step in range(1, 8):
        same = at[step:] == at[:-step]
        out += np.bincount(own[:-step][same] * n + own[step:][same], minlength=n * n)
    out = out.reshape(n, n)
    out += out.T
    own, at = owner[~few], np.unique(column[~few], return_inverse=True)[1]
    for start in range(0, int(at.max(initial=-1)) + 1, 4096):
        begin, end = np.searchsorted(at, (start, start + 4096))
        has = np.zeros((n, 4096), np.float32)
        has[own[begin:end], at[begin:end] - start] = 1
        out += (has @ has.T).astype(np.int64)
    return out


def _link_all(table: pa.Table) -> pa.Table:
    """(node, shingles) -> (a, b): every node with the first one it is linked to, directly or over others."""
    sets = [s.values.to_numpy() for s in table.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    common = common_shingles(sets)
    linked = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    low = np.arange(len(sets))
    while True:
        lower = np.where(linked, low, len(sets)).min(axis=1)
        if (lower == low).all():
            break
        low = lower
    far = np.flatnonzero(low != np.arange(len(sets)))
    nodes = table.column("node")
    return pa.table({"a": nodes.take(pa.array(low[far])), "b": nodes.take(pa.array(far))})


def remaining_links(met: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between members of one star that are in different groups.

    Takes the stars, the groups (node, component) found so far and the shingle
    sets (id, shingles).  Members in the hub's group need no comparison with
    each other.  Large stars are dealt into blocks, and every two blocks are
    compared by a task of their own, so no task grows with the star.
    """
    own = F.coalesce("component", "node")
    members = (met.join(groups, "node", "left").select("hub", "node", "n_shingles", own.alias("group"))
               .join(groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group")), "hub", "left")
               .withColumn("near", F.col("group") == F.coalesce("hub_group", "hub")))
    members = cluster.stored(members.select("hub", "node", "n_shingles", "group", "near"))

    def blocks(side):
        return F.ceil(F.greatest(F.count_if(side) / BLOCK_SETS,
                                 F.coalesce(F.sum(F.when(side, F.col("n_shingles"))), F.lit(0)) / BLOCK_SHINGLES))

    split = (members.groupBy("hub").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                        blocks(~F.col("near")).alias("far_blocks"), blocks(F.col("near")).alias("near_blocks"))
             .where("low <> high").select("hub", "far_blocks", "near_blocks"))
    dealt = F.xxhash64("node")
    block = (F.when(F.col("near"), F.col("far_blocks") + F.pmod(dealt, "near_blocks"))
             .otherwise(F.pmod(dealt, "far_blocks")))
    every = F.col("far_blocks") + F.col("near_blocks")
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("near"), F.col("far_blocks")).otherwise(every) - 1)
    tasks = (members.join(split, "hub").select("hub", "node", block.alias("block"), every.alias("every"), F.explode(others).alias("other"))
             .where("block <> other or every = 1")
             .select("hub", "node", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    id_type = met.schema["node"].dataType.simpleString()
    return (tasks.join(sets.withColumnRenamed("id", "node"), "node").groupBy("hub", "one", "two")
            .applyInArrow(_link_all, f"a {id_type}, b {id_type}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more.

    Returns one row per document: the id column, n_shingles, component_id (the
    smallest id reachable over links, its own included) and kept (whether it
    is that one).  A null text, or one without words, has no shingle and links
    with nothing; rows with equal shingle sets always link, repeated ids
    included; a null id belongs to the group of its text; an empty table gives
    an empty table; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    described = cluster.stored(rows.mapInArrow(_describe, f"id {id_type}, n_shingles long, set_key long, bands array<long>"))
    # documents with equal sets are one node, named by their key
    nodes = cluster.stored(described.where("set_key is not null").groupBy("set_key")
                           .agg(F.min("id").alias("first_id"), F.min("n_shingles").alias("n_shingles")))
    one_each = (described.where("set_key is not null").select("id", "set_key", "bands", "n_shingles")
                .join(nodes.select("set_key", F.col("first_id").alias("id")), ["set_key", "id"], "left_semi")
                .select(F.col("id").alias("node"), "n_shingles", "bands"))
    met = cluster.stored(stars(one_each))
    # sizes alone can rule out the similarity
    pairs = cluster.stored(
        met.where(F.least("n_shingles", "hub_shingles") >= SIMILARITY * F.greatest("n_shingles", "hub_shingles"))
        .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct())
    ends = met.select(F.col("hub").alias("id")).union(met.select("node")).distinct()
    bits = cluster.stored(cluster.bitmap(ends, "id"))
    sets = cluster.stored(cluster.maybe_in(rows, F.col("id"), bits, "wanted").where("wanted").select("id", "text")
                          .mapInArrow(_sets, f"id {id_type}, shingles array<long>"))
    common = F.size(F.array_intersect("left", "right"))
    links = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
             .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
             .where(100 * common >= 75 * (F.size("left") + F.size("right") - common)).select("a", "b"))
    groups = cluster.components(links)
    more = cluster.stored(remaining_links(met, groups, sets))
    if not more.isEmpty():
        groups = cluster.components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = nodes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    found = F.coalesce("component_id", "id")
    return (described.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", found.alias("component_id"),
                    F.col("id").eqNullSafe(found).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every near-duplicate group, all columns unchanged.

    Only documents that may be dropped are shuffled."""
    dropped = cluster.stored(near_duplicates(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("id")).distinct())
    bits = cluster.stored(cluster.bitmap(dropped, "id"))
    rows = cluster.maybe_in(docs.select(F.struct("*").alias("row")), F.col(f"row.{id_col}"), bits, "doubtful")
    checked = rows.where("doubtful").join(dropped, F.col(f"row.{id_col}") == F.col("id"), "left_anti")
    return rows.where("not doubtful").select("row.*").unionByName(checked.select("row.*"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
