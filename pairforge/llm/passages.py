"""Removal of word passages that occur more than once in a corpus.

A passage can repeat only if its parts do, so windows are tested level by
level: short ones first, then twice as long, until the full length.  On the
short levels one window stands for its surroundings, the one with the smallest
hash, which two equal passages always choose alike; a bitmap of bounded size
tells the next level which of them repeat.  Only windows that survive every
level are compared at full length.  They travel as sorted hashes, each once
per block of text, so a passage that fills a third of the corpus sends no more
than one hash from each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm import cluster, words

PASSAGE_WORDS = 35
SHORTEST_WORDS = 8        # no level is shorter
FILTER_BLOCKS = 2048      # 4 KiB of bitmap each
BLOCK_BYTES = 1 << 21     # text compared as one block


def levels(passage_words: int) -> list[int]:
    """Window lengths below the passage length, each about twice the last."""
    out, length = [], -(-passage_words // 2)
    while length >= SHORTEST_WORDS:
        out.append(length)
        length = -(-length // 2)
    return out[::-1]


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest of every `width` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _bits(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return hashes % np.uint64(blocks * cluster.BLOCK_BITS)


class Filters:
    """Bitmaps of the repeated windows of each level done so far."""

    def __init__(self, passage_words: int):
        self.passage_words, self.done = passage_words, []

    def surviving(self, found: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """Full-length windows (first word, hash) whose parts repeat."""
        at, hashes = words.windows(found, self.passage_words)
        alive = np.ones(len(at), bool)
        for length, bitmap in self.done:
            least = self.least(found, at, length)[0]
            bit = _bits(least, len(bitmap) * 8 // cluster.BLOCK_BITS)
            alive &= bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
        return at[alive], hashes[alive]

    def least(self, found: words.Words, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each full-length window its smallest part of `length` words;
        and the hashes of all such parts, by first word."""
        parts = words.range_windows(found, length)
        width = self.passage_words - length + 1
        return (_slide(parts, width, np.minimum)[at] if len(at) else np.zeros(0, np.uint64)), parts


def _representatives(found: words.Words, filters: Filters, length: int) -> np.ndarray:
    """Hashes of the parts that stand for some surviving window, once for each
    place where they occur."""
    at, _ = filters.surviving(found)
    if not len(at):
        return np.zeros(0, np.uint64)
    least, parts = filters.least(found, at, length)
    width = filters.passage_words - length + 1
    highest = np.zeros(len(parts) + width - 1, np.uint64)   # by first word of the window, shifted by width - 1
    highest[at + width - 1] = least
    highest = _slide(np.concatenate((highest, np.zeros(width - 1, np.uint64))), width, np.maximum)[:len(parts)]
    return parts[parts == highest]


def _level(texts: DataFrame, filters: Filters, length: int) -> np.ndarray:
    """Bitmap of the representatives of this length that occur twice."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in words.text_chunks(batch.column(0)):
                values, counts = np.unique(_representatives(words.split_words(data, offsets), shared.value, length), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["part", "n"])

    bit = F.expr(f"part & {FILTER_BLOCKS * cluster.BLOCK_BITS - 1}")
    repeated = (texts.mapInArrow(represent, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).where("n > 1")
                .select(F.floor(bit / cluster.BLOCK_BITS).alias("block"), (bit % cluster.BLOCK_BITS).alias("bit"))
                .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = np.zeros((FILTER_BLOCKS, cluster.BLOCK_BITS // 8), np.uint8)
    for row in repeated.toLocalIterator():  # at most FILTER_BLOCKS rows of 4 KiB
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _clean(data: np.ndarray, found: words.Words, doc: int, repeated: np.ndarray | None) -> tuple[int, int, str]:
    """Words of a document, words removed, and the kept ones joined."""
    a, b = found.first[doc], found.first[doc + 1]
    keep = np.ones(b - a, bool) if repeated is None else ~repeated[a:b]
    start, end = found.start[a:b][keep], found.end[a:b][keep]
    if not len(start):
        return int(b - a), int(b - a), ""
    mask = np.zeros(end[-1] - start[0] + 1, np.int8)
    np.add.at(mask, start - start[0], 1)
    np.add.at(mask, end - start[0], -1)
    inside = np.cumsum(mask[:-1]).astype(bool)
    text = data[start[0]:end[-1]].copy()
    text[end[:-1] - start[0]] = 0x20
    inside[end[:-1] - start[0]] = True
    return int(b - a), int((~keep).sum()), text[inside].tobytes().decode("utf-8", "replace")


_DOC = "n_words long, n_removed long, kept_text string"


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word that lies in a passage found elsewhere.

    A passage is a run of `passage_words` words of one document that also
    starts at another place, in the same document or another.  All its
    occurrences go.  Returns one row per document: the id column, n_words,
    n_removed and kept_text, the other words joined by single spaces.  A null
    or short text loses nothing; repeated rows are copies of each other; ids
    may be null or repeat; an empty table gives an empty table; other columns
    are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType
    filters = Filters(passage_words)
    for length in levels(passage_words):
        filters.done.append((length, _level(rows.select("text"), filters, length)))
    shared = spark.sparkContext.broadcast(filters)
    merges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def local_hashes(found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = shared.value.surviving(found)
        values, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return at, values, np.stack((place, counts[place])) if len(at) else np.zeros((2, 0), np.int64)

    def separate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in words.text_chunks(batch.column(1), BLOCK_BYTES):
                found = words.split_words(data, offsets)
                at, values, place = local_hashes(found)
                suspect = np.zeros(end - row, bool)
                suspect[np.searchsorted(found.first, at, "right") - 1] = True
                # the windows of a block are those of its suspect documents alone
                ids, texts = batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row)
                clear = np.flatnonzero(~suspect)
                done = [_clean(data, found, i, None) for i in clear]
                twice = np.zeros(len(values), bool)
                if len(values):
                    twice[place[0]] = place[1] > 1
                block = uuid.uuid4().hex
                edges = np.searchsorted(values, (np.arange(1, merges, dtype=np.uint64) * np.uint64((1 << 64) // merges)))
                yield pa.RecordBatch.from_pylist([
                    {"block": None, "ids": ids.take(pa.array(clear)).to_pylist(), "texts": None, "hashes": None, "twice": None,
                     "done": [dict(zip(("n_words", "n_removed", "kept_text"), d)) for d in done]},
                    {"block": block, "ids": ids.filter(pa.array(suspect)).to_pylist(), "texts": texts.filter(pa.array(suspect)).to_pylist(),
                     "hashes": [v.tobytes() for v in np.split(values, edges)], "twice": [v.tobytes() for v in np.split(twice, edges)],
                     "done": None}], schema=target)

    schema = (f"block string, ids array<{id_type.simpleString()}>, texts array<string>, hashes array<binary>, "
              f"twice array<binary>, done array<struct<{_DOC.replace(' ', ':').replace(',:', ',')}>>")
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    target = to_arrow_schema(StructType.fromDDL(schema))
    blocks = cluster.stored(rows.mapInArrow(separate, schema))

    def merge(group: pa.Table) -> pa.Table:
        """Which hashes of a slice occur in two blocks, or twice in one."""
        parts = [np.frombuffer(h.as_py(), np.uint64) for h in group["hashes"]]
        values = np.concatenate(parts)
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        repeated = np.frombuffer(b"".join(t.as_py() for t in group["twice"]), bool).copy()
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        ends = np.cumsum([len(p) for p in parts])[:-1]
        return pa.table({"block": group["block"], "slice": group["slice"],
                         "flags": pa.array([np.packbits(f).tobytes() for f in np.split(repeated, ends)], pa.binary())})

    hashed = (blocks.where("block is not null").select("block", F.posexplode(F.arrays_zip("hashes", "twice")).alias("slice", "part"))
              .select("block", "slice", "part.hashes", "part.twice").where("length(hashes) > 0"))
    flags = (hashed.groupBy("slice").applyInArrow(merge, "block string, slice int, flags binary")
             .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slice", "flags"))).alias("flags")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, hashes, flags in zip(*(batch.column(i) for i in range(4))):
                texts, hashes = texts.values, hashes.as_py()
                at_slice = {f["slice"]: f["flags"] for f in flags.as_py() or ()}
                repeated = [np.unpackbits(np.frombuffer(at_slice[i], np.uint8), count=len(h) // 8)
                            for i, h in enumerate(hashes) if h]
                known = np.frombuffer(b"".join(hashes), np.uint64)[np.concatenate(repeated).astype(bool)] if repeated else np.zeros(0, np.uint64)
                rows = []
                for _, _, data, offsets in words.text_chunks(texts):
                    found = words.split_words(data, offsets)
                    at, values = words.windows(found, passage_words)
                    place = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
                    at = at[known[place] == values] if len(known) else at[:0]
                    cover = np.zeros(len(found.start) + 1, np.int32)
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + passage_words, -1)
                    covered = np.cumsum(cover)[:-1] > 0
                    rows += [_clean(data, found, i, covered) for i in range(len(offsets) - 1)]
                n_words, removed, kept = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    cleaned = (blocks.where("size(texts) > 0").join(flags, "block", "left").select("ids", "texts", "hashes", "flags")
               .mapInArrow(remove, f"id {id_type.simpleString()}, {_DOC}"))
    clear = blocks.where("done is not null").select(F.explode(F.arrays_zip("ids", "done")).alias("d")).select(
        F.col("d.ids").alias("id"), "d.done.*")
    return clear.unionByName(cleaned).withColumnRenamed("id", id_col)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words."""
    return (remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
