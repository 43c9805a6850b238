"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into full windows and one remainder each.  How many
remainders there are of every length is a table of at most `window` rows, so
the packing itself is solved on those counts: the minimum-bin-slack rule takes
the largest remaining length and finds, by subset-sum dynamic programming on a
bitset, the multiset of lengths that fills the window closest to its capacity.
Each such pattern is used as often as the counts allow.  Documents then find
their sequence and offset from their rank among the pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm import cluster

WINDOW = 2048
END_OF_DOCUMENT = 1

# How byte-level BPE parts a text before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


def byte_pair_encoder(spec: bytes):
    """A function text -> array of ids for a byte-level BPE tokenizer file.

    The ids are those of the file's own library: a text is first parted at the
    file's added tokens, which have ids of their own.  Where no two white-space
    characters meet, a pattern without look-ahead parts the text alike and runs
    much faster.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(spec)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}

    @cache
    def encoding(spaced: bool) -> tiktoken.Encoding:
        rest = r"|\s+(?!\S)|\s+" if spaced else r"|\s+"
        return tiktoken.Encoding(f"spaced-{spaced}", pat_str=_WORDS + rest, mergeable_ranks=ranks, special_tokens=added)

    two_spaces = re.compile(r"\s\s")

    def encode(text: str) -> list[int]:
        parts = encoding(two_spaces.search(text) is not None)
        return parts.encode(text, allowed_special="all") if any(t in text for t in added) else parts.encode_ordinary(text)

    return encode


def pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           window: int = WINDOW, end_id: int = END_OF_DOCUMENT, keep_tokens: bool = False) -> DataFrame:
    """Token ids of every document, followed by end_id, cut into windows.

    Returns (id, start, length, ids_crc32, doc_tokens) and, if asked for,
    `tokens`, the ids as little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_file, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = ["id", "start", "length", "ids_crc32", "doc_tokens"] + ["tokens"] * keep_tokens
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * keep_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(spec.value)
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), window):
                    raw = ids[start:start + window].tobytes()
                    at.append(i)
                    rows.append((start, len(raw) // 4, zlib.crc32(raw), len(ids)) + (raw,) * keep_tokens)
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))], fields)

    schema = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens binary" * keep_tokens
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, each at most as often as counted, whose sum is
    the largest possible up to the capacity."""
    reachable, steps, keep = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left > 0:
            times = min(times, left)
            left -= times
            steps.append((length, times, reachable))
            reachable |= reachable << length * times & keep
            times *= 2
        if reachable >> capacity & 1:
            break
    total, used = reachable.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


def fill_patterns(counts: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Patterns (length -> pieces) and how many sequences follow each, using
    up all counted pieces.  The work depends on the number of lengths only."""
    counts, out = dict(counts), []
    while counts:
        largest = max(counts)
        rest = counts | {largest: counts[largest] - 1}
        pattern = fullest({k: n for k, n in rest.items() if n}, window - largest)
        pattern[largest] = pattern.get(largest, 0) + 1
        times = min(counts[k] // n for k, n in pattern.items())
        out.append((pattern, times))
        for k, n in pattern.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return out


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, keep_tokens: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most `window` tokens.

    Returns one row per piece: the id column, start, length, ids_crc32,
    doc_tokens, sequence_id, offset and, if asked for, tokens.  A null or
    empty text is its end token alone; rows that repeat an id are packed like
    others; an empty table gives an empty table; other columns are ignored.
    """
    cut = cluster.stored(pieces(docs, tokenizer_file, id_col, text_col, window, keep_tokens=keep_tokens))
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in fill_patterns(counts, window):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            places.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    table = docs.sparkSession.createDataFrame(
        places, "length long, first long, until long, each long, sequence long, at long")
    nth = F.col("rank") - F.col("first")
    return (cluster.ranked(cut, "length", ["id", "start"], "rank")
            .join(F.broadcast(table), "length").where("rank >= first and rank < until")
            .select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
                    *["tokens"] * keep_tokens))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement of all documents in sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
