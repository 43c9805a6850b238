"""Ranked lexical search with a length-stratified index.

A document's score depends on its length only through an integer normaliser m.
The index keeps documents of equal m together in strata; inside a stratum the
postings of a term are ordered by how often the term occurs (tf), so an impact
is computed once for each tf and the first posting of a term bounds all others.
Each task adds up these bounds for every stratum it holds, visits strata from
the highest bound down, and passes over a stratum for all items whose k-th
score so far is out of its reach.

    m      = 25 + (75 * terms of the document * documents) div terms of all documents
    weight = floor(1000 * ln((2 * documents + 2) / (2 * documents with the term + 1)))
    score  = sum of weight * ((10**9 * tf) div (1000 * tf + 8 * m))

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm import cluster, words
from pairforge.operators.topk import top_k_per_group

SEPARATORS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])  # letters, digits and all beyond ASCII are kept
SEGMENT_POSTINGS = 1 << 20  # postings gathered before strata are written
STRATUM_DOCS = 4096         # more documents of equal m make another stratum
ITEMS_PER_BLOCK = 1000      # items searched at once
EXPANDED = 1 << 20          # posting-item pairs added up at once
NO_ID = -1 << 63            # stands for a missing id inside the index

INDEX = pa.schema([("m", pa.int64()), ("ids", pa.binary()), ("terms", pa.binary()), ("term_docs", pa.binary()),
                   ("tf", pa.binary()), ("doc", pa.binary())])


class Postings(NamedTuple):
    term: np.ndarray  # unsigned 64-bit hash
    doc: np.ndarray   # place of the document
    tf: np.ndarray    # occurrences of the term in it


class Index(NamedTuple):
    strata: DataFrame
    documents: int  # with at least one term


def _postings(text: pa.Array) -> Iterator[tuple[int, np.ndarray, Postings]]:
    """(first row, terms of each document, postings by term and document) of
    runs of consecutive texts."""
    for row, _, data, offsets in words.text_chunks(text):
        found = words.split_words(data, offsets, fold_case=True, separators=SEPARATORS)
        length = np.diff(found.first)
        doc = np.repeat(np.arange(len(length), dtype=np.int32), length)
        order = np.argsort(found.hash, kind="stable")
        term, doc = found.hash[order], doc[order]
        new = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])]) if len(term) else np.zeros(0, int)
        yield row, length, Postings(term[new], doc[new], np.diff(np.r_[new, len(term)]).astype(np.int32))


def _sizes(docs: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and terms of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = every = 0
        for batch in batches:
            for _, _, data, offsets in words.text_chunks(batch["text"]):
                begins = ~SEPARATORS[data]
                follows = begins[:-1].copy()
                follows[offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))] - 1] = False
                begins[1:] &= ~follows
                until = np.concatenate(([0], np.cumsum(begins)))[offsets]
                some, every = some + np.count_nonzero(np.diff(until)), every + int(until[-1])
        yield pa.RecordBatch.from_arrays([pa.array([some]), pa.array([every])], ["documents", "terms"])

    return docs.select("text").mapInArrow(count, "documents long, terms long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()


def _strata(ids: np.ndarray, m: np.ndarray, postings: Postings) -> pa.RecordBatch:
    """One row for every STRATUM_DOCS documents of equal m."""
    by_m = np.argsort(m, kind="stable")
    ids, m = ids[by_m], m[by_m]
    first = np.searchsorted(m, m)
    stratum = np.cumsum(np.r_[False, (np.arange(len(m)) - first)[1:] % STRATUM_DOCS == 0]) if len(m) else first
    place = np.empty(len(m), np.int64)
    place[by_m] = np.arange(len(m))
    doc = place[postings.doc]
    order = np.lexsort((-postings.tf, postings.term, stratum[doc]))
    term, doc, tf = postings.term[order], doc[order], postings.tf[order]
    starts = np.searchsorted(stratum, np.arange(stratum[-1] + 2)) if len(m) else np.zeros(1, int)
    cuts = np.searchsorted(stratum[doc], np.arange(len(starts)))
    rows = []
    for a, b, p, q in zip(starts[:-1], starts[1:], cuts[:-1], cuts[1:]):
        here = term[p:q]
        new = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
        rows.append((int(m[a]), ids[a:b].tobytes(), here[new].tobytes(), np.diff(np.r_[new, q - p]).astype(np.int32).tobytes(),
                     tf[p:q].tobytes(), (doc[p:q] - a).astype(np.uint16).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX)], schema=INDEX)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index all terms of all documents, and store the index.

    Every row is a document of its own.  Null texts and texts without a term
    are no documents; rows without an id count in the statistics, but can't be
    found.  Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"), F.col(f"`{text_col}`").alias("text"))
    count, total = _sizes(docs)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, ms, parts, held, docs_held = [], [], [], 0, 0

        def flush():
            return _strata(np.concatenate(ids), np.concatenate(ms), Postings(*map(np.concatenate, zip(*parts))))

        for batch in batches:
            doc_ids = batch["id"].to_numpy(zero_copy_only=False)
            for row, length, postings in _postings(batch["text"]):
                some = np.flatnonzero(length)
                if not len(some):
                    continue
                at = np.cumsum(length > 0) - 1 + docs_held
                ids.append(doc_ids[row + some])
                ms.append(25 + 75 * length[some].astype(np.int64) * count // total)
                parts.append(postings._replace(doc=at[postings.doc]))
                held, docs_held = held + len(postings.doc), docs_held + len(some)
                if held >= SEGMENT_POSTINGS:
                    yield flush()
                    ids, ms, parts, held, docs_held = [], [], [], 0, 0
        if held:
            yield flush()

    schema = "m long, ids binary, terms binary, term_docs binary, tf binary, doc binary"
    return Index(cluster.stored(docs.mapInArrow(build, schema)), count)


class Items(NamedTuple):
    """Search items by term: items[first[t]:first[t + 1]] hold terms[t]."""

    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    count: int

    def of(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a given term and an item that holds it, as (place of
        the term in `term`, place in item and weight)."""
        degree = self.first[term + 1] - self.first[term]
        which = np.repeat(np.arange(len(term)), degree)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(degree) - degree - self.first[term], degree)


class _Stratum(NamedTuple):
    ids: np.ndarray
    term: np.ndarray    # place in Items.terms, for each posting of a sought term
    impact: np.ndarray
    doc: np.ndarray
    bound: np.ndarray   # highest score that each item can reach here


def _read(row: dict, items: Items) -> _Stratum | None:
    terms, term_docs = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["term_docs"], np.int32)
    at = np.minimum(np.searchsorted(items.terms, terms), len(items.terms) - 1)
    sought = items.terms[at] == terms
    if not sought.any():
        return None
    ends = np.cumsum(term_docs)
    counts = term_docs[sought]
    starts = np.cumsum(counts) - counts  # of each sought term among the postings kept
    kept = np.arange(counts.sum()) + np.repeat((ends - term_docs)[sought] - starts, counts)
    tfs, tf = np.unique(np.frombuffer(row["tf"], np.int32)[kept], return_inverse=True)
    tfs = tfs.astype(np.int64)
    impact = (10 ** 9 * tfs // (1000 * tfs + 8 * row["m"]))[tf]
    which, pair = items.of(at[sought])
    bound = np.zeros(items.count, np.int64)
    np.add.at(bound, items.item[pair], items.weight[pair] * impact[starts][which])
    return _Stratum(np.frombuffer(row["ids"], np.int64), np.repeat(at[sought], counts), impact,
                    np.frombuffer(row["doc"], np.uint16)[kept].astype(np.int64), bound)


def _scores(s: _Stratum, items: Items, active: np.ndarray) -> np.ndarray:
    """Scores of the active items (rows) in the documents of a stratum."""
    slot = np.full(items.count, -1)
    slot[active] = np.arange(len(active))
    scores = np.zeros(len(active) * len(s.ids), np.int64)
    work = np.cumsum(items.first[s.term + 1] - items.first[s.term])
    cuts = np.unique(np.r_[0, np.searchsorted(work, np.arange(EXPANDED, work[-1], EXPANDED)), len(work)])
    for a, b in zip(cuts[:-1], cuts[1:]):
        which, pair = items.of(s.term[a:b])
        row = slot[items.item[pair]]
        on = row >= 0
        which, pair = which[on] + a, pair[on]
        np.add.at(scores, row[on] * len(s.ids) + s.doc[which], items.weight[pair] * s.impact[which])
    scores = scores.reshape(len(active), -1)
    scores[:, s.ids == NO_ID] = 0
    return scores


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best documents of each item, best first."""
    order = np.lexsort((doc, -score, item))
    of = item[order]
    return order[np.arange(len(of)) - np.searchsorted(of, of) < k]


def _search(strata: DataFrame, items: Items, k: int) -> DataFrame:
    """The k best documents of each item in every task's part of the index."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, doc, score = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(items.count, np.int64)  # a score must reach this to count
        for batch in batches:
            here = [s for row in batch.to_pylist() if (s := _read(row, items))]
            for s in sorted(here, key=lambda s: -s.bound.max()):
                active = np.flatnonzero(s.bound >= least)
                if not len(active):
                    continue
                scores = _scores(s, items, active)
                row, at = np.nonzero(scores >= least[active, None])
                item, doc, score = np.r_[item, active[row]], np.r_[doc, s.ids[at]], np.r_[score, scores[row, at]]
                best = _best(item, doc, score, k)
                item, doc, score = item[best], doc[best], score[best]
                last = np.flatnonzero(np.r_[item[1:] != item[:-1], True]) if len(item) else np.zeros(0, int)
                full = last[np.diff(np.r_[-1, last]) == k]
                least[item[full]] = score[full]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])

    return strata.mapInArrow(search, "item long, doc_id long, score long")


def _document_counts(strata: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the given terms, which are in order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for here, docs in zip(batch["terms"], batch["term_docs"]):
                here = np.frombuffer(here.as_py(), np.uint64)
                at = np.minimum(np.searchsorted(terms, here), len(terms) - 1)
                sought = terms[at] == here
                total[at[sought]] += np.frombuffer(docs.as_py(), np.int32)[sought]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    found = (strata.select("terms", "term_docs").mapInArrow(count, "term long, docs long")
             .groupBy("term").agg(F.sum("docs").alias("docs")).toPandas())
    counts = np.zeros(len(terms), np.int64)
    counts[found["term"]] = found["docs"]
    return counts


def search(index: Index, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text",
           items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The k documents with the highest scores above 0 for each item.

    Returns the id column of the items, rank (from 1; equal scores by
    ascending doc_id), doc_id and score.  Repeated terms of an item count each
    time.  Items are searched in blocks, each of which passes over the index
    once; only a block's terms leave the executors.  Items that are equal in
    id and text count once; a null text or an empty index finds nothing.
    """
    asked = cluster.stored(items.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
                           .where("text is not null").distinct())
    blocks = max(1, math.ceil(asked.count() / items_per_block))
    block_of = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        table = asked.where(block_of == block).toArrow().combine_chunks()
        ids = table["id"].to_pylist()
        parts = [p._replace(doc=p.doc + row) for row, _, p in _postings(table["text"])]
        if not sum(len(p.doc) for p in parts):
            continue
        asked_for = Postings(*map(np.concatenate, zip(*parts)))
        terms, at = np.unique(asked_for.term, return_inverse=True)
        docs = _document_counts(index.strata, terms)
        weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * int(n) + 1))) for n in docs])
        order = np.argsort(at, kind="stable")
        by_term = Items(terms, np.searchsorted(at[order], np.arange(len(terms) + 1)), asked_for.doc[order].astype(np.int64),
                        (weight[at] * asked_for.tf)[order], len(ids))
        best = cluster.stored(_search(index.strata, by_term, k))
        ranked = top_k_per_group(best, "item", [F.col("score").desc(), "doc_id"], k, "doc_id")
        names = items.sparkSession.createDataFrame(list(enumerate(ids)), f"item long, id {asked.schema['id'].dataType.simpleString()}")
        found.append(ranked.join(F.broadcast(names), "item").select(F.col("id").alias(id_col), "rank", "doc_id", "score"))
    if not found:
        return asked.select(F.col("id").alias(id_col), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find test passages
    in training text."""
    index = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
