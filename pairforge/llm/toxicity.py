"""Toxicity scores from a linear-chain conditional random field.

The field tags each word as toxic or not.  It reads the word itself, its
beginnings and the words beside it, all hashed into one table of weights, and
how tags follow each other.  Forward-backward passes give every word its
marginal probability of being toxic; a document's score combines those of its
words, and the words above one half are its offending spans.

Documents are labelled as wholes, so the labelled words are found first: the
words or word beginnings which, one after the other, explain the most toxic
documents not yet explained and hardly occur in clean ones, and those which
occur in so many toxic ones that it can't be chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm import words
from pairforge.llm.language import held_out
from pairforge.operators.topk import top_k_per_group

SAMPLE_DOCUMENTS = 2000   # labelled documents of each class, at most
FEATURE_BITS = 18
PREFIXES = (4, 5, 6)      # bytes of a word's beginning
RUN = 64                  # words tagged as one chain
PARTS = 5                 # of the training runs, one for each step in turn
DOUBT = 0.25              # words less likely toxic do not add up
LEAST_EXPLAINED = 3       # toxic documents a labelled feature must explain
CHANCE = 0.001            # expected number of features labelled by chance


class Field(NamedTuple):
    weights: np.ndarray      # of the toxic tag, by feature
    transitions: np.ndarray  # [tag, next tag]
    start: np.ndarray        # [first tag]


def features(found: words.Words) -> np.ndarray:
    """Feature numbers of each word: itself, its beginnings, its neighbours."""
    own = [found.hash]
    for size in PREFIXES:
        own.append(words.prefix_hash(found, size))
    left, right = np.zeros_like(found.hash), np.zeros_like(found.hash)
    left[1:], right[:-1] = found.hash[:-1], found.hash[1:]
    left[found.first[:-1][found.first[:-1] < len(left)]] = 0
    right[found.first[1:][found.first[1:] > 0] - 1] = 0
    columns = [*own, left, right]
    return np.stack([words.mix(c + np.uint64(i)) >> np.uint64(64 - FEATURE_BITS) for i, c in enumerate(columns)], axis=1).astype(np.int64)


def runs(first: np.ndarray) -> np.ndarray:
    """Words of each document in runs of RUN, given each one's first word;
    missing ones are -1."""
    counts = np.diff(first)
    pieces = -(-counts // RUN)
    doc = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = (first[:-1][doc] + nth * RUN)[:, None] + np.arange(RUN)
    return np.where(at < first[1:][doc][:, None], at, -1)


def marginals(field: Field, scores: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag at each place, and of each pair of tags.

    scores: runs x RUN, of the toxic tag; places from `length` on are void.
    The pair probabilities are summed over all runs.
    """
    n, steps = scores.shape
    emit = np.stack((np.zeros_like(scores), scores), axis=2)
    emit = np.exp(emit - emit.max(axis=2, keepdims=True))
    move = np.exp(field.transitions)
    ahead, back = np.empty((steps, n, 2)), np.ones((steps, n, 2))
    now = np.exp(field.start) * emit[:, 0]
    ahead[0] = now / now.sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[t - 1] @ move) * emit[:, t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (back[t + 1] * emit[:, t + 1]) @ move.T
        inside = (t + 1 < length)[:, None]
        back[t] = np.where(inside, now / now.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    toxic = (both[:, :, 1] / both.sum(axis=2)).T
    pairs = np.zeros((2, 2))
    for t in range(1, steps):
        joint = ahead[t - 1][:, :, None] * move * (emit[:, t] * back[t])[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True))[t < length].sum(axis=0)
    return toxic, pairs


def one_of_copies(hashes: np.ndarray, first: np.ndarray, draws: int = 4) -> np.ndarray:
    """Which documents are the first of their near-copies, judged by the
    smallest hashes of their word pairs.  Documents under two words are not."""
    pairs = hashes[:-1] * np.uint64(31) + hashes[1:]
    starts, ends = first[:-1], first[1:] - 1  # of each document's pairs
    own = np.flatnonzero(ends > starts)
    kept = np.zeros(len(starts), bool)
    kept[own] = True
    edges = np.stack((starts[own], ends[own]), axis=1).ravel()
    for i in range(draws if len(own) else 0):
        drawn = np.append(words.mix(pairs ^ np.uint64(i)), np.uint64(0))
        lowest = np.minimum.reduceat(drawn, edges)[::2]
        again = np.ones(len(own), bool)
        again[np.unique(lowest, return_index=True)[1]] = False
        kept[own[again]] = False
    return kept


def labelled_words(names: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words to label as toxic, given the documents' labels.

    names: for each word the hashes of itself and its beginnings.
    """
    doc = np.repeat(np.arange(len(toxic)), np.diff(first))
    number, features, owners, size = np.empty(names.shape, np.int32), [], [], 0
    for k, column in enumerate(names.T):  # one at a time: the sorts are the largest arrays
        values, own = np.unique(column, return_inverse=True)
        number[:, k] = own + size
        pairs = np.unique(own * len(toxic) + doc)
        feature, owner = pairs // max(len(toxic), 1), pairs % max(len(toxic), 1)
        clean = np.bincount(feature[~toxic[owner]], minlength=len(values))
        hits = np.bincount(feature[toxic[owner]], minlength=len(values))
        use = toxic[owner] & (clean <= 0.02 * hits)[feature]
        features.append(feature[use] + size)
        owners.append(owner[use])
        size += len(values)
    feature, owner = np.concatenate(features), np.concatenate(owners)
    different = one_of_copies(names[:, 0], first)
    hits = np.bincount(feature[different[owner]], minlength=size)
    share = toxic[different].mean() if different.any() else 1.0
    chosen = share ** hits * size < CHANCE
    while len(feature):
        counts = np.bincount(feature, minlength=size)
        best = int(counts.argmax())
        if counts[best] < LEAST_EXPLAINED:
            break
        chosen[best] = True
        explained = np.zeros(len(toxic), bool)
        explained[owner[feature == best]] = True
        left = ~explained[owner]
        feature, owner = feature[left], owner[left]
    return chosen[number].any(axis=1) & toxic[doc]


def train(texts: list[str], toxic: list[bool], steps: int = 60) -> Field:
    """Fit the field to labelled documents by gradient ascent on its likelihood,
    reading all words of all texts."""
    field = Field(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)), np.array([0.0, -2.0]))
    if not any(toxic):
        return field._replace(start=np.array([0.0, -12.0]), transitions=np.array([[0.0, -12.0], [0.0, -12.0]]))
    names, numbers, counts = [], [], [[0]]
    for _, _, data, offsets in words.text_chunks(pa.array(texts, pa.string())):
        found = words.split_words(data, offsets, fold_case=True)
        names.append(np.stack([found.hash, *(words.prefix_hash(found, size) for size in PREFIXES)], axis=1))
        numbers.append(features(found).astype(np.int32))
        counts.append(np.diff(found.first))
    first, numbers = np.cumsum(np.concatenate(counts)), np.concatenate(numbers)
    label = labelled_words(np.concatenate(names), first, np.array(toxic, bool))
    at = runs(first)
    if not len(at):
        return field
    at = np.random.Generator(np.random.PCG64(1)).permutation(at)
    weights, moves, start = field
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8), np.full_like(start, 1e-8)]
    parts = []
    for part in np.array_split(at, min(PARTS, len(at))):
        real = part >= 0
        truth = (label[part] & real).astype(float)
        both = real[:, 1:]
        told = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], float)
        parts.append((real, numbers[part], truth, told))
    for step in range(steps):  # each step sees one part, in turn
        real, seen, truth, told = parts[step % len(parts)]
        guess, pairs = marginals(Field(weights, moves, start), np.where(real, weights[seen].sum(axis=2), 0.0), real.sum(axis=1))
        miss = (truth - guess)[real]
        slopes = [np.bincount(seen[real].ravel(), np.repeat(miss, seen.shape[2]), len(weights)) - 0.01 * weights,
                  told - pairs - 0.01 * moves,
                  np.array([1, -1]) * (guess[:, 0] - truth[:, 0]).sum() - 0.01 * start]
        for value, slope, square in zip((weights, moves, start), slopes, squares):
            square += slope * slope
            value += 0.5 * slope / np.sqrt(square)
    return Field(weights, moves, start)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_documents: int = SAMPLE_DOCUMENTS) -> Field:
    """A field from a bounded sample of labelled documents.

    Of each class the `sample_documents` labels with the smallest hashes are
    used, with their whole texts.  Other columns are ignored.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(label_col).alias("label")))
    few = top_k_per_group(known, "label", [F.xxhash64("id"), "id"], sample_documents, "id").select("id", "label")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    sample = (texts.join(F.broadcast(few), "id")  # at most 2 x sample_documents rows
              .select("id", "label", "text")
              .dropDuplicates(["text"]))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            toxic += [y == 1 for y in batch.column(1).to_pylist()]
            texts += batch.column(2).to_pylist()
        field = train(texts, toxic)
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in field], list(Field._fields))

    # the sample is small enough for one task, and the driver gets the weights alone
    one = (sample.select(F.col("id").cast("string").alias("id"), F.col("label").cast("int").alias("label"), "text")
           .repartition(1).sortWithinPartitions("id", "text")
           .mapInArrow(fit, "weights binary, transitions binary, start binary").first())
    if one is None:
        return train([], [])
    weights, transitions, start = (np.frombuffer(part) for part in one)
    return Field(weights, transitions.reshape(2, 2), start)


def score(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns the other columns of docs with toxicity (0 to 1) and toxic_spans,
    the character offsets (start, end) of words more likely toxic than not.
    A null text, or one without words, scores 0.  Columns of docs with these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_spans", text_col)]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text_col}`"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            scores, spans = [], []
            for _, _, data, offsets in words.text_chunks(batch.column(len(kept))):
                found = words.split_words(data, offsets, fold_case=True)
                at = runs(found.first)
                likely = np.zeros(len(found.hash))
                if len(at):
                    real = at >= 0
                    emission = field.weights[features(found)].sum(axis=1)
                    likely[at[real]] = marginals(field, np.where(real, emission[at], 0.0), real.sum(axis=1))[0][real]
                clean = np.log1p(-np.where(likely > DOUBT, np.minimum(likely, 1 - 1e-9), 0.0))
                clean = np.concatenate(([0.0], np.cumsum(clean)))
                most = np.maximum.reduceat(np.append(likely, 0.0), found.first[:-1]) * (np.diff(found.first) > 0)
                scores.append(np.maximum(most, -np.expm1(clean[found.first[1:]] - clean[found.first[:-1]])))
                chars = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
                hit = np.flatnonzero(likely > 0.5)
                own = np.searchsorted(found.first, hit, "right") - 1
                ends = np.searchsorted(own, np.arange(len(offsets)))
                place = [{"start": int(chars[found.start[i]] - chars[offsets[d]]), "end": int(chars[found.end[i]] - chars[offsets[d]])}
                         for i, d in zip(hit, own)]
                spans += [place[a:b] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.clip(np.concatenate([np.zeros(0), *scores]), 0, 1)), pa.array(spans, span)],
                [*kept, "toxicity", "toxic_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return docs.mapInArrow(tag, f"{schema}{', ' * bool(kept)}toxicity double, toxic_spans array<struct<start:bigint,end:bigint>>")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score(docs, learn(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
