"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text stands for each language.  Parsing a text
against it takes, again and again, the longest piece that occurs in the
labelled text; the fewer such phrases a text needs per letter, the closer it
is to the language.  The automata are laid out as dense transition tables, so
many stretches of text are parsed side by side, one letter each per step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 64      # labelled documents read for each language, at most
SAMPLE_CHARS = 40_000      # no more documents are read once they have so many characters
SYMBOLS = 64               # columns of a transition table
GAP, LETTERS, DIGITS, PAD = 0, 46, 47, 63  # between words, last letter, first of 16 digits, after the end
OTHER = 255                # a letter outside the alphabet, written as the digits of its code point
STRETCH = 256              # letters parsed in one go; a phrase ends with its stretch
_RESTART = np.uint32(1 << 31)


class LanguageModel(NamedTuple):
    languages: list[str]
    alphabet: str              # letters with a column of their own
    tables: list[np.ndarray]   # per language: states x SYMBOLS, next state


@lru_cache(maxsize=2)
def _symbol_of(alphabet: str) -> np.ndarray:
    """Column of every code point."""
    table = np.fromiter((OTHER if chr(c).isalpha() else GAP for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
    return table


def symbols(text: str, alphabet: str) -> np.ndarray:
    """Lower-case letters of a text as columns, runs of other characters as one gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    out = _symbol_of(alphabet)[codes]
    kept = (out != GAP) | (np.concatenate(([GAP], out[:-1])) != GAP)
    out, codes = out[kept], codes[kept]
    other = out == OTHER
    if not other.any():
        return out
    width = np.where(other, 4 + (codes > 0xFFFF), 1)
    digit = np.repeat(np.cumsum(width), width) - np.arange(width.sum()) - 1  # from the last, 0
    spelled = DIGITS + (np.repeat(codes, width) >> (4 * digit).astype(np.uint32) & 15)
    return np.where(np.repeat(other, width), spelled, np.repeat(out, width)).astype(np.uint8)


def suffix_automaton(sequence: np.ndarray) -> np.ndarray:
    """Transition table of all substrings of a sequence of columns.

    Where a state has no transition, the entry holds the root's one with the
    top bit set: a phrase ends there and the next begins.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sequence.tolist():
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            known = moves[at][c]
            if length[known] == length[at] + 1:
                link[new] = known
            else:
                copy = len(moves)
                moves.append(dict(moves[known]))
                length.append(length[at] + 1)
                link.append(link[known])
                while at >= 0 and moves[at].get(c) == known:
                    moves[at][c] = copy
                    at = link[at]
                link[known] = link[new] = copy
        last = new
    table = np.zeros((len(moves), SYMBOLS), np.uint32)
    for c, to in moves[0].items():
        table[:, c] = to
    table |= _RESTART
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, c] = to
    table[:, PAD] = 0
    return table


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_documents: int = SAMPLE_DOCUMENTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Automata from a bounded sample of labelled documents.

    For every language at most `sample_documents` different texts are read,
    whole: in order of their hashes, those of up to an eighth of `sample_chars`
    first, until they hold `sample_chars` characters.
    """
    rows = (labelled.where(F.col(lang_col).isNotNull() & (F.length(F.trim(text_col)) > 0))
            .select(F.col(lang_col).alias("lang"), F.length(text_col).alias("n"), F.col(text_col).alias("text"),
                    (F.pmod(F.xxhash64(text_col), F.lit(1 << 52)) / float(1 << 52)).alias("draw"))
            .withColumn("long", F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") * 8 / sample_chars))).cast("int")))
    # about four times the sample passes the first draw, whatever the size of the table
    sizes = rows.groupBy("lang", "long").agg(F.approx_count_distinct("draw").alias("texts"))
    drawn = (rows.join(F.broadcast(sizes), ["lang", "long"])  # a few rows per language
             .where(F.col("draw") * F.col("texts") <= 4 * sample_documents)
             .select("lang", "long", "draw", "n").distinct())
    order = Window.partitionBy("lang").orderBy("long", "draw")
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    few = (drawn.withColumn("nth", F.row_number().over(order)).withColumn("before", before)
           .where((F.col("nth") <= sample_documents) & (F.col("before") < sample_chars)))
    texts = rows.join(F.broadcast(few.select("lang", "long", "draw", "nth")), ["lang", "long", "draw"])  # as many as are read
    sample: dict[str, list[str]] = {}
    for r in texts.groupBy("lang", "nth").agg(F.min("text").alias("text")).orderBy("lang", "nth").collect():
        sample.setdefault(r["lang"], []).append(r["text"])
    letters = Counter(c for texts in sample.values() for t in texts for c in t.lower() if c.isalpha())
    alphabet = "".join(sorted(c for c, _ in letters.most_common(LETTERS)))
    languages = sorted(sample)
    return LanguageModel(languages, alphabet, [suffix_automaton(symbols(" ".join(sample[k]), alphabet)) for k in languages])


def phrase_counts(texts: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Phrases each text (as columns) needs in each language."""
    lengths = np.array([len(t) for t in texts], np.int64)
    stretches = -(-lengths // STRETCH)
    grid = np.full((int(stretches.sum()), STRETCH), PAD, np.uint8)
    first = np.cumsum(stretches) - stretches
    flat = grid.reshape(-1)
    for at, t in zip(first * STRETCH, texts):
        flat[at:at + len(t)] = t
    steps = np.ascontiguousarray(grid.T)
    out = np.zeros((len(texts), len(model.tables)), np.int64)
    owner = np.repeat(np.arange(len(texts)), stretches)
    for k, table in enumerate(model.tables):
        moves, state = table.reshape(-1), np.zeros(len(grid), np.uint32)
        ended = np.ones(len(grid), np.int64)
        for column in steps:
            state = moves[(state & ~_RESTART) * np.uint32(SYMBOLS) + column]
            ended += state >> np.uint32(31)
        out[:, k] = np.bincount(owner, ended, len(texts))
    return out


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Predict the language of every text.

    Returns the columns of docs plus lang_pred and lang_score.  The score (0
    to 1) is the share of phrases saved against the second-best language.  A
    text that is null or has no letter is `und` with score 0, and so is every
    text if no labelled text was given; ties go to the language first in
    code-point order.  Columns of docs named lang_pred or lang_score are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        letters = np.arange(SYMBOLS) != GAP
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            best, score, waiting, size = [], [], [], 0

            def flush():
                counts = phrase_counts(waiting, model) if model.tables else np.zeros((len(waiting), 0))
                for t, n in zip(waiting, counts):
                    if not len(n) or not letters[t].any():
                        best.append(UNDETERMINED)
                        score.append(0.0)
                        continue
                    k = int(n.argmin())
                    second = min(np.delete(n, k), default=2 * n[k])
                    best.append(model.languages[k])
                    score.append(float(1 - n[k] / second))
                waiting.clear()

            for value in column:
                waiting.append(symbols(value.as_py() or "", model.alphabet))
                size += len(waiting[-1])
                if size > 1 << 20:
                    flush()
                    size = 0
            flush()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id"):
    """Every fourth document, by checksum of its id: never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
