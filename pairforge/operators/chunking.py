"""Sentence splitting and word chunking as narrow transformations.

Every document is cut independently (a chunk never crosses a sentence or a
file), so chunking is a per-row ``posexplode`` with no shuffle; a very long
file only makes its own task longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import SENTENCE_DELIMS, col_of, collapse_ws, crlf_to_lf, let, split_words

def _empty_int() -> Column:
    return F.array().cast("array<int>")


def sentences_of(text) -> Column:
    """Cleaned sentences of a text: split on . ! ? U+17D4 U+104B U+104A or a
    run of 2+ line feeds, whitespace collapsed and stripped, kept if at least
    5 code points long, in text order."""
    pieces = F.split(crlf_to_lf(col_of(text)), SENTENCE_DELIMS, -1)
    cleaned = F.transform(pieces, lambda p: collapse_ws(p))
    return F.filter(cleaned, lambda s: F.length(s) >= 5)


def split_sentences(docs: DataFrame, key_cols, text_col: str = "text") -> DataFrame:
    """One row per kept sentence: key columns, sent_pos (0-based), sentence."""
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    return docs.select(*keys, F.posexplode(sentences_of(text_col)).alias("sent_pos", "sentence"))


def chunk_words(words: Column, max_words: int = 4, min_words: int = 2) -> Column:
    """Cut a word array into chunks (array of struct chunk_pos, chunk, n_words).

    n <= max: one chunk if n >= min.  n > max: consecutive chunks of max
    words; a remainder r >= min is its own chunk, 0 < r < min is appended to
    the previous chunk (max + r words).
    """
    return let(words, lambda ws: _chunk_words(ws, max_words, min_words))


def _chunk_words(words: Column, max_words: int, min_words: int) -> Column:
    n = F.size(words)
    full = F.floor(n / max_words).cast("int")
    r = (n % max_words).cast("int")
    count = (F.when(n <= max_words, F.when(n >= min_words, 1).otherwise(0))
             .otherwise(full + F.when(r >= min_words, 1).otherwise(0)))
    merge_tail = (n > max_words) & (r > 0) & (r < min_words)

    def one(i):
        length = (F.when(n <= max_words, n)
                  .when(merge_tail & (i == full - 1), F.lit(max_words) + r)
                  .otherwise(F.lit(max_words)))
        part = F.slice(words, i * max_words + 1, length)
        return F.struct(i.alias("chunk_pos"), F.array_join(part, " ").alias("chunk"),
                        F.size(part).alias("n_words"))

    idx = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(_empty_int())
    return F.transform(idx, one)


def chunk_sentences(sents: DataFrame, key_cols, max_words: int = 4, min_words: int = 2,
                    sentence_col: str = "sentence") -> DataFrame:
    """One row per chunk: key columns, chunk_pos, chunk, n_words."""
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    return (sents.select(*keys, F.explode(chunk_words(split_words(sentence_col), max_words, min_words)).alias("c"))
            .select(*keys, "c.chunk_pos", "c.chunk", "c.n_words"))


def word_groups(words: Column, max_words: int, min_words: int) -> Column:
    """Consecutive groups of max words; a last group under min words is dropped."""
    return let(words, lambda ws: _word_groups(ws, max_words, min_words))


def _word_groups(words: Column, max_words: int, min_words: int) -> Column:
    n = F.size(words)
    groups = F.when(n > 0, F.transform(F.sequence(F.lit(0), F.floor((n - 1) / max_words).cast("int")),
                                       lambda i: F.slice(words, i * max_words + 1, max_words))).otherwise(
        F.array().cast("array<array<string>>"))
    return F.filter(groups, lambda g: F.size(g) >= min_words)


def aligned_chunks(noisy: Column, clean: Column, max_words: int = 4, min_words: int = 2) -> Column:
    """Index-aligned chunk pairs of two texts: array of struct(chunk_pos,
    noisy_chunk, clean_chunk) up to the shorter group count.

    ``arrays_zip`` pads the shorter side with nulls at the end, so dropping
    entries with a null side keeps exactly the aligned prefix; each side's
    groups are computed once per row."""
    ng = word_groups(split_words(noisy), max_words, min_words)
    cg = word_groups(split_words(clean), max_words, min_words)
    zipped = F.filter(F.arrays_zip(ng.alias("n"), cg.alias("c")),
                      lambda z: z["n"].isNotNull() & z["c"].isNotNull())
    return F.transform(zipped, lambda z, i: F.struct(
        i.alias("chunk_pos"),
        F.array_join(z["n"], " ").alias("noisy_chunk"),
        F.array_join(z["c"], " ").alias("clean_chunk"),
    ))
