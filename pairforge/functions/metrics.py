"""Evaluation metrics as native Column expressions.

Character edit distance is Spark's ``levenshtein`` (code points).  Word edit
distance maps each distinct word of a pair to its own supplementary-plane code
point and runs the same ``levenshtein``.  BLEU is an aggregation: each row
yields clipped n-gram matches and totals, a group sums them, and one final
projection forms the score, so corpus BLEU is computed with partial
(map-side) aggregation like any sum.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairforge.functions.text import chars, col_of, split_words


NEAR = 8  # edits up to which texts are compared the cheap way


def _empty() -> Column:
    return F.array().cast("array<string>")


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``value`` computed once per row and passed in as a
    lambda variable.

    An expression used inside a higher-order function's lambda is evaluated
    for every element (Catalyst does not hoist it out), so an array built from
    the row's text and consulted per element would be rebuilt per element.
    Binding it first keeps such lookups at the cost of the lookup itself."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _token_codes(ws: Column, vocab: Column) -> Column:
    """Encode each word as one code point U+10000 + its index in ``vocab``."""
    return F.array_join(F.transform(ws, lambda w: F.decode(
        F.unhex(F.lpad(F.hex(F.array_position(vocab, w) + F.lit(65535)), 8, "0")), "UTF-32")), "")


def word_edit_distance(ref_words: Column, hyp_words: Column) -> Column:
    """Levenshtein distance over word sequences (unit costs)."""
    return bind(F.array_distinct(F.concat(ref_words, hyp_words)), lambda vocab: F.levenshtein(
        _token_codes(ref_words, vocab), _token_codes(hyp_words, vocab)))


def guarded_rate(edits: Column, ref_len: Column, hyp_len: Column) -> Column:
    """edits / ref_len; an empty reference gives 0 if the hypothesis is empty too, else 1."""
    return (F.when(ref_len == 0, F.when(hyp_len == 0, F.lit(0.0)).otherwise(F.lit(1.0)))
            .otherwise(edits.cast("double") / ref_len.cast("double")))


def char_edit_distance(ref: Column, hyp: Column) -> Column:
    """Levenshtein distance over characters.

    With a limit, its time grows with the length of the texts, without one
    with the square; so only texts more than ``NEAR`` edits apart go without."""
    return bind(F.levenshtein(ref, hyp, NEAR), lambda near: F.when(near >= 0, near).otherwise(F.levenshtein(ref, hyp)))


def cer(ref, hyp) -> Column:
    """Row CER on (already normalized) text."""
    ref, hyp = col_of(ref), col_of(hyp)
    return F.when(ref == hyp, 0.0).otherwise(guarded_rate(char_edit_distance(ref, hyp), F.length(ref), F.length(hyp)))


def space_words(c) -> Column:
    """Words of normalized text (single spaces, no empties)."""
    c = col_of(c)
    return F.when(F.length(c) == 0, _empty()).otherwise(F.split(c, " "))


def wer(ref, hyp) -> Column:
    """Row WER on (already normalized) text."""
    rw, hw = space_words(ref), space_words(hyp)
    return F.when(col_of(ref) == col_of(hyp), 0.0).otherwise(guarded_rate(word_edit_distance(rw, hw), F.size(rw), F.size(hw)))


# ---------------------------------------------------------------------------
# n-gram counts

def ngrams(ws: Column, n: int) -> Column:
    def grams(w: Column) -> Column:
        size = F.size(w)
        return F.when(size >= n, F.transform(F.slice(w, 1, size - n + 1), lambda first, i: F.concat_ws(
            " ", first, *(F.get(w, i + k) for k in range(1, n))))).otherwise(_empty())
    return bind(ws, grams)


def _tag_occurrences(grams: Column) -> Column:
    """Tag the k-th copy of each value with k, so a set intersection of tagged
    arrays is the multiset intersection of the original arrays."""
    return bind(F.sort_array(grams), lambda s: F.transform(
        s, lambda g, i: F.concat(g, F.lit("\u0001"), (i + 1 - F.array_position(s, g)).cast("string"))))


def clipped_matches(hyp: Column, ref: Column) -> Column:
    """Sum over distinct values of min(count in hyp, count in ref).

    If one side repeats nothing, each value in common counts once."""
    def matches(h: Column, r: Column) -> Column:
        once = (F.size(F.array_distinct(h)) == F.size(h)) | (F.size(F.array_distinct(r)) == F.size(r))
        return F.when(once, F.size(F.array_intersect(h, r))).otherwise(
            F.size(F.array_intersect(_tag_occurrences(h), _tag_occurrences(r))))
    return bind(hyp, lambda h: bind(ref, lambda r: matches(h, r)))


def bleu_counts(hyp_words: Column, ref_words: Column, max_order: int = 4) -> Column:
    """Struct of per-row BLEU statistics: hyp_len, ref_len, m1..m4, t1..t4."""
    return bind(hyp_words, lambda hyp: bind(ref_words, lambda ref: _bleu_counts(hyp, ref, max_order)))


def _bleu_counts(hyp_words: Column, ref_words: Column, max_order: int) -> Column:
    fields = [F.size(hyp_words).cast("long").alias("hyp_len"), F.size(ref_words).cast("long").alias("ref_len")]
    totals = [F.greatest(F.size(hyp_words) - n + 1, F.lit(0)) for n in range(1, max_order + 1)]
    for n, total in enumerate(totals, 1):
        matches = clipped_matches(ngrams(hyp_words, n), ngrams(ref_words, n))
        fields.append(F.when(hyp_words == ref_words, total).otherwise(matches).cast("long").alias(f"m{n}"))
    return F.struct(*fields, *(total.cast("long").alias(f"t{n}") for n, total in enumerate(totals, 1)))


def bleu_sums(counts_col: str = "bleu", max_order: int = 4):
    """Aggregations summing the per-row statistics of :func:`bleu_counts`."""
    names = ["hyp_len", "ref_len"] + [f"m{n}" for n in range(1, max_order + 1)] + [f"t{n}" for n in range(1, max_order + 1)]
    return [F.sum(F.col(counts_col)[nm]).cast("long").alias(nm) for nm in names]


def bleu_score(max_order: int = 4) -> Column:
    """Corpus BLEU (0-100) from summed columns hyp_len, ref_len, m1.., t1..:
    clipped precisions, exponential smoothing of zero matches (the k-th zero
    order gets 1 / (2^k total)), brevity penalty; 0 if the hypothesis is empty
    or some order has no n-grams."""
    log_sum = F.lit(0.0)
    zeros = F.lit(0)
    for n in range(1, max_order + 1):
        m, t = F.col(f"m{n}").cast("double"), F.col(f"t{n}").cast("double")
        zeros_n = zeros + F.when(F.col(f"m{n}") == 0, 1).otherwise(0)
        p = F.when(F.col(f"m{n}") > 0, m / t).otherwise(F.lit(1.0) / (F.pow(F.lit(2.0), zeros_n) * t))
        log_sum = log_sum + F.log(p)
        zeros = zeros_n
    hyp, ref = F.col("hyp_len").cast("double"), F.col("ref_len").cast("double")
    bp = F.when(hyp < ref, F.exp(F.lit(1.0) - ref / hyp)).otherwise(F.lit(1.0))
    any_empty = F.lit(False)
    for n in range(1, max_order + 1):
        any_empty = any_empty | (F.col(f"t{n}") == 0)
    return (F.when((F.col("hyp_len") == 0) | any_empty, F.lit(0.0))
            .otherwise(F.lit(100.0) * bp * F.exp(log_sum / F.lit(float(max_order)))))


# ---------------------------------------------------------------------------
# 13a tokenizer (the common BLEU tokenization of raw text)

def tokenize_13a(c) -> Column:
    """Tokens of the 13a BLEU tokenizer: unescape a few entities, pad
    punctuation and symbols with spaces, keep hyphens between digits,
    keep periods and commas unless next to a non-digit."""
    t = col_of(c)
    t = F.regexp_replace(t, "<skipped>", "")
    t = F.regexp_replace(t, "-\\n", "")
    t = F.regexp_replace(t, "\\n", " ")
    t = F.regexp_replace(t, "&quot;", "\"")
    t = F.regexp_replace(t, "&amp;", "&")
    t = F.regexp_replace(t, "&lt;", "<")
    t = F.regexp_replace(t, "&gt;", ">")
    t = F.concat(F.lit(" "), t, F.lit(" "))
    t = F.regexp_replace(t, "([\\{-\\~\\[-\\` -\\&\\(-\\+\\:-\\@\\/])", " $1 ")
    t = F.regexp_replace(t, "([^0-9])([\\.,])", "$1 $2 ")
    t = F.regexp_replace(t, "([\\.,])([^0-9])", " $1 $2")
    t = F.regexp_replace(t, "([0-9])(-)", "$1 $2 ")
    return split_words(t)


# ---------------------------------------------------------------------------
# ROUGE and character accuracy

def _f1(overlap: Column, n_hyp: Column, n_ref: Column) -> Column:
    p = overlap.cast("double") / n_hyp.cast("double")
    r = overlap.cast("double") / n_ref.cast("double")
    return F.when((n_hyp == 0) | (n_ref == 0) | (overlap == 0), F.lit(0.0)).otherwise(2 * p * r / (p + r))


def rouge1_f1(hyp_words: Column, ref_words: Column) -> Column:
    return _f1(clipped_matches(hyp_words, ref_words), F.size(hyp_words), F.size(ref_words))


def _lcs(a, b) -> int:
    """Longest common subsequence with one bit for each token of a: a bit is
    cleared once its token ends a longer common subsequence."""
    if a is None or b is None:
        return 0
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    bits = every
    for y in b:
        hit = bits & places.get(y, 0)
        bits = (bits + hit | bits - hit) & every
    return len(a) - bits.bit_count()


@F.pandas_udf(T.IntegerType())
def _lcs_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([_lcs(x, y) for x, y in zip(a, b)], dtype="int32")


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two token arrays.

    The dynamic program needs a running row, which Spark's array functions can
    only rebuild by copying, so it runs in an Arrow-batched pandas UDF; empty or null arrays give 0 without leaving
    the JVM."""
    return F.when((F.coalesce(F.size(a), F.lit(0)) <= 0) | (F.coalesce(F.size(b), F.lit(0)) <= 0),
                  F.lit(0)).otherwise(_lcs_batch(a, b))


def rouge_l_f1(hyp_words: Column, ref_words: Column) -> Column:
    return _f1(lcs_length(hyp_words, ref_words), F.size(hyp_words), F.size(ref_words))


def latin_tokens(c) -> Column:
    """ROUGE's default tokenizer: lower case, non [a-z0-9] to spaces, split."""
    t = F.regexp_replace(F.lower(F.coalesce(col_of(c), F.lit(""))), "[^a-z0-9]+", " ")
    return F.filter(F.split(t, " "), lambda w: w != F.lit(""))


def char_position_accuracy(hyp, ref) -> Column:
    """Share of positions where both strings have the same character, over
    max(len(hyp), len(ref), 1)."""
    hyp, ref = col_of(hyp), col_of(ref)
    eq = F.zip_with(chars(hyp), chars(ref), lambda x, y: F.coalesce(x == y, F.lit(False)))
    matches = F.size(F.filter(eq, lambda t: t))
    return matches.cast("double") / F.greatest(F.length(hyp), F.length(ref), F.lit(1)).cast("double")


__all__ = [
    "char_edit_distance", "word_edit_distance", "guarded_rate", "cer", "wer", "space_words", "ngrams", "clipped_matches",
    "bleu_counts", "bleu_sums", "bleu_score", "tokenize_13a", "rouge1_f1", "lcs_length", "rouge_l_f1",
    "latin_tokens", "char_position_accuracy",
]
