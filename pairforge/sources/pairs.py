"""Pair files with differing headers resolved into one (noisy, clean) table.

Pair CSVs come with one of four header schemes; after loading they share one
wide table where the columns a file lacks are null.  Sides are resolved per
row as the first non-null, non-empty value among the scheme columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import first_nonempty, strip_ws

# Header names of the four schemes, in resolution order.
NOISY_COLUMNS = ["noisy_sentence", "dyslexic_sentence", "dyslexic_chunk", "input"]
CLEAN_COLUMNS = ["correct_sentence", "clean_sentence", "clean_chunk", "output"]
# All pair columns in the order they appear in a wide pair table.
PAIR_COLUMNS = ["noisy_sentence", "correct_sentence", "dyslexic_sentence", "clean_sentence",
                "dyslexic_chunk", "clean_chunk", "input", "output"]


def resolved_noisy(df: DataFrame):
    return first_nonempty(*[c for c in NOISY_COLUMNS if c in df.columns])


def resolved_clean(df: DataFrame):
    return first_nonempty(*[c for c in CLEAN_COLUMNS if c in df.columns])


def resolve_sides(df: DataFrame, noisy: str = "noisy", clean: str = "clean") -> DataFrame:
    """Add the resolved sides (null when a row has no value for a side)."""
    return df.withColumn(noisy, resolved_noisy(df)).withColumn(clean, resolved_clean(df))


def ingest_pairs(records: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """Split pair rows into kept pairs (with ``more`` columns) and a quarantine.

    Kept: both sides resolved; they are stripped of Unicode whitespace and
    may become empty.  Quarantine: rows with a missing side, with a reason.
    """
    r = resolve_sides(records, "_noisy", "_clean")
    ok = F.col("_noisy").isNotNull() & F.col("_clean").isNotNull()
    kept = r.where(ok).select(
        "row_id", "source_id", "file_name",
        strip_ws("_noisy").alias("dyslexic_sentence"),
        strip_ws("_clean").alias("clean_sentence"),
        *more,
    )
    reason = (F.when(F.col("_noisy").isNull() & F.col("_clean").isNull(), F.lit("no noisy and no clean side"))
              .when(F.col("_noisy").isNull(), F.lit("no noisy side"))
              .otherwise(F.lit("no clean side")))
    quarantine = r.where(~ok).select("row_id", "source_id", "file_name", reason.alias("reason"))
    return kept, quarantine


def kept_pairs(records: DataFrame) -> DataFrame:
    """The kept pairs of :func:`ingest_pairs` with (row_id, source_id, file_name, noisy, clean)."""
    kept, _ = ingest_pairs(records)
    return kept.select("row_id", "source_id", "file_name", F.col("dyslexic_sentence").alias("noisy"),
                       F.col("clean_sentence").alias("clean"))


# Name patterns for choosing pair columns by header name.
NOISY_NAME_PATTERNS = ["dyslexic", "noisy", "input", "source", "incorrect", "misspelled"]
CLEAN_NAME_PATTERNS = ["clean", "correct", "target", "output", "corrected"]
CLEAN_NAME_EXCLUDES = ["dyslexic", "noisy"]


def _first_matching(header, include, exclude=()):
    """First header name (in header order) matching the include patterns and no exclude pattern."""
    found = F.filter(header, lambda c: F.exists(F.array(*[F.lit(p) for p in include]),
                                                lambda p: F.instr(F.lower(c), p) > 0)
                     & ~F.exists(F.array(*[F.lit(x) for x in exclude] or [F.lit("\u0000")]),
                                 lambda x: F.instr(F.lower(c), x) > 0))
    return F.try_element_at(found, F.lit(1))


def file_headers(records: DataFrame) -> DataFrame:
    """Per file_name, the pair columns that are non-null in at least one row, in
    table order.  Aggregated with ``max`` of a flag per column (partial
    aggregation, so a hot file collapses map-side)."""
    cols = [c for c in PAIR_COLUMNS if c in records.columns]
    agg = records.groupBy("file_name").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in cols])
    header = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return agg.select("file_name", header.alias("header"))


def detect_pair_columns(records: DataFrame) -> DataFrame:
    """Per file_name, the noisy and clean column chosen by header name, falling
    back to the first two header names."""
    h = file_headers(records)
    noisy = _first_matching(F.col("header"), NOISY_NAME_PATTERNS)
    clean = _first_matching(F.col("header"), CLEAN_NAME_PATTERNS, CLEAN_NAME_EXCLUDES)
    both = noisy.isNotNull() & clean.isNotNull()
    return h.select(
        "file_name",
        F.when(both, noisy).otherwise(F.try_element_at("header", F.lit(1))).alias("noisy_col"),
        F.when(both, clean).otherwise(F.try_element_at("header", F.lit(2))).alias("clean_col"),
        "header",
    )
