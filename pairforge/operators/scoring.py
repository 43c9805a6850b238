"""Per-row scoring of corrector outputs and per-group summaries.

``score_outputs`` adds every row metric in two projections (normalized text
first, then rates); queries select only what they need and Catalyst prunes
the rest, so a query asking for CER never computes BLEU n-grams.  Group
summaries are plain aggregations with partial (map-side) aggregation, which
keeps a run holding a large share of all rows from landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions import metrics as M
from pairforge.functions.text import normalize_code_mixed, strip_ws


def with_normalized(outputs: DataFrame) -> DataFrame:
    return (outputs
            .withColumn("ref_n", normalize_code_mixed("reference"))
            .withColumn("asr_n", normalize_code_mixed("asr_prediction"))
            .withColumn("hyp_n", normalize_code_mixed("corrected")))


def score_outputs(outputs: DataFrame) -> DataFrame:
    """Row metrics of corrector outputs (one row per output):

    cer / wer (after: corrected vs reference) and cer_before / wer_before
    (asr_prediction vs reference) as fractions on normalized text with the
    empty-reference rule; exact and exact_before on normalized text;
    exact_raw on whitespace-stripped text; bleu / bleu_before statistics;
    ref_words and out_words, the normalized words of reference and output.
    """
    n = with_normalized(outputs)
    ref_w, asr_w, hyp_w = M.space_words("ref_n"), M.space_words("asr_n"), M.space_words("hyp_n")
    pred_s = strip_ws(F.coalesce(F.col("corrected"), F.lit("")))
    ref_s = strip_ws(F.coalesce(F.col("reference"), F.lit("")))
    return (n
            .withColumn("cer", M.cer("ref_n", "hyp_n"))
            .withColumn("wer", M.wer("ref_n", "hyp_n"))
            .withColumn("cer_before", M.cer("ref_n", "asr_n"))
            .withColumn("wer_before", M.wer("ref_n", "asr_n"))
            .withColumn("ref_words", F.size(ref_w))
            .withColumn("out_words", F.size(hyp_w))
            .withColumn("exact", F.col("ref_n") == F.col("hyp_n"))
            .withColumn("exact_before", F.col("ref_n") == F.col("asr_n"))
            .withColumn("prediction_s", pred_s)
            .withColumn("reference_s", ref_s)
            .withColumn("exact_raw", pred_s == ref_s)
            .withColumn("bleu", M.bleu_counts(hyp_w, ref_w))
            .withColumn("bleu_before", M.bleu_counts(asr_w, ref_w)))


def pct(c) -> F.Column:
    return F.col(c) * F.lit(100.0) if isinstance(c, str) else c * F.lit(100.0)


def bleu_by(scored: DataFrame, group_cols, counts_col: str = "bleu") -> DataFrame:
    """Corpus BLEU per group with its ten summed counts."""
    sums = scored.groupBy(*group_cols).agg(*M.bleu_sums(counts_col))
    return sums.withColumn("bleu", M.bleu_score())


def mean_pct(c: str, alias: str):
    return (F.avg(F.col(c).cast("double")) * F.lit(100.0)).alias(alias)


def mean_flag_pct(c: str, alias: str):
    return (F.avg(F.col(c).cast("int").cast("double")) * F.lit(100.0)).alias(alias)


def cer_category(cer_pct) -> F.Column:
    c = F.col(cer_pct) if isinstance(cer_pct, str) else cer_pct
    return (F.when(c < 5, "Excellent (<5%)").when(c < 10, "Good (5-10%)").when(c < 20, "Fair (10-20%)")
            .when(c < 30, "Poor (20-30%)").otherwise("Very Poor (>30%)"))


def rating(cer_pct) -> F.Column:
    c = F.col(cer_pct) if isinstance(cer_pct, str) else cer_pct
    return (F.when(c < 10, "Excellent").when(c < 20, "Good").when(c < 30, "Fair")
            .otherwise("Needs Improvement"))
