"""Evaluation jobs over corrector outputs.

Every job scores the rows of ``model_outputs`` with
:func:`pairforge.operators.scoring.score_outputs`, keeps one row per output_id
(resent copies removed) and aggregates per run.  Copies are dropped after
scoring, so a job that reports numbers shuffles no text.  Row CER / WER are fractions on normalized text with the
empty-reference rule; reported percentages are those fractions times 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.functions import metrics as M
from pairforge.functions.text import normalize_code_mixed, split_words, strip_ws
from pairforge.operators.scoring import (bleu_by, cer_category, mean_flag_pct, mean_pct, rating,
                                         score_outputs)
from pairforge.operators.topk import top_k_per_group
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.annotated import error_type_of


def _outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.spread(tb.read_table(spark, tables_dir, "model_outputs"), "output_id")


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row metrics, one row per output."""
    return tb.once_by(score_outputs(_outputs(spark, tables_dir)), "output_id")


def _row_rates(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Row CER and WER in percent, stored for jobs that read them twice."""
    return files.checkpoint_to_table(spark, scored(spark, tables_dir).select(
        "run_id", "output_id", (F.col("cer") * 100.0).alias("cer_pct"), (F.col("wer") * 100.0).alias("wer_pct")), job)


def _utterance_rates(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Mean row CER % and WER % by run and utterance, stored like the row rates."""
    return files.checkpoint_to_table(spark, scored(spark, tables_dir).groupBy("run_id", "utterance_key").agg(
        mean_pct("cer", "cer_pct"), mean_pct("wer", "wer_pct")), job)


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    # eval_runs is a registry of runs (a handful of rows); broadcasting it is bounded.
    return F.broadcast(tb.eval_runs(spark, tables_dir).select("run_id", "model_name"))


# ---------------------------------------------------------------------------
# row tables

def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output: input, prediction and reference (stripped), raw exact match,
    CER % and WER % on normalized text."""
    s = scored(spark, tables_dir)
    return s.select(
        "output_id", "run_id",
        F.coalesce(F.col("asr_prediction"), F.lit("")).alias("input_text"),
        F.col("prediction_s").alias("prediction"),
        F.col("reference_s").alias("reference"),
        "exact_raw",
        (F.col("cer") * 100.0).alias("cer_pct"),
        (F.col("wer") * 100.0).alias("wer_pct"),
    )


def cer_wer_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output, (CER %, WER %)."""
    s = scored(spark, tables_dir)
    return s.select("output_id", "run_id", (F.col("cer") * 100.0).alias("cer_pct"),
                    (F.col("wer") * 100.0).alias("wer_pct"))


def normalize_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output, the scoring normal form of reference, recognizer output and
    corrector output."""
    o = tb.model_outputs_once(spark, tables_dir)
    return o.select("output_id",
                    normalize_code_mixed("reference").alias("reference_norm"),
                    normalize_code_mixed("asr_prediction").alias("asr_norm"),
                    normalize_code_mixed("corrected").alias("corrected_norm"))


def per_row_improvement_table(s: DataFrame) -> DataFrame:
    return s.select(
        "output_id", "run_id",
        (F.col("cer_before") * 100.0).alias("cer_before"),
        (F.col("cer") * 100.0).alias("cer_after"),
        ((F.col("cer_before") - F.col("cer")) * 100.0).alias("cer_improvement"),
        (F.col("wer_before") * 100.0).alias("wer_before"),
        (F.col("wer") * 100.0).alias("wer_after"),
        ((F.col("wer_before") - F.col("wer")) * 100.0).alias("wer_improvement"),
    )


def per_row_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output: CER and WER of the recognizer output (before) and the
    corrector output (after) and their reduction, in percent."""
    return per_row_improvement_table(scored(spark, tables_dir))


# ---------------------------------------------------------------------------
# per-run summaries

def _run_summary(s: DataFrame) -> DataFrame:
    agg = s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        mean_pct("cer", "cer_pct"), mean_pct("wer", "wer_pct"), mean_flag_pct("exact", "exact_pct"),
        *M.bleu_sums("bleu"),
    )
    return agg.withColumn("bleu", M.bleu_score())


def evaluate_corrector(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Per run: rows, corpus BLEU, mean CER %, mean WER %, exact match % and
    the model name; writes the scored rows and the per-run summary."""
    s = scored(spark, tables_dir)
    if write:
        root = files.run_folder(spark, "evaluate_corrector")
        rows = s.select("output_id", "run_id", "reference", "corrected", "ref_n", "hyp_n", "cer", "wer",
                        "exact", "exact_raw", "bleu")
        files.write_parquet(rows, f"{root}/scored")
        s = spark.read.parquet(f"{root}/scored")
    out = _run_summary(s).join(_runs(spark, tables_dir), "run_id", "left").select(
        "run_id", "model_name", "rows", "bleu", "cer_pct", "wer_pct", "exact_pct")
    if write:
        files.write_parquet(out, f"{root}/summary")
        return spark.read.parquet(f"{root}/summary")
    return out


def corpus_bleu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus BLEU per run on normalized text, with its ten counts."""
    b = bleu_by(scored(spark, tables_dir), ["run_id"], "bleu")
    return b.select("run_id", "bleu", "hyp_len", "ref_len", "m1", "m2", "m3", "m4", "t1", "t2", "t3", "t4")


def corpus_bleu_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus BLEU per run on stripped text with 13a tokenization, plus raw
    exact match."""
    hyp = strip_ws(F.coalesce(F.col("corrected"), F.lit("")))
    ref = strip_ws(F.coalesce(F.col("reference"), F.lit("")))
    rows = _outputs(spark, tables_dir).select(
        "output_id", "run_id", M.bleu_counts(M.tokenize_13a(hyp), M.tokenize_13a(ref)).alias("b"), (hyp == ref).alias("exact_raw"))
    agg = tb.once_by(rows, "output_id").groupBy("run_id").agg(*M.bleu_sums("b"), mean_flag_pct("exact_raw", "exact_raw_pct"))
    return agg.select("run_id", M.bleu_score().alias("bleu"), "exact_raw_pct")


def macro_cer_wer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows and mean row CER / WER in percent."""
    return scored(spark, tables_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), mean_pct("cer", "cer_pct"), mean_pct("wer", "wer_pct"))


def micro_cer_wer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: corpus CER and WER = total edits / total reference length on
    stripped, case-kept text."""
    hyp = strip_ws(F.coalesce(F.col("corrected"), F.lit("")))
    ref = strip_ws(F.coalesce(F.col("reference"), F.lit("")))
    rows = _outputs(spark, tables_dir).select("output_id", "run_id", hyp.alias("h"), ref.alias("r")).select(
        "output_id", "run_id",
        F.levenshtein("r", "h").alias("ce"), F.length("r").alias("rc"),
        M.word_edit_distance(split_words("r"), split_words("h")).alias("we"),
        F.size(split_words("r")).alias("rw"))
    agg = tb.once_by(rows, "output_id").groupBy("run_id").agg(
        F.sum("ce").cast("long").alias("char_edits"), F.sum("rc").cast("long").alias("ref_chars"),
        F.sum("we").cast("long").alias("word_edits"), F.sum("rw").cast("long").alias("ref_words"))
    return agg.select(
        "run_id", "char_edits", "ref_chars",
        F.when(F.col("ref_chars") > 0, F.col("char_edits") / F.col("ref_chars")).alias("cer"),
        "word_edits", "ref_words",
        F.when(F.col("ref_words") > 0, F.col("word_edits") / F.col("ref_words")).alias("wer"))


def exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: exact match % on normalized text and on stripped text."""
    return scored(spark, tables_dir).groupBy("run_id").agg(
        mean_flag_pct("exact", "exact_pct"), mean_flag_pct("exact_raw", "exact_raw_pct"))


def char_position_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: mean share of positions where output and reference agree."""
    hyp = strip_ws(F.coalesce(F.col("corrected"), F.lit("")))
    ref = strip_ws(F.coalesce(F.col("reference"), F.lit("")))
    rows = _outputs(spark, tables_dir).select("output_id", "run_id", M.char_position_accuracy(hyp, ref).alias("acc"))
    return tb.once_by(rows, "output_id").groupBy("run_id").agg(F.avg("acc").alias("char_accuracy"))


def rouge_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and token mode ('latin', 'unicode'): mean ROUGE-1 and ROUGE-L F1."""
    tokens = _outputs(spark, tables_dir).select(
        "output_id", "run_id", M.latin_tokens("corrected").alias("latin_h"), M.latin_tokens("reference").alias("latin_r"),
        M.space_words(normalize_code_mixed("corrected")).alias("unicode_h"),
        M.space_words(normalize_code_mixed("reference")).alias("unicode_r"))
    rows = tb.once_by(tokens.select("output_id", "run_id", *[
        f1(F.col(f"{mode}_h"), F.col(f"{mode}_r")).alias(f"{mode}_{name}")
        for mode in ("latin", "unicode") for name, f1 in (("r1", M.rouge1_f1), ("rl", M.rouge_l_f1))]), "output_id")
    modes = F.array(*[F.struct(F.lit(mode).alias("mode"), F.col(f"{mode}_r1").alias("r1"), F.col(f"{mode}_rl").alias("rl"))
                      for mode in ("latin", "unicode")])
    return rows.select("run_id", F.explode(modes).alias("m")).groupBy("run_id", "m.mode").agg(
        F.avg("m.r1").alias("rouge1"), F.avg("m.rl").alias("rougeL"))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and metric (CER, WER): mean, median, population std, min, max
    of row percentages."""
    s = scored(spark, tables_dir)
    long = s.select("run_id", F.explode(F.array(
        F.struct(F.lit("CER").alias("metric"), (F.col("cer") * 100.0).alias("v")),
        F.struct(F.lit("WER").alias("metric"), (F.col("wer") * 100.0).alias("v")))).alias("m")).select(
        "run_id", "m.metric", "m.v")
    return long.groupBy("run_id", "metric").agg(
        F.avg("v").alias("mean"), F.median("v").alias("median"), F.stddev_pop("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def histogram_50(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Per run and metric, a histogram of row CER % / WER % in equal bins
    between the data minimum and maximum (last bin closed)."""
    s = _row_rates(spark, tables_dir, "histogram")
    long = s.select("run_id", F.explode(F.array(
        F.struct(F.lit("CER").alias("metric"), F.col("cer_pct").alias("v")),
        F.struct(F.lit("WER").alias("metric"), F.col("wer_pct").alias("v")))).alias("m")).select("run_id", "m.metric", "m.v")
    # one row per (run, metric): bounded by the run registry, so broadcast
    bounds = long.groupBy("run_id", "metric").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / float(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1, F.lit(bins)))
    binned = long.join(F.broadcast(bounds), ["run_id", "metric"]).select("run_id", "metric", "lo", "hi", b.alias("bin"))
    counts = binned.groupBy("run_id", "metric", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("run_id", "metric", "bin",
                         (F.col("lo") + (F.col("bin") - 1) * ((F.col("hi") - F.col("lo")) / float(bins))).alias("lower"),
                         "count")


def performance_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and CER category present: count, share, dominant category
    (largest count, ties by name) and whether it holds a majority."""
    s = scored(spark, tables_dir)
    c = s.select("run_id", cer_category(F.col("cer") * 100.0).alias("category")).groupBy("run_id", "category").agg(
        F.count(F.lit(1)).alias("count"))
    # at most five rows per run: small windows
    total = F.sum("count").over(Window.partitionBy("run_id"))
    first = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("count"), F.asc("category")))
    c = c.withColumn("pct", F.col("count") * 100.0 / total).withColumn("dominant", first == 1)
    return c.withColumn("majority", F.col("dominant") & (F.col("pct") > 50.0))


def overall_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: verbal rating from mean CER % and overall score (BLEU + exact %) / 2."""
    r = _run_summary(scored(spark, tables_dir)).join(_runs(spark, tables_dir), "run_id", "left")
    return r.select("run_id", "model_name", rating("cer_pct").alias("rating"),
                    ((F.col("bleu") + F.col("exact_pct")) / 2.0).alias("overall_score"))


# ---------------------------------------------------------------------------
# before / after correction

_METRIC_NAMES = ["BLEU", "CER", "WER", "Exact Match"]


def _before_after(s: DataFrame) -> DataFrame:
    agg = s.groupBy("run_id").agg(
        mean_pct("cer_before", "cer_b"), mean_pct("cer", "cer_a"),
        mean_pct("wer_before", "wer_b"), mean_pct("wer", "wer_a"),
        mean_flag_pct("exact_before", "em_b"), mean_flag_pct("exact", "em_a"),
        *[F.sum(F.col("bleu_before")[n]).cast("long").alias(f"b_{n}") for n in
          ["hyp_len", "ref_len", "m1", "m2", "m3", "m4", "t1", "t2", "t3", "t4"]],
        *[F.sum(F.col("bleu")[n]).cast("long").alias(n) for n in
          ["hyp_len", "ref_len", "m1", "m2", "m3", "m4", "t1", "t2", "t3", "t4"]],
    )
    agg = agg.withColumn("bleu_a", M.bleu_score())
    for n in ["hyp_len", "ref_len", "m1", "m2", "m3", "m4", "t1", "t2", "t3", "t4"]:
        agg = agg.withColumn(n, F.col(f"b_{n}"))
    agg = agg.withColumn("bleu_b", M.bleu_score())
    rows = F.array(
        F.struct(F.lit("BLEU").alias("metric"), F.col("bleu_b").alias("before"), F.col("bleu_a").alias("after"),
                 (F.col("bleu_a") - F.col("bleu_b")).alias("improvement")),
        F.struct(F.lit("CER").alias("metric"), F.col("cer_b").alias("before"), F.col("cer_a").alias("after"),
                 (F.col("cer_b") - F.col("cer_a")).alias("improvement")),
        F.struct(F.lit("WER").alias("metric"), F.col("wer_b").alias("before"), F.col("wer_a").alias("after"),
                 (F.col("wer_b") - F.col("wer_a")).alias("improvement")),
        F.struct(F.lit("Exact Match").alias("metric"), F.col("em_b").alias("before"), F.col("em_a").alias("after"),
                 (F.col("em_a") - F.col("em_b")).alias("improvement")),
    )
    out = agg.select("run_id", F.explode(rows).alias("r")).select("run_id", "r.*")
    return out.withColumn("direction", F.when(F.col("improvement") > 0, "up")
                          .when(F.col("improvement") < 0, "down").otherwise("same"))


def compare_before_after(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Per run and metric (BLEU, CER, WER, Exact Match): recognizer output
    (before) against corrector output (after), improvement and direction;
    writes the per-row table and the summary as CSV."""
    s = scored(spark, tables_dir)
    if not write:
        return _before_after(s)
    root = files.run_folder(spark, "compare_before_after")
    # score once: both outputs are read from the stored row metrics
    files.write_parquet(s.select("output_id", "run_id", "reference_s", "asr_prediction", "prediction_s",
                                 "cer", "cer_before", "wer", "wer_before", "exact", "exact_before",
                                 "bleu", "bleu_before"), f"{root}/scored")
    s = spark.read.parquet(f"{root}/scored")
    summary = _before_after(s)
    rows = s.select("output_id", "run_id", F.col("reference_s").alias("Reference"),
                    F.coalesce(F.col("asr_prediction"), F.lit("")).alias("ASR_Prediction"),
                    F.col("prediction_s").alias("Corrected"),
                    (F.col("cer_before") * 100.0).alias("CER_Before"), (F.col("cer") * 100.0).alias("CER_After"),
                    ((F.col("cer_before") - F.col("cer")) * 100.0).alias("CER_Improvement"),
                    (F.col("wer_before") * 100.0).alias("WER_Before"), (F.col("wer") * 100.0).alias("WER_After"),
                    ((F.col("wer_before") - F.col("wer")) * 100.0).alias("WER_Improvement"))
    files.write_csv(rows, f"{root}/rows")
    files.write_csv(summary, f"{root}/summary")
    return files.read_csv(spark, f"{root}/summary", summary.schema)


def improvement_classes(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Per run, metric and class (improved / degraded / unchanged, all listed):
    count and share of outputs by the change of row CER / WER."""
    s = scored(spark, tables_dir)
    dc, dw = F.col("cer_before") - F.col("cer"), F.col("wer_before") - F.col("wer")
    agg = s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(dc > threshold).alias("c_imp"), F.count_if(dc < -threshold).alias("c_deg"),
        F.count_if((dc <= threshold) & (dc >= -threshold)).alias("c_unc"),
        F.count_if(dw > threshold).alias("w_imp"), F.count_if(dw < -threshold).alias("w_deg"),
        F.count_if((dw <= threshold) & (dw >= -threshold)).alias("w_unc"))
    cells = [("CER", "improved", "c_imp"), ("CER", "degraded", "c_deg"), ("CER", "unchanged", "c_unc"),
             ("WER", "improved", "w_imp"), ("WER", "degraded", "w_deg"), ("WER", "unchanged", "w_unc")]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(c).alias("class"), F.col(k).alias("count"))
                     for m, c, k in cells])
    return agg.select("run_id", "n", F.explode(rows).alias("r")).select(
        "run_id", "r.metric", "r.class", "r.count", (F.col("r.count") * 100.0 / F.col("n")).alias("pct"))


def relative_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and metric (CER, WER): reduction of the mean row rate (percent
    points) and the relative reduction when positive."""
    s = scored(spark, tables_dir)
    agg = s.groupBy("run_id").agg(mean_pct("cer_before", "cb"), mean_pct("cer", "ca"),
                                  mean_pct("wer_before", "wb"), mean_pct("wer", "wa"))
    rows = F.array(F.struct(F.lit("CER").alias("metric"), F.col("cb").alias("b"), F.col("ca").alias("a")),
                   F.struct(F.lit("WER").alias("metric"), F.col("wb").alias("b"), F.col("wa").alias("a")))
    r = agg.select("run_id", F.explode(rows).alias("r")).select("run_id", "r.metric", "r.b", "r.a")
    red = F.col("b") - F.col("a")
    return r.select("run_id", "metric", red.alias("reduction"),
                    F.when((red > 0) & (F.col("b") > 0), red / F.col("b") * 100.0).alias("relative_pct"))


def most_improved_k(spark: SparkSession, tables_dir: str, run_id: int = 1, k: int = 20) -> DataFrame:
    """The k outputs of one run whose CER dropped most through correction."""
    outputs = tb.read_table(spark, tables_dir, "model_outputs").where(F.col("run_id") == run_id)
    s = tb.once_by(score_outputs(tb.spread(outputs, "output_id")), "output_id")
    t = s.select("output_id", "reference", "asr_prediction", "corrected",
                 (F.col("cer_before") * 100.0).alias("cer_before"), (F.col("cer") * 100.0).alias("cer_after"))
    t = t.withColumn("improvement", F.col("cer_before") - F.col("cer_after"))
    return t.orderBy(F.desc("improvement"), F.asc("output_id")).limit(k)


def best_worst_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per run, the k outputs with the lowest and the k with the highest CER
    (ties by smaller output_id), as a distributed per-group top-k."""
    s = _row_rates(spark, tables_dir, "best_worst").select("run_id", "output_id", "cer_pct")
    best = top_k_per_group(s, "run_id", [F.asc("cer_pct"), F.asc("output_id")], k, "output_id")
    worst = top_k_per_group(s, "run_id", [F.desc("cer_pct"), F.asc("output_id")], k, "output_id")
    return (best.withColumn("side", F.lit("best")).unionByName(worst.withColumn("side", F.lit("worst")))
            .select("run_id", "side", "rank", "output_id", "cer_pct"))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare runs on the utterances every run scored: per run the common
    utterance count, mean CER % / WER % over them, and the rank by CER.

    Without a common utterance every run is listed with 0 of them, no means,
    and ranks by run_id."""
    rates = _utterance_rates(spark, tables_dir, "leaderboard")
    runs = rates.select("run_id").distinct()
    common = (rates.groupBy("utterance_key").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") == runs.count())
              .select("utterance_key"))
    means = rates.join(common, "utterance_key", "left_semi").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("utterances"), F.avg("cer_pct").alias("cer_pct"), F.avg("wer_pct").alias("wer_pct"))
    # one row per run: a small window
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("cer_pct"), F.asc("run_id"))).cast("int")
    return (runs.join(means, "run_id", "left").withColumn("rank", rank).join(_runs(spark, tables_dir), "run_id", "left")
            .select("run_id", "model_name", F.coalesce("utterances", F.lit(0)).alias("utterances"), "cer_pct", "wer_pct", "rank"))


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two runs on the utterances both scored: how many each one wins by
    mean CER %, the mean difference (a - b) and its standard error.

    Differences up to 1e-9 count as equal.  An utterance meets itself once for
    every two runs that scored it, so the join grows with the runs, not with
    the outputs of an utterance."""
    rates = _utterance_rates(spark, tables_dir, "compare_runs")
    one = rates.select("utterance_key", F.col("run_id").alias("run_a"), F.col("cer_pct").alias("a"))
    other = rates.select("utterance_key", F.col("run_id").alias("run_b"), F.col("cer_pct").alias("b"))
    both = one.join(other, "utterance_key").where("run_a < run_b").select("run_a", "run_b", (F.col("a") - F.col("b")).alias("d"))
    n = F.count(F.lit(1))
    return both.groupBy("run_a", "run_b").agg(
        n.alias("utterances"), F.count_if(F.col("d") < -1e-9).alias("a_better"), F.count_if(F.col("d") > 1e-9).alias("b_better"),
        F.count_if(F.abs("d") <= 1e-9).alias("equal"), F.avg("d").alias("mean_diff"),
        (F.stddev_samp("d") / F.sqrt(n)).alias("std_err"))


def length_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and number of reference words: outputs, empty outputs, mean
    words of the output, mean CER % and WER %; shows cut-off or run-on outputs."""
    return scored(spark, tables_dir).groupBy("run_id", "ref_words").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("out_words") == 0).alias("empty_outputs"),
        F.avg("out_words").alias("out_words"), mean_pct("cer", "cer_pct"), mean_pct("wer", "wer_pct"))


def per_error_type_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and error type of the input: outputs, mean CER % and WER %, exact
    match %; shows which kinds of noise to generate more of.

    The type comes from the utterance's latest note; without a note, or where
    that note names none, it is 'unknown'."""
    notes = tb.read_table(spark, tables_dir, "utterance_notes")
    latest = notes.groupBy("utterance_key").agg(F.max_by("analysis", F.struct("noted_at", "note_id")).alias("analysis"))
    types = latest.select("utterance_key", error_type_of("analysis").alias("error_type"))
    # summed by utterance first, so that a frequent one is a single row of each run in the join
    sums = scored(spark, tables_dir).groupBy("run_id", "utterance_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cer").alias("cer"), F.sum("wer").alias("wer"), F.count_if("exact").alias("exact"))
    total = F.sum("n")
    return (sums.join(types, "utterance_key", "left")
            .groupBy("run_id", F.coalesce("error_type", F.lit("unknown")).alias("error_type"))
            .agg(total.alias("rows"), *[(F.sum(c) * 100.0 / total).alias(f"{c}_pct") for c in ("cer", "wer", "exact")]))


def late_output_report(spark: SparkSession, tables_dir: str, late_after_s: int = 86400) -> DataFrame:
    """Per run and produced day: outputs, late outputs (scored more than a day
    after production) and the largest delay in seconds."""
    o = tb.model_outputs_once(spark, tables_dir)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("produced_at"), F.col("scored_at"))
    return o.select("run_id", F.to_date("produced_at").alias("day"), delay_us.alias("d")).groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("d") > late_after_s * 1_000_000).alias("late_rows"),
        F.floor(F.max("d") / 1_000_000).cast("long").alias("max_delay_s"))


def approx_cer_quantiles(spark: SparkSession, tables_dir: str, qs=(0.5, 0.9, 0.99),
                         accuracy: int = 10000) -> DataFrame:
    """Per run, approximate CER % percentiles from mergeable quantile sketches
    (rank error about 1 / accuracy of the run's rows)."""
    s = scored(spark, tables_dir).select("run_id", (F.col("cer") * 100.0).alias("cer_pct"))
    agg = s.groupBy("run_id").agg(F.percentile_approx("cer_pct", list(qs), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select("run_id", F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("value"))).alias("z")) \
        .select("run_id", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names); tests
# compare the jobs above with it.

_WS_CHARS = ("\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
             "\\x{202F}\\x{205F}\\x{3000}")


def _normalized_sql(x: str) -> str:
    kept = (f"regexp_replace(lower(nfc_normalize(coalesce({x}, ''))), "
            f"'[^\\x{{0D80}}-\\x{{0DFF}}\\x{{200D}}a-z0-9{_WS_CHARS}]', ' ', 'g')")
    return f"regexp_replace(regexp_replace({kept}, '[{_WS_CHARS}]+', ' ', 'g'), '^ | $', '', 'g')"


def _stripped_sql(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^[{_WS_CHARS}]+|[{_WS_CHARS}]+$', '', 'g')"


OUTPUTS_ONCE_SQL = "SELECT DISTINCT ON (output_id) * FROM model_outputs"

NORMALIZE_CODE_MIXED_SQL = f"""
SELECT output_id, {_normalized_sql('reference')} AS reference_norm, {_normalized_sql('asr_prediction')} AS asr_norm,
       {_normalized_sql('corrected')} AS corrected_norm
FROM ({OUTPUTS_ONCE_SQL})
"""

EXACT_MATCH_SQL = f"""
SELECT run_id,
  avg(CASE WHEN {_normalized_sql('reference')} = {_normalized_sql('corrected')} THEN 1.0 ELSE 0.0 END) * 100 AS exact_pct,
  avg(CASE WHEN {_stripped_sql('reference')} = {_stripped_sql('corrected')} THEN 1.0 ELSE 0.0 END) * 100 AS exact_raw_pct
FROM ({OUTPUTS_ONCE_SQL}) GROUP BY run_id
"""

LATE_OUTPUT_REPORT_SQL = f"""
WITH o AS (SELECT run_id, produced_at::DATE AS day, epoch_us(scored_at) - epoch_us(produced_at) AS d
           FROM ({OUTPUTS_ONCE_SQL}))
SELECT run_id, day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE d > 86400000000)::BIGINT AS late_rows,
       (max(d) // 1000000)::BIGINT AS max_delay_s
FROM o GROUP BY run_id, day
"""
