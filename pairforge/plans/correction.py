"""Spelling correction without a neural model: suggestions, word context and a
corrector that weighs both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.functions import metrics as M
from pairforge.functions.text import normalize_code_mixed, split_words
from pairforge.operators import channel, letter_steps, ngrams
from pairforge.operators.spelling import neighbours
from pairforge.plans.labelled import aligned_words, current_labelled
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.pairs import kept_pairs


def _clean_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.spread(kept_pairs(tb.pair_records(spark, tables_dir)), "row_id").select(
        normalize_code_mixed("noisy").alias("noisy"), normalize_code_mixed("clean").alias("clean"))


def ngram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every three neighbouring words of the clean texts, with their count and
    the probability of the third after the first two."""
    texts = _clean_texts(spark, tables_dir).where("clean <> ''")
    stored = lambda df: files.checkpoint_to_table(spark, df, "ngram_counts")
    return ngrams.probabilities(stored(ngrams.count_threes(texts, "clean")), stored)


def spelling_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word seen only on noisy sides, the known words within two
    edits: nearest first, then the most frequent."""
    sides = _clean_texts(spark, tables_dir).select(F.explode(F.array(
        F.struct(split_words("noisy").alias("words"), F.lit(0).alias("clean")),
        F.struct(split_words("clean").alias("words"), F.lit(1).alias("clean")))).alias("side"))
    counts = files.checkpoint_to_table(spark, sides.select(F.explode("side.words").alias("word"), "side.clean")
                                       .groupBy("word").agg(F.sum("clean").alias("count")), "word_counts")
    known = counts.where("count > 0").select(F.col("word").alias("candidate"), "count")
    found = neighbours(counts.where("count = 0").select("word"), known)
    best = Window.partitionBy("word").orderBy("distance", F.col("count").desc(), "candidate")
    return found.select("word", "candidate", "distance", "count", F.row_number().over(best).alias("rank"))


def correct_with_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn letter errors and word context from the labelled training rows,
    save them, and correct the test rows; per record the prediction and its CER."""
    rows = files.checkpoint_to_table(spark, current_labelled(spark, tables_dir).select(
        "record_id", "split", F.col("dyslexic_sentence").alias("noisy"), F.col("clean_sentence").alias("clean")), "labelled_pairs")
    folder = files.run_folder(spark, "corrector")
    known = channel.learn(rows.where("split = 'train'"), lambda df, name: spark.read.parquet(files.write_parquet(df, f"{folder}/{name}")))
    test = rows.where("split = 'test'")
    return (test.join(channel.correct(test, known, "record_id", "noisy"), "record_id")
            .select("record_id", "prediction", M.cer("clean", "prediction").alias("cer")))


def fit_letter_channel(spark: SparkSession, tables_dir: str, rounds: int = 20, least: float = 1e-6) -> DataFrame:
    """Learn how likely each letter is kept, replaced, dropped or added from the
    labelled training rows, also from words with several errors.  Writes the
    log-likelihood after each round; steps rarer than ``least`` are left out."""
    root = files.run_folder(spark, "letter_channel")
    words = aligned_words(current_labelled(spark, tables_dir).where("split = 'train'")).groupBy("noisy", "clean").agg(F.count("*").alias("count"))
    # few rows hold much work here, so they are dealt over all cores
    files.write_parquet(words.repartition(spark.sparkContext.defaultParallelism), f"{root}/word_pairs")
    steps, likelihoods = letter_steps.fit(spark.read.parquet(f"{root}/word_pairs"), rounds)
    files.write_csv(likelihoods, f"{root}/log_likelihood")
    return steps.where(F.col("probability") >= least)
