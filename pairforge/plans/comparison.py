"""Corrector runs weighed against each other, and outputs seen with what was
known about them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.functions import metrics as M
from pairforge.functions.consensus import consensus
from pairforge.functions.text import normalize_code_mixed
from pairforge.operators.scoring import mean_flag_pct, mean_pct
from pairforge.plans.evaluation import scored
from pairforge.plans.labelled import current_labelled
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.annotated import error_type_of
from pairforge.sources.pairs import kept_pairs

RESAMPLES = 1000
COUNTS = ["hyp_len", "ref_len", *(f"m{n}" for n in range(1, 5)), *(f"t{n}" for n in range(1, 5))]


def notes_at_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each output the annotators' note known when it was produced.

    Outputs and notes of an utterance stand in one order of time, where each
    output takes the last note before it; a note of the same moment counts.
    """
    notes = tb.read_table(spark, tables_dir, "utterance_notes").select(
        "utterance_key", F.col("noted_at").alias("at"), F.lit(False).alias("is_output"), F.col("note_id").alias("id"),
        F.struct("note_id", error_type_of("analysis").alias("error_type")).alias("note"), F.lit(None).cast("long").alias("run_id"))
    outputs = tb.model_outputs_once(spark, tables_dir).select(
        "utterance_key", F.col("produced_at").alias("at"), F.lit(True).alias("is_output"), F.col("output_id").alias("id"),
        F.lit(None).cast(notes.schema["note"].dataType).alias("note"), "run_id")
    so_far = Window.partitionBy("utterance_key").orderBy("at", "is_output", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (notes.unionByName(outputs).withColumn("note", F.last("note", ignorenulls=True).over(so_far)).where("is_output")
            .select(F.col("id").alias("output_id"), "run_id", "note.note_id", "note.error_type"))


def vote_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outputs of all runs on an utterance combined into one text by a vote
    on its words, and its CER."""
    latest = F.max_by(F.struct("corrected", "reference"), F.struct("produced_at", "output_id"))
    votes = tb.model_outputs_once(spark, tables_dir).groupBy("utterance_key", "run_id").agg(latest.alias("vote"))
    votes = votes.select("utterance_key", "vote.reference", normalize_code_mixed("vote.corrected").alias("text"))
    votes = votes.groupBy("utterance_key").agg(
        F.count("*").cast("int").alias("voters"), F.min("reference").alias("reference"),
        F.collect_list("text").alias("votes"))

    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([" ".join(consensus([t.split() for t in ts])) for ts in texts], dtype=object)

    voted = tb.spread(votes, "utterance_key").withColumn("voted", vote("votes"))
    voted = voted.select("utterance_key", "voters", "voted", normalize_code_mixed("reference").alias("ref_n"))
    return voted.select("utterance_key", "voters", "voted", (M.cer("ref_n", "voted") * 100).alias("cer_pct"))


def bleu(counts: np.ndarray) -> np.ndarray:
    """Corpus BLEU (0-100) of rows of the sums named in COUNTS."""
    hyp, ref, m, t = counts[:, 0], counts[:, 1], counts[:, 2:6], counts[:, 6:10]
    with np.errstate(divide="ignore", invalid="ignore"):
        zero = np.cumsum(m == 0, axis=1)
        precision = np.where(m > 0, m / t, 1 / (2.0 ** zero * t))
        score = 100 * np.exp(np.log(precision).mean(axis=1) + np.minimum(0, 1 - ref / hyp))
    return np.where((hyp == 0) | (t == 0).any(axis=1), 0.0, score)


def bootstrap_runs(spark: SparkSession, tables_dir: str, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """BLEU difference of every two runs on the utterances both scored, with the
    2.5th and 97.5th percentile over resamples of these utterances.

    In each resample an utterance counts as often as a Poisson draw says, which
    comes from its key: one pass over the data serves all resamples, both runs
    of a pair draw alike, and only sums leave a task.
    """
    sums = files.checkpoint_to_table(spark, scored(spark, tables_dir).groupBy("run_id", "utterance_key").agg(*M.bleu_sums()), "bleu_counts")
    run = lambda name: sums.select("utterance_key", F.col("run_id").alias(f"run_{name}"), F.array(*(F.col(c).cast("double") for c in COUNTS)).alias(name))
    pairs = (run("a").join(run("b"), "utterance_key").where("run_a < run_b")
             .select("run_a", "run_b", F.xxhash64(F.lit(seed), "utterance_key").alias("seed"), "a", "b"))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            seeds, at = np.unique(batch["seed"].to_numpy(), return_inverse=True)
            draws = np.stack([np.random.Generator(np.random.PCG64(int(s) & (1 << 64) - 1)).poisson(1.0, resamples) for s in seeds]) if len(seeds) else None
            for key, rows in batch.groupby(["run_a", "run_b"]).indices.items():
                counts = np.hstack([np.ones((len(rows), 1)), np.stack(batch["a"].to_numpy()[rows]), np.stack(batch["b"].to_numpy()[rows])])
                weights = np.vstack([np.ones(len(rows)), draws[at[rows]].T])  # the first row counts each utterance once
                totals[key] = totals.get(key, 0) + weights @ counts
        for (a, b), total in totals.items():
            yield pd.DataFrame({"run_a": a, "run_b": b, "resample": np.arange(resamples + 1), "sums": list(total)})

    def interval(key, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.stack(rows.sort_values("resample")["sums"].to_numpy())
        a, b = bleu(total[:, 1:11]), bleu(total[:, 11:])
        low, high = np.percentile((a - b)[1:], [2.5, 97.5])
        return pd.DataFrame({"run_a": [key[0]], "run_b": [key[1]], "utterances": [int(total[0, 0])], "bleu_a": [a[0]], "bleu_b": [b[0]],
                             "diff": [a[0] - b[0]], "low": [low], "high": [high]})

    drawn = pairs.mapInPandas(resample, "run_a long, run_b long, resample int, sums array<double>")
    each = F.array(*(F.sum(F.get("sums", i)) for i in range(1 + 2 * len(COUNTS))))
    return (drawn.groupBy("run_a", "run_b", "resample").agg(each.alias("sums")).groupBy("run_a", "run_b").applyInPandas(
        interval, "run_a long, run_b long, utterances long, bleu_a double, bleu_b double, diff double, low double, high double"))


def score_unseen_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of each run on references that also occur among the training
    texts, and on those that do not, to tell learning from remembering."""
    pairs = kept_pairs(tb.pair_records(spark, tables_dir)).select("clean")
    labelled = current_labelled(spark, tables_dir).where("split <> 'test'").select(F.col("clean_sentence").alias("clean"))
    known = (pairs.unionByName(labelled).select(normalize_code_mixed("clean").alias("ref_n")).where("ref_n <> ''")
             .distinct().withColumn("seen", F.lit(True)))
    rows = scored(spark, tables_dir).select("run_id", "ref_n", "cer", "wer", "exact").join(known, "ref_n", "left")
    return rows.groupBy("run_id", F.coalesce("seen", F.lit(False)).alias("seen")).agg(
        F.count("*").alias("rows"), mean_pct("cer", "cer_pct"), mean_pct("wer", "wer_pct"), mean_flag_pct("exact", "exact_pct"))
