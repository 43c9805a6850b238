"""Structured Streaming jobs: chunk text files as they land, score corrector
outputs as they land, and merge annotated record versions.

The streams read a landing folder with the file source (a path glob picks
one table's files) and run with an ``availableNow`` trigger, so a run
processes everything that has landed and stops; the checkpoint folder makes
the next run resume from the last committed offset.  Exactly-once output
comes from Spark's file sink (its commit log ignores files of uncommitted
batches) or from idempotent overwrites of small result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions import metrics as M
from pairforge.functions.text import normalize_code_mixed
from pairforge.operators.chunking import chunk_sentences, split_sentences
from pairforge.operators.drift import daily_alerts
from pairforge.sources import files
from pairforge.sources.tables import SCHEMAS


def landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet data of one table landing in ``folder``: files or
    folders whose name starts with the table name (``raw_texts.parquet``,
    ``raw_texts-0001/part-*.parquet``, ...).  New files are taken oldest
    first, ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*")


# ---------------------------------------------------------------------------
# chunk arrivals

def chunk_arrivals(stream: DataFrame, max_words: int = 4, min_words: int = 2) -> DataFrame:
    """Chunks of newly landed files.  A file delivered again (same file_id) is
    dropped by streaming deduplication on file_id, whose state keeps one small
    entry per file seen, so it survives restarts through the checkpoint."""
    first = stream.dropDuplicates(["file_id"]).select("file_id", "body", "arrived_at")
    sents = split_sentences(first, ["file_id", "arrived_at"], "body")
    sents = sents.withColumn("sent_pos", F.col("sent_pos").cast("int"))
    ch = chunk_sentences(sents, ["file_id", "sent_pos", "arrived_at"], max_words, min_words)
    return ch.select("file_id", "sent_pos", F.col("chunk_pos").cast("int").alias("chunk_pos"), "chunk",
                     F.col("n_words").cast("int").alias("n_words"), "arrived_at")


def run_chunk_arrivals(spark: SparkSession, landing_folder: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Process everything that has landed, append chunks to ``output`` (Parquet
    file sink, exactly once) and return the output table."""
    q = (chunk_arrivals(landing_stream(spark, landing_folder, "raw_texts", files_per_batch))
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(output))
    q.awaitTermination()
    return spark.read.parquet(output)


def stream_chunk_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk the text files of ``tables_dir`` as a stream (output and checkpoint
    under a fresh run folder)."""
    root = files.run_folder(spark, "chunk_arrivals")
    return run_chunk_arrivals(spark, tables_dir, f"{root}/chunks", f"{root}/checkpoint")


# ---------------------------------------------------------------------------
# scoring outputs as they land

def scored_rows(outputs: DataFrame) -> DataFrame:
    """Row CER / WER / exact match of each output, once per output_id."""
    n = outputs.select("output_id", "run_id", F.to_date("produced_at").alias("day"),
                       normalize_code_mixed("reference").alias("r"), normalize_code_mixed("corrected").alias("h"))
    return n.select("output_id", "run_id", "day", M.cer("r", "h").alias("cer"), M.wer("r", "h").alias("wer"),
                    (F.col("r") == F.col("h")).cast("int").alias("exact")).dropDuplicates(["output_id"])


def daily_metrics(scored: DataFrame) -> DataFrame:
    """Mean row metrics per (run, day)."""
    pct = lambda c: F.sum(c) * 100.0 / F.count(F.lit(1))
    return scored.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), pct("cer").alias("cer_pct"), pct("wer").alias("wer_pct"), pct("exact").alias("exact_pct"))


def run_score_outputs(spark: SparkSession, landing_folder: str, metrics_table: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Keep the per-run, per-day metrics table current.

    Scores are stored by micro-batch beside the metrics table.  A batch adds
    only outputs that no other batch has stored for the same days, then
    rebuilds the metrics of those days, however late they come.  A replayed
    batch overwrites its own scores, so nothing counts twice."""
    store = f"{metrics_table.rstrip('/')}-scores"

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{store}/batch={batch_id}"
        new = files.checkpoint_to_table(spark, scored_rows(batch), "scored_batch")
        days = [r["day"] for r in new.select("day").distinct().collect()]
        if not days:
            return
        if files.table_exists(spark, store):
            known = spark.read.parquet(store).where((F.col("batch") != batch_id) & F.col("day").isin(days))
            new = new.join(known.select("output_id"), "output_id", "left_anti")
        new.write.mode("overwrite").parquet(path)
        touched = spark.read.parquet(store).where(F.col("day").isin(days))
        (daily_metrics(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(metrics_table))

    q = (landing_stream(spark, landing_folder, "model_outputs", files_per_batch)
         .writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    if files.table_exists(spark, metrics_table):
        metrics = spark.read.parquet(metrics_table)
    else:  # nothing has landed yet
        metrics = daily_metrics(scored_rows(spark.createDataFrame([], SCHEMAS["model_outputs"])))
    return metrics.select("run_id", "day", "rows", "cer_pct", "wer_pct", "exact_pct")


def stream_score_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the corrector outputs of ``tables_dir`` as a stream."""
    root = files.run_folder(spark, "score_outputs")
    return run_score_outputs(spark, tables_dir, f"{root}/metrics", f"{root}/checkpoint")


# ---------------------------------------------------------------------------
# watching for drift

def run_drift_alerts(spark: SparkSession, landing_folder: str, scores_table: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Score outputs that have landed since the last run, once each, and return
    the alerts of every run and day.

    Alerts are derived from all stored scores in the order the outputs were
    scored, so files may land in any order and none is lost or repeated."""
    n = landing_stream(spark, landing_folder, "model_outputs", files_per_batch).select(
        "output_id", "run_id", "scored_at", normalize_code_mixed("reference").alias("r"), normalize_code_mixed("corrected").alias("h"))
    scores = n.select("output_id", "run_id", "scored_at", M.cer("r", "h").cast("double").alias("cer"))
    q = (scores.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(scores_table))
    q.awaitTermination()
    return daily_alerts(spark.read.schema(scores.schema).parquet(scores_table))


def drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the character error rate of each run in ``tables_dir`` as a stream."""
    root = files.run_folder(spark, "drift_alerts")
    return run_drift_alerts(spark, tables_dir, f"{root}/scores", f"{root}/checkpoint")
