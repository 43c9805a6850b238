"""Readers for the workload's tables, with explicit schemas.

Each reader takes the folder that holds the tables (``<dir>/<name>.parquet``)
so the same jobs run on a laptop folder or a cluster file system.  The
``*_once`` helpers remove re-delivered copies: rows that share a key are
exact copies, so one row per key is kept with a partially aggregated
``dropDuplicates`` (copies inside one map task collapse before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "corpus_sources": _schema(("source_id", L), ("source_name", S), ("kind", S), ("file_format", S),
                              ("license_note", S), ("added_at", TS)),
    "eval_runs": _schema(("run_id", L), ("model_name", S), ("checkpoint", S), ("beam_size", I),
                         ("max_length", I), ("batch_size", I), ("started_at", TS)),
    "raw_texts": _schema(("file_id", L), ("source_id", L), ("path", S), ("body", S),
                         ("modified_at", TS), ("arrived_at", TS)),
    "pair_records": _schema(("row_id", L), ("source_id", L), ("file_name", S), ("line_no", L),
                            ("noisy_sentence", S), ("correct_sentence", S), ("dyslexic_sentence", S),
                            ("clean_sentence", S), ("dyslexic_chunk", S), ("clean_chunk", S),
                            ("input", S), ("output", S), ("loaded_at", TS)),
    "annotated_records": _schema(("record_id", L), ("source_id", L), ("split", S), ("input_text", S),
                                 ("corrected_text", S), ("analysis", S), ("updated_at", TS)),
    "model_outputs": _schema(("output_id", L), ("run_id", L), ("utterance_key", S), ("reference", S),
                             ("asr_prediction", S), ("corrected", S), ("latency_ms", D),
                             ("produced_at", TS), ("scored_at", TS)),
    "utterance_notes": _schema(("note_id", L), ("utterance_key", S), ("analysis", S), ("noted_at", TS)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def once_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies."""
    return df.dropDuplicates([key])


def raw_texts_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text files, once each, in as many tasks as there are shuffle partitions.

    Work on texts takes long for their few bytes, and adaptive execution merges
    partitions with few bytes, unless their number is given."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return once_by(read_table(spark, tables_dir, "raw_texts").repartition(tasks, "file_id"), "file_id")


def model_outputs_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_by(read_table(spark, tables_dir, "model_outputs"), "output_id")


def pair_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_records")


def annotated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annotated_records")


def eval_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "eval_runs")


def corpus_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_sources")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give CPU-heavy per-row work (noise injection, text metrics) every core.

    A small table stored as one Parquet row group is scanned as one split, so
    narrow work on it would run in one task.  When the plan has fewer
    partitions than the cluster has cores, the rows are hash-partitioned by
    their key over all cores (a small shuffle); a large input already has
    more splits than cores and is returned unchanged, with no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


__all__ = ["SCHEMAS", "read_table", "table_path", "once_by", "raw_texts_once", "model_outputs_once",
           "pair_records", "annotated_records", "eval_runs", "corpus_sources", "spread", "F"]
