"""Encoded train, validation and test sets for fine-tuning a corrector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import strip_ws
from pairforge.operators import token_ids
from pairforge.operators.splits import hold_out
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.annotated import latest_versions

# Column names of each side, the preferred one first.
INPUT_COLUMNS = ["input_text", "dyslexic_sentence"]
TARGET_COLUMNS = ["corrected_text", "clean_sentence"]


def training_columns(columns: list[str]) -> tuple[str, str]:
    """The input and target column of a labelled table; an error if one is missing."""
    found = [next((c for c in names if c in columns), None) for names in (INPUT_COLUMNS, TARGET_COLUMNS)]
    for column, names in zip(found, (INPUT_COLUMNS, TARGET_COLUMNS)):
        if column is None:
            raise ValueError(f"the table has none of the columns {', '.join(names)}; it has {', '.join(columns)}")
    return found[0], found[1]


def prepare_finetune_data(spark: SparkSession, tables_dir: str, length: int = 128, share="0.15", seed: int = 42) -> DataFrame:
    """Encode the current labelled pairs as train, validation and test sets.

    The official test rows stay test, the official validation rows are left
    out, and exactly 15 % of the train rows (rounded up) are held out as
    validation.  The vocabulary is learned from the remaining train rows alone,
    so other words of the held-out sets are unknown.  Vocabulary and encoded
    rows (by split) are written below the output root.
    """
    records = spark.read.parquet(tb.table_path(tables_dir, "annotated_records"))
    noisy, clean = training_columns(records.columns)
    pairs = latest_versions(records).select("record_id", "split", F.col(noisy).alias("noisy"), F.col(clean).alias("clean"))
    pairs = files.checkpoint_to_table(
        spark, pairs.where((F.length(strip_ws("noisy")) > 0) & (F.length(strip_ws("clean")) > 0)), "finetune_pairs")
    labelled = hold_out(pairs.where("split = 'train'"), "record_id", share, seed, "new_split").unionByName(
        pairs.where("split = 'test'").withColumn("new_split", F.col("split")))
    root = files.run_folder(spark, "finetune")
    words = token_ids.vocabulary(labelled.where("new_split = 'train'"), f"{root}/ranked_words")
    files.write_parquet(words, f"{root}/vocabulary")
    words = spark.read.parquet(f"{root}/vocabulary")
    encoded = token_ids.encode(labelled, words, "record_id", length).join(labelled.select("record_id", "new_split"), "record_id")
    encoded.write.partitionBy("new_split").parquet(f"{root}/encoded")
    return spark.read.schema(encoded.schema).parquet(f"{root}/encoded").select("record_id", "new_split", "input_ids", "attention_mask", "labels")
