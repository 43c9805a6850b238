"""Merging annotated record versions into a current table keyed by record_id.

"Newest version wins" is commutative, associative and idempotent, so batches
may be applied in any order and any number of times with the same final
table.  The target is bucketed by a hash of record_id; a merge reads only
the buckets its batch touches (partition pruning), keeps the latest version
per record, stages the result and replaces just those buckets (dynamic
partition overwrite), so a batch costs work in proportion to the buckets it
touches, not to the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import strip_ws
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.annotated import error_type_of, latest_versions

BUCKETS = 64


def merge_versions(spark: SparkSession, target: str, batch: DataFrame, staging_root: str,
                   buckets: int = BUCKETS) -> None:
    """Merge one batch of record versions into the target table."""
    incoming = batch.withColumn("bucket", F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int"))
    if files.table_exists(spark, target):
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        current = spark.read.parquet(target).where(F.col("bucket").isin(touched))
        merged = latest_versions(current.unionByName(incoming))
    else:
        merged = latest_versions(incoming)
    stage = f"{staging_root}/{uuid.uuid4().hex}"
    merged.write.partitionBy("bucket").parquet(stage)
    (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))


def current_view(spark: SparkSession, target: str) -> DataFrame:
    """Published labelled rows of the target: records whose latest version
    has both sides, sides stripped, error type derived."""
    return _published(spark.read.parquet(target))


def _published(current: DataFrame) -> DataFrame:
    return current.where(F.col("input_text").isNotNull() & F.col("corrected_text").isNotNull()).select(
        "record_id", "split", strip_ws("corrected_text").alias("clean_sentence"),
        strip_ws("input_text").alias("dyslexic_sentence"), error_type_of("analysis").alias("error_type"),
        "updated_at")


def upsert_annotated(spark: SparkSession, tables_dir: str, batch_unit: str = "month") -> DataFrame:
    """Apply the annotated export as batches in updated_at order (one batch
    per calendar ``batch_unit``) and return the current labelled table."""
    records = tb.annotated_records(spark, tables_dir)
    start = F.date_trunc(batch_unit, F.col("updated_at").cast("timestamp")).cast("string")
    starts = sorted(r[0] for r in records.where("updated_at is not null").select(start).distinct().collect())
    root = files.run_folder(spark, "annotated_current")
    target = f"{root}/target"
    for first, after in zip(starts, [*starts[1:], None]):
        # plain comparisons reach the Parquet scan
        batch = records.where(F.col("updated_at") >= F.lit(first).cast("timestamp_ntz"))
        if after:
            batch = batch.where(F.col("updated_at") < F.lit(after).cast("timestamp_ntz"))
        merge_versions(spark, target, batch, f"{root}/staging")
    return current_view(spark, target) if starts else _published(records)  # without any version there is no target
