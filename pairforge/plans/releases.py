"""Growing releases of the pair corpus.

Each calendar month that brings new pairs is published as a release on top of
the earlier ones.  A published pair never moves between train and test, and
after every release exactly eight tenths of all pairs (rounded down) are train.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.operators.splits import exact, label_parts
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.pairs import ingest_pairs

SIDES = ["dyslexic_sentence", "clean_sentence"]
PUBLISHED = "row_id long, dyslexic_sentence string, clean_sentence string, split string, release date"


def published(spark: SparkSession, target: str) -> DataFrame:
    """All pairs published below ``target``."""
    if not files.table_exists(spark, target):
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(target)


def add_release(spark: SparkSession, target: str, records: DataFrame, month: date, train_share="0.8", seed: int = 42) -> DataFrame:
    """Publish the new pairs of one month and return all published pairs.

    Of equal new pairs the one loaded first stands for all (then the smallest
    row_id).  Months are to be added in order; adding one again changes
    nothing, since its pairs are published already.
    """
    before = published(spark, target)
    following = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    loaded = records.where((F.col("loaded_at") >= F.lit(month)) & (F.col("loaded_at") < F.lit(following)))
    kept, _ = ingest_pairs(loaded, "loaded_at")
    new = (kept.groupBy(*SIDES).agg(F.min_by("row_id", F.struct("loaded_at", "row_id")).alias("row_id"))
           .join(before.select(*SIDES), SIDES, "left_anti"))
    new = files.checkpoint_to_table(spark, new, "new_pairs")
    if new.isEmpty():
        return before
    sizes = before.agg(F.count("*").alias("all"), F.count_if(F.col("split") == "train").alias("train")).first()

    def parts(n: int):
        return [("train", int((sizes["all"] + n) * exact(train_share)) - sizes["train"]), ("test", None)]

    # one folder a month, which appears only once it is complete
    (label_parts(new, "row_id", parts, seed).withColumn("release", F.lit(month))
     .write.mode("append").partitionBy("release").parquet(target))
    return published(spark, target)


def release_counts(pairs: DataFrame) -> DataFrame:
    """Train, test and total pairs after each release."""
    added = {r["release"]: r for r in pairs.groupBy("release").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count("*").alias("total")).collect()}  # one row a month
    rows, train, total = [], 0, 0
    for month in sorted(added):
        train, total = train + added[month]["train"], total + added[month]["total"]
        rows.append((month, train, total - train, total))
    return pairs.sparkSession.createDataFrame(rows, "release date, train long, test long, total long")


def grow_release(spark: SparkSession, tables_dir: str, train_share="0.8", seed: int = 42) -> DataFrame:
    """Publish the pair table month by month and write the counts after each release."""
    records = tb.pair_records(spark, tables_dir)
    months = [r["month"] for r in records.select(F.trunc("loaded_at", "month").alias("month")).distinct().orderBy("month").collect()]
    root = files.run_folder(spark, "releases")
    pairs = published(spark, f"{root}/pairs")
    for month in months:
        pairs = add_release(spark, f"{root}/pairs", records, month, train_share, seed)
    files.write_csv(release_counts(pairs), f"{root}/counts")
    return pairs.select("row_id", "release", *SIDES, "split")
