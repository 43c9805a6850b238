"""Shuffling, splitting, sampling and publishing the pair corpus."""

from __future__ import annotations

from decimal import Decimal
from math import floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import normalize_code_mixed
from pairforge.operators import splits as S
from pairforge.operators.groups import connected, with_lowest
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.pairs import ingest_pairs, kept_pairs


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = ingest_pairs(tb.pair_records(spark, tables_dir))
    return kept.select("row_id", "dyslexic_sentence", "clean_sentence")


def publish_splits(spark: SparkSession, tables_dir: str, test_share=Decimal("0.2"), seed: int = 42,
                   write: bool = True) -> DataFrame:
    """Exact-size seeded train / test split of the pair corpus; writes train
    and test as separate CSV folders and the counts behind the dataset card."""
    out = S.split_exact(_pairs(spark, tables_dir), "row_id", test_share, seed, "split")
    if not write:
        return out
    return _published(out, files.run_folder(spark, "publish"))


def _published(pairs: DataFrame, root: str) -> DataFrame:
    """Write labelled pairs, each part as its own CSV folder, and their counts."""
    files.write_parquet(pairs, f"{root}/all")
    stored = pairs.sparkSession.read.parquet(f"{root}/all")
    (stored.select("split", "dyslexic_sentence", "clean_sentence").write.partitionBy("split")
     .options(**files.CSV_WRITE_OPTIONS).csv(f"{root}/csv"))
    files.write_csv(card_counts(stored.select("split")), f"{root}/counts")
    return stored


def group_by_shared_texts(pairs: DataFrame, stored) -> DataFrame:
    """Add group_id, the smallest row_id among all pairs that a pair is linked
    to.  Two pairs are linked if they share a normalised text that is not
    empty, on whichever side.  ``pairs`` is read twice."""
    sides = F.array_distinct(F.array(*(normalize_code_mixed(c) for c in ("dyslexic_sentence", "clean_sentence"))))
    texts = stored(tb.spread(pairs, "row_id").select("row_id", F.explode(sides).alias("text")).where("text <> ''"))
    links = with_lowest(texts, "text", "row_id", "first").select(F.col("row_id").alias("a"), F.col("first").alias("b"))
    groups = connected(links, stored).withColumnRenamed("id", "row_id")
    return pairs.join(groups, "row_id", "left").withColumn("group_id", F.coalesce("group_id", "row_id"))


def split_without_leaks(spark: SparkSession, tables_dir: str, test_share=Decimal("0.2"), seed: int = 42) -> DataFrame:
    """Train / test split of the pair corpus in which no text of one part occurs
    in the other.  Linked pairs move as a whole, in a seeded order of their
    groups; the test part misses its share by less than one group."""
    def stored(df: DataFrame) -> DataFrame:
        return files.checkpoint_to_table(spark, df, "linked_pairs")

    pairs = stored(group_by_shared_texts(stored(_pairs(spark, tables_dir)), stored))
    labelled = S.label_parts(pairs, "group_id", lambda n: [("test", floor(n * S.exact(test_share))), ("train", None)], seed)
    return _published(labelled, files.run_folder(spark, "publish_without_leaks"))


def card_counts(split_rows: DataFrame) -> DataFrame:
    """Rows per split plus 'total', with shares."""
    per = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    total = split_rows.agg(F.count(F.lit(1)).alias("rows")).withColumn("split", F.lit("total"))
    return _with_share(per.unionByName(total))


def _with_share(counts: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    # at most three rows
    total = F.max(F.when(F.col("split") == "total", F.col("rows"))).over(Window.partitionBy(F.lit(1)))
    return counts.select("split", "rows", F.coalesce(F.try_divide(F.col("rows") * 100.0, total), F.lit(0.0)).alias("pct"))


def dataset_card_stats(spark: SparkSession, tables_dir: str, test_share=Decimal("0.2")) -> DataFrame:
    """Train, test and total pair counts of the exact split (train =
    floor(n (1 - t)) in decimal), with shares."""
    n = _pairs(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))
    train = S.floor_share(F.col("n"), Decimal(1) - Decimal(str(test_share)))
    rows = F.array(F.struct(F.lit("train").alias("split"), train.alias("rows")),
                   F.struct(F.lit("test").alias("split"), (F.col("n") - train).alias("rows")),
                   F.struct(F.lit("total").alias("split"), F.col("n").alias("rows")))
    return n.select("n", F.explode(rows).alias("r")).select(
        "r.split", F.col("r.rows").cast("long").alias("rows"),
        F.when(F.col("n") > 0, F.col("r.rows") * 100.0 / F.col("n")).alias("pct"))


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded, cluster-independent permutation: each kept pair's position 0..n-1."""
    return S.with_positions(_pairs(spark, tables_dir).select("row_id"), "row_id", seed, "position")


def split_exact(spark: SparkSession, tables_dir: str, test_share=Decimal("0.2"), seed: int = 42) -> DataFrame:
    """Exactly floor(n (1 - t)) kept pairs 'train', the rest 'test'."""
    return S.split_exact(_pairs(spark, tables_dir).select("row_id"), "row_id", test_share, seed, "split")


def split_three_way(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 70/10/20 train / validation / test split with exact sizes."""
    return S.split_three_way(_pairs(spark, tables_dir).select("row_id"), "row_id", seed=seed, split_col="split")


def sample_rows(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k kept pairs chosen by a seeded order on row_id (all if fewer)."""
    p = kept_pairs(tb.pair_records(spark, tables_dir)).select("row_id", "noisy", "clean")
    return S.seeded_sample(p, "row_id", k, seed)


# Reference SQL (DuckDB) for the card counts; tests compare against it.
DATASET_CARD_STATS_SQL = """
WITH r AS (SELECT
  coalesce(nullif(noisy_sentence, ''), nullif(dyslexic_sentence, ''), nullif(dyslexic_chunk, ''), nullif("input", '')) AS noisy,
  coalesce(nullif(correct_sentence, ''), nullif(clean_sentence, ''), nullif(clean_chunk, ''), nullif("output", '')) AS clean
  FROM pair_records),
n AS (SELECT count(*)::BIGINT AS n FROM r WHERE noisy IS NOT NULL AND clean IS NOT NULL),
c AS (SELECT 'train' AS split, floor(n * 0.8::DECIMAL(10, 4))::BIGINT AS rows, n FROM n
      UNION ALL SELECT 'test', n - floor(n * 0.8::DECIMAL(10, 4))::BIGINT, n FROM n
      UNION ALL SELECT 'total', n, n FROM n)
SELECT split, rows, CASE WHEN n > 0 THEN rows * 100.0 / n END AS pct FROM c
"""
