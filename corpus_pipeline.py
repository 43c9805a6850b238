"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, tables_dir): drop texts in no
known language, drop exact copies, drop near-duplicates, mix the sources to
their target weights, and pack what is left.  Every stage is written as
Parquet before the next one reads it, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairforge.llm import cluster, exact_dedup, language, mixing, near_dedup, packing


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters go."""
    found = language.identify(docs, language.learn(docs))
    return found.where(found.lang_pred != language.UNDETERMINED).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every document in the training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language identification", known_languages),
    ("exact dedup", without_exact_copies),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cluster.stored(stage(spark, docs, tables_dir))
    return docs
