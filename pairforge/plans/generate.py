"""Noise-generation jobs: seeded error injection into clean text.

All draws are hashes of (seed, row key, step, slot), so every job is
deterministic for a seed and independent of partitioning.  Noise is applied
with native higher-order functions inside one projection: no shuffle is
needed except where the job deduplicates or reports a distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions import noise as N
from pairforge.functions.draws import Draws, uniform
from pairforge.functions.text import remove_punctuation, split_words, strip_ws
from pairforge.operators import learned_noise
from pairforge.operators.splits import split_exact
from pairforge.plans import texts
from pairforge.plans.corpus import extract_all_files
from pairforge.plans.labelled import aligned_words, current_labelled
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.pairs import resolve_sides

SEED = 42


def _error_count(seed: int, *key) -> F.Column:
    return N.error_count(uniform(F.lit(seed), *key, F.lit("count")), uniform(F.lit(seed), *key, F.lit("count45")))


# ---------------------------------------------------------------------------
# pair generators

def noisy_pairs(chunks: DataFrame, seed: int = SEED, with_kinds: bool = False) -> DataFrame:
    """(noisy, correct) pairs from chunks keyed by (file_id, sent_pos, chunk_pos),
    on request with the kinds of the errors drawn."""
    key = [F.col("file_id"), F.col("sent_pos"), F.col("chunk_pos")]
    d = Draws(seed, *key)
    k = _error_count(seed, *key)
    with_k = chunks.withColumn("error_count", k)
    pair = F.struct(remove_punctuation(N.noisy_sentence(F.col("chunk"), F.col("error_count"), d)).alias("noisy_sentence"),
                    remove_punctuation("chunk").alias("correct_sentence"))
    # Spark would move a condition on the rows below the noise and work the noise out twice
    kept = F.filter(F.array(pair), lambda p: (F.length(p["noisy_sentence"]) > 0) & (F.length(p["correct_sentence"]) > 0))
    return with_k.select("*", F.explode(kept).alias("pair")).select(
        "file_id", "sent_pos", "chunk_pos", "pair.noisy_sentence", "pair.correct_sentence", "error_count",
        *([N.noisy_kinds(F.col("chunk"), F.col("error_count"), d).alias("kinds")] if with_kinds else []))


ERROR_BUCKETS = ["0", "1", "2", "3", "4+"]


def error_count_report(pairs: DataFrame) -> DataFrame:
    """Pairs per drawn error-count bucket 0, 1, 2, 3, 4+ (every bucket listed,
    from one aggregate row)."""
    bucket = F.when(F.col("error_count") >= 4, "4+").otherwise(F.col("error_count").cast("string"))
    counts = pairs.agg(*[F.count_if(bucket == b).alias(f"b{i}") for i, b in enumerate(ERROR_BUCKETS)])
    total = sum((F.col(f"b{i}") for i in range(len(ERROR_BUCKETS))), F.lit(0))
    rows = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(f"b{i}").alias("pairs"))
                     for i, b in enumerate(ERROR_BUCKETS)])
    return counts.select(total.alias("_n"), F.explode(rows).alias("r")).select(
        "r.bucket", F.col("r.pairs").cast("long").alias("pairs"),
        F.when(F.col("_n") > 0, F.col("r.pairs") * 100.0 / F.col("_n")).otherwise(0.0).alias("pct"))


def generate_noisy_pairs(spark: SparkSession, tables_dir: str, seed: int = SEED, write: bool = True) -> DataFrame:
    """Chunk text files, draw an error count per chunk, inject sentence and
    word errors, delete punctuation on both sides and drop empty pairs; writes
    the pairs as CSV and the error-count distribution."""
    pairs = noisy_pairs(texts.chunks(spark, tables_dir), seed)
    if not write:
        return pairs
    root = files.run_folder(spark, "noisy_pairs")
    files.write_parquet(pairs, f"{root}/pairs")
    stored = spark.read.parquet(f"{root}/pairs")
    files.write_csv(stored.select("noisy_sentence", "correct_sentence"), f"{root}/csv")
    files.write_csv(error_count_report(stored), f"{root}/error_counts")
    return stored


def noise_from_corrections(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Give the chunks of the text files letter errors at the rates found in the
    labelled corrections; writes the pairs and the rates."""
    root = files.run_folder(spark, "noise_from_corrections")
    words = aligned_words(current_labelled(spark, tables_dir)).groupBy("noisy", "clean").agg(F.count(F.lit(1)).alias("count"))
    rates = learned_noise.error_rates(words, lambda df: files.checkpoint_to_table(spark, df, "word_changes"))
    files.write_parquet(rates, f"{root}/rates")
    chunks = tb.spread(texts.chunks(spark, tables_dir), "file_id", "sent_pos")
    pairs = learned_noise.with_errors(chunks, spark.read.parquet(f"{root}/rates"), ["file_id", "sent_pos", "chunk_pos"], "chunk", seed)
    return spark.read.parquet(files.write_parquet(pairs, f"{root}/pairs"))


def error_count_distribution(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Distribution of drawn error counts over generated noisy pairs."""
    return error_count_report(noisy_pairs(texts.chunks(spark, tables_dir), seed))


def effective_error_rate(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Per drawn error count: pairs, pairs whose text really changed, share."""
    p = noisy_pairs(texts.chunks(spark, tables_dir), seed)
    changed = F.col("noisy_sentence") != F.col("correct_sentence")
    return p.groupBy("error_count").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(changed).alias("changed")) \
        .withColumn("share", F.col("changed") / F.col("pairs"))


def clean_chunks(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Non-empty clean_chunk values by row_id, each with its drawn error count."""
    src = records.where(F.col("clean_chunk").isNotNull()).select(
        "row_id", strip_ws("clean_chunk").alias("clean_chunk")).where(F.length("clean_chunk") > 0)
    src = tb.spread(src, "row_id")
    return src.withColumn("error_count", _error_count(seed, F.col("row_id")))


def dyslexic_pairs(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Dyslexic chunks from non-empty clean_chunk values, keyed by row_id."""
    noisy = N.dyslexic_chunk(F.col("clean_chunk"), F.col("error_count"), Draws(seed, F.col("row_id")))
    return clean_chunks(records, seed).select("row_id", noisy.alias("dyslexic_chunk"), "clean_chunk", "error_count")


def generate_dyslexic_pairs(spark: SparkSession, tables_dir: str, seed: int = SEED, write: bool = True) -> DataFrame:
    """Dyslexic-style noisy chunks from clean chunks (no punctuation cleaning
    afterwards); writes the pairs as CSV and the error-count distribution."""
    pairs = dyslexic_pairs(tb.pair_records(spark, tables_dir), seed)
    if not write:
        return pairs
    root = files.run_folder(spark, "dyslexic_pairs")
    files.write_parquet(pairs, f"{root}/pairs")
    stored = spark.read.parquet(f"{root}/pairs")
    files.write_csv(stored.select("dyslexic_chunk", "clean_chunk"), f"{root}/csv")
    files.write_csv(error_count_report(stored), f"{root}/error_counts")
    return stored


# For each generator and error kind: its weight, and the drawn names counted as it.
NOISE_KINDS = [
    ("noisy", "spelling", 0.25, ["spelling"]),
    ("noisy", "phonetic", 0.25, ["phonetic"]),
    ("noisy", "diacritic", 0.25, ["diacritic"]),
    ("noisy", "grammar", 0.25, ["grammar"]),
    ("dyslexic", "boundary", 0.12, ["boundary"]),
    ("dyslexic", "diacritic", 0.38, ["diacritic", "diacritic2"]),
    ("dyslexic", "spelling", 0.18, ["spelling"]),
    ("dyslexic", "confusion", 0.22, ["rule"]),
    ("dyslexic", "prenasal", 0.12, ["prenasal"]),
    ("dyslexic", "encoding", 0.10, ["encoding"]),
]


def noise_kind_mix(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """How often each error kind was drawn for the generated pairs, against its
    weight, to check the generators.

    base counts the draws at which the kind could come up: all errors, but for
    dyslexic word errors only those whose word has a Sinhala character."""
    dyslexic = N.dyslexic_kinds(F.col("clean_chunk"), F.col("error_count"), Draws(seed, F.col("row_id")))
    kinds = (noisy_pairs(texts.chunks(spark, tables_dir), seed, with_kinds=True).select(F.lit("noisy").alias("generator"), "kinds")
             .unionByName(clean_chunks(tb.pair_records(spark, tables_dir), seed)
                          .select(F.lit("dyslexic").alias("generator"), dyslexic.alias("kinds"))))
    drawn = kinds.select("generator", F.explode("kinds").alias("kind"))

    def times(generator: str, names: list[str] | None = None) -> F.Column:
        return F.count_if((F.col("generator") == generator) & (F.col("kind").isin(names) if names else F.lit(True)))

    word_kinds = [name for generator, kind, _, names in NOISE_KINDS for name in names if generator == "dyslexic" and kind != "boundary"]
    counts = [F.struct(F.lit(generator).alias("generator"), F.lit(kind).alias("kind"), times(generator, names).alias("drawn"),
                       times(generator, word_kinds if generator == "dyslexic" and kind != "boundary" else None).alias("base"),
                       F.lit(weight).alias("expected")) for generator, kind, weight, names in NOISE_KINDS]
    return drawn.agg(F.array(*counts).alias("rows")).select(F.explode("rows").alias("r")).select(
        "r.generator", "r.kind", "r.drawn", "r.base", F.try_divide("r.drawn", "r.base").alias("share"), "r.expected")


# ---------------------------------------------------------------------------
# single-operator jobs

def _chunk_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = texts.chunks(spark, tables_dir)
    return c.select("file_id", "sent_pos", "chunk_pos",
                    F.posexplode(split_words("chunk")).alias("word_pos", "word")).withColumn(
        "word_pos", F.col("word_pos").cast("int"))


def _word_job(spark, tables_dir, seed, op, **found) -> DataFrame:
    """One error per chunk word.  ``found`` gives, by name, what ``op`` needs to
    know of a word: in a column of its own it is worked out once, by compiled
    code, which Spark does not use inside lambda functions."""
    w = _chunk_words(spark, tables_dir)
    d = Draws(seed, F.col("file_id"), F.col("sent_pos"), F.col("chunk_pos"), F.col("word_pos"))
    w = w.select("*", *[value(F.col("word"), d).alias(name) for name, value in found.items()])
    noisy = op(F.col("word"), d, **{name: F.col(name) for name in found})
    return w.select("file_id", "sent_pos", "chunk_pos", "word_pos", "word", noisy.alias("noisy_word"))


def inject_spelling_errors(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One spelling error (substitute, delete, insert, swap, double) per chunk word."""
    return _word_job(spark, tables_dir, seed, N.spelling_error)


def inject_phonetic_errors(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One sound-alike letter swap per chunk word, else a vowel-sign error."""
    return _word_job(spark, tables_dir, seed, N.phonetic_error, place=N.phonetic_place)


def inject_diacritic_errors(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One vowel-sign error (remove, replace, add) per chunk word."""
    return _word_job(spark, tables_dir, seed, N.diacritic_error)


def dyslexic_word_errors(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One weighted dyslexic error kind per word of the resolved clean side
    of the pair files (words without Sinhala stay unchanged)."""
    r = resolve_sides(tb.pair_records(spark, tables_dir)).where(F.col("clean").isNotNull())
    w = r.select("row_id", F.posexplode(split_words("clean")).alias("word_pos", "word")).withColumn(
        "word_pos", F.col("word_pos").cast("int"))
    d = Draws(seed, F.col("row_id"), F.col("word_pos"))
    return w.select("row_id", "word_pos", "word", N.dyslexic_word_error(F.col("word"), d).alias("noisy_word"))


def grammar_errors(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One grammar error per sentence: suffix change, neighbour swap,
    particle drop or particle insert."""
    s = texts.sentences(spark, tables_dir)
    d = Draws(seed, F.col("file_id"), F.col("sent_pos"))
    noisy = F.array_join(N.grammar_error(split_words("sentence"), d), " ")
    return s.select("file_id", "sent_pos", "sentence", noisy.alias("noisy_sentence"))


def merge_split_errors(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One word-boundary error per clean chunk: join two neighbours or cut a long word."""
    src = tb.pair_records(spark, tables_dir).where(F.col("clean_chunk").isNotNull()).select(
        "row_id", strip_ws("clean_chunk").alias("clean_chunk"))
    return src.select("row_id", "clean_chunk",
                      N.merge_split_error(F.col("clean_chunk"), Draws(seed, F.col("row_id"))).alias("noisy_chunk"))


def finetune_noise(spark: SparkSession, tables_dir: str, seed: int = SEED, error_rate: float = 0.3) -> DataFrame:
    """Augment clean targets: with probability 0.3 one random word gets one of
    eight error kinds."""
    r = resolve_sides(tb.pair_records(spark, tables_dir)).select("row_id", strip_ws("clean").alias("clean")) \
        .where(F.length("clean") > 0)
    return r.select("row_id", "clean",
                    N.finetune_noise(F.col("clean"), Draws(seed, F.col("row_id")), error_rate).alias("noisy"))


# ---------------------------------------------------------------------------
# final dataset

def build_dataset(spark: SparkSession, tables_dir: str, seed: int = SEED, test_share: str = "0.2",
                  write: bool = True) -> DataFrame:
    """Final training corpus: generated noisy pairs, dyslexic chunk pairs and
    the pairs of all pair files, deduplicated on (noisy, clean) keeping the
    smallest source key, then split exactly 80/20 by a seeded order.  The
    deduplicated pairs are stored under the output root before the split."""
    noisy = noisy_pairs(texts.chunks(spark, tables_dir), seed).select(
        F.concat_ws(":", F.lit("noisy"), "file_id", "sent_pos", "chunk_pos").alias("pair_key"),
        F.col("noisy_sentence").alias("dyslexic_sentence"), F.col("correct_sentence").alias("clean_sentence"))
    dys = dyslexic_pairs(tb.pair_records(spark, tables_dir), seed).select(
        F.concat_ws(":", F.lit("dyslexic"), "row_id").alias("pair_key"),
        F.col("dyslexic_chunk").alias("dyslexic_sentence"), F.col("clean_chunk").alias("clean_sentence"))
    ext = extract_all_files(tb.pair_records(spark, tables_dir)).select(
        F.concat_ws(":", F.lit("extracted"), "row_id").alias("pair_key"),
        F.col("noisy").alias("dyslexic_sentence"), F.col("clean").alias("clean_sentence"))
    union = noisy.unionByName(dys).unionByName(ext)
    dedup = union.groupBy("dyslexic_sentence", "clean_sentence").agg(F.min("pair_key").alias("pair_key"))
    # The exact split reads its input twice (bucket counts, then positions);
    # storing the deduplicated pairs once keeps the noise generation from
    # running twice and cuts the lineage.
    dedup = files.checkpoint_to_table(spark, dedup, "dataset_dedup")
    out = split_exact(dedup, "pair_key", test_share, seed, "split").select(
        "pair_key", "dyslexic_sentence", "clean_sentence", "split")
    if not write:
        return out
    root = files.run_folder(spark, "dataset")
    files.write_parquet(out, f"{root}/pairs")
    stored = spark.read.parquet(f"{root}/pairs")
    (stored.select("split", "dyslexic_sentence", "clean_sentence").write.partitionBy("split")
     .options(**files.CSV_WRITE_OPTIONS).csv(f"{root}/csv"))
    return stored
