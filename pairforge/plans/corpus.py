"""Jobs that land, resolve, clean and profile raw text files and pair files.

Each job takes ``(spark, tables_dir)`` plus keyword options and returns a
DataFrame; jobs whose purpose includes writing data write it under a fresh
run folder (see :mod:`pairforge.sources.files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.functions.text import (contains_english_word, contains_sinhala, crlf_to_lf, preview,
                                      remove_punctuation, remove_punctuation_ext, split_words, strip_ws, word_change)
from pairforge.operators import token_ids
from pairforge.operators.chunking import aligned_chunks as aligned_chunk_pairs
from pairforge.operators.chunking import word_groups
from pairforge.operators.splits import kth_smallest
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.annotated import labelled_pairs
from pairforge.sources.pairs import detect_pair_columns as detect_columns
from pairforge.sources.pairs import ingest_pairs, kept_pairs, resolve_sides

BULK_FILE = "dyslexic_chunks_bulk.csv"


# ---------------------------------------------------------------------------
# landing

def ingest_text_files(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Land raw text files as one document table.

    Keeps ``*.txt`` files (case-sensitive) of the source folders, skipping
    nested ``/archive/`` folders, keeps one copy of each re-delivered file,
    turns CR LF and lone CR into LF, and records the folder and length.
    """
    raw = tb.read_table(spark, tables_dir, "raw_texts")
    texts = raw.where(F.col("path").endswith(".txt") & ~F.col("path").contains("/archive/"))
    docs = tb.once_by(texts, "file_id").select(
        "file_id", "source_id", "path",
        F.substring_index("path", "/", 1).alias("folder"),
        crlf_to_lf("body").alias("text"),
    ).withColumn("n_chars", F.length("text").cast("long"))
    if not write:
        return docs
    path = files.write_parquet(docs, files.run_folder(spark, "documents"))
    return spark.read.parquet(path)


def ingest_pair_files(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Resolve pair rows of any header scheme into (dyslexic_sentence,
    clean_sentence); rows without a side go to a quarantine table."""
    kept, quarantine = ingest_pairs(tb.pair_records(spark, tables_dir))
    kept = kept.select("row_id", "source_id", "dyslexic_sentence", "clean_sentence")
    if not write:
        return kept
    root = files.run_folder(spark, "pairs")
    files.write_parquet(kept, f"{root}/pairs")
    files.write_parquet(quarantine, f"{root}/quarantine")
    return spark.read.parquet(f"{root}/pairs")


def detect_pair_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair file, the noisy and clean column chosen by header name."""
    return detect_columns(tb.pair_records(spark, tables_dir)).select("file_name", "noisy_col", "clean_col")


def discover_train_test_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find train and test files of a landing tree by file name: 'train' in the
    name makes a train file, else 'test' a test file; the greatest path wins."""
    paths = tb.read_table(spark, tables_dir, "raw_texts").select("path").distinct()
    name = F.substring_index("path", "/", -1)
    role = F.when(name.contains("train"), "train").when(name.contains("test"), "test")
    return (paths.withColumn("role", role).where(F.col("role").isNotNull())
            .groupBy("role").agg(F.max("path").alias("path"), F.count(F.lit(1)).alias("matches")))


# ---------------------------------------------------------------------------
# cleaning and filters

def _cleaned_sides(records: DataFrame) -> DataFrame:
    r = resolve_sides(records)
    return r.withColumn("noisy_c", remove_punctuation_ext("noisy")).withColumn("clean_c", remove_punctuation_ext("clean"))


def count_kept_and_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair file, rows kept and skipped by the non-empty rule after
    punctuation cleaning."""
    c = _cleaned_sides(tb.pair_records(spark, tables_dir))
    ok = (F.length("noisy_c") > 0) & (F.length("clean_c") > 0)
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("kept"),
        F.count_if(~ok).alias("skipped"),
    )


def extract_corpus(spark: SparkSession, tables_dir: str, file_name: str = BULK_FILE,
                   write: bool = True) -> DataFrame:
    """Extract a clean pair corpus from one pair file: choose the columns by
    header name, delete punctuation (and the danda), drop empty pairs, report
    kept and skipped counts and write the corpus as CSV."""
    records = tb.pair_records(spark, tables_dir).where(F.col("file_name") == file_name)
    chosen = detect_columns(records).first()
    if chosen is None:
        raise ValueError(f"no rows for pair file {file_name!r}")
    noisy_col, clean_col = chosen["noisy_col"], chosen["clean_col"]
    cleaned = records.select(
        "row_id",
        remove_punctuation_ext(F.col(noisy_col)).alias("noisy"),
        remove_punctuation_ext(F.col(clean_col)).alias("clean"),
    )
    ok = (F.length("noisy") > 0) & (F.length("clean") > 0)
    corpus = cleaned.where(ok)
    if not write:
        return corpus
    root = files.run_folder(spark, "extract_corpus")
    files.write_csv(corpus.select("noisy", "clean"), f"{root}/corpus")
    files.write_csv(cleaned.agg(F.count_if(ok).alias("kept"), F.count_if(~ok).alias("skipped")),
                    f"{root}/counts")
    return corpus


def extract_all_files(records: DataFrame) -> DataFrame:
    """Clean pairs (row_id, noisy, clean) of every pair file, each read from
    the columns that its own header names."""
    chosen = detect_columns(records).select("file_name", "noisy_col", "clean_col")
    sides = [c for c in records.columns if c.endswith(("_sentence", "_chunk")) or c in ("input", "output")]

    def side(name: str):
        return remove_punctuation_ext(F.coalesce(*[F.when(F.col(name) == c, F.col(c)) for c in sides]))

    pairs = records.join(chosen, "file_name").select("row_id", side("noisy_col").alias("noisy"), side("clean_col").alias("clean"))
    return pairs.where((F.length("noisy") > 0) & (F.length("clean") > 0))


def keep_nonempty_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved sides stripped of Unicode whitespace, flagged kept when both are
    non-empty (null counts as empty)."""
    r = resolve_sides(tb.pair_records(spark, tables_dir))
    noisy, clean = strip_ws("noisy"), strip_ws("clean")
    kept = (F.coalesce(F.length(noisy), F.lit(0)) > 0) & (F.coalesce(F.length(clean), F.lit(0)) > 0)
    return r.select("row_id", noisy.alias("noisy"), clean.alias("clean"), kept.alias("kept"))


def remove_punctuation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both resolved sides with punctuation (and the danda) deleted, whitespace
    collapsed and stripped; a missing side becomes ''."""
    c = _cleaned_sides(tb.pair_records(spark, tables_dir))
    return c.select("row_id", F.col("noisy_c").alias("noisy"), F.col("clean_c").alias("clean"))


def filter_code_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs where either raw side contains an English word."""
    r = resolve_sides(tb.pair_records(spark, tables_dir))
    return r.where(contains_english_word("noisy") | contains_english_word("clean")).select("row_id", "noisy", "clean")


def script_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: Sinhala and English presence on the clean side, word and
    character counts of both sides (a missing side gives false and 0)."""
    r = resolve_sides(tb.pair_records(spark, tables_dir))
    n, c = F.coalesce(F.col("noisy"), F.lit("")), F.coalesce(F.col("clean"), F.lit(""))
    return r.select(
        "row_id",
        contains_sinhala(c).alias("has_sinhala"),
        contains_english_word(c).alias("has_english"),
        F.size(split_words(c)).cast("int").alias("clean_words"),
        F.size(split_words(n)).cast("int").alias("noisy_words"),
        F.length(c).cast("int").alias("clean_chars"),
        F.length(n).cast("int").alias("noisy_chars"),
    )


def peek_pairs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First n kept pairs by row_id, with previews cut to 80 characters."""
    p = kept_pairs(tb.pair_records(spark, tables_dir))
    return p.orderBy("row_id").limit(n).select(
        "row_id", preview("noisy", 80).alias("noisy_preview"), preview("clean", 80).alias("clean_preview"))


def head_fraction(spark: SparkSession, tables_dir: str, p: float = 10) -> DataFrame:
    """First max(1, floor(n p / 100)) kept pairs in row_id order."""
    pairs = kept_pairs(tb.pair_records(spark, tables_dir)).select("row_id", "noisy", "clean")
    n = pairs.count()
    if n == 0:
        return pairs
    from decimal import Decimal
    k = max(1, int((Decimal(n) * Decimal(str(p)) / Decimal(100)).to_integral_value(rounding="ROUND_FLOOR")))
    last = kth_smallest(pairs, "row_id", k)
    return pairs.where(F.col("row_id") <= F.lit(last))


# ---------------------------------------------------------------------------
# dedup, vocabulary, encoding

def dedup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (noisy, clean) kept pair: the smallest row_id and
    the number of copies (partial aggregation absorbs heavily repeated pairs)."""
    p = kept_pairs(tb.pair_records(spark, tables_dir))
    return p.groupBy("noisy", "clean").agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")) \
        .select("row_id", "noisy", "clean", "copies")


def approx_distinct_pairs(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per pair file: exact rows and a HyperLogLog++ estimate of distinct
    (noisy, clean) pairs (mergeable sketches, relative error ``rsd``)."""
    p = kept_pairs(tb.pair_records(spark, tables_dir))
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("noisy", "clean"), rsd).cast("long").alias("distinct_pairs"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The k most frequent clean words (ties by word) with rank and token id
    (rank + 3; ids 0..3 are pad, start, end, unknown)."""
    p = kept_pairs(tb.pair_records(spark, tables_dir))
    counts = p.select(F.explode(split_words("clean")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select("word", "count", rank.cast("int").alias("rank")).withColumn("id", (F.col("rank") + 3).cast("int"))


def _encoded_pairs(spark: SparkSession, tables_dir: str, length: int) -> tuple[DataFrame, DataFrame]:
    """The encoded kept pairs and their vocabulary."""
    pairs = kept_pairs(tb.pair_records(spark, tables_dir)).where((F.length("noisy") > 0) & (F.length("clean") > 0))
    words = token_ids.vocabulary(pairs, files.run_folder(spark, "vocabulary"))
    return token_ids.encode(pairs, words, "row_id", length), words


def encode_fixed_length(spark: SparkSession, tables_dir: str, length: int = 32) -> DataFrame:
    """Encode kept pairs (both stripped sides non-empty) as fixed-length id
    arrays with attention mask and labels, over the vocabulary of all words."""
    return _encoded_pairs(spark, tables_dir, length)[0]


def decode_ids(spark: SparkSession, tables_dir: str, length: int = 32) -> DataFrame:
    """Turn encoded pairs back into text: prediction from the input ids (in the
    place of a model's output), label from the masked labels."""
    encoded, words = _encoded_pairs(spark, tables_dir, length)
    return token_ids.decode(encoded, words, "row_id", prediction="input_ids", label="labels")


def argmax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id with the highest score of every score vector (the embeddings
    table, each element being the score of one id)."""
    scores = tb.read_table(spark, tables_dir, "embeddings")
    return scores.select("vec_id", token_ids.argmax(F.col("embedding")).alias("best_id"))


# ---------------------------------------------------------------------------
# combining and chunk pairs

def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the pair files and of the current annotated export in one table,
    tagged by origin and source name; all rows kept."""
    kept, _ = ingest_pairs(tb.pair_records(spark, tables_dir))
    pairs = kept.select(F.lit("pairs").alias("origin"), F.col("row_id").alias("id"), "source_id",
                        "dyslexic_sentence", "clean_sentence")
    labelled = labelled_pairs(tb.annotated_records(spark, tables_dir)).select(
        F.lit("annotated").alias("origin"), F.col("record_id").alias("id"), "source_id",
        "dyslexic_sentence", "clean_sentence")
    names = tb.corpus_sources(spark, tables_dir).select("source_id", "source_name")
    return (pairs.unionByName(labelled).join(F.broadcast(names), "source_id", "left")
            .select("origin", "id", "source_name", "dyslexic_sentence", "clean_sentence"))


def learn_error_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how noisy words differ from the clean ones they stand for:
    which letters are substituted, deleted, inserted or swapped, how often, and
    as what share of the source's word pairs."""
    noisy, clean = split_words("dyslexic_sentence"), split_words("clean_sentence")
    words = (combine_sources(spark, tables_dir).select("source_name", noisy.alias("noisy"), clean.alias("clean"))
             .where(F.size("noisy") == F.size("clean"))
             .select("source_name", F.explode(F.arrays_zip("noisy", "clean")).alias("w")))
    # equal word pairs are counted first, so each is compared once
    pairs = words.groupBy("source_name", "w.noisy", "w.clean").agg(F.count(F.lit(1)).alias("count"))
    kinds = (pairs.select("source_name", word_change(F.col("noisy"), F.col("clean")).alias("change"), "count")
             .groupBy("source_name", "change").agg(F.sum("count").alias("count")))
    total = F.sum("count").over(Window.partitionBy("source_name"))  # one row for each kind and letters
    return kinds.select("source_name", "change.*", "count", (F.col("count") / total).alias("share"))


def aligned_chunks(spark: SparkSession, tables_dir: str, max_words: int = 4, min_words: int = 2) -> DataFrame:
    """Index-aligned word chunks of the resolved noisy and clean sides,
    punctuation kept."""
    r = resolve_sides(tb.pair_records(spark, tables_dir))
    return (r.select("row_id", F.explode(aligned_chunk_pairs("noisy", "clean", max_words, min_words)).alias("c"))
            .select("row_id", F.col("c.chunk_pos").cast("int").alias("chunk_pos"), "c.noisy_chunk", "c.clean_chunk"))


def chunk_alignment_quality(spark: SparkSession, tables_dir: str, max_words: int = 4, min_words: int = 2) -> DataFrame:
    """Per pair file, how well index-aligned chunks keep together: chunk pairs,
    those whose sides differ in word count, chunks left without a partner, and
    the mean character edit distance per character of the clean chunk."""
    r = resolve_sides(tb.pair_records(spark, tables_dir)).select(
        "file_name", F.coalesce("noisy", F.lit("")).alias("noisy"), F.coalesce("clean", F.lit("")).alias("clean"))
    n_groups = lambda side: F.size(word_groups(split_words(side), max_words, min_words))
    rows = r.select("file_name", aligned_chunk_pairs("noisy", "clean", max_words, min_words).alias("pairs"),
                    F.abs(n_groups("noisy") - n_groups("clean")).alias("unpaired"))
    differ = F.filter("pairs", lambda p: F.size(split_words(p["noisy_chunk"])) != F.size(split_words(p["clean_chunk"])))
    drifts = F.transform("pairs", lambda p: F.levenshtein(p["noisy_chunk"], p["clean_chunk"]) / F.length(p["clean_chunk"]))
    sums = rows.select("file_name", F.size("pairs").alias("pairs"), F.size(differ).alias("differing"), "unpaired",
                       F.aggregate(drifts, F.lit(0.0), lambda total, x: total + x).alias("drift"))
    mean = lambda c: F.try_divide(F.sum(c), F.sum("pairs"))
    return sums.groupBy("file_name").agg(
        F.sum("pairs").alias("chunk_pairs"), F.sum("differing").alias("differing"), mean("differing").alias("differing_share"),
        F.sum("unpaired").alias("unpaired"), mean("drift").alias("drift"))


def small_chunk_pairs(records: DataFrame, max_words: int = 4, min_words: int = 2) -> DataFrame:
    """Aligned chunk pairs of (dyslexic_sentence, clean_sentence) rows, kept if
    either raw chunk has an English word, punctuation deleted, empties dropped,
    one row per distinct pair (smallest row_id, chunk_pos)."""
    src = records.where(F.col("dyslexic_sentence").isNotNull() & F.col("clean_sentence").isNotNull())
    ch = src.select("row_id", F.explode(aligned_chunk_pairs("dyslexic_sentence", "clean_sentence",
                                                            max_words, min_words)).alias("c")) \
        .select("row_id", F.col("c.chunk_pos").cast("int").alias("chunk_pos"), "c.noisy_chunk", "c.clean_chunk")
    ch = ch.where(contains_english_word("noisy_chunk") | contains_english_word("clean_chunk"))
    cleaned = ch.select("row_id", "chunk_pos", remove_punctuation("noisy_chunk").alias("dyslexic_chunk"),
                        remove_punctuation("clean_chunk").alias("clean_chunk"))
    cleaned = cleaned.where((F.length("dyslexic_chunk") > 0) & (F.length("clean_chunk") > 0))
    first = cleaned.groupBy("dyslexic_chunk", "clean_chunk").agg(F.min(F.struct("row_id", "chunk_pos")).alias("k"))
    return first.select("k.row_id", "k.chunk_pos", "dyslexic_chunk", "clean_chunk")


def word_count_report(chunks: DataFrame, col: str = "clean_chunk") -> DataFrame:
    """Words per chunk -> chunks and share of all chunks, ascending."""
    counted = chunks.select(F.size(split_words(col)).cast("int").alias("n_words")).groupBy("n_words").agg(
        F.count(F.lit(1)).alias("chunks"))
    total = F.sum("chunks").over(Window.partitionBy(F.lit(1)))
    return counted.select("n_words", "chunks", (F.col("chunks") * 100.0 / total).alias("pct")).orderBy("n_words")


def small_chunks(spark: SparkSession, tables_dir: str, max_words: int = 4, min_words: int = 2,
                 write: bool = True) -> DataFrame:
    """Cut aligned long pairs into short code-mixed chunk pairs, clean and
    deduplicate them; write them as CSV with a word-count report."""
    result = small_chunk_pairs(tb.pair_records(spark, tables_dir), max_words, min_words)
    if not write:
        return result
    root = files.run_folder(spark, "small_chunks")
    files.write_parquet(result, f"{root}/pairs")
    stored = spark.read.parquet(f"{root}/pairs")
    files.write_csv(stored.select("dyslexic_chunk", "clean_chunk"), f"{root}/csv")
    files.write_csv(word_count_report(stored), f"{root}/word_counts")
    return stored


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose result plain SQL can state; tests compare against it.

_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_PUNCT_EXT = "[.,!?;:\"''\\-()\\[\\]{}<>@#$%^&*+=|\\\\~`/\\x{0964}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean_sql(x: str) -> str:
    collapsed = f"regexp_replace(regexp_replace(coalesce({x}, ''), '{_PUNCT_EXT}', '', 'g'), '{_WS}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '^ | $', '', 'g')"


_RESOLVED = """
  coalesce(nullif(noisy_sentence, ''), nullif(dyslexic_sentence, ''), nullif(dyslexic_chunk, ''), nullif("input", '')) AS noisy,
  coalesce(nullif(correct_sentence, ''), nullif(clean_sentence, ''), nullif(clean_chunk, ''), nullif("output", '')) AS clean
"""

COUNT_KEPT_AND_SKIPPED_SQL = f"""
WITH r AS (SELECT file_name, {_RESOLVED} FROM pair_records),
c AS (SELECT file_name, {_clean_sql('noisy')} AS n, {_clean_sql('clean')} AS c FROM r)
SELECT file_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE length(n) > 0 AND length(c) > 0)::BIGINT AS kept,
       count(*) FILTER (WHERE NOT (length(n) > 0 AND length(c) > 0))::BIGINT AS skipped
FROM c GROUP BY file_name
"""

REMOVE_PUNCTUATION_SQL = f"""
WITH r AS (SELECT row_id, {_RESOLVED} FROM pair_records)
SELECT row_id, {_clean_sql('noisy')} AS noisy, {_clean_sql('clean')} AS clean FROM r
"""

KEPT_PAIRS_SQL = f"""
WITH r AS (SELECT row_id, source_id, {_RESOLVED} FROM pair_records)
SELECT row_id, source_id, {_strip_sql('noisy')} AS dyslexic_sentence, {_strip_sql('clean')} AS clean_sentence
FROM r WHERE noisy IS NOT NULL AND clean IS NOT NULL
"""

INGEST_PAIR_FILES_SQL = KEPT_PAIRS_SQL

# An English word: two or more ASCII letters with no letter, digit or
# underscore of any script on either side (RE2 has no look-around, so the
# neighbours are matched as part of the pattern).
_ENGLISH_WORD_SQL = "(^|[^\\p{L}\\p{N}_])[a-zA-Z]{2,}([^\\p{L}\\p{N}_]|$)"

def _word_count_sql(x: str) -> str:
    return f"len(regexp_extract_all(coalesce({x}, ''), '[^{_WS[1:-1]}]+'))::INTEGER"


SCRIPT_PROFILE_SQL = f"""
WITH r AS (SELECT row_id, {_RESOLVED} FROM pair_records)
SELECT row_id,
  coalesce(regexp_matches(clean, '[\\x{{0D80}}-\\x{{0DFF}}]'), false) AS has_sinhala,
  coalesce(regexp_matches(clean, '{_ENGLISH_WORD_SQL}'), false) AS has_english,
  {_word_count_sql('clean')} AS clean_words, {_word_count_sql('noisy')} AS noisy_words,
  length(coalesce(clean, ''))::INTEGER AS clean_chars, length(coalesce(noisy, ''))::INTEGER AS noisy_chars
FROM r
"""

TOP_WORDS_SQL = f"""
WITH k AS ({KEPT_PAIRS_SQL}),
w AS (SELECT unnest(regexp_extract_all(clean_sentence, '[^{_WS[1:-1]}]+')) AS word FROM k),
c AS (SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word),
r AS (SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM c)
SELECT word, count, rank::INTEGER AS rank, (rank + 3)::INTEGER AS id FROM r WHERE rank <= 1000
"""

def _group_count_sql(ws: str) -> str:
    """Groups of 4 words, a last group under 2 words dropped."""
    return f"(len({ws}) // 4 + CASE WHEN len({ws}) % 4 >= 2 THEN 1 ELSE 0 END)"


def _aligned_sql(source: str) -> str:
    """Index-aligned 4-word chunk pairs of the (row_id, noisy, clean) rows of
    ``source``."""
    return f"""
WITH r AS ({source}),
w AS (SELECT row_id, regexp_extract_all(coalesce(noisy, ''), '[^{_WS[1:-1]}]+') AS nw,
             regexp_extract_all(coalesce(clean, ''), '[^{_WS[1:-1]}]+') AS cw FROM r),
k AS (SELECT *, least({_group_count_sql('nw')}, {_group_count_sql('cw')}) AS cnt FROM w),
c AS (SELECT row_id, nw, cw, unnest(generate_series(0, cnt - 1)) AS chunk_pos FROM k WHERE cnt > 0)
SELECT row_id, chunk_pos::INTEGER AS chunk_pos,
       array_to_string(list_slice(nw, chunk_pos * 4 + 1, chunk_pos * 4 + 4), ' ') AS noisy_chunk,
       array_to_string(list_slice(cw, chunk_pos * 4 + 1, chunk_pos * 4 + 4), ' ') AS clean_chunk
FROM c
"""


ALIGNED_CHUNKS_SQL = _aligned_sql(f"SELECT row_id, {_RESOLVED} FROM pair_records")

_PUNCT = _PUNCT_EXT.replace("\\x{0964}", "")


def _clean_basic_sql(x: str) -> str:
    collapsed = f"regexp_replace(regexp_replace({x}, '{_PUNCT}', '', 'g'), '{_WS}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '^ | $', '', 'g')"


SMALL_CHUNKS_SQL = f"""
WITH a AS ({_aligned_sql("SELECT row_id, dyslexic_sentence AS noisy, clean_sentence AS clean FROM pair_records "
                         "WHERE dyslexic_sentence IS NOT NULL AND clean_sentence IS NOT NULL")}),
e AS (SELECT * FROM a WHERE regexp_matches(noisy_chunk, '{_ENGLISH_WORD_SQL}')
                         OR regexp_matches(clean_chunk, '{_ENGLISH_WORD_SQL}')),
p AS (SELECT row_id, chunk_pos, {_clean_basic_sql('noisy_chunk')} AS dyslexic_chunk,
             {_clean_basic_sql('clean_chunk')} AS clean_chunk FROM e),
q AS (SELECT * FROM p WHERE length(dyslexic_chunk) > 0 AND length(clean_chunk) > 0)
SELECT DISTINCT ON (dyslexic_chunk, clean_chunk) row_id, chunk_pos, dyslexic_chunk, clean_chunk
FROM q ORDER BY dyslexic_chunk, clean_chunk, row_id, chunk_pos
"""

EXTRACT_CORPUS_SQL = f"""
WITH c AS (SELECT row_id, {_clean_sql('dyslexic_chunk')} AS noisy, {_clean_sql('clean_chunk')} AS clean
           FROM pair_records WHERE file_name = '{BULK_FILE}')
SELECT row_id, noisy, clean FROM c WHERE length(noisy) > 0 AND length(clean) > 0
"""

FILTER_CODE_MIXED_SQL = f"""
WITH r AS (SELECT row_id, {_RESOLVED} FROM pair_records)
SELECT row_id, noisy, clean FROM r
WHERE coalesce(regexp_matches(noisy, '{_ENGLISH_WORD_SQL}'), false)
   OR coalesce(regexp_matches(clean, '{_ENGLISH_WORD_SQL}'), false)
"""

KEEP_NONEMPTY_PAIRS_SQL = f"""
WITH r AS (SELECT row_id, {_RESOLVED} FROM pair_records),
s AS (SELECT row_id, {_strip_sql('noisy')} AS noisy, {_strip_sql('clean')} AS clean FROM r)
SELECT row_id, noisy, clean, coalesce(length(noisy), 0) > 0 AND coalesce(length(clean), 0) > 0 AS kept FROM s
"""

DEDUP_PAIRS_SQL = f"""
WITH k AS ({KEPT_PAIRS_SQL})
SELECT min(row_id) AS row_id, dyslexic_sentence AS noisy, clean_sentence AS clean, count(*)::BIGINT AS copies
FROM k GROUP BY dyslexic_sentence, clean_sentence
"""

PEEK_PAIRS_SQL = f"""
WITH k AS ({KEPT_PAIRS_SQL})
SELECT row_id,
  CASE WHEN length(dyslexic_sentence) > 80 THEN substr(dyslexic_sentence, 1, 80) || '...' ELSE dyslexic_sentence END AS noisy_preview,
  CASE WHEN length(clean_sentence) > 80 THEN substr(clean_sentence, 1, 80) || '...' ELSE clean_sentence END AS clean_preview
FROM k ORDER BY row_id LIMIT 10
"""

HEAD_FRACTION_SQL = f"""
WITH k AS ({KEPT_PAIRS_SQL}),
n AS (SELECT greatest(1, floor(count(*) * 10 / 100))::BIGINT AS keep FROM k),
r AS (SELECT row_id, dyslexic_sentence AS noisy, clean_sentence AS clean,
             row_number() OVER (ORDER BY row_id) AS rn FROM k)
SELECT row_id, noisy, clean FROM r, n WHERE rn <= keep
"""

INGEST_TEXT_FILES_SQL = """
WITH t AS (SELECT DISTINCT ON (file_id) * FROM raw_texts
           WHERE suffix(path, '.txt') AND strpos(path, '/archive/') = 0)
SELECT file_id, source_id, path, split_part(path, '/', 1) AS folder,
       regexp_replace(body, '\\r\\n?', chr(10), 'g') AS text,
       length(regexp_replace(body, '\\r\\n?', chr(10), 'g'))::BIGINT AS n_chars
FROM t
"""

DISCOVER_TRAIN_TEST_FILES_SQL = """
WITH p AS (SELECT DISTINCT path FROM raw_texts),
r AS (SELECT path, CASE WHEN strpos(split_part(path, '/', -1), 'train') > 0 THEN 'train'
                        WHEN strpos(split_part(path, '/', -1), 'test') > 0 THEN 'test' END AS role FROM p)
SELECT role, max(path) AS path, count(*)::BIGINT AS matches FROM r WHERE role IS NOT NULL GROUP BY role
"""
