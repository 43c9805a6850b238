"""Jobs over the annotated export: current labelled pairs, labels, splits,
statistics, exports and a word-level lookup corrector."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairforge.functions import metrics as M
from pairforge.functions.text import chars, split_words
from pairforge.operators.splits import hold_out, split_ratio as ratio_split
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.annotated import error_type_of as error_type_expr
from pairforge.sources.annotated import labelled_pairs, latest_versions

LABELLED_COLUMNS = ["record_id", "split", "clean_sentence", "dyslexic_sentence", "error_type"]


def current_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_pairs(tb.annotated_records(spark, tables_dir))


def transform_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled pairs of all splits in one table: latest version per record,
    null sides dropped, sides stripped, error type from the JSON analysis."""
    return current_labelled(spark, tables_dir).select(*LABELLED_COLUMNS)


def error_type_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error label per annotated row (all rows, versions and copies kept)."""
    a = tb.annotated_records(spark, tables_dir)
    return a.select("record_id", "updated_at", error_type_expr("analysis").alias("error_type"))


def _stats(df: DataFrame, group_cols) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("error_type").alias("error_types"),
        F.avg(F.length("clean_sentence")).alias("mean_clean_chars"),
        F.avg(F.length("dyslexic_sentence")).alias("mean_noisy_chars"))


def build_corpus_all(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Build the labelled corpus, write it as CSV and Parquet, and report per
    split and overall: rows, distinct error types and mean side lengths."""
    lab = current_labelled(spark, tables_dir).select(*LABELLED_COLUMNS)
    if write:
        root = files.run_folder(spark, "labelled_corpus")
        files.write_parquet(lab, f"{root}/parquet")
        lab = spark.read.parquet(f"{root}/parquet")
        files.write_csv(lab, f"{root}/csv")
    per_split = _stats(lab, ["split"])
    overall = _stats(lab, []).withColumn("split", F.lit("all"))
    out = per_split.unionByName(overall).select("split", F.col("rows").cast("long"),
                                                F.col("error_types").cast("long"), "mean_clean_chars",
                                                "mean_noisy_chars")
    return out


def error_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per error type: count, share of all labelled rows and rank (count
    descending, ties by name)."""
    lab = current_labelled(spark, tables_dir)
    counts = lab.groupBy("error_type").agg(F.count(F.lit(1)).alias("count"))
    # one row per distinct label: a small table, ranked with a global window
    from pyspark.sql import Window
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("error_type")))
    return counts.select("error_type", "count", (F.col("count") * 100.0 / total).alias("pct"),
                         rank.cast("int").alias("rank"))


def filter_by_error_type(spark: SparkSession, tables_dir: str, error_type: str = "spelling") -> DataFrame:
    """Current labelled pairs of one error type (exact text)."""
    lab = current_labelled(spark, tables_dir)
    return lab.where(F.col("error_type") == F.lit(error_type)).select(
        "record_id", "split", "dyslexic_sentence", "clean_sentence")


def dataset_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total rows, distinct error types, the label distribution as a
    map, and mean clean / noisy lengths.  Rows are first reduced per label (a
    small table), then folded into the single summary row."""
    lab = current_labelled(spark, tables_dir)
    per_label = lab.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.length("clean_sentence")).alias("clean_chars"),
        F.sum(F.length("dyslexic_sentence")).alias("noisy_chars"))
    return per_label.agg(
        F.sum("c").cast("long").alias("total"),
        F.count("error_type").cast("long").alias("error_types"),
        F.map_from_entries(F.collect_list(F.struct("error_type", "c"))).alias("distribution"),
        (F.sum("clean_chars") / F.sum("c")).alias("mean_clean_chars"),
        (F.sum("noisy_chars") / F.sum("c")).alias("mean_noisy_chars"))


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split of the labelled corpus plus a 'total' row."""
    lab = current_labelled(spark, tables_dir)
    per = lab.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    total = lab.agg(F.count(F.lit(1)).alias("rows")).withColumn("split", F.lit("total"))
    return per.unionByName(total).select("split", "rows")


def inspect_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the export as stored: per split, rows, distinct records and the
    table's column names in schema order."""
    a = tb.annotated_records(spark, tables_dir)
    cols = F.array(*[F.lit(c) for c in a.columns])
    return a.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct("record_id").alias("distinct_records")).withColumn("columns", cols)


def positional_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current record with both sides: positions (over the shorter length)
    where input and corrected text differ, their count and a length-mismatch flag."""
    cur = latest_versions(tb.annotated_records(spark, tables_dir)).where(
        F.col("input_text").isNotNull() & F.col("corrected_text").isNotNull())
    a, b = F.col("input_text"), F.col("corrected_text")
    # past the end of the shorter side one character is null, which differs from nothing
    both = F.zip_with(chars(a), chars(b), lambda x, y: F.struct(x.alias("a"), y.alias("b")))
    diffs = F.filter(F.transform(both, lambda p, i: F.struct(
        i.alias("pos"), p["a"].alias("input_char"), p["b"].alias("corrected_char"))),
        lambda s: s["input_char"] != s["corrected_char"])
    return cur.select("record_id", diffs.alias("diffs"), (F.length(a) != F.length(b)).alias("length_mismatch")) \
        .select("record_id", "diffs", F.size("diffs").cast("int").alias("n_diffs"), "length_mismatch")


EXPORT_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("split", T.StringType()),
                              T.StructField("clean_sentence", T.StringType()),
                              T.StructField("dyslexic_sentence", T.StringType()),
                              T.StructField("error_type", T.StringType())])


def export_format(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """Export the labelled corpus as CSV, Parquet or JSON lines (format name in
    any case; other names fail before writing) and return it as read back."""
    lab = current_labelled(spark, tables_dir).select(*LABELLED_COLUMNS)
    path = files.run_folder(spark, "export")
    files.export(lab, fmt, path)
    return files.read_export(spark, fmt, path, EXPORT_SCHEMA)


# ---------------------------------------------------------------------------
# splits of the annotated export

def pick_split(spark: SparkSession, tables_dir: str, seed: int = 42, holdout=Decimal("0.3")) -> DataFrame:
    """Evaluation split: the 'test' rows, else 'validation', else a seeded
    hold-out of exactly ceil(0.3 n) 'train' rows."""
    cur = latest_versions(tb.annotated_records(spark, tables_dir)).select(
        "record_id", "split", "input_text", "corrected_text")
    present = {r["split"] for r in cur.select("split").distinct().collect()}
    if "test" in present:
        return cur.where(F.col("split") == "test")
    if "validation" in present:
        return cur.where(F.col("split") == "validation")
    train = cur.where(F.col("split") == "train")
    return hold_out(train, "record_id", holdout, seed, "part").where("part = 'validation'").drop("part")


def split_ratio(spark: SparkSession, tables_dir: str, test_share=Decimal("0.1"), seed: int = 42) -> DataFrame:
    """Seeded split of all labelled rows with exactly ceil(n t) test rows."""
    lab = current_labelled(spark, tables_dir).select("record_id")
    return ratio_split(lab, "record_id", test_share, seed, "new_split")


def split_validation(spark: SparkSession, tables_dir: str, share=Decimal("0.15"), seed: int = 42) -> DataFrame:
    """Keep the official test split, drop 'validation', and move exactly
    ceil(0.15 m) of the m train rows to validation."""
    cur = latest_versions(tb.annotated_records(spark, tables_dir)).select("record_id", "split")
    test = cur.where(F.col("split") == "test").select("record_id", F.lit("test").alias("new_split"))
    train = cur.where(F.col("split") == "train").select("record_id")
    return test.unionByName(hold_out(train, "record_id", share, seed, "new_split"))


# ---------------------------------------------------------------------------
# word-level lookup corrector

def aligned_words(pairs: DataFrame) -> DataFrame:
    """(noisy, clean) words at the same position of sides with equally many words."""
    aligned = pairs.select(split_words("dyslexic_sentence").alias("n"), split_words("clean_sentence").alias("c")) \
        .where(F.size("n") == F.size("c"))
    return aligned.select(F.explode(F.arrays_zip(F.col("n").alias("noisy"), F.col("c").alias("clean"))).alias("z")) \
        .select("z.noisy", "z.clean")


def learn_word_table(train: DataFrame) -> DataFrame:
    """Noisy word -> the corrected word seen most often with it at the same
    position of equal-length pairs (ties by corrected word)."""
    counts = aligned_words(train).groupBy("noisy", "clean").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("noisy").agg(
        F.min_by("clean", F.struct(F.negative("n").alias("nn"), F.col("clean").alias("cc"))).alias("clean"))
    return best


def apply_word_table(rows: DataFrame, table: DataFrame, key: str, text_col: str) -> DataFrame:
    """Replace each word of ``text_col`` by its learned correction (unknown
    words unchanged), rejoined with single spaces."""
    words = rows.select(key, F.posexplode(split_words(text_col)).alias("pos", "word"))
    fixed = words.join(table.withColumnRenamed("noisy", "word"), "word", "left").select(
        key, "pos", F.coalesce("clean", "word").alias("w"))
    joined = fixed.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "w"))).alias("ws"))
    out = rows.join(joined, key, "left").select(
        "*", F.coalesce(F.array_join(F.transform("ws", lambda s: s["w"]), " "), F.lit("")).alias("prediction"))
    return out.drop("ws")


def lookup_corrector(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Learn a word table from current 'train' pairs and apply it to 'test'
    inputs; per test record the prediction and its CER against the clean side."""
    lab = current_labelled(spark, tables_dir)
    table = learn_word_table(lab.where(F.col("split") == "train"))
    if write:
        path = files.run_folder(spark, "word_table")
        files.write_parquet(table, path)
        table = spark.read.parquet(path)
    test = lab.where(F.col("split") == "test").select("record_id", "dyslexic_sentence", "clean_sentence")
    pred = apply_word_table(test, table, "record_id", "dyslexic_sentence")
    return pred.select("record_id", "prediction", M.cer("clean_sentence", "prediction").alias("cer"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names); tests
# compare the jobs above with it.

_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label_sql(a: str) -> str:
    """Error label of JSON text ``a`` (already NULL when not valid JSON)."""
    picks = []
    for key in ("error_type", "error", "pattern", "type"):
        t = f"json_type({a}, '$[0].{key}')"
        s = f"json_extract_string({a}, '$[0].{key}')"
        v = f"json_extract({a}, '$[0].{key}')::VARCHAR"
        truthy = (f"CASE {t} WHEN 'VARCHAR' THEN {s} <> '' WHEN 'BOOLEAN' THEN {s} = 'true' "
                  f"WHEN 'NULL' THEN false WHEN 'ARRAY' THEN {v} <> '[]' WHEN 'OBJECT' THEN {v} <> '{{}}' "
                  f"WHEN 'BIGINT' THEN {s}::DOUBLE <> 0 WHEN 'UBIGINT' THEN {s}::DOUBLE <> 0 "
                  f"WHEN 'DOUBLE' THEN {s}::DOUBLE <> 0 ELSE false END")
        picks.append(f"CASE WHEN {truthy} THEN (CASE WHEN {t} = 'VARCHAR' THEN {s} ELSE {v} END) END")
    return (f"CASE WHEN json_type({a}) = 'ARRAY' AND json_type({a}, '$[0]') = 'OBJECT' "
            f"THEN coalesce({', '.join(picks)}, 'unknown') ELSE 'unknown' END")


ERROR_TYPE_OF_SQL = f"""
WITH j AS (SELECT record_id, updated_at, CASE WHEN json_valid(analysis) THEN analysis END AS a FROM annotated_records)
SELECT record_id, updated_at, {_label_sql('a')} AS error_type FROM j
"""

CURRENT_SQL = """
SELECT * FROM annotated_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1
"""

TRANSFORM_ANNOTATED_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
j AS (SELECT *, CASE WHEN json_valid(analysis) THEN analysis END AS a FROM cur
      WHERE input_text IS NOT NULL AND corrected_text IS NOT NULL)
SELECT record_id, split, {_strip_sql('corrected_text')} AS clean_sentence,
       {_strip_sql('input_text')} AS dyslexic_sentence, {_label_sql('a')} AS error_type
FROM j
"""

ERROR_TYPE_DISTRIBUTION_SQL = f"""
WITH l AS ({TRANSFORM_ANNOTATED_SQL}),
c AS (SELECT error_type, count(*)::BIGINT AS count FROM l GROUP BY error_type)
SELECT error_type, count, count * 100.0 / sum(count) OVER () AS pct,
       row_number() OVER (ORDER BY count DESC, error_type)::INTEGER AS rank
FROM c
"""

FILTER_BY_ERROR_TYPE_SQL = f"""
WITH l AS ({TRANSFORM_ANNOTATED_SQL})
SELECT record_id, split, dyslexic_sentence, clean_sentence FROM l WHERE error_type = 'spelling'
"""

BUILD_CORPUS_ALL_SQL = f"""
WITH l AS ({TRANSFORM_ANNOTATED_SQL})
SELECT split, count(*)::BIGINT AS rows, count(DISTINCT error_type)::BIGINT AS error_types,
       avg(length(clean_sentence)) AS mean_clean_chars, avg(length(dyslexic_sentence)) AS mean_noisy_chars
FROM l GROUP BY split
UNION ALL
SELECT 'all', count(*)::BIGINT, count(DISTINCT error_type)::BIGINT,
       avg(length(clean_sentence)), avg(length(dyslexic_sentence))
FROM l
"""

SPLIT_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM ({CURRENT_SQL}) WHERE input_text IS NOT NULL AND corrected_text IS NOT NULL)
SELECT split, count(*)::BIGINT AS rows FROM l GROUP BY split
UNION ALL SELECT 'total', count(*)::BIGINT FROM l
"""

INSPECT_SCHEMA_SQL = """
SELECT split, count(*)::BIGINT AS rows, count(DISTINCT record_id)::BIGINT AS distinct_records,
       ['record_id', 'source_id', 'split', 'input_text', 'corrected_text', 'analysis', 'updated_at'] AS columns
FROM annotated_records GROUP BY split
"""

POSITIONAL_DIFF_SQL = f"""
WITH l AS (SELECT record_id, input_text AS a, corrected_text AS b FROM ({CURRENT_SQL})
           WHERE input_text IS NOT NULL AND corrected_text IS NOT NULL),
d AS (SELECT record_id, length(a) <> length(b) AS length_mismatch,
             list_filter(list_transform(range(0, least(length(a), length(b))),
                                        lambda i: {{'pos': i::INTEGER, 'input_char': substr(a, i + 1, 1),
                                                   'corrected_char': substr(b, i + 1, 1)}}),
                         lambda s: s.input_char <> s.corrected_char) AS diffs FROM l)
SELECT record_id, diffs, len(diffs)::INTEGER AS n_diffs, length_mismatch FROM d
"""

DATASET_STATISTICS_SQL = f"""
WITH t AS ({TRANSFORM_ANNOTATED_SQL}),
g AS (SELECT error_type, count(*)::BIGINT AS c, sum(length(clean_sentence)) AS cc,
             sum(length(dyslexic_sentence)) AS nc FROM t GROUP BY error_type)
SELECT sum(c)::BIGINT AS total, count(error_type)::BIGINT AS error_types,
       map_from_entries(list({{'k': error_type, 'v': c}})) AS distribution,
       sum(cc) / sum(c) AS mean_clean_chars, sum(nc) / sum(c) AS mean_noisy_chars
FROM g
"""
