"""Sentence splitting and chunking jobs over raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.operators.chunking import chunk_sentences, split_sentences as sentence_rows
from pairforge.sources import tables as tb


def sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sentences (at least 5 code points) of every text file, once per
    file_id, with their 0-based position among the kept sentences."""
    docs = tb.raw_texts_once(spark, tables_dir).select("file_id", "body")
    return sentence_rows(docs, "file_id", "body").select(
        "file_id", F.col("sent_pos").cast("int").alias("sent_pos"), "sentence")


def chunks(spark: SparkSession, tables_dir: str, max_words: int = 4, min_words: int = 2) -> DataFrame:
    """Word chunks of every sentence (max 4 words, a tail under 2 words joins
    the previous chunk); chunks never cross sentences or files."""
    out = chunk_sentences(sentences(spark, tables_dir), ["file_id", "sent_pos"], max_words, min_words)
    return out.select("file_id", "sent_pos", F.col("chunk_pos").cast("int").alias("chunk_pos"), "chunk",
                      F.col("n_words").cast("int").alias("n_words"))


def word_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks per word count over all chunked text, with shares."""
    c = chunks(spark, tables_dir).groupBy("n_words").agg(F.count(F.lit(1)).alias("chunks"))
    # one row per distinct word count: a small table
    total = F.sum("chunks").over(Window.partitionBy(F.lit(1)))
    return c.select("n_words", "chunks", (F.col("chunks") * 100.0 / total).alias("pct")).orderBy("n_words")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names); tests
# compare the jobs above with it.

# Unicode whitespace as Python's str.split sees it (U+001C-U+001F included).
_WS = ("\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
       "\\x{202F}\\x{205F}\\x{3000}")

SPLIT_SENTENCES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (file_id) file_id, body FROM raw_texts),
a AS (SELECT file_id, regexp_split_to_array(regexp_replace(body, '\\r\\n?', chr(10), 'g'),
                                            '[.!?\\x{{17D4}}\\x{{104B}}\\x{{104A}}]|\\n\\n+') AS arr FROM d),
p AS (SELECT file_id, unnest(arr) AS piece, generate_subscripts(arr, 1) AS i FROM a),
c AS (SELECT file_id, i, regexp_replace(regexp_replace(piece, '[{_WS}]+', ' ', 'g'), '^ | $', '', 'g') AS sentence
      FROM p)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY i) - 1)::INTEGER AS sent_pos, sentence
FROM c WHERE length(sentence) >= 5
"""

CHUNK_DOCUMENTS_SQL = f"""
WITH s AS ({SPLIT_SENTENCES_SQL}),
w AS (SELECT file_id, sent_pos, regexp_extract_all(sentence, '[^{_WS}]+') AS ws FROM s),
n AS (SELECT *, len(ws) AS n, len(ws) // 4 AS q, len(ws) % 4 AS r FROM w),
k AS (SELECT *, CASE WHEN n <= 4 THEN (CASE WHEN n >= 2 THEN 1 ELSE 0 END)
                     ELSE q + (CASE WHEN r >= 2 THEN 1 ELSE 0 END) END AS cnt FROM n),
c AS (SELECT file_id, sent_pos, ws, n, q, r, unnest(generate_series(0, cnt - 1)) AS chunk_pos FROM k WHERE cnt > 0),
l AS (SELECT *, CASE WHEN n <= 4 THEN n WHEN r = 1 AND chunk_pos = q - 1 THEN 4 + r
                     ELSE least(4, n - chunk_pos * 4) END AS k FROM c)
SELECT file_id, sent_pos, chunk_pos::INTEGER AS chunk_pos,
       array_to_string(list_slice(ws, chunk_pos * 4 + 1, chunk_pos * 4 + k), ' ') AS chunk, k::INTEGER AS n_words
FROM l
"""

WORD_COUNT_DISTRIBUTION_SQL = f"""
WITH c AS ({CHUNK_DOCUMENTS_SQL}), g AS (SELECT n_words, count(*)::BIGINT AS chunks FROM c GROUP BY n_words)
SELECT n_words, chunks, chunks * 100.0 / sum(chunks) OVER () AS pct FROM g
"""
