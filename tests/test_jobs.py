"""Jobs on the provided tables: reference SQL, exact splits, streaming and upserts."""
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from pairforge.plans import corpus, evaluation, labelled, publish, texts
from pairforge.streaming import arrivals, upsert

ORACLES = {
    "count_kept_and_skipped": (corpus.count_kept_and_skipped, corpus.COUNT_KEPT_AND_SKIPPED_SQL),
    "remove_punctuation": (corpus.remove_punctuation_pairs, corpus.REMOVE_PUNCTUATION_SQL),
    "filter_code_mixed": (corpus.filter_code_mixed, corpus.FILTER_CODE_MIXED_SQL),
    "script_profile": (corpus.script_profile, corpus.SCRIPT_PROFILE_SQL),
    "top_words": (corpus.top_words, corpus.TOP_WORDS_SQL),
    "extract_corpus": (corpus.extract_corpus, corpus.EXTRACT_CORPUS_SQL),
    "positional_diff": (labelled.positional_diff, labelled.POSITIONAL_DIFF_SQL),
    "dataset_statistics": (labelled.dataset_statistics, labelled.DATASET_STATISTICS_SQL),
    "aligned_chunks": (corpus.aligned_chunks, corpus.ALIGNED_CHUNKS_SQL),
    "split_sentences": (texts.sentences, texts.SPLIT_SENTENCES_SQL),
    "chunk_documents": (texts.chunks, texts.CHUNK_DOCUMENTS_SQL),
    "word_count_distribution": (texts.word_count_distribution, texts.WORD_COUNT_DISTRIBUTION_SQL),
    "ingest_pair_files": (corpus.ingest_pair_files, corpus.INGEST_PAIR_FILES_SQL),
    "keep_nonempty_pairs": (corpus.keep_nonempty_pairs, corpus.KEEP_NONEMPTY_PAIRS_SQL),
    "dedup_pairs": (corpus.dedup_pairs, corpus.DEDUP_PAIRS_SQL),
    "peek_pairs": (corpus.peek_pairs, corpus.PEEK_PAIRS_SQL),
    "head_fraction": (corpus.head_fraction, corpus.HEAD_FRACTION_SQL),
    "ingest_text_files": (corpus.ingest_text_files, corpus.INGEST_TEXT_FILES_SQL),
    "discover_train_test_files": (corpus.discover_train_test_files, corpus.DISCOVER_TRAIN_TEST_FILES_SQL),
    "dataset_card_stats": (publish.dataset_card_stats, publish.DATASET_CARD_STATS_SQL),
    "error_type_of": (labelled.error_type_of, labelled.ERROR_TYPE_OF_SQL),
    "transform_annotated": (labelled.transform_annotated, labelled.TRANSFORM_ANNOTATED_SQL),
    "error_type_distribution": (labelled.error_type_distribution, labelled.ERROR_TYPE_DISTRIBUTION_SQL),
    "filter_by_error_type": (labelled.filter_by_error_type, labelled.FILTER_BY_ERROR_TYPE_SQL),
    "build_corpus_all": (labelled.build_corpus_all, labelled.BUILD_CORPUS_ALL_SQL),
    "split_counts": (labelled.split_counts, labelled.SPLIT_COUNTS_SQL),
    "inspect_schema": (labelled.inspect_schema, labelled.INSPECT_SCHEMA_SQL),
    "normalize_code_mixed": (evaluation.normalize_outputs, evaluation.NORMALIZE_CODE_MIXED_SQL),
    "exact_match": (evaluation.exact_match, evaluation.EXACT_MATCH_SQL),
    "late_output_report": (evaluation.late_output_report, evaluation.LATE_OUTPUT_REPORT_SQL),
}


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module")
def duck(sf01):
    import os
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf01):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf01}/{f}')")
    return con


def test_small_chunks_match_reference_sql(spark, data_root):
    # the chunk-pair columns this job reads are filled only in the largest table set
    folder = f"{data_root}/sf0.1"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pair_records AS SELECT * FROM read_parquet('{folder}/pair_records.parquet')")
    want = sorted(con.execute(corpus.SMALL_CHUNKS_SQL).fetchall())
    got = sorted(tuple(r) for r in corpus.small_chunks(spark, folder, write=False).collect())
    assert got == want and len(got) > 0


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    job, sql = ORACLES[name]
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, sf01).collect()), key=repr)
    exp = sorted((tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=repr)
    assert got == exp


def test_exact_splits(spark, sf01):
    n = corpus.ingest_pair_files(spark, sf01, write=False).count()
    s = publish.split_exact(spark, sf01).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in s} == {"train": n * 8 // 10, "test": n - n * 8 // 10}
    pos = [r["position"] for r in publish.shuffle_rows(spark, sf01).collect()]
    assert sorted(pos) == list(range(n))
    three = {r["split"]: r["count"] for r in publish.split_three_way(spark, sf01).groupBy("split").count().collect()}
    held = math.ceil(n * 3 / 10)
    test = math.ceil(held * 2 / 3)
    assert three == {"train": n - held, "validation": held - test, "test": test}


def test_split_is_partition_independent(spark, sf01):
    from pairforge.operators.splits import split_exact
    base = corpus.ingest_pair_files(spark, sf01, write=False).select("row_id")
    a = {tuple(r) for r in split_exact(base.coalesce(1), "row_id").collect()}
    b = {tuple(r) for r in split_exact(base.repartition(13), "row_id").collect()}
    c = {tuple(r) for r in split_exact(base, "row_id", seed=7).collect()}
    assert a == b and a != c


def test_stream_chunks_equal_batch_chunks_and_restart(spark, sf001, tmp_path):
    batch = {tuple(r) for r in texts.chunks(spark, sf001).collect()}
    out, ck = str(tmp_path / "chunks"), str(tmp_path / "ck")
    first = arrivals.run_chunk_arrivals(spark, sf001, out, ck)
    again = arrivals.run_chunk_arrivals(spark, sf001, out, ck)
    got = [tuple(r)[:5] for r in again.collect()]
    assert len(got) == len(set(got)) and set(got) == batch and first.count() == again.count()


def test_stream_scores_match_batch(spark, sf001, tmp_path):
    got = {(r["run_id"], r["day"]): (r["rows"], round(r["cer_pct"], 6))
           for r in arrivals.run_score_outputs(spark, sf001, str(tmp_path / "m"), str(tmp_path / "ck")).collect()}
    s = evaluation.scored(spark, sf001).select("run_id", F.to_date("produced_at").alias("day"), "cer")
    exp = {(r["run_id"], r["day"]): (r["n"], round(r["c"], 6)) for r in
           s.groupBy("run_id", "day").agg(F.count(F.lit(1)).alias("n"), (F.avg("cer") * 100).alias("c")).collect()}
    assert got == exp


def test_upsert_is_order_independent_and_idempotent(spark, sf001, tmp_path):
    from pairforge.sources import tables as tb
    recs = tb.annotated_records(spark, sf001)
    halves = [recs.where(F.col("record_id") % 2 == 0), recs.where(F.col("record_id") % 2 == 1),
              recs.where(F.month("updated_at") <= 3)]
    t1, t2 = str(tmp_path / "a"), str(tmp_path / "b")
    for b in halves:
        upsert.merge_versions(spark, t1, b, str(tmp_path / "s1"))
    for b in reversed(halves + halves):
        upsert.merge_versions(spark, t2, b, str(tmp_path / "s2"))
    a = {tuple(r) for r in upsert.current_view(spark, t1).collect()}
    b = {tuple(r) for r in upsert.current_view(spark, t2).collect()}
    exp = {tuple(r) for r in labelled.current_labelled(spark, sf001).select(
        "record_id", "split", "clean_sentence", "dyslexic_sentence", "error_type", "updated_at").collect()}
    assert a == b == exp


def test_export_rejects_unknown_format(spark, sf001):
    with pytest.raises(ValueError):
        labelled.export_format(spark, sf001, "xlsx")
    back = labelled.export_format(spark, sf001, "CSV")
    exp = labelled.transform_annotated(spark, sf001)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in exp.collect()}
