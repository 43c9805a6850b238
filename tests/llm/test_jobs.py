"""The registered jobs and the pipeline over small made-up tables."""
import hashlib
import os
import random
import sys
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import made_up

import corpus_pipeline
from pairforge.llm import exact_dedup, language, near_dedup, packing, passages, sharding, toxicity, vectors, web_pages

PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"]}
LETTERLESS, COPY, NEAR, PASSAGE = 1000, 1001, 1002, 1003


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(21)
    word = lambda k: "".join(rng.choices(PARTS[k], k=rng.randint(1, 4)))
    rows = []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        words = [word(lang) for _ in range(80)]
        if i % 6 == 0:
            words[10::20] = ["zworg"] * 4  # a made-up insult
        rows.append((i, " ".join(words), lang, f"s{i % 3}"))
    one = rows[1][1].split()
    rows += [(LETTERLESS, "123 456", None, "s0"), (COPY, rows[1][1], "bb", "s1"),
             (NEAR, " ".join([*one[:-1], "other"]), "bb", "s1"), (PASSAGE, " ".join(one[:50]), None, "s2")]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 240").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 6 == 0).cast("int").alias("toxic")
                                      ).write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r for r in rows}


def test_labels_of_held_out_documents_teach_nothing(spark, tables, tmp_path):
    folder, rows = tables
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(spark, folder).collect()}
    found = {r["doc_id"]: r for r in language.identify_languages(spark, folder).collect()}
    for got in (scored, found):
        assert set(got) == set(rows) and {i for i, r in got.items() if r["held_out"]} == held
    assert all(r["predicted"] == (r["score"] >= 0.3) == (i % 6 == 0 and i < 240) for i, r in scored.items())
    assert all(found[i]["lang_pred"] == r[2] for i, r in rows.items() if r[2]) and found[LETTERLESS]["lang_pred"] == "und"

    # turn round what is known of held-out documents: nothing may change
    is_held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    docs.withColumn("lang", F.when(is_held, "zz").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", F.when(is_held, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["doc_id"]: r for r in toxicity.score_toxicity(spark, str(tmp_path)).collect()} == scored
    assert {r["doc_id"]: r for r in language.identify_languages(spark, str(tmp_path)).collect()} == found


def test_copies_and_passages(spark, tables):
    folder, rows = tables
    exact = {r["doc_id"]: r for r in exact_dedup.find_exact_copies(spark, folder).collect()}
    assert [i for i, r in exact.items() if not r["kept"]] == [1] and exact[1]["keep_id"] == COPY
    assert exact[5]["text_sha256"] == hashlib.sha256(rows[5][1].encode()).hexdigest()
    near = {r["doc_id"]: r["component_id"] for r in near_dedup.find_near_duplicates(spark, folder).collect()}
    assert {i for i, c in near.items() if c == 1} == {1, COPY, NEAR} and near[PASSAGE] == PASSAGE
    removed = {r["doc_id"]: r["n_removed"] for r in passages.clean_documents(spark, folder).collect()}
    assert {i: n for i, n in removed.items() if n} == {1: 80, COPY: 80, NEAR: 79, PASSAGE: 50}


def test_shards_and_sequences(spark, tables):
    folder, rows = tables
    placed = sharding.shard_documents(spark, folder).collect()
    sizes = Counter()
    for r in placed:
        assert r["size"] == len(rows[r["doc_id"]][1].encode()) + 1 and r["law"] == "bytes"
        sizes[r["shard"]] += r["size"]
    assert len(placed) == len(rows) and len(sizes) == 16 and max(sizes.values()) < 1.1 * min(sizes.values())
    pieces = packing.pack_documents(spark, folder).collect()
    held, whole = Counter(), Counter()
    for r in pieces:
        held[r["sequence_id"]] += r["length"]
        whole[r["doc_id"], r["doc_tokens"]] += r["length"]
    assert max(held.values()) <= 2048 and {d for d, _ in whole} == set(rows) and all(n == t for (_, t), n in whole.items())


def test_pages_and_vectors(spark, tmp_path):
    story = made_up.sentence(random.Random(2), 90)
    spark.createDataFrame([(1, "u", f"<nav>Home</nav><article><p>{story}</p></article>"), (2, None, None)],
                          "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {tuple(r) for r in web_pages.extract_pages(spark, str(tmp_path)).select("page_id", "text", "n_chars").collect()} == {
        (1, story, len(story)), (2, "", 0)}
    spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, None)], "vec_id long, embedding array<float>"
                          ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in vectors.link_embeddings(spark, str(tmp_path)).collect()} == {
        (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)}


def test_each_pipeline_stage_takes_effect(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, left = set(rows), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.cluster.stored(stage(spark, docs, folder))
        now = {r["doc_id"] for r in docs.collect()}
        left.append(ids - now)
        ids = now
    assert left[:2] == [{LETTERLESS}, {1}] and len(left[2]) == 1 and left[2] < {COPY, NEAR}
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= ids
    assert packed.count() > 0.8 * len(ids)
