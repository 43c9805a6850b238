"""Encoding and decoding, growing releases, learned error kinds and the mix of
injected ones, against plain-Python versions over the provided tables."""
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pairforge.functions.text import word_change
from pairforge.operators import token_ids
from pairforge.plans import corpus, finetune, generate, releases
from pairforge.sources import tables as tb
from pairforge.sources.pairs import ingest_pairs


def test_finetune_data_equals_a_plain_encoding(spark, sf001):
    latest = {}
    for r in tb.annotated_records(spark, sf001).collect():
        if r["record_id"] not in latest or r["updated_at"] > latest[r["record_id"]]["updated_at"]:
            latest[r["record_id"]] = r
    kept = {k: r for k, r in latest.items() if (r["input_text"] or "").strip() and (r["corrected_text"] or "").strip()}
    got = {r["record_id"]: r for r in finetune.prepare_finetune_data(spark, sf001).collect()}
    train = [k for k, r in kept.items() if r["split"] == "train"]
    assert set(got) == set(train) | {k for k, r in kept.items() if r["split"] == "test"}
    assert Counter(got[k]["new_split"] for k in train)["validation"] == math.ceil(len(train) * 15 / 100)
    counts = Counter(w for k in train if got[k]["new_split"] == "train"
                     for w in (kept[k]["input_text"] + " " + kept[k]["corrected_text"]).split())
    number = {w: i + 4 for i, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w)))}
    for k, r in got.items():
        for text, ids, padding in ((kept[k]["input_text"], r["input_ids"], 0), (kept[k]["corrected_text"], r["labels"], -100)):
            want = ([number.get(w, 3) for w in text.split()] + [2])[:128]
            assert ids == want + [padding] * (128 - len(want))
        assert r["attention_mask"] == [int(i != 0) for i in r["input_ids"]]


def test_missing_training_columns_are_an_error():
    assert finetune.training_columns(["clean_sentence", "input_text", "dyslexic_sentence"]) == ("input_text", "clean_sentence")
    with pytest.raises(ValueError, match="corrected_text"):
        finetune.training_columns(["input_text"])


def test_decoding_returns_the_encoded_words(spark, sf001):
    kept, _ = ingest_pairs(tb.pair_records(spark, sf001))
    want = {r["row_id"]: tuple(" ".join(r[c].split()[:32]) for c in ("dyslexic_sentence", "clean_sentence"))
            for r in kept.collect() if r["dyslexic_sentence"] and r["clean_sentence"]}
    assert {r["row_id"]: (r["prediction"], r["label"]) for r in corpus.decode_ids(spark, sf001).collect()} == want


def test_decoding_odd_ids(spark):
    words = spark.createDataFrame([("a", 4), ("b", 5)], "word string, id int")
    rows = spark.createDataFrame([(1, [1, 5, 4, 5, 2, 0, 0]), (2, [0, 0]), (3, [-100, 3, 4])], "n int, ids array<int>")
    assert dict(map(tuple, token_ids.decode(rows, words, "n", text="ids").collect())) == {1: "b a b", 2: "", 3: "a"}


def test_best_id(spark):
    nan = float("nan")
    rows = [([1.0, 3.0, 3.0], 1), ([None, -1.0], 1), ([nan, 5.0], 0), ([5.0, nan, nan], 1), ([], None), ([None], None), (None, None)]
    table = spark.createDataFrame(rows, "scores array<double>, want int")
    assert all(got == want for got, want in table.select(token_ids.argmax(F.col("scores")), "want").collect())


def test_releases_grow_without_moving_pairs(spark, sf001, tmp_path):
    kept, _ = ingest_pairs(tb.pair_records(spark, sf001), "loaded_at")
    first = {}
    for r in sorted(kept.collect(), key=lambda r: (r["loaded_at"], r["row_id"])):
        first.setdefault((r["dyslexic_sentence"], r["clean_sentence"]), (r["row_id"], r["loaded_at"].date().replace(day=1)))
    got = releases.grow_release(spark, sf001).collect()
    assert {(r["dyslexic_sentence"], r["clean_sentence"]): (r["row_id"], r["release"]) for r in got} == first and len(got) == len(first)
    months = sorted({r["release"] for r in got})
    assert len(months) > 1
    for month in months:
        so_far = [r["split"] for r in got if r["release"] <= month]
        assert so_far.count("train") == len(so_far) * 8 // 10
    # earlier months alone give the same rows, and adding one again changes nothing
    records, target = tb.pair_records(spark, sf001), str(tmp_path / "pairs")
    for month in (*months[:2], months[1], months[0]):
        pairs = releases.add_release(spark, target, records, month)
    assert {(r["row_id"], r["split"]) for r in pairs.collect()} == {(r["row_id"], r["split"]) for r in got if r["release"] <= months[1]}


def change(noisy, clean):
    if noisy == clean:
        return "same", "", ""
    for i in range(max(len(noisy), len(clean))):
        c, n = clean[i:i + 1], noisy[i:i + 1]
        if c and n and c != n and clean[:i] + n + clean[i + 1:] == noisy:
            return "substitute", c, n
        if c and clean[:i] + clean[i + 1:] == noisy:
            return "delete", c, ""
        if n and noisy[:i] + noisy[i + 1:] == clean:
            return "insert", "", n
        if clean[:i] + clean[i:i + 2][::-1] + clean[i + 2:] == noisy:
            return "swap", clean[i:i + 2], clean[i:i + 2][::-1]
    return "other", "", ""


def test_word_changes(spark):
    words = ["", "a", "ab", "ba", "aab", "aba", "abc", "acb", "bac", "cab", "abcd", "abdc", "badc", "😀b", "b😀", "😀"]
    table = spark.createDataFrame([(a, b) for a in words for b in words], "noisy string, clean string")
    for r in table.select("noisy", "clean", word_change(F.col("noisy"), F.col("clean")).alias("c")).collect():
        assert tuple(r["c"]) == change(r["noisy"], r["clean"]), r


def test_learned_error_model(spark, sf001):
    counts, total = Counter(), Counter()
    for r in corpus.combine_sources(spark, sf001).collect():
        noisy, clean = r["dyslexic_sentence"].split(), r["clean_sentence"].split()
        if len(noisy) == len(clean):
            counts.update((r["source_name"], *change(n, c)) for n, c in zip(noisy, clean))
            total[r["source_name"]] += len(noisy)
    got = corpus.learn_error_model(spark, sf001).collect()
    assert {tuple(r)[:4]: r["count"] for r in got} == counts and len(got) == len(counts)
    assert all(r["share"] == pytest.approx(r["count"] / total[r["source_name"]]) for r in got)


def test_error_kinds_follow_their_weights(spark, sf01):
    rows = generate.noise_kind_mix(spark, sf01).collect()
    drawn, base = defaultdict(int), {}
    for r in rows:
        assert r["share"] == pytest.approx(r["drawn"] / r["base"])
        assert abs(r["share"] - r["expected"]) <= 5 * math.sqrt(r["expected"] * (1 - r["expected"]) / r["base"])
        drawn[r["generator"], r["kind"] == "boundary"] += r["drawn"]
        base[r["generator"], r["kind"] == "boundary"] = r["base"]
    assert drawn["noisy", False] == base["noisy", False] and drawn["dyslexic", False] == base["dyslexic", False]
    assert len(rows) == 10
