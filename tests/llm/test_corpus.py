"""Packing, shards, mixing, language, toxicity and page text."""
import os
import random
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import made_up

from pairforge.llm import cluster, language, mixing, packing, sharding, toxicity, web_pages, words


@pytest.fixture(scope="module")
def docs(spark):
    return cluster.stored(spark.createDataFrame(made_up.documents(), made_up.SCHEMA))


def test_token_ids_equal_the_tokenizer_library():
    from tokenizers import Tokenizer
    path = packing.default_tokenizer()
    theirs = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        ours = packing.byte_pair_encoder(f.read())
    rng = random.Random(1)
    parts = [*" \n\t 　 'sd,.A1é中", "'ll", "ab<|endoftext|>", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert ours(text) == theirs.encode(text, add_special_tokens=False).ids
    assert ours("a<|endoftext|> b").count(50256) == 1


def test_fullest_is_the_best_subset_sum():
    rng = random.Random(2)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))]
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums}
        used = packing.fullest(Counter(items), 60)
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= 60)
        assert all(n <= Counter(items)[k] for k, n in used.items())


def test_packing_round_trip(docs):
    rows = packing.pack(docs, packing.default_tokenizer(), window=256, keep_tokens=True).collect()
    with open(packing.default_tokenizer(), "rb") as f:
        encode = packing.byte_pair_encoder(f.read())
    sequences, whole = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]].append((r["start"], bytes(r["tokens"])))
        assert r["ids_crc32"] == zlib.crc32(r["tokens"]) and len(r["tokens"]) == 4 * r["length"]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(r["length"] for r in rows) >= 0.95 * 256 * len(sequences)
    for doc, text, *_ in made_up.documents():
        if doc not in (None, 5):  # these occur more than once
            ids = np.frombuffer(b"".join(t for _, t in sorted(whole[doc])), "<u4").tolist()
            assert ids == [*encode(text or ""), 1]


def test_differencing_balances():
    sizes = np.random.default_rng(1).integers(1, 1000, 500)
    table = np.zeros((500, 4))
    table[:, 0] = sizes
    sums = np.bincount(sharding.difference(table)[:, 0], sizes, 4)
    assert sums.max() - sums.min() <= 2
    parts = np.random.default_rng(2).integers(0, 50, (20, 4)).astype(float)
    labels = sharding.difference(parts)
    assert all(sorted(row) == [0, 1, 2, 3] for row in labels.tolist())


def test_shards(spark, docs):
    rows = [(i, "ab" * (i % 50), 0) for i in range(2000)]
    rows += [(5000 + i, "many short", 0) for i in range(1000)] + [(7000 + i, "hot" * 40, 0) for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = sharding.assign_shards(table, 8, groups_per_bucket=10).collect()
    sizes, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        texts[r["text_crc32"]].add(r["shard"])
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for crc, s in texts.items() if crc != zlib.crc32(b"hot" * 40))
    assert sharding.assign_shards(docs).count() == docs.count()
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark, docs):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), s) for i, s in enumerate(["big"] * 3000 + ["mid"] * 900 + [None] * 500 + ["a"] * 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table).select("row.source", "size", "source_size", "target", "copies").collect()
    total, taken, target = Counter(), Counter(), {}
    for r in got:
        total[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    # weights 5, 2, 1, 5 for a, big, mid and null; reshared until no target is above its limit
    weights, want, left = {"a": 5, "big": 2, "mid": 1, None: 5}, {}, 1.5 * sum(total.values())
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 2 * total[s]]
        want |= {s: 2 * total[s] for s in full} if full else share
        left -= sum(2 * total[s] for s in full)
        weights = {s: w for s, w in weights.items() if s in full} and {s: w for s, w in weights.items() if s not in full}
    for s in target:
        assert target[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(target[s], abs=41)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and ordered(mixed) == ordered(mixing.mixed_documents(docs))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_longer_documents_are_sampled_at_their_odds(spark):
    rows = [(i, " ".join("w" * (2 if i % 2 else 40)), "one") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies, expected = Counter(), {}
    for seed in range(12):
        for r in mixing.mix(table, volume=0.6, seed=seed).groupBy("size", "expected").sum("copies").collect():
            copies[r["size"]] += r["sum(copies)"] / 200 / 12
            expected[r["size"]] = r["expected"]
    assert expected[40] / expected[2] == pytest.approx(2 ** (4 * mixing.PULL))
    for size in (2, 40):
        assert copies[size] == pytest.approx(expected[size], abs=0.04)


def ordered(df):
    return sorted(map(repr, df.collect()))


def test_languages_are_told_apart(spark, docs):
    rng = random.Random(5)
    word = lambda parts: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["tion", "eau", "lo", "ré"]}
    rows = [(i, " ".join(word(kinds[k]) for _ in range(40)), k) for i, k in enumerate([*kinds] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(table.where("doc_id < 90"))
    got = language.identify(table.where("doc_id >= 90"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    odd = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["lang_score"] == 0 for i in (34, 35, 36))
    assert {r["lang_pred"] for r in language.identify(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_languages_that_share_a_large_alphabet(spark):
    """Both made-up languages use the same 400 letters, in other pairs."""
    rng = random.Random(15)
    letters = [chr(0x4E00 + i) for i in range(400)]
    pairs = {k: ["".join(p) for p in zip(letters, rng.sample(letters, 400))] for k in ("x", "y")}
    rows = [(i, "".join(rng.choices(pairs[k], k=120)), k) for i, k in enumerate(["x", "y"] * 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(table.where("doc_id >= 150"), language.learn(table.where("doc_id < 150"))).collect()
    assert all(r["lang"] == r["lang_pred"] for r in got)


def test_automaton_phrases_equal_greedy_parsing():
    rng = random.Random(6)
    known, text = ("".join(rng.choices("abc", k=n)) for n in (60, 200))
    code = lambda s: np.array([ord(c) - 96 for c in s], np.uint8)
    model = language.LanguageModel(["x"], "abc", [language.suffix_automaton(code(known))])
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in known:
            end += 1
        at, phrases = max(end - 1, at + 1), phrases + 1
    assert language.phrase_counts([code(text)], model)[0, 0] == phrases


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(7)
    field = toxicity.Field(np.zeros(1), rng.normal(size=(2, 2)), rng.normal(size=2))
    scores = rng.normal(size=(1, 5))
    weight = np.zeros(5)
    total = 0
    for tags in np.ndindex(*[2] * 5):
        p = np.exp(field.start[tags[0]] + sum(field.transitions[a, b] for a, b in zip(tags, tags[1:])) + np.dot(tags, scores[0]))
        total += p
        weight += p * np.array(tags)
    assert np.allclose(toxicity.marginals(field, scores, np.array([5]))[0][0], weight / total)


def test_every_telling_word_is_labelled():
    """Both made-up insults occur in the same documents, so one alone would explain them."""
    rng = np.random.default_rng(9)
    docs = [rng.integers(10, 5000, 30) for _ in range(200)]
    toxic = np.arange(200) < 40
    for d in docs[:40]:
        d[[3, 9]] = 1, 2
    docs += [np.append(docs[0][:-1], i) for i in range(5000, 5060)]  # near-copies: their other words tell nothing
    toxic = np.append(toxic, np.ones(60, bool))
    number = np.concatenate(docs)
    hashes, first = words.mix(number.astype(np.uint64)), np.arange(0, 30 * len(docs) + 1, 30)
    assert toxicity.one_of_copies(hashes, first).sum() == 200
    found = toxicity.labelled_words(hashes[:, None], first, toxic)
    assert {1, 2} == set(number[found].tolist())


def test_toxic_words_are_found(spark, docs):
    """The insults are made-up words."""
    rng = random.Random(8)
    text = lambda bad: " ".join(made_up.sentence(rng, 9) + (f" {rng.choice(['Zworg', 'plinkfoo', 'plinkbar'])}," if bad and k < 3 else "") for k in range(6))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.learn(table.select("doc_id", "text").where("doc_id < 300"), table.select("doc_id", "toxic"))
    got = toxicity.score(table.where("doc_id >= 300"), field).collect()
    assert all((r["toxicity"] >= 0.3) == (r["toxic"] == 1) for r in got)
    by_id = {r[0]: r[1] for r in rows}
    for r in got:
        assert all(by_id[r["doc_id"]][s["start"]:s["end"]].lower().startswith(("zworg", "plink")) for s in r["toxic_spans"])
    odd = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, field).collect()}
    assert odd[34] == odd[35] == odd[36] == 0 and all(0 <= v <= 1 for v in odd.values())


def test_toxicity_reads_texts_to_their_end(spark):
    """The made-up insult stands behind 30,000 characters."""
    rng = random.Random(18)
    rows = [(i, made_up.sentence(rng, 5500 if i % 2 else 30) + " zworg" * (i % 4 == 1), "x", 5) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, id string, label int")
    labels = table.select("doc_id", (F.col("doc_id") % 4 == 1).cast("int").alias("toxic"), "id")
    got = toxicity.score(table, toxicity.learn(table.where("doc_id < 100"), labels)).where("doc_id >= 100").collect()
    assert len(got) == 20 and all((r["toxicity"] >= 0.3) == (r["doc_id"] % 4 == 1) for r in got)


def test_main_text(spark):
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav><div class="ad">Buy</div>'
            "<article><h1>Head &amp; line</h1><p>First\n <b>bold</b>  part<p>Second&nbsp;part<br>next</article>"
            '<div id="comments"><p>A reader</p></div><footer>&copy; me</footer>')
    assert web_pages.main_text(page) == "Head & line\n\nFirst bold part\n\nSecond part\n\nnext"
    plain = ("<div><a href=1>Home</a> <a href=2>News</a></div><div><p>" + "A long paragraph of text. " * 8 + "</p><p>"
             + "Another one that goes on. " * 8 + "</p></div><ul><li><a href=3>More</a></li></ul><p>Legal</p>")
    assert web_pages.main_text(plain) == ("A long paragraph of text. " * 8).strip() + "\n\n" + ("Another one that goes on. " * 8).strip()
    story = "<div><h2>Title</h2><p>" + "A long paragraph of text. " * 8 + "</p><p>" + "Another one that goes on. " * 8 + "</p></div>"
    teaser = "<article><h3>Also new</h3><p>Read what happened next door.</p></article>"
    want = ("A long paragraph of text. " * 8).strip() + "\n\n" + ("Another one that goes on. " * 8).strip()
    for page_text in (story + teaser, teaser + story):  # the story itself is not marked
        assert want in web_pages.main_text(page_text) and "next door" not in web_pages.main_text(page_text)
    assert web_pages.main_text(f"<article>{story}</article>{teaser}").startswith("Title\n\n" + want)
    table = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, page, "t"), (3, page, "t")], "page_id long, html string, text string")
    got = web_pages.extract_text(table).collect()
    assert [len(r["text"]) > 0 for r in sorted(got)] == [False, False, True, True]


STORY = " ".join(["A sentence of the story that was made up for this test."] * 20)


@pytest.mark.parametrize("page", [
    f'<div class="layout no-sidebar"><article><p>{STORY}</p></article></div>',
    f'<nav><a href="x">Home</a></nav><div class="with-menu"><p>{STORY}</p><div class="comments">Liked it.</div></div>',
    f"<aside><article><p>{STORY}</p></article>",
    f"<html><head><title>t</title><body><form><p>{STORY}</p></form>",
    f'<article><p>{STORY}</p></article><div class="comments"><p>{"I liked this. " * 2000}</p></div>',
])
def test_wrappers_named_like_surroundings_keep_the_article(page):
    assert web_pages.main_text(page) == STORY
