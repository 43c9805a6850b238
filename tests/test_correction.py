"""Suggestions, word context and the corrector against plain-Python versions."""
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from pairforge.operators import channel, ngrams, spelling
from pairforge.plans import correction, labelled


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_neighbours_equal_comparing_all_pairs(spark):
    rng = random.Random(11)
    word = lambda n: "".join(rng.choices("abකි", k=n))
    known = {word(rng.choice([1, 2, 3, 5, 7])) for _ in range(60)} | {word(n) for n in range(13, 40)}
    def damaged(w):
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(len(w) + 1)
            w = rng.choice([w[:i] + "x" + w[i:], w[:i] + w[i + 1:], w[:i] + "b" + w[i + 1:]])
        return w
    words = {damaged(w) for w in known for _ in range(4)} - {""}
    found = spelling.neighbours(spark.createDataFrame([(w,) for w in [*words, None]], "word string"),
                                spark.createDataFrame([(w,) for w in [*known, None]], "candidate string")).collect()
    expected = {(w, k, d) for w in words for k in known if 0 < (d := edit_distance(w, k)) <= 2}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(len(w) > 30 for w, _, _ in expected)


def test_word_probabilities(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(["a", "b", "c", "dd", "<s>"], [9, 5, 2, 1, 1], k=rng.randint(0, 7))) for _ in range(300)]
    got = ngrams.probabilities(ngrams.count_threes(spark.createDataFrame([(t,) for t in texts], "text string"))).collect()
    count = Counter()
    for t in texts:
        w = ["<s>", "<s>", *t.split(), "</s>"]
        count.update(zip(w, w[1:], w[2:]))
    assert {tuple(r)[:4] for r in got} == {(*k, n) for k, n in count.items()}
    twos = Counter((b, c) for _, b, c in count)
    ones = Counter(c for _, c in twos)
    vocabulary = {w for three in count for w in three}

    def lower(b, c):
        after = {y: n for (x, y), n in twos.items() if x == b}
        return (max(after.get(c, 0) - 0.75, 0) + 0.75 * len(after) * ones[c] / len(twos)) / sum(after.values())

    for a, b in {k[:2] for k in count}:
        after = {c: n for (x, y, c), n in count.items() if (x, y) == (a, b)}
        model = {c: (max(after.get(c, 0) - 0.75, 0) + 0.75 * len(after) * lower(b, c)) / sum(after.values()) for c in vocabulary}
        assert sum(model.values()) == pytest.approx(1)
        for r in got:
            if (r["w1"], r["w2"]) == (a, b):
                assert r["probability"] == pytest.approx(model[r["w3"]])


def test_two_neighbours_are_counted_once(spark, sf001):
    """The stored counts are read; threes cross the network by their first two
    words and by their last two."""
    plan = correction.ngram_model(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(w1#", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[w1#", plan)) == 1


def test_threes_without_a_word_are_left_out(spark):
    threes = spark.createDataFrame([("a", "b", "c", 2), (None, "b", "c", 1), ("a", None, "c", 1), ("a", "b", None, 1), ("x", "b", "d", 1)],
                                   "w1 string, w2 string, w3 string, count long")
    found = {tuple(r)[:4]: r["probability"] for r in ngrams.probabilities(threes).collect()}
    assert set(found) == {("a", "b", "c", 2), ("x", "b", "d", 1)}
    assert found["a", "b", "c", 2] == pytest.approx(1.25 / 3 + 0.5 * (1.25 / 4 + 0.75 * 3 / 4 * 2 / 4))


def test_cheapest_sentence_equals_trying_all():
    rng = random.Random(13)
    for _ in range(200):
        slots = [{"lead": "(", "tail": "", "options": [
            {"text": w, "first": w, "last": w, "errors": rng.random(), "more": 0.0, "alone": 1 + 3 * rng.random()}
            for w in rng.sample("abcdef", rng.randint(1, 4))]} for _ in range(rng.randint(1, 5))]
        after = {(a, b): (n, n + rng.randint(0, 9), 1) for a in "abcdef" for b in "abcdef" if (n := rng.randint(-6, 5)) > 0}

        def cost(options):
            total, last = 0, None
            for o in options:
                n, of, different = after.get((last, o["first"]), (0, 0, 0))
                p = math.exp(-o["alone"])
                total += o["errors"] - math.log(max(p, (n - 0.75 + 0.75 * different * p) / of) if of else p)
                last = o["last"]
            return total

        best = min(itertools.product(*(s["options"] for s in slots)), key=cost)
        assert channel._cheapest(slots, after) == ["(" + o["text"] for o in best]


def test_corrector_mends_letters_joined_words_and_keeps_names(spark):
    """Invented words; every tenth training sentence has a slip."""
    rng = random.Random(14)
    words = ["kamani", "ඝනඬේ", "preaplo", "lopotu", "versys", "zunet", "ගාමිණි", "tharoth"]
    clean = [" ".join(rng.choices(words, k=6)) + "." for _ in range(400)]
    noisy = [t.replace("e", "", 1) if i % 10 == 0 else t.replace(" ", "", 1) if i % 10 == 1 else t for i, t in enumerate(clean)]
    known = channel.learn(spark.createDataFrame(list(zip(noisy, clean)), "noisy string, clean string"))
    asked = {1: ("kamni  preaplo,", "kamani preaplo,"), 2: ("(lopotuversys) zunnet", "(lopotu versys) zunet"),
             3: ("Quixotically zunet!", "Quixotically zunet!"), 4: ("", ""), 5: (" ? ", "?"), 6: (None, ""), 7: ("ගාමිණ ඝනඬේ", "ගාමිණි ඝනඬේ")}
    texts = spark.createDataFrame([(k, t) for k, (t, _) in asked.items()], "id long, text string")
    assert dict(map(tuple, channel.correct(texts, known, "id", "text").collect())) == {k: t for k, (_, t) in asked.items()}


def test_corrector_beats_the_lookup(spark, data_root):
    mean = lambda job: job(spark, f"{data_root}/sf0.1").agg({"cer": "avg"}).first()[0]
    assert mean(correction.correct_with_channel) < 0.9 * mean(labelled.lookup_corrector)


def test_suggestions_are_ranked(spark, sf001):
    rows = correction.spelling_candidates(spark, sf001).collect()
    by_word = defaultdict(list)
    for r in rows:
        assert edit_distance(r["word"], r["candidate"]) == r["distance"]
        by_word[r["word"]].append((r["rank"], r["distance"], -r["count"], r["candidate"]))
    for found in by_word.values():
        found.sort()
        assert [f[0] for f in found] == list(range(1, len(found) + 1)) and found == sorted(found, key=lambda f: f[1:])
    assert not set(by_word) & {r["candidate"] for r in rows}


def test_suggestions_cross_the_network_once(spark, sf001):
    """One shuffle for the keys of each side, and one for the pairs found."""
    plan = correction.spelling_candidates(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3


def test_columns_of_known_words_come_along(spark):
    known = spark.createDataFrame([("word", 7), ("ward", None), (None, 3), ("other", 1)], "candidate string, count long")
    found = spelling.neighbours(spark.createDataFrame([("wurd",), (None,), ("",)], "word string"), known)
    assert sorted(map(tuple, found.collect())) == [("wurd", "ward", 1, None), ("wurd", "word", 1, 7)]


def test_more_words_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 2)
    known = spark.createDataFrame([(f"word{i}",) for i in range(60)], "candidate string")
    found = spelling.neighbours(spark.createDataFrame([("wrd7",)], "word string"), known)
    assert re.search(r"hashpartitioning\(key#\d+L?, 31\)", found._jdf.queryExecution().executedPlan().toString())
    assert found.where("distance = 1").collect() == [("wrd7", "word7", 1)]
