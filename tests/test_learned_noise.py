"""Rates of letter errors, and text that gets errors at those rates."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F

from pairforge.functions.text import word_change
from pairforge.operators import learned_noise
from pairforge.plans import generate, texts

PAIRS = [("ab", "ab", 6), ("b", "ab", 2), ("ba", "ab", 1), ("abc", "ab", 1), ("ac", "ab", 2), ("aa", "aa", 3), ("zz", "ab", 9), ("a", "a", 1)]


def test_rates_are_uses_by_places(spark):
    found = learned_noise.error_rates(spark.createDataFrame(PAIRS, "noisy string, clean string, count long"), lambda df: df)
    got = {tuple(r)[:3]: r["rate"] for r in found.collect()}
    # a stands in 12 'ab', twice in 3 'aa' and in 1 'a'; 15 words of two letters have 3 gaps, one has 2
    assert got == pytest.approx({("delete", "a", ""): 2 / 19, ("swap", "ab", "ba"): 1 / 12,
                                 ("insert", "", "c"): 1 / 47, ("substitute", "b", "c"): 2 / 12})


def test_words_change_at_their_rates():
    change = learned_noise.error_maker([("delete", "a", "", 0.2), ("substitute", "a", "b", 0.1), ("insert", "", "x", 0.05), ("swap", "ca", "ac", 0.1)])
    steps = 100_000
    drawn = lambda word: {w: round(n / steps, 3) for w, n in Counter(change(word, i / steps) for i in range(steps)).items()}
    assert drawn("ca") == {"ca": 0.45, "c": 0.2, "cb": 0.1, "xca": 0.05, "cxa": 0.05, "cax": 0.05, "ac": 0.1}
    assert drawn("a") == {"a": 0.8, "b": 0.1, "xa": 0.05, "ax": 0.05}  # never empty
    assert drawn("") == {"": 0.95, "x": 0.05}
    often = learned_noise.error_maker([("substitute", "a", "b", 0.8)])
    assert Counter(often("aa", i / 1000) for i in range(1000)) == {"ba": 500, "ab": 500}  # scaled to 1


def test_errors_occur_as_often_as_in_corrections(spark, sf01, monkeypatch):
    used = []
    whole = learned_noise.with_errors
    monkeypatch.setattr(learned_noise, "with_errors", lambda texts, rates, *more: used.append(rates) or whole(texts, rates, *more))
    out = generate.noise_from_corrections(spark, sf01)
    rows = out.collect()
    assert {tuple(r)[:3]: r["clean"] for r in rows} == {tuple(r)[:3]: r["chunk"] for r in texts.chunks(spark, sf01).collect()}
    places = Counter()
    for r in rows:
        for word in r["clean"].split(" "):
            places.update(word)
            places.update(word[i:i + 2] for i in range(len(word) - 1))
            places[""] += len(word) + 1
        pairs = list(zip(r["clean"].split(" "), r["noisy"].split(" "), strict=True))
        assert r["errors"] == sum(a != b for a, b in pairs) and all(b for _, b in pairs)
    words = out.select(F.explode(F.arrays_zip(F.split("noisy", " ").alias("n"), F.split("clean", " ").alias("c"))).alias("w"))
    made = {tuple(r["change"]): r["count"] for r in words.groupBy(word_change(F.col("w.n"), F.col("w.c")).alias("change")).count().collect()}
    assert not any(kind == "other" for kind, _, _ in made)
    for kind, clean_part, noisy_part, rate in used[0].select("kind", "clean_part", "noisy_part", "rate").collect():
        wanted = rate * places[clean_part]
        assert abs(made.get((kind, clean_part, noisy_part), 0) - wanted) <= 5 * sqrt(wanted) + 5
