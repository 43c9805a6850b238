"""Learned letter steps against full enumeration."""

import math
from collections import Counter

import pytest

from pairforge.operators import letter_steps
from pairforge.plans import correction


def _all_ways(clean, noisy):
    """Every sequence of steps that turns one word into the other."""
    if not clean and not noisy:
        yield [("", "")]
    if clean and noisy:
        yield from ([(clean[0], noisy[0]), *rest] for rest in _all_ways(clean[1:], noisy[1:]))
    if clean:
        yield from ([(clean[0], ""), *rest] for rest in _all_ways(clean[1:], noisy))
    if noisy:
        yield from ([("", noisy[0]), *rest] for rest in _all_ways(clean, noisy[1:]))


def _enumerated(pairs, rounds):
    left, right = ({c for pair in pairs for c in pair[side]} | {""} for side in (1, 0))
    odds = {(a, b): 1 / (len(left) * len(right)) for a in left for b in right}
    likelihoods = []
    for _ in range(rounds + 1):
        uses, total = Counter(), 0.0
        for noisy, clean, count in pairs:
            ways = [(way, math.prod(odds[s] for s in way)) for way in _all_ways(clean, noisy)]
            whole = sum(p for _, p in ways)
            total += count * math.log(whole)
            for way, p in ways:
                for step in way:
                    uses[step] += count * p / whole
        likelihoods.append(total)
        last, odds = odds, Counter({s: n / sum(uses.values()) for s, n in uses.items()})
    return last, likelihoods[1:]


@pytest.mark.parametrize("rounds", [1, 4])
def test_equals_enumeration(spark, rounds):
    pairs = [("ab", "ab", 5), ("b", "ab", 2), ("aab", "ab", 1), ("ba", "ab", 1), ("cb", "ab", 3), ("\U0001F600c", "cc", 1)]
    steps, report = letter_steps.fit(spark.createDataFrame(pairs, "noisy string, clean string, count long"), rounds)
    want, likelihoods = _enumerated(pairs, rounds)
    got = {(r["clean_part"], r["noisy_part"]): r["probability"] for r in steps.collect()}
    assert got == pytest.approx({s: p for s, p in want.items() if p > 0})
    assert [r["log_likelihood"] for r in report.orderBy("round").collect()] == pytest.approx(likelihoods)


def test_fit_on_labelled_rows(spark, sf001):
    rows = correction.fit_letter_channel(spark, sf001).collect()
    assert sum(r["probability"] for r in rows) == pytest.approx(1, abs=1e-3)
    kept = sum(r["probability"] for r in rows if r["clean_part"] == r["noisy_part"])
    assert kept > 0.9


def test_likelihood_never_falls(spark):
    words = ["letter", "better", "butter", "bitten"]
    pairs = spark.createDataFrame([(a, b, 1 + i) for i, a in enumerate(words) for b in words], "noisy string, clean string, count long")
    found = [r["log_likelihood"] for r in letter_steps.fit(pairs, 12)[1].orderBy("round").collect()]
    assert len(found) == 12 and all(b >= a - 1e-9 for a, b in zip(found, found[1:]))
