"""Pairing of sentences against all possible pairings."""

import random

import numpy as np
import pyarrow as pa

from pairforge.operators import alignment


def _all_pairings(n, m):
    if n == 0 and m == 0:
        yield []
    for a, b in ((1, 1), (1, 2), (2, 1)):
        if a <= n and b <= m:
            for rest in _all_pairings(n - a, m - b):
                yield rest + [(a, b)]


def _total(left, right, steps):
    cost, i, j = 0.0, 0, 0
    for a, b in steps:
        one, two = " ".join(left[i:i + a]), " ".join(right[j:j + b])
        cost += abs(len(one) - len(two)) + alignment.UNEVEN * (a != b)
        cost += alignment.OTHER_END * sum(one.split()[end] != two.split()[end] for end in (0, -1))
        i, j = i + a, j + b
    return cost


def test_cheapest_of_all_pairings():
    draw = random.Random(5)
    text = lambda: " ".join("ab"[draw.randrange(2)] * draw.randint(1, 4) for _ in range(draw.randint(1, 5)))
    for _ in range(150):
        left, right = ([text() for _ in range(draw.randint(1, 6))] for _ in range(2))
        options = [_total(left, right, steps) for steps in _all_pairings(len(left), len(right))]
        found = alignment.pair_up(left, right)
        assert bool(found) == bool(options)
        if options:
            assert np.isclose(_total(left, right, found), min(options))


def test_long_texts_with_all_cuts_at_one_end():
    left = [f"w{i} " + "x" * (i * 37 % 50) + f" e{i}" for i in range(1500)]
    right = [part for i, s in enumerate(left) for part in (s.split(" ", 1) if i < 500 else [s])]
    assert alignment.pair_up(left, right) == [(1, 2)] * 500 + [(1, 1)] * 1000
    assert alignment.pair_up(right, left) == [(2, 1)] * 500 + [(1, 1)] * 1000


def test_rows_without_a_pairing(spark):
    rows = spark.createDataFrame([(1, [], []), (2, ["a"], ["a", "b", "c"]), (3, None, ["a"]), (4, ["a b"], ["a", "b"])],
                                 "id long, clean array<string>, noisy array<string>")
    assert [tuple(r) for r in alignment.align(rows, "id", "clean", "noisy").collect()] == [(4, 0, 1, 0, 2, "a b", "a b")]


def test_links_of_long_texts_come_in_small_batches():
    left = [f"sentence {i} of the text" for i in range(2500)]
    batch = pa.record_batch([pa.array([5]), pa.array([left]), pa.array([left])], ["id", "a", "b"])
    parts = list(alignment.linked(iter([batch])))
    assert max(p.num_rows for p in parts) <= alignment.ROWS
    assert [r["noisy_text"] for p in parts for r in p.to_pylist()] == left
