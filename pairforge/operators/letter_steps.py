"""How likely each letter is kept, replaced, dropped or added.

A noisy word comes from the clean one in steps from left to right: a letter
becomes a letter (maybe itself), is dropped, or is added, until the end.  Which
steps a word pair took is not known, so each round weighs all ways they could
have gone by the odds found so far, and takes the expected number of uses of
each step as its new odds.  Also words with several errors are learned from.

Word pairs stay in the cluster; each task adds up its own expected uses, and
only one number for each pair of letters travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import chars

CELLS = 1 << 21  # cells of the tables that are worked out at a time, about


def _ways(words_a: np.ndarray, words_b: np.ndarray, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of all ways to produce the first i letters of b from the first j of a, for
    pairs whose words have equal lengths, and the same for the rest of both."""
    (pairs, n), m = words_a.shape, words_b.shape[1]
    before, after = (np.full((n + 1, m + 1, pairs), -np.inf) for _ in range(2))
    before[0, 0], after[n, m] = 0.0, log_odds[0, 0]
    for i in range(n + 1):
        for j in range(m + 1):
            if i and j:
                before[i, j] = before[i - 1, j - 1] + log_odds[words_a[:, i - 1], words_b[:, j - 1]]
            if i:
                before[i, j] = np.logaddexp(before[i, j], before[i - 1, j] + log_odds[words_a[:, i - 1], 0])
            if j:
                before[i, j] = np.logaddexp(before[i, j], before[i, j - 1] + log_odds[0, words_b[:, j - 1]])
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if i < n and j < m:
                after[i, j] = after[i + 1, j + 1] + log_odds[words_a[:, i], words_b[:, j]]
            if i < n:
                after[i, j] = np.logaddexp(after[i, j], after[i + 1, j] + log_odds[words_a[:, i], 0])
            if j < m:
                after[i, j] = np.logaddexp(after[i, j], after[i, j + 1] + log_odds[0, words_b[:, j]])
    return before, after


def expected_uses(words_a: np.ndarray, words_b: np.ndarray, counts: np.ndarray, log_odds: np.ndarray) -> tuple[np.ndarray, float]:
    """Expected uses of every step over word pairs of equal lengths, and their log-likelihood.

    Letters are numbered from 1; step (a, 0) drops a, (0, b) adds b, (0, 0) ends."""
    before, after = _ways(words_a, words_b, log_odds)
    whole = after[0, 0]
    uses = np.zeros(log_odds.shape)
    n, m = words_a.shape[1], words_b.shape[1]
    for i in range(n + 1):
        for j in range(m + 1):
            for a, b in ((1, 1), (1, 0), (0, 1)):
                if i + a <= n and j + b <= m:
                    step = (words_a[:, i] if a else np.zeros(len(counts), int), words_b[:, j] if b else np.zeros(len(counts), int))
                    np.add.at(uses, step, counts * np.exp(before[i, j] + log_odds[step] + after[i + a, j + b] - whole))
    uses[0, 0] = counts.sum()
    return uses, float((counts * whole).sum())


def fit(pairs: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """Learn from rows (noisy, clean, count).

    Returns (clean_part, noisy_part, probability), whose probabilities add up
    to 1, and (round, log_likelihood), which never falls.  The first table has
    at most one row for each pair of letters, whatever the number of words.
    ``pairs`` is read once a round, so store it first.
    """
    spark = pairs.sparkSession
    letters = {side: [r[0] for r in pairs.select(F.explode(chars(side))).distinct().orderBy("col").collect()] for side in ("clean", "noisy")}
    numbers = {side: {c: i + 1 for i, c in enumerate(found)} for side, found in letters.items()}
    shape = len(letters["clean"]) + 1, len(letters["noisy"]) + 1
    odds = np.full(shape, 1 / (shape[0] * shape[1]))
    report = []

    def one_round(odds: np.ndarray) -> tuple[np.ndarray, float]:
        with np.errstate(divide="ignore"):
            log_odds = np.log(odds)
        shared = spark.sparkContext.broadcast((log_odds, numbers))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            log_odds, numbers = shared.value
            uses, likelihood = np.zeros(log_odds.shape), 0.0
            for batch in batches:
                sizes = [batch[side].str.len() for side in ("clean", "noisy")]
                for (n, m), same in batch.groupby(sizes):
                    at_once = max(1, CELLS // ((n + 1) * (m + 1)))
                    for begin in range(0, len(same), at_once):
                        part = same.iloc[begin:begin + at_once]
                        a, b = (np.array([[numbers[side][c] for c in w] for w in part[side]], dtype=int).reshape(len(part), size)
                                for side, size in (("clean", n), ("noisy", m)))
                        more, gained = expected_uses(a, b, part["count"].to_numpy(float), log_odds)
                        uses += more
                        likelihood += gained
            a, b = uses.nonzero()
            yield pd.DataFrame({"a": [*a, -1], "b": [*b, -1], "uses": [*uses[a, b], likelihood]})

        found = (pairs.select("clean", "noisy", "count").mapInPandas(count, "a int, b int, uses double")
                 .groupBy("a", "b").agg(F.sum("uses").alias("uses")).toPandas())
        shared.unpersist()
        steps = found[found["a"] >= 0]
        uses = np.zeros(shape)
        uses[steps["a"], steps["b"]] = steps["uses"]
        return uses, float(found.loc[found["a"] < 0, "uses"].sum())

    for number in range(1, rounds + 1):
        uses, likelihood = one_round(odds)
        if not uses.any():  # no word pairs
            odds = uses
            break
        if number > 1:
            report.append((number - 1, likelihood))
        odds = uses / uses.sum()
    else:
        report.append((rounds, one_round(odds)[1]))
    parts = {side: ["", *found] for side, found in letters.items()}
    rows = [(parts["clean"][a], parts["noisy"][b], float(odds[a, b])) for a, b in zip(*odds.nonzero())]
    return (spark.createDataFrame(rows, "clean_part string, noisy_part string, probability double"),
            spark.createDataFrame(report, "round int, log_likelihood double"))
