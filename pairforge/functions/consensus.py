"""One text that agrees best with several: the vote of correctors."""

from __future__ import annotations

from collections import Counter

import numpy as np


def _distances(a: list[str], b: list[str]) -> np.ndarray:
    """Edit distance of every beginning of a (rows) and of b (columns)."""
    table = np.empty((len(a) + 1, len(b) + 1), np.int64)
    table[0] = place = np.arange(len(b) + 1)
    words = np.array(b, object)
    for i, word in enumerate(a, 1):
        table[i, 0] = i
        table[i, 1:] = np.minimum(table[i - 1, 1:] + 1, table[i - 1, :-1] + (words != word))
        table[i] = np.minimum.accumulate(table[i] - place) + place  # words of b alone
    return table


def distance(a: list[str], b: list[str]) -> int:
    """Word edit distance with unit costs."""
    return int(_distances(a, b)[-1, -1])


def _changes(text: list[str], votes: Counter, vocabulary: list[str]) -> tuple[int, tuple]:
    """Least total distance to the votes after one change of `text`, and the
    change: (kind, place, word), the first of equals.

    How a vote aligns with the words before and behind a place is known from
    two tables, so no change needs an alignment of its own.
    """
    n = len(text)
    drop = np.zeros(n, np.int64)
    put = np.zeros((n + 1, len(vocabulary)), np.int64)
    swap = np.zeros((n, len(vocabulary)), np.int64)
    number = {w: i for i, w in enumerate(vocabulary)}
    for vote, times in votes.items():
        before = _distances(text, list(vote))
        behind = _distances(text[::-1], list(vote)[::-1])[::-1, ::-1]
        word = np.array([number[w] for w in vote], np.int64)
        drop += times * (before[:-1] + behind[1:]).min(axis=1)
        for total, left, right in ((put, before, behind), (swap, before[:-1], behind[1:])):
            aligned = left[:, :-1] + right[:, 1:]  # the word stands for one of the vote
            cost = np.repeat(np.minimum((left + right).min(axis=1), aligned.min(axis=1, initial=1 << 40))[:, None] + 1, len(vocabulary), axis=1)
            for j, w in enumerate(word):
                cost[:, w] = np.minimum(cost[:, w], aligned[:, j])
            total += times * cost
    found = []
    for kind, total in enumerate((drop[:, None], put, swap)):
        if total.size:
            at = int(total.argmin())
            found.append((int(total.flat[at]), (kind, at // total.shape[1], vocabulary[at % total.shape[1]] if kind else "")))
    return min(found) if found else (1 << 40, ())


def consensus(votes: list[list[str]]) -> list[str]:
    """Words whose total edit distance to the votes no single change lowers.

    Begins with the vote that is closest to all others (the first in order of
    its words among equals), so a text given by more than half of the voters
    wins.
    """
    counted = Counter(map(tuple, votes))
    total = lambda text: sum(n * distance(list(text), list(v)) for v, n in counted.items())
    best, text = min((total(v), v) for v in counted) if counted else (0, ())
    text, vocabulary = list(text), sorted({w for v in counted for w in v})
    while best and vocabulary:
        least, change = _changes(text, counted, vocabulary)
        if least >= best:
            break
        kind, at, word = change
        text[at:at + (kind != 1)] = [word] if kind else []
        best = least
    return text
