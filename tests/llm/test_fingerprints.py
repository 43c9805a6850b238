"""Fingerprints against a slow version that looks at every window by itself."""
import math
import os
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import made_up

from pairforge.llm import fingerprints as fp


def entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def slowly_selected(data, ranks):
    keys = [(ranks[level], i) for i, level in enumerate(
        fp.entropy_levels(np.frombuffer(data[i:i + fp.WINDOW], np.uint8))[0] for i in range(len(data) - fp.WINDOW + 1))]
    points = Counter(min(keys[i:i + fp.RUN])[1] for i in range(len(keys) - fp.RUN + 1)
                     if min(keys[i:i + fp.RUN])[0] < len(ranks))
    chosen = sorted(i for i, n in points.items() if n >= fp.POINTS)
    return chosen or [i for r, i in sorted(keys)[:1] if r < len(ranks)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [t or "" for _, t, *_ in made_up.documents()] + ["-" * 500, "ab" * 90, made_up.sentence(rng, 9), made_up.sentence(rng, 12)]


def test_levels_follow_the_entropy():
    data = np.frombuffer(made_up.sentence(random.Random(1), 80).encode() + b"-" * 50, np.uint8)
    for i, level in enumerate(fp.entropy_levels(data)):
        assert abs(level / fp.LEVELS - (1 - entropy(data[i:i + fp.WINDOW].tolist()) / math.log2(fp.WINDOW))) < 2 / fp.LEVELS


def test_selection_equals_the_slow_one(texts):
    ranks = fp.rarity(np.random.default_rng(5).integers(0, 10 ** 6, fp.LEVELS + 1))
    raw = [t.encode() for t in texts if len(t) < 5000]
    text, at = fp.selected(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), ranks)
    starts = np.cumsum([0, *map(len, raw)])
    for i, data in enumerate(raw):
        assert (at[text == i] - starts[i]).tolist() == slowly_selected(data, ranks), data[:50]


def test_fingerprints_depend_on_the_text_alone(texts):
    ranks = fp.rarity(np.arange(fp.LEVELS + 1))
    together = list(fp.fingerprints(pa.array(texts), ranks))
    assert together == [next(fp.fingerprints(pa.array([t]), ranks)) for t in texts]
    assert all(bool(f) == bool(t) and len(f) % (fp.FILTER_BITS // 8) == 0 for f, t in zip(together, texts))


def test_likeness_tells_shared_text(spark, texts):
    rng = random.Random(6)
    whole = [made_up.sentence(rng, 150 * n) for n in (1, 2, 10, 60)]
    rows = [(a, a[:len(a) // 2] + b[:len(a) // 2], b, "x") for a, b in zip(whole, whole[1:] + whole[:1])] + [(None, "", texts[0], "y")]
    docs = spark.createDataFrame(rows, "text string, edited string, next string, fingerprint string")
    ranks = fp.rarity(fp.level_counts(docs))
    for name in ("text", "edited", "next"):
        docs = fp.with_fingerprint(docs, ranks, name, f"{name}_print")
    found = docs.select("fingerprint", fp.likeness("text_print", "edited_print"), fp.likeness("text_print", "next_print"),
                        fp.likeness("text_print", "text_print")).collect()
    for _, edited, following, same in found[:-1]:
        assert edited > 0.3 and following < 0.15 and same == 1
    assert tuple(found[-1]) == ("y", 1.0, 0.0, 1.0)
    assert fp.with_fingerprint(docs.where("false"), ranks).count() == 0
