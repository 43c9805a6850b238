"""Ranked search against a plain-Python ranking of every document."""
import math
import os
import re
import sys
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import made_up

from pairforge.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def ranking(docs, items, k):
    counted = [(i, c, sum(c.values())) for i, t in docs if (c := terms(t))]
    held, every = Counter(t for _, c, _ in counted for t in c), sum(n for *_, n in counted)
    weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * n + 1))) for t, n in held.items()}
    out = []
    for item, text in set(items):
        scores = []
        for i, c, n in counted:
            m = 100 - 75 + 75 * n * len(counted) // every
            score = sum(q * weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms(text).items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    return [(r[0], r[1]) for r in made_up.documents()]


def items_of(texts):
    return [(1, texts[0][1][:300]), (2, texts[3][1].upper()), (3, "one two one x"), (4, None), (5, "..."),
            (6, "中文 é unknown"), (3, "one two one x"), (7, " ".join(t or "" for _, t in texts[4:9]))]


@pytest.mark.parametrize("per_block,stratum", [(1000, 4096), (3, 2)])
def test_search_equals_ranking_every_document(spark, texts, monkeypatch, per_block, stratum):
    monkeypatch.setattr(search, "STRATUM_DOCS", stratum)
    docs = spark.createDataFrame(made_up.documents(), made_up.SCHEMA)
    items = spark.createDataFrame(items_of(texts), "item_id long, text string")
    found = search.search(search.build_index(docs), items, k=6, items_per_block=per_block)
    assert sorted(map(tuple, found.collect())) == ranking(texts, items_of(texts), 6)


def test_search_of_nothing(spark, texts):
    docs = spark.createDataFrame(made_up.documents(), made_up.SCHEMA)
    items = spark.createDataFrame(items_of(texts), "item_id long, text string")
    assert search.search(search.build_index(docs.where("false")), items).count() == 0
    assert search.search(search.build_index(docs), items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_benchmark_passages_are_found(spark, texts, tmp_path):
    spark.createDataFrame(made_up.documents(), made_up.SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items_of(texts), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, search.search_benchmark(spark, str(tmp_path)).collect())) == ranking(texts, items_of(texts), 10)
