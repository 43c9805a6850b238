"""Splits in which no text is on both sides."""

import random

from pyspark.sql import functions as F

from pairforge.functions.text import normalize_code_mixed
from pairforge.operators.groups import connected, with_lowest
from pairforge.plans import publish


def _roots(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_connected_equals_union_find(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, i) for i in range(5001, 5100)] + [(7, 5050)]
    links = chain + star + [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    draw.shuffle(links)
    table = spark.createDataFrame(links, "a long, b long")
    wanted = {x: r for x, r in _roots([p for p in links if p[0] != p[1]]).items()}
    for hot in (10, 1_000_000):  # with and without nodes looked up in place
        found = connected(table, lambda df: df.checkpoint(), hot)
        assert {r["id"]: r["group_id"] for r in found.collect()} == wanted


def test_with_lowest_keeps_every_row(spark):
    rows = [("a", i) for i in range(9, 0, -1)] + [("b", 4), ("b", 4)]
    table = spark.createDataFrame(rows, "text string, id long")
    for hot in (5, 100):
        found = with_lowest(table, "text", "id", "first", hot).select("text", "id", "first").collect()
        assert sorted(map(tuple, found)) == sorted((t, i, 1 if t == "a" else 4) for t, i in rows)


def test_no_text_in_both_parts(spark, sf01):
    rows = publish.split_without_leaks(spark, sf01)
    sides = rows.select("row_id", "group_id", "split", normalize_code_mixed("dyslexic_sentence").alias("n"),
                        normalize_code_mixed("clean_sentence").alias("c")).collect()
    holders, links = {}, []
    for r in sides:
        for text in {r["n"], r["c"]} - {""}:
            links.append((r["row_id"], holders.setdefault(text, r["row_id"])))
    roots = _roots(links)
    assert all(r["group_id"] == roots.get(r["row_id"], r["row_id"]) for r in sides)
    part = {}
    assert all(part.setdefault(r["group_id"], r["split"]) == r["split"] for r in sides)
    largest = rows.groupBy("group_id").count().agg(F.max("count")).first()[0]
    test = sum(r["split"] == "test" for r in sides)
    assert abs(test - 0.2 * len(sides)) <= largest
    assert len(sides) == publish._pairs(spark, sf01).count()
