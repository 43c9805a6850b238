"""Exact copies, near-duplicates, repeated passages and vectors against brute force."""
import hashlib
import os
import random
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import made_up

from pairforge.llm import cluster, exact_dedup, near_dedup, passages, vectors


@pytest.fixture(scope="module")
def docs(spark):
    return cluster.stored(spark.createDataFrame(made_up.documents(), made_up.SCHEMA))


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def union(ids, pairs):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 60, 500, dtype=np.uint64)
    parts = [np.sort(rng.choice(values, 300)) for _ in range(4)]
    filters = [exact_dedup.CountingQuotientFilter.of(p, np.ones(300, np.uint32), 4) for p in parts]
    merged = exact_dedup.CountingQuotientFilter.merge(filters)
    want = Counter(np.concatenate(parts).tolist())
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == want


def test_exact_copies(docs):
    groups = defaultdict(list)
    for r in made_up.documents():
        groups[r[1] or ""].append(r[0])
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert ordered(exact_dedup.exact_copies(docs).collect()) == ordered(want)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r["text"] or "" for r in left.collect()} == set(groups)
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    sets = {}
    rows = [r for r in made_up.documents() if r[0] is not None]
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets[r[0]] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b]
             and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])]
    low = union(sets, pairs)
    found = near_dedup.near_duplicates(docs.where("doc_id is not null"))
    assert ordered(found.collect()) == ordered((r[0], len(sets[r[0]]), low[r[0]], low[r[0]] == r[0]) for r in rows)
    assert (0, 33) in pairs  # the text with one changed word
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {low[i] for i in sets} <= {r["doc_id"] for r in left.collect()}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_in_a_template_family(spark):
    """Made-up texts that share most of a template: each has one near-duplicate, and is too far from the others."""
    rng = random.Random(11)
    template = made_up.sentence(rng, 400).split()

    def changed(text, n):
        at = set(rng.sample(range(len(text)), n))
        return [made_up.sentence(rng, 1) if i in at else w for i, w in enumerate(text)]

    texts = [changed(template, 8) for _ in range(300)]
    texts += [changed(t, 10) for t in texts]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    pairs = [(a, b) for a in range(600) for b in range(a + 1, 600)
             if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])]
    low = union(range(600), pairs)
    assert len(set(low.values())) > 100
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(table).collect()}
    assert found == low


def test_repeated_passages(docs):
    rows = [(r[0], (r[1] or "").encode().split()) for r in made_up.documents()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc, w in rows:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    assert any(0 < r[2] < r[1] for r in want)
    assert ordered(passages.remove_repeated_passages(docs).collect()) == ordered(want)
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    made = np.concatenate([c + rng.normal(size=(n, 16)) * 0.12 for c, n in zip(centres, [150, *rng.integers(1, 30, 39)])])
    rows = [(i, v.tolist(), i) for i, v in enumerate(made)]
    n = len(rows)
    rows += [(n, rows[0][1], 0), (n + 1, None, 0), (n + 2, [0.0] * 16, 0), (n + 3, [float("nan")] * 16, 0), (n + 4, [None] + [1.0] * 15, 0),
             (n + 5, [], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    unit = np.concatenate((made, made[:1]))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    low = union(range(n + 1), np.argwhere(linked).tolist())
    want = [(i, int(linked[i].sum()) - 1, low[i], low[i] == i) for i in range(n + 1)]
    want += [(i, 0, i, True) for i in (*range(n + 1 + 0, n + 6), None) if i != n]
    got = ordered(vectors.near_duplicate_vectors(table).collect())
    assert len(got) == len(rows)
    assert got == ordered(want)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 99), (99, 98), (7, 7), (3, 2)]
    found = dict(map(tuple, cluster.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {98: 98, 99: 98, 100: 98}


def test_rare_copies_in_many_dimensions_are_found():
    rng = np.random.default_rng(6)
    table = vectors._unit(rng.normal(size=(2500, 400)))
    moved = vectors.probes(table, 0.95, 60)
    table = np.concatenate((table, moved)).astype(np.float32)
    found = {(a, b) for which, at in vectors.similar(vectors.build(table), table, 0.95) for a, b in zip(which.tolist(), at.tolist())}
    true = {(a, b) for which, at in vectors._scan(table, table, 0.95) for a, b in zip(which.tolist(), at.tolist())}
    assert len(true) == len(table) + 120 and found <= true and len(found - {(i, i) for i in range(len(table))}) >= 0.97 * 120


def test_graphs_are_kept_in_small_rows(monkeypatch):
    monkeypatch.setattr(vectors, "SLICE_BYTES", 1 << 14)
    exact = vectors._unit(np.random.default_rng(3).normal(size=(1500, 24)))
    graph, nodes = vectors.build(exact.astype(np.float32)), np.arange(1500) * 7
    rows = vectors.sliced(graph, nodes, nodes % 3 + 1, exact)
    assert rows["vectors"].map(len).max() <= 1 << 14 and rows["layers"].map(lambda x: sum(map(len, x))).max() <= 1 << 15
    again, *rest = vectors.joined(rows.sample(frac=1, random_state=1))
    assert all((a == b).all() for a, b in zip([*again.layers, *rest[:2]], [*graph.layers, nodes, nodes % 3 + 1]))
    assert np.allclose(rest[2], exact) and np.allclose(again.vectors, graph.vectors)


def test_many_near_equal_vectors_are_linked_in_parts(monkeypatch):
    monkeypatch.setattr(vectors, "CELLS", 1 << 16)
    table = vectors._unit(1 + 1e-3 * np.random.default_rng(7).normal(size=(3000, 32))).astype(np.float32)
    low, pairs = np.arange(3000), 0
    for a, b in vectors.similar(vectors.build(table), table, 0.95):
        assert len(a) <= 1 << 16
        low, pairs = vectors.forest(a, b, low), pairs + len(a)
    assert pairs == 3000 ** 2 and not low.any()
