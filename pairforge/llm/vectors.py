"""Near-duplicate vectors through navigable small-world graphs.

Vectors are dealt into shards, and every shard gets a hierarchical graph: few
vectors on the top layer, all on the lowest, each linked to near ones that lie
in different directions.  Every vector then searches every shard with a beam.
Before, an audit widens the beam until it finds enough of what a scan of the
full shard finds, for some queries and for probes: copies of stored vectors,
moved until they are barely near enough, so that an audit always has matches to
miss.  A beam that comes back full of duplicates is widened too; the widest is
a scan.  Hits are confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm import cluster

COSINE = 0.95
SHARDS = 8
SHARD_VECTORS = 100_000   # more shards only where one would hold more
TASK_VECTORS = 65_536     # queries that search a shard in one task, each of which reads the shard's graph
QUERY_VECTORS = 8_192     # of these, queries that search side by side
SLICE_BYTES = 1 << 20     # vectors of a graph in one row, so that rows stay small at any size of a shard
NEIGHBOURS = 16
BEAM = 32
AUDITED = 48              # queries of each block compared with the full shard
PROBES = 300              # moved copies of stored vectors that are compared too
WIDEST = 128              # share of a shard (one in so many) that a widened beam may hold
CELLS = 1 << 22           # query-vector pairs held at once
RECALL = 0.99
_BATCH = 512


class Graph(NamedTuple):
    vectors: np.ndarray        # unit length, top layers first
    layers: list[np.ndarray]   # neighbours by layer, the lowest last; -1 is none


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int,
           most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Beam search of one layer for many queries side by side.

    Returns the nodes found (-1 is none) and their cosines, best first.
    """
    n, rows = len(links) if most is None else most, np.arange(len(queries))
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    seen[rows, entry] = True
    nodes = np.full((len(queries), beam), -1)
    cosines = np.full((len(queries), beam), -2.0, np.float32)
    nodes[:, 0], cosines[:, 0] = entry, np.einsum("ij,ij->i", queries, vectors[entry])
    fresh = nodes >= 0
    width = min(4, beam)
    active = rows
    while len(active):
        order = np.where(fresh[active], cosines[active], -3.0)
        pick = np.argpartition(-order, width - 1, axis=1)[:, :width] if beam > width else np.tile(np.arange(beam), (len(active), 1))
        chosen = np.where(np.take_along_axis(fresh[active], pick, 1), np.take_along_axis(nodes[active], pick, 1), -1)
        fresh[active[:, None], pick] = False
        near = np.where((chosen >= 0)[:, :, None], links[chosen], -1).reshape(len(active), -1)
        near = np.sort(np.where((near >= 0) & (near < n), near, n), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[seen[active[:, None], near]] = n
        seen[active[:, None], near] = True
        which, at = np.nonzero(near < n)
        found = np.full(near.shape, -2.0, np.float32)
        found[which, at] = np.einsum("ij,ij->i", queries[active[which]], vectors[near[which, at]])
        nodes_now = np.concatenate((nodes[active], np.where(near < n, near, -1)), axis=1)
        cosines_now = np.concatenate((cosines[active], found), axis=1)
        fresh_now = np.concatenate((fresh[active], near < n), axis=1)
        best = np.argpartition(-cosines_now, beam - 1, axis=1)[:, :beam]
        nodes[active] = np.take_along_axis(nodes_now, best, 1)
        cosines[active] = np.take_along_axis(cosines_now, best, 1)
        fresh[active] = np.take_along_axis(fresh_now, best, 1)
        active = active[fresh[active].any(axis=1)]
    order = np.argsort(-cosines, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)


def _spread(vectors: np.ndarray, base: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """For each base node up to `most` candidates (nearest first), none nearer
    to one already taken than to the base; free places go to the nearest left."""
    own = np.where(candidates >= 0, np.einsum("ij,ikj->ik", vectors[base], vectors[candidates]), -2.0)
    order = np.argsort(-own, axis=1, kind="stable")
    candidates, own = np.take_along_axis(candidates, order, 1), np.take_along_axis(own, order, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    between = np.matmul(vectors[candidates], vectors[candidates].transpose(0, 2, 1))
    taken = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        closer = (taken & (between[:, k] > own[:, k, None])).any(axis=1)
        taken[:, k] = (candidates[:, k] >= 0) & ~closer & (taken.sum(axis=1) < most)
    rank = np.where(taken, 0, np.where(candidates >= 0, 1, 2))
    best = np.argsort(rank, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(candidates, best, 1)


def build(vectors: np.ndarray, neighbours: int = NEIGHBOURS, beam: int = BEAM) -> Graph:
    """A graph over unit vectors; a vector's layer follows from its place."""
    n = len(vectors)
    sizes = [n]
    while sizes[-1] > 4 * neighbours:
        sizes.append(sizes[-1] // neighbours)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        width = neighbours * 2 if size == n else neighbours
        links = np.full((size, width), -1)
        done = 0
        while done < size:
            end = min(size, max(2 * done, 4 * neighbours), done + _BATCH)
            new = np.arange(done, end)
            inside = vectors[new] @ vectors[new].T
            np.fill_diagonal(inside, -2.0)
            k = min(neighbours, len(new) - 1)
            near = new[np.argpartition(-inside, k - 1, axis=1)[:, :k]] if k > 0 else np.zeros((len(new), 0), int)
            if done:
                entry = descend(Graph(vectors, layers), vectors[new])
                near = np.concatenate((near, search(vectors, links, vectors[new], np.where(entry < done, entry, 0), beam, done)[0]), axis=1)
            if near.shape[1]:
                chosen = _spread(vectors, new, np.where(near == new[:, None], -1, near), neighbours)
                links[new, :chosen.shape[1]] = chosen
                _link_back(vectors, links, np.repeat(new, chosen.shape[1]), chosen.ravel())
            done = end
        layers.append(links)
    return Graph(vectors, layers)


def _link_back(vectors: np.ndarray, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
    """Add the reverse of new links; full nodes keep a well-spread choice."""
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    extra = np.full((len(nodes), min(int(counts.max(initial=0)), 64)), -1)
    nth = np.arange(len(target)) - np.repeat(first, counts)
    fits = nth < extra.shape[1]
    extra[np.repeat(np.arange(len(nodes)), counts)[fits], nth[fits]] = source[fits]
    for a in range(0, len(nodes), _BATCH):
        part = nodes[a:a + _BATCH]
        links[part] = _spread(vectors, part, np.concatenate((links[part], extra[a:a + _BATCH]), axis=1), links.shape[1])


def descend(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """Nearest node found on the layers built so far."""
    entry = np.zeros(len(queries), int)
    for links in graph.layers:
        entry = search(graph.vectors, links, queries, entry, 4)[0][:, 0]
    return entry


def probes(vectors: np.ndarray, least: float, count: int = PROBES) -> np.ndarray:
    """Copies of some of the vectors, moved to a cosine just above `least`."""
    rng = np.random.Generator(np.random.PCG64(len(vectors)))
    own = vectors[rng.permutation(len(vectors))[:count]]
    away = rng.normal(size=own.shape)
    away -= np.einsum("ij,ij->i", away, own)[:, None] * own
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    near = least + 0.1 * (1 - least)
    moved = near * own + np.sqrt(1 - near * near) * away
    return (moved / np.linalg.norm(moved, axis=1, keepdims=True)).astype(np.float32)


def _scan(vectors: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    step = max(1, CELLS // len(vectors))
    for a in range(0, len(queries), step):
        which, at = np.nonzero(queries[a:a + step] @ vectors.T >= least)
        yield which + a, at


def _beams(graph: Graph, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) found by beams of this width, or wider ones for
    queries whose beam came back full; past WIDEST a scan is faster."""
    n, widest, todo = len(graph.vectors), max(beam, len(graph.vectors) // WIDEST), np.arange(len(queries))
    entry = descend(Graph(graph.vectors, graph.layers[:-1]), queries)
    while len(todo) and beam <= widest and 8 * beam < n:
        again, step = [], max(1, min(_BATCH, CELLS // (8 * beam)))
        for a in range(0, len(todo), step):
            part = todo[a:a + step]
            nodes, cosines = search(graph.vectors, graph.layers[-1], queries[part], entry[part], beam)
            full = cosines[:, -1] >= least
            again.append(part[full])
            which, at = np.nonzero((cosines >= least) & ~full[:, None])
            yield part[which], nodes[which, at]
        todo, beam = np.concatenate(again), 4 * beam
    for which, at in _scan(graph.vectors, queries[todo], least):
        yield todo[which], at


def sufficient_beam(graph: Graph, queries: np.ndarray, least: float, beam: int = BEAM) -> int:
    """Width from which the audit finds RECALL of all matches."""
    some = queries[np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))] if len(queries) else queries
    some = np.concatenate((some, probes(graph.vectors, least)))
    matches = sum(len(which) for which, _ in _scan(graph.vectors, some, least))
    while 8 * beam < len(graph.vectors) and sum(len(which) for which, _ in _beams(graph, some, least, beam)) < RECALL * matches:
        beam *= 2
    return beam


def similar(graph: Graph, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) with a cosine of about `least` or more, in parts of
    bounded size; no pair comes twice."""
    yield from _beams(graph, queries, least, sufficient_beam(graph, queries, least))


def forest(a: np.ndarray, b: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Smallest node connected to each node, given the smallest one so far and
    new edges (a, b)."""
    a, b = np.concatenate((a, np.arange(len(low)))), np.concatenate((b, low))
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def sliced(graph: Graph, nodes: np.ndarray, copies: np.ndarray, exact: np.ndarray) -> pd.DataFrame:
    """A graph as rows of bounded size, each with some of its nodes."""
    step = max(1, SLICE_BYTES // exact[:1].nbytes)
    starts = range(0, len(nodes), step)
    part = lambda array: [array[a:a + step].tobytes() for a in starts]
    layers = [part(links.astype(np.int32)) for links in graph.layers]
    return pd.DataFrame({"start": starts, "nodes": part(nodes), "copies": part(copies), "vectors": part(exact),
                         "layers": [list(row) for row in zip(*layers)]})


def joined(rows: pd.DataFrame) -> tuple[Graph, np.ndarray, np.ndarray, np.ndarray]:
    """The graph, nodes, copies and unit vectors in double precision of :func:`sliced` rows."""
    rows = rows.sort_values("start")
    nodes, copies = (np.frombuffer(b"".join(rows[name]), np.int64) for name in ("nodes", "copies"))
    exact = _unit(np.frombuffer(b"".join(rows["vectors"])).reshape(len(nodes), -1))
    layers = [b"".join(parts) for parts in zip(*rows["layers"])]
    links = [np.frombuffer(x, np.int32).reshape(-1, NEIGHBOURS * (1 + (i == len(layers) - 1))) for i, x in enumerate(layers)]
    return Graph(exact.astype(np.float32), links), nodes, copies, exact


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least: float = COSINE, shards: int = SHARDS) -> DataFrame:
    """Groups of vectors linked by a cosine of `least` or more.

    Returns one row per vector: the id column (a long), n_links (other vectors
    linked directly), component_id (the smallest id reachable, its own
    included) and kept (whether it is that one).  A vector that is null, empty,
    zero or holds a null, NaN or infinite component links with nothing, and
    vectors link only within their dimension.  Rows with equal vectors link;
    a repeated id has one row for each of its rows, with the links of all; a
    null id links with nothing.  An empty table gives an empty table; other
    columns are ignored.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x + 0.0))  # -0.0 is 0.0
    # equal vectors are one node: its smallest id, with the number of its rows
    keyed = cluster.stored(usable.select("id", "vector", F.xxhash64(F.to_json(F.struct("vector"))).alias("key"), F.size("vector").alias("width")))
    nodes = cluster.stored(keyed.groupBy("width", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.min("key").alias("key")))
    total = nodes.count()
    shards = max(1, min(shards, total // 64), -(-total // SHARD_VECTORS))
    parts = max(1, -(-total // TASK_VECTORS))
    placed = nodes.withColumn("shard", F.pmod(F.xxhash64("node", F.lit(3)), F.lit(shards))).withColumn(
        "part", F.pmod(F.xxhash64("node", F.lit(5)), F.lit(parts)))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        exact = np.stack(rows["vector"])
        graph = build(_unit(exact).astype(np.float32))
        slices = sliced(graph, rows["node"].to_numpy(), rows["copies"].to_numpy(), exact)
        return slices.assign(width=rows["width"][0], shard=rows["shard"][0])

    graphs = cluster.stored(placed.groupBy("width", "shard").applyInPandas(
        index, "width int, shard long, start long, nodes binary, copies binary, vectors binary, layers array<binary>"))

    def query(graph: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(graph) or not len(rows):
            return pd.DataFrame({"node": [], "links": [], "root": []})
        index, nodes, copies, exact = joined(graph)
        rows = rows.sort_values("key", ignore_index=True)
        queries, own = _unit(np.stack(rows["vector"])), rows["node"].to_numpy()
        links = np.zeros(len(own), np.int64)
        # a forest keeps what is connected without a row for every pair
        ids, place = np.unique(np.concatenate((own, nodes)), return_inverse=True)
        low = np.arange(len(ids))
        found = ((a + start, b) for start in range(0, len(own), QUERY_VECTORS)
                 for a, b in similar(index, queries[start:start + QUERY_VECTORS].astype(np.float32), least - 1e-5))
        for a, b in found:
            use = np.concatenate([np.einsum("ij,ij->i", queries[a[i:i + 65536]], exact[b[i:i + 65536]]) >= least
                                  for i in range(0, len(a), 65536)] or [np.zeros(0, bool)]) & (own[a] != nodes[b])
            a, b = a[use], b[use]
            links += np.bincount(a, copies[b], len(own)).astype(np.int64)
            low = forest(place[:len(own)][a], place[len(own):][b], low)
        root = ids[low]
        hung = np.flatnonzero(root != ids)
        return pd.DataFrame({"node": np.concatenate((own, ids[hung])), "links": np.concatenate((links, np.zeros(len(hung), np.int64))),
                             "root": np.concatenate((own, root[hung]))})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    queries = placed.drop("shard").withColumn("shard", every(shards))
    found = cluster.stored(graphs.withColumn("part", every(parts)).groupBy("width", "shard", "part")
                           .cogroup(queries.groupBy("width", "shard", "part"))
                           .applyInPandas(query, "node long, links long, root long"))
    groups = cluster.components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (nodes.select("node", "key", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(groups, "node", "left")
              .select("node", "key",
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    own = keyed.select("id", "key").join(linked, "key").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    least_id = F.coalesce("component_id", "id")
    return rows.select("id").join(own, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), least_id.alias("component_id"),
        F.col("id").eqNullSafe(least_id).alias("kept"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
