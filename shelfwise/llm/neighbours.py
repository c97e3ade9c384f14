"""Nearest neighbours by inner product, through navigable small-world graphs.

Vectors are dealt to shards. Each shard gets a graph of layers: the lowest holds all its vectors,
each higher one about a sixteenth of the one below, and every vector is linked to near ones in
varied directions. A search walks down the layers and keeps the best vectors met. Graphs are
flat arrays of neighbour numbers; searches for many queries advance together, one step at a time
in numpy. Results of all shards are merged and scored on the original vectors.

Equal vectors are one point of a graph, so thousands of copies can't crowd out other links.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored

LINKS = 16
BREADTH = 96
SHARD_ROWS = 50_000
LEAST_SHARDS = 6
QUERY_ROWS = 20_000


class Graph(NamedTuple):
    """Unit vectors, highest layers first; ``sizes`` says how many each layer holds, and row i of
    a layer's ``links`` holds the neighbours of vector i (-1: none)."""

    vectors: np.ndarray
    sizes: list[int]
    links: list[np.ndarray]


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``breadth`` nearest vectors met on the way from each query's start, best first, with
    their inner products (-inf: none)."""
    n = len(queries)
    ids = np.full((n, breadth), -1)
    near = np.full((n, breadth), -np.inf, np.float32)
    ids[:, 0] = starts
    near[:, 0] = np.einsum("qd,qd->q", vectors[starts], queries)
    fresh = np.zeros((n, breadth), bool)
    fresh[:, 0] = True
    seen = np.zeros((n, len(links)), bool)
    seen[np.arange(n), starts] = True
    rows = np.arange(n)
    step = min(4, breadth)
    while len(rows):
        hope = np.where(fresh[rows], near[rows], -np.inf)
        best = np.argpartition(-hope, step - 1, axis=1)[:, :step]
        real = np.take_along_axis(hope, best, 1) > -np.inf
        fresh[rows[:, None], best] = False
        met = np.where(real[:, :, None], links[np.take_along_axis(ids[rows], best, 1)], -1).reshape(len(rows), -1)
        met.sort(axis=1)
        met[:, 1:][met[:, 1:] == met[:, :-1]] = -1
        met[seen[rows[:, None], met]] = -1
        ok = met >= 0
        seen[np.broadcast_to(rows[:, None], met.shape)[ok], met[ok]] = True
        found = np.where(ok, np.einsum("qmd,qd->qm", vectors[met], queries[rows]), -np.inf)
        every = np.concatenate((near[rows], found), axis=1)
        keep = np.argpartition(-every, breadth - 1, axis=1)[:, :breadth]
        near[rows] = np.take_along_axis(every, keep, 1)
        ids[rows] = np.take_along_axis(np.concatenate((ids[rows], met), axis=1), keep, 1)
        fresh[rows] = np.take_along_axis(np.concatenate((fresh[rows], ok), axis=1), keep, 1)
        rows = rows[(fresh[rows] & (near[rows] > -np.inf)).any(axis=1)]
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def varied(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's candidates (-1: none): the nearest first, leaving out those
    nearer to one already taken than to the vector itself, as long as enough are left."""
    points = vectors[candidates]
    near = np.where(candidates >= 0, np.einsum("qmd,qd->qm", points, vectors[own]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * count]
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    points = np.take_along_axis(points, order[:, :, None], 1)
    between = np.einsum("qmd,qnd->qmn", points, points)
    taken = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        hidden = (taken & (between[:, k] > near[:, k, None])).any(axis=1)
        taken[:, k] = (candidates[:, k] >= 0) & ~hidden & (taken.sum(axis=1) < count)
    # taken ones first, then the nearest of the rest
    order = np.argsort(~taken, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(candidates, order, 1)


def link_layer(vectors: np.ndarray, size: int, starts: np.ndarray, count: int) -> np.ndarray:
    """Neighbours of the first ``size`` vectors, joined to the graph in batches of growing size."""
    links = np.full((size, count), -1)
    done = 1
    while done < size:
        batch = np.arange(done, min(size, done + max(1, min(256, done // 2))))
        entry = np.where(starts[batch] < done, starts[batch], 0)
        found, _ = walk(vectors, links[:done], vectors[batch], entry, min(BREADTH, max(8, done)))
        together = vectors[batch] @ vectors[batch].T
        np.fill_diagonal(together, -np.inf)
        peers = np.argsort(-together, axis=1)[:, : min(8, len(batch) - 1)]
        chosen = varied(vectors, batch, np.concatenate((found, batch[peers]), axis=1), LINKS)
        links[batch, : chosen.shape[1]] = chosen
        # links go both ways: back links take free places, and only in full rows the varied ones stay
        to, back = chosen.ravel(), np.repeat(batch, chosen.shape[1])
        new = to >= 0
        new[new] = ~(links[to[new]] == back[new, None]).any(axis=1)
        order = np.argsort(to[new], kind="stable")
        to, back = to[new][order], back[new][order]
        nodes, first, each = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, each) + np.repeat((links[nodes] >= 0).sum(axis=1), each)
        free = place < count
        links[to[free], place[free]] = back[free]
        for turn in range(count, int(place.max(initial=0)) + 1, count):
            some = (place >= turn) & (place < turn + count)
            full, row = np.unique(to[some], return_inverse=True)
            wider = np.full((len(full), count), -1)
            wider[row, place[some] - turn] = back[some]
            links[full] = varied(vectors, full, np.concatenate((links[full], wider), axis=1), count)
        done = int(batch[-1]) + 1
    return links


def build(vectors: np.ndarray) -> Graph:
    """A graph over unit vectors, which should come in random order."""
    sizes = [len(vectors)]
    while sizes[0] > 4 * LINKS:
        sizes.insert(0, sizes[0] // LINKS)
    links, starts = [], np.zeros(len(vectors), np.int64)
    for k, size in enumerate(sizes):
        links.append(link_layer(vectors, size, starts, LINKS * (2 if k == len(sizes) - 1 else 1)))
        if k < len(sizes) - 1:
            for at in range(0, len(vectors), 512):
                part = slice(at, at + 512)
                starts[part] = walk(vectors, links[-1], vectors[part], starts[part], 4)[0][:, 0]
    return Graph(vectors, sizes, links)


def search(graph: Graph, queries: np.ndarray, count: int) -> np.ndarray:
    """Numbers of about the ``count`` nearest vectors to each query, best first (-1: none)."""
    out = []
    for at in range(0, len(queries), 256):
        part = queries[at : at + 256]
        starts = np.zeros(len(part), np.int64)
        for links in graph.links[:-1]:
            starts = walk(graph.vectors, links, part, starts, 4)[0][:, 0]
        out.append(walk(graph.vectors, graph.links[-1], part, starts, max(BREADTH, 2 * count))[0][:, :count])
    return np.concatenate(out)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component, whose nearness orders as the inner product did."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("nd,nd->n", scaled, scaled)))
    return np.concatenate((scaled, rest[:, None]), axis=1).astype(np.float32)


def usable(vector: Column) -> Column:
    """Vectors with a direction: not NULL, not zero, all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _indexed(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("order", ignore_index=True)
    vectors = np.stack(rows["vector"]).astype(np.float64)
    graph = build(lifted(vectors, float(np.sqrt((vectors**2).sum(axis=1).max()))))
    flat = np.concatenate([x.astype("<i4").ravel() for x in graph.links])
    row = {"width": rows["width"][0], "shard": rows["shard"][0], "sizes": graph.sizes, "links": flat.tobytes()}
    row |= {"points": rows["point"].to_numpy("<i8").tobytes(), "vectors": vectors.astype("<f8").tobytes()}
    return pd.DataFrame([row])


def _searched(count: int):
    def run(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or index.empty:
            return pd.DataFrame({"query": [], "point": [], "score": []})
        held = index.iloc[0]
        vectors = np.frombuffer(held["vectors"], "<f8").reshape(-1, held["width"])
        sizes, flat, links, at = list(held["sizes"]), np.frombuffer(held["links"], "<i4"), [], 0
        for k, size in enumerate(sizes):
            width = LINKS * (2 if k == len(sizes) - 1 else 1)
            links.append(flat[at : at + size * width].reshape(size, width).astype(np.int64))
            at += size * width
        graph = Graph(lifted(vectors, float(np.sqrt((vectors**2).sum(axis=1).max()))), sizes, links)
        asked = np.stack(queries["vector"]).astype(np.float64)
        level = asked / np.sqrt((asked**2).sum(axis=1, keepdims=True))
        found = search(graph, np.concatenate((level, np.zeros((len(asked), 1))), axis=1).astype(np.float32), count)
        row, place = np.nonzero(found >= 0)
        number = found[row, place]
        score = (asked[row] * vectors[number]).sum(axis=1)
        points = np.frombuffer(held["points"], "<i8")[number]
        return pd.DataFrame({"query": queries["query"].to_numpy()[row], "point": points, "score": score})

    return run


def nearest(table: DataFrame, queries: Column, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` rows nearest to each row that fulfils ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the inner product in double
    precision; ties go to the smaller key. Vectors that are NULL, zero, or hold NULL or non-finite
    components take no part, nor do rows without a key; vectors of different length don't meet. Of equal vectors, the
    smallest ``count`` + 1 keys can be results, so no more are carried along.
    """
    rows = table.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("width"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = stored(rows.select("id", "vector", "width").withColumn("copy", copy).filter(F.col("copy") <= count + 1))
    points = copies.filter("copy = 1").withColumnRenamed("id", "point")
    shards = max(LEAST_SHARDS, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-rows.filter("asks").count() // QUERY_ROWS))
    dealt = points.withColumn("order", F.xxhash64("point")).withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)).cast("int"))
    index = stored(
        dealt.groupBy("width", "shard").applyInPandas(_indexed, "width int, shard int, sizes array<int>, links binary, points binary, vectors binary")
    )

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = rows.filter("asks").select(F.col("id").alias("query"), "vector", "width", F.pmod(F.hash("id"), F.lit(blocks)).alias("block"))
    keys = ["width", "shard", "block"]
    found = (
        asked.withColumn("shard", every_shard)
        .groupBy(*keys)
        .cogroup(index.withColumn("block", every_block).groupBy(*keys))
        .applyInPandas(_searched(count + 1), "query bigint, point bigint, score double")
    )
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
    found = found.withColumn("place", best).filter(F.col("place") <= count + 1)
    members = copies.join(points.select("vector", "point"), "vector").select("point", "id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (
        found.join(members, "point")
        .filter("id != query")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= count)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
    )
