"""Approximate nearest neighbours: one navigable small-world graph per shard.

Vectors are dealt to shards by a hash.  Each shard builds a hierarchical graph
and stores it as one row of flat neighbour arrays.  Queries are searched in
every shard and the nearest of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.session import cut, read_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 4096

#: Links of a node above the ground layer; the ground layer has twice as many.
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
INSERT_TOGETHER = 256


def _squares(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of ``nodes``; infinite for node -1."""
    gap = vectors[nodes] - queries[:, None, :]
    return np.where(nodes < 0, np.inf, np.einsum("qnd,qnd->qn", gap, gap))


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, and their squared distances.

    All queries advance together.  In each step every query visits the links of
    its nearest node that it hasn't opened yet; it ends when it has opened all
    that it keeps.
    """
    n = len(queries)
    rows = np.arange(n)
    found = np.full((n, width), -1)
    found[:, 0] = starts
    far = _squares(vectors, found, queries)
    opened = found < 0
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for node -1
    seen[rows, starts] = seen[:, -1] = True
    active = rows
    while len(active):
        at = np.argmin(opened[active], axis=1)  # nodes are in order, so the first is the nearest
        opened[active, at] = True
        new = links[found[active, at]]
        new = np.where(seen[active[:, None], new], -1, new)
        seen[active[:, None], new] = True
        both = np.concatenate([found[active], new], axis=1)
        reach = np.concatenate([far[active], _squares(vectors, new, queries[active])], axis=1)
        done = np.concatenate([opened[active], new < 0], axis=1)
        order = np.argsort(reach, axis=1, kind="stable")[:, :width]
        found[active], far[active], opened[active] = (np.take_along_axis(x, order, axis=1) for x in (both, reach, done))
        active = active[~opened[active].all(axis=1)]
    return found, far


def _choose(vectors: np.ndarray, near: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of a node's candidates, nearest first, that are nearer to it than to one chosen before.

    That keeps links in all directions.  Places left are filled with the nearest others.
    """
    near, far = near[near >= 0], far[near >= 0]
    own = vectors[near]
    between = ((own[:, None, :] - own[None, :, :]) ** 2).sum(axis=2)
    chosen: list[int] = []
    for i in range(len(near)):
        if len(chosen) == most:
            break
        if not chosen or far[i] <= between[i, chosen].min():
            chosen.append(i)
    chosen += [i for i in range(len(near)) if i not in set(chosen)][: most - len(chosen)]
    return near[chosen]


def build_graph(vectors: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Neighbour arrays by layer, the ground layer first; -1 fills unused places.

    Node 0 is in every layer and is where a search starts.  Nodes are inserted
    in groups that double up to ``INSERT_TOGETHER``; those of a group see the
    graph before it and one another.
    """
    n = len(vectors)
    levels = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
    levels[0] = levels.max()
    layers = [np.full((n, LINKS * (2 if k == 0 else 1)), -1) for k in range(levels[0] + 1)]
    begin, size = 1, 1
    while begin < n:
        group = np.arange(begin, min(n, begin + size))
        begin, size = group[-1] + 1, min(2 * size, INSERT_TOGETHER)
        entry = np.zeros(len(group), int)
        for k in range(levels[0], -1, -1):
            inserted = levels[group] >= k
            found, far = search_layer(vectors, layers[k], vectors[group], entry, BUILD_WIDTH if inserted.any() else 1)
            entry = found[:, 0]
            members = group[inserted]
            if not len(members):
                continue
            peers = np.where(members[None, :] == members[:, None], -1, members[None, :])
            near = np.concatenate([found[inserted], peers], axis=1)
            reach = np.concatenate([far[inserted], _squares(vectors, peers, vectors[members])], axis=1)
            order = np.argsort(reach, axis=1, kind="stable")[:, :BUILD_WIDTH]
            near, reach = np.take_along_axis(near, order, axis=1), np.take_along_axis(reach, order, axis=1)
            back: dict[int, list[int]] = {}
            for node, own, gap in zip(members, near, reach):
                chosen = _choose(vectors, own, gap, LINKS)
                layers[k][node, : len(chosen)] = chosen
                for other in chosen.tolist():
                    back.setdefault(other, []).append(node)
            for other, nodes in back.items():
                own = layers[k][other]
                joined = np.unique([*own[own >= 0], *nodes])
                if len(joined) > len(own):
                    gap = ((vectors[joined] - vectors[other]) ** 2).sum(axis=1)
                    order = np.argsort(gap, kind="stable")
                    joined = _choose(vectors, joined[order], gap[order], len(own))
                layers[k][other] = -1
                layers[k][other, : len(joined)] = joined
    return layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest nodes found for each query, nearest first; -1 where there are fewer."""
    entry = np.zeros(len(queries), int)
    for links in reversed(layers[1:]):
        entry = search_layer(vectors, links, queries, entry, 1)[0][:, 0]
    return search_layer(vectors, layers[0], queries, entry, max(k, SEARCH_WIDTH))[0][:, :k]


def usable(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``vector array<double>``) without null or zero vectors and those with a null or non-finite component."""
    vector = F.transform(F.col("vector").cast("array<double>"), lambda x: x + F.lit(0.0))  # -0 becomes 0
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where(F.coalesce(~bad, F.lit(False))).where(F.exists("vector", lambda x: x != 0))
    )


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: ``shard``, ``ids``, ``vectors``, ``levels`` and ``links``, as flat arrays.

    Equal vectors are one node with their ``k + 1`` smallest ids: more can't be
    among the ``k`` nearest of any query, its own id left out.  Those ids are
    cut down before the shuffle, so a vector that a third of all rows share
    costs little.  Vectors of different lengths never share a shard.
    """
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
    nodes = cut(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = max(1, -(-nodes.count() // shard_vectors))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).withColumn("width", F.size("vector"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda s: s.map(lambda ids: ids[0]))
        vectors = np.stack(rows["vector"].to_numpy()).astype(float)
        layers = build_graph(vectors)
        ids = np.full((len(rows), k + 1), -1)
        for i, own in enumerate(rows["ids"]):
            ids[i, : len(own)] = own
        links = np.concatenate([layer.ravel() for layer in layers])
        return pd.DataFrame({"shard": [int(key[0])], "width": [int(key[1])], "ids": [ids.ravel()], "vectors": [vectors.ravel()], "layers": [len(layers)], "links": [links]})

    schema = "shard long, width int, ids array<long>, vectors array<double>, layers int, links array<int>"
    return cut(dealt.groupBy("shard", "width").applyInPandas(build, schema), "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``) of the ``k`` nearest vectors of each query.

    Both tables have ``vec_id`` and ``vector``.  ``score`` is the exact Euclidean
    distance; ties go to the smaller ``vec_id`` and a query's own id is left out.
    Queries meet the shards in blocks, so a task holds one graph and one block.
    """
    index = build_index(usable(vectors), k, shard_vectors)
    asked = cut(usable(queries).distinct(), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")
    shards = index.select("shard", "width")
    left = asked.withColumns({"block": block("vec_id"), "width": F.size("vector")}).join(shards, "width")
    right = index.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.col("shard").alias("_shard"), F.col("width").alias("_width"), "_block", "ids", "vectors", "layers", "links"
    )

    def search(own: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(graph):
            row = graph.iloc[0]
            vectors, ids = row["vectors"].reshape(-1, row["_width"]), row["ids"].reshape(-1, k + 1)
            n = len(vectors)
            cuts = [0] + [2 * LINKS * n + i * LINKS * n for i in range(row["layers"])]
            layers = [row["links"][a:b].reshape(n, -1) for a, b in zip(cuts, cuts[1:])]
            for begin in range(0, len(own), INSERT_TOGETHER):
                part = own.iloc[begin : begin + INSERT_TOGETHER]
                points = np.stack(part["vector"].to_numpy())
                for query_id, point, nodes in zip(part["vec_id"], points, search_graph(vectors, layers, points, k + 1)):
                    nodes = nodes[nodes >= 0]
                    score = np.sqrt(((vectors[nodes] - point) ** 2).sum(axis=1))
                    pairs = sorted((s, i) for s, node in zip(score, nodes) for i in ids[node] if i >= 0 and i != query_id)
                    found += [(query_id, i, s) for s, i in pairs[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = left.groupBy("shard", "width", "block").cogroup(right.groupBy("_shard", "_width", "_block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
