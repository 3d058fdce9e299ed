"""Approximate nearest neighbours from one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard keeps its distinct
vectors in random order, and every level of its graph is a prefix of them: the
lowest level has all, each higher one a sixteenth of the level below.  So a
graph is one flat array of neighbour numbers.  A search walks each shard's
graph from the top level down, for many queries at once, and the nearest of
all shards are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundstar.llm.storage import materialized

LEVEL_RATIO = 16
GRAPH_SCHEMA = ("length int, shard bigint, vectors array<double>, ids array<bigint>, starts array<int>, "
                "levels array<int>, neighbours array<int>")


def level_sizes(nodes: int) -> list[int]:
    sizes = [nodes]
    while sizes[-1] >= 4 * LEVEL_RATIO:
        sizes.append(sizes[-1] // LEVEL_RATIO)
    return sizes


def squared_gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``; leading axes are batches."""
    products = a @ np.swapaxes(b, -1, -2)
    return np.maximum((a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :] - 2 * products, 0)


def spread_links(vectors: np.ndarray, sizes: list[int], links: int, near: int = 32, block: int = 256) -> np.ndarray:
    """Up to ``links`` neighbours of each vector: near ones, but in different directions.

    Candidates are the nearest vectors of the level and of every level above
    it, whose members lie further apart.  One that is nearer to a chosen
    neighbour than to the vector itself is passed over, and taken only if
    places remain.  Missing neighbours are -1.
    """
    chosen = np.full((len(vectors), links), -1, np.int32)
    for start in range(0, len(vectors), block):
        rows = np.arange(start, min(start + block, len(vectors)))
        gaps = squared_gaps(vectors[rows], vectors)
        gaps[np.arange(len(rows)), rows] = np.inf
        found = []
        for size in sizes:
            nearest = np.argpartition(gaps[:, :size], min(near, size) - 1, axis=1)[:, :near]
            found.append((nearest, np.take_along_axis(gaps, nearest, 1)))
            np.put_along_axis(gaps, nearest, np.inf, 1)
        nodes, gap = (np.concatenate(x, axis=1) for x in zip(*found))
        order = np.argsort(gap, axis=1, kind="stable")
        nodes, gap = np.take_along_axis(nodes, order, 1), np.take_along_axis(gap, order, 1)
        between = squared_gaps(vectors[nodes], vectors[nodes])
        kept = np.zeros(gap.shape, bool)
        for k in range(gap.shape[1]):
            kept[:, k] = (~kept[:, :k] | (between[:, k, :k] > gap[:, k, None])).all(1)
        first = np.argsort(~kept + 2 * np.isinf(gap), axis=1, kind="stable")[:, :links]
        picked = np.where(np.isinf(np.take_along_axis(gap, first, 1)), -1, np.take_along_axis(nodes, first, 1))
        chosen[rows, :picked.shape[1]] = picked
    return chosen


def with_links_back(vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """``chosen`` and as many columns more with the nearest vectors that chose each one."""
    count, links = chosen.shape
    source = np.repeat(np.arange(count), links)[chosen.ravel() >= 0]
    target = chosen[chosen >= 0].astype(np.int64)
    new = ~np.isin(target * count + source, source * count + target)
    source, target = source[new], target[new]
    gap = ((vectors[source] - vectors[target]) ** 2).sum(1)
    order = np.lexsort((source, gap, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    both = np.hstack([chosen, np.full_like(chosen, -1)])
    fits = rank < links
    both[target[fits], links + rank[fits]] = source[fits]
    return both


def build_graph(part: pd.DataFrame, links: int) -> pd.DataFrame:
    """The graph of one shard; rows with equal vectors share a node."""
    part = part.sort_values("mix")
    node, _ = pd.factorize(part["vector"].map(lambda v: v.tobytes()))
    order = np.lexsort((part["id"], node))
    starts = np.searchsorted(node[order], np.arange(node.max() + 2))
    vectors = np.stack(part["vector"].to_numpy()[order[starts[:-1]]])
    sizes = level_sizes(len(vectors))
    neighbours = [with_links_back(vectors[:size], spread_links(vectors[:size], sizes[k:], links))
                  for k, size in enumerate(sizes)]
    return pd.DataFrame({
        "length": [vectors.shape[1]], "shard": [part["shard"].iloc[0]], "vectors": [vectors.ravel()],
        "ids": [part["id"].to_numpy()[order]], "starts": [starts], "levels": [np.array(sizes)],
        "neighbours": [np.concatenate([level.ravel() for level in neighbours])]})


def distances(queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Euclidean distance of each query to its own row of ``nodes``."""
    apart = vectors[nodes] - queries[:, None]
    return np.sqrt(np.einsum("qnd,qnd->qn", apart, apart))


def walk(queries: np.ndarray, vectors: np.ndarray, neighbours: np.ndarray, nodes: np.ndarray, gap: np.ndarray,
         width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that each query reaches from its ``nodes``, nearest first, and their distances.

    Every turn moves each query on from the nearest node that it hasn't left
    yet.  Places without a node have an infinite distance.
    """
    every = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # where missing neighbours (-1) point
    seen[every, nodes] = True

    left = np.isinf(gap)
    while True:
        order = np.argsort(gap, axis=1, kind="stable")[:, :width]
        nodes, gap, left = (np.take_along_axis(x, order, 1) for x in (nodes, gap, left))
        step = np.argmin(left, axis=1)[:, None]
        moving = ~np.take_along_axis(left, step, 1)
        if not moving.any():
            return nodes, gap
        np.put_along_axis(left, step, True, 1)
        reached = np.where(moving, neighbours[np.take_along_axis(nodes, step, 1)[:, 0]], -1)
        known = seen[every, reached]
        seen[every, reached] = True
        nodes, left = np.hstack([nodes, reached]), np.hstack([left, known])
        gap = np.hstack([gap, np.where(known, np.inf, distances(queries, vectors, reached))])


def search_graph(graph: pd.Series, ids: np.ndarray, queries: np.ndarray, k: int, width: int) -> pd.DataFrame:
    """The ``k`` nearest rows that each query finds in one shard, its own row left out."""
    vectors = graph["vectors"].reshape(-1, graph["length"])
    sizes, starts = graph["levels"], graph["starts"]
    flat = np.split(graph["neighbours"], np.cumsum(sizes * (len(graph["neighbours"]) // sizes.sum()))[:-1])
    nodes = np.tile(np.arange(sizes[-1]), (len(queries), 1))
    gap = distances(queries, vectors, nodes)
    for size, level in zip(sizes[::-1], flat[::-1]):
        nodes, gap = walk(queries, vectors[:size], level.reshape(size, -1), nodes, gap, width)
    member = starts[nodes][..., None] + np.arange(k + 1)  # ids of a node ascend, so its first ones are enough
    real = (member < starts[nodes + 1][..., None]) & np.isfinite(gap)[..., None]
    found = pd.DataFrame({
        "query_id": np.broadcast_to(ids[:, None, None], member.shape)[real], "id": graph["ids"][member[real]],
        "score": np.broadcast_to(gap[..., None], member.shape)[real]})
    found = found[found["query_id"] != found["id"]].sort_values(["query_id", "score", "id"])
    return found.groupby("query_id").head(k)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, length) of the rows with an id and a vector that is finite and not zero."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0))
            .withColumn("length", F.size(v)))


def build_index(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 8192,
                links: int = 24) -> DataFrame:
    """One graph for each shard of about ``shard_rows`` vectors of one length, over all rows.

    Rows without an id and vectors that are null, empty, zero or hold null or
    non-finite numbers are left out.
    """
    usable = usable_vectors(rows, id_col, vector_col)
    shards = max(1, ceil(usable.count() / shard_rows))
    dealt = usable.withColumn("mix", F.xxhash64("id")).withColumn("shard", F.pmod("mix", F.lit(shards)))
    return dealt.groupBy("length", "shard").applyInPandas(lambda part: build_graph(part, links), GRAPH_SCHEMA)


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", width: int = 128, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows found for each query, nearest first.

    ``score`` is the Euclidean distance in double precision; equal ones are
    ranked by id.  A query meets only vectors of its own length and never the
    row with its own id.  A wider search (``width``) finds more of the true
    neighbours.  Queries are grouped into blocks of about ``block_rows``, and
    each block is searched in each shard.  Of queries with one id, one counts.
    """
    asked = materialized(usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"]), "queries")
    blocks = max(1, ceil(asked.count() / block_rows))
    placed = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    shards = index.select("length", "shard").toDF("length", "shard")
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))

    def search(graph: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        for start in range(0, len(part) if len(graph) else 0, 512):
            some = part.iloc[start:start + 512]
            found.append(search_graph(graph.iloc[0], some["id"].to_numpy(), np.stack(some["vector"]), k, width))
        return pd.concat(found)

    key = ["length", "shard", "block"]
    found = (index.withColumn("block", every_block).groupBy(*key)
             .cogroup(placed.join(shards, "length").groupBy(*key))
             .applyInPandas(search, "query_id bigint, id bigint, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
