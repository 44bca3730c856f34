"""Approximate nearest neighbours: a navigable small-world graph per shard, searched shard by shard.

Distinct vectors are dealt to shards of bounded size by hash.  Each shard's
graph has layers, every node of a layer also lying in the layers below, and is
kept as flat arrays of neighbour numbers.  Queries go to every shard in blocks;
a window over the shards' answers merges them.  Scores are exact cosines in
double precision, so only the choice of candidates is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.plans.workspace import stored

#: Vectors of one shard, about; its graph is built and searched in one task.
SHARD_VECTORS = 4_096
#: Queries searched together in one shard.
QUERY_BLOCK = 2_048
#: Neighbours of a node: above the lowest layer, and in it.
LINKS, LOWEST_LINKS = 12, 24
#: Nearest earlier nodes among which a new node chooses its neighbours.
CANDIDATES = 48
#: Best nodes remembered during a search.
BEAM = 64
INDEX = "dim int, shard int, ids array<array<long>>, vectors binary, layers array<binary>"
FOUND = "query_id long, score double, ids array<long>"


def _diverse(sims: np.ndarray, mutual: np.ndarray, links: int) -> np.ndarray:
    """Mask of chosen candidates (rows sorted by falling ``sims``): nearer to the node than to any chosen one."""
    chosen = np.zeros(sims.shape, bool)
    closest = np.full(sims.shape, -np.inf, np.float32)
    for i in range(sims.shape[1]):
        take = (sims[:, i] > closest[:, i]) & (chosen.sum(1) < links) & np.isfinite(sims[:, i])
        chosen[:, i] = take
        closest = np.where(take[:, None], np.maximum(closest, mutual[:, i]), closest)
    return chosen


def _layer(vectors: np.ndarray, links: int, most: int) -> np.ndarray:
    """Neighbour numbers of every node, ``-1`` where it has fewer than ``most``.

    Nodes join in order: each chooses among the nearest that came before, so
    the first ones keep long links, and the chosen ones link back.
    """
    n, pairs = len(vectors), []
    for a in range(0, n, 512):
        b = min(n, a + 512)
        sims = vectors[a:b] @ vectors[:b].T
        sims[np.arange(b)[None, :] >= np.arange(a, b)[:, None]] = -np.inf
        near = np.argpartition(-sims, min(CANDIDATES, b) - 1, axis=1)[:, :CANDIDATES]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), axis=1), 1)
        own = np.take_along_axis(sims, near, 1)
        chosen = _diverse(own, vectors[near] @ vectors[near].transpose(0, 2, 1), links)
        row, column = np.nonzero(chosen)
        pairs.append(np.stack((row + a, near[row, column])))
    one, other = np.concatenate(pairs, axis=1)
    node, neighbour = np.concatenate((one, other)), np.concatenate((other, one))
    sims = np.einsum("ij,ij->i", vectors[node], vectors[neighbour])
    order = np.lexsort((-sims, node))
    node, neighbour, sims = node[order], neighbour[order], sims[order]
    place = np.arange(len(node)) - np.searchsorted(node, node)
    width = 2 * most
    near, own = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
    inside = place < width
    near[node[inside], place[inside]], own[node[inside], place[inside]] = neighbour[inside], sims[inside]
    kept = np.full((n, most), -1, np.int32)
    for a in range(0, n, 512):
        part, sim = near[a : a + 512], own[a : a + 512]
        chosen = _diverse(sim, vectors[part] @ vectors[part].transpose(0, 2, 1), most)
        # Places left over go to the nearest of the rest.
        order = np.argsort(np.where(chosen, 0, np.where(part >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
        found = np.take_along_axis(part, order, 1)
        kept[a : a + 512, : found.shape[1]] = found
    return kept


def build_graph(vectors: np.ndarray, seed: int = 42) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the nodes and the neighbour arrays of all layers, the lowest first.

    ``vectors`` have length one.  A layer holds the first nodes of the order.
    """
    heights = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
    order = np.argsort(-heights, kind="stable")
    ordered = vectors[order]
    sizes = [int((heights >= height).sum()) for height in range(heights.max() + 1)]
    return order, [_layer(ordered[:size], LINKS, LINKS if height else LOWEST_LINKS) for height, size in enumerate(sizes)]


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The ``beam`` best nodes found for every query, best first; ``-1`` where there are fewer."""
    rows = np.arange(len(queries))
    best = np.zeros((len(queries), 1), int)
    for height in range(len(layers) - 1, -1, -1):
        neighbours = layers[height]
        width = beam if height == 0 else 4
        seen = np.zeros((len(queries), len(neighbours) + 1), bool)  # the last one stands for no node
        seen[:, -1] = True
        nodes = np.where(best >= 0, best, len(neighbours))
        sims = np.where(best >= 0, np.einsum("qkd,qd->qk", vectors[best], queries), -np.inf)
        seen[rows[:, None], nodes] = True
        opened = best < 0
        going = rows
        while len(going):
            next_at = np.argmax(np.where(opened[going], -np.inf, sims[going]), axis=1)
            going_on = ~opened[going, next_at]
            going, next_at = going[going_on], next_at[going_on]
            if not len(going):
                break
            opened[going, next_at] = True
            new = neighbours[nodes[going, next_at]]
            new = np.where(seen[going[:, None], new], -1, new)
            seen[going[:, None], new] = True
            new_sims = np.where(new >= 0, np.einsum("qkd,qd->qk", vectors[new], queries[going]), -np.inf)
            all_sims = np.concatenate((sims[going], new_sims), axis=1)
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            taken = [np.concatenate(x, axis=1) for x in ((nodes[going], new), (opened[going], new < 0))]
            if nodes.shape[1] < order.shape[1]:
                more = ((0, 0), (0, order.shape[1] - nodes.shape[1]))
                nodes, sims, opened = np.pad(nodes, more, constant_values=-1), np.pad(sims, more, constant_values=-np.inf), np.pad(opened, more, constant_values=True)
            for held, values in ((nodes, taken[0]), (opened, taken[1]), (sims, all_sims)):
                held[going] = np.take_along_axis(values, order, 1)
        best = np.where(np.isfinite(sims), nodes, -1)
    return best


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by their largest part first, so that squares stay in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _index_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.iloc[np.argsort([ids[0] for ids in rows["ids"]], kind="stable")]
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    order, layers = build_graph(_unit(vectors).astype(np.float32))
    ids = [rows["ids"].iloc[i] for i in order]
    return pd.DataFrame([(*key, ids, vectors[order].tobytes(), [layer.tobytes() for layer in layers])], columns=["dim", "shard", "ids", "vectors", "layers"])


def _search_shard(found: int):
    def search(key: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "score": [], "ids": []}, dtype=object)
        shard = index.iloc[0]
        vectors = _unit(np.frombuffer(shard["vectors"], np.float64).reshape(-1, key[0]))
        lowest = [np.frombuffer(x, np.int32).reshape(-1, LINKS if i else LOWEST_LINKS) for i, x in enumerate(shard["layers"])]
        wanted = _unit(np.stack(queries["vector"].to_numpy()).astype(np.float64))
        best = search_graph(vectors.astype(np.float32), lowest, wanted.astype(np.float32), max(BEAM, 2 * found))
        scores = np.where(best >= 0, np.einsum("qkd,qd->qk", vectors[best], wanted), -np.inf)
        first = np.argsort(-scores, axis=1, kind="stable")[:, :found]
        row, _ = np.nonzero(np.take_along_axis(best, first, 1) >= 0)
        nodes, scores = (np.take_along_axis(x, first, 1) for x in (best, scores))
        return pd.DataFrame({
            "query_id": queries["vec_id"].to_numpy()[row], "score": scores[nodes >= 0], "ids": [shard["ids"][i] for i in nodes[nodes >= 0]],
        })

    return search


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, vector, dim)`` of all rows that have an id and a finite vector other than zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    ).withColumn("dim", F.size("vector"))


def build_index(vectors: DataFrame, nearest: int, shard_vectors: int = SHARD_VECTORS) -> tuple[DataFrame, int]:
    """One row per shard with its graph, and the number of shards.

    Equal vectors are one node, with the ``nearest + 1`` smallest of their ids;
    no result can need more of them.
    """
    first = F.dense_rank().over(Window.partitionBy("dim", "vector").orderBy("vec_id"))
    distinct = stored(
        vectors.withColumn("place", first).where(F.col("place") <= nearest + 1).groupBy("dim", "vector").agg(
            F.sort_array(F.collect_set("vec_id")).alias("ids")
        ),
        "vectors",
    )
    shards = max(1, -(-distinct.count() // shard_vectors))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("dim", "shard").applyInPandas(_index_shard, INDEX), "shard-graphs"), shards


def nearest_neighbours(rows: DataFrame, is_query: Column, nearest: int = 5, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``nearest`` other rows found for every query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    Largest cosine first, ties to the smaller id.  Rows without an id, and
    vectors that are NULL, empty, zero or hold NULL or non-finite parts, take
    no part; vectors of different lengths never meet; repeated rows count once.
    """
    vectors = usable_vectors(rows)
    index, shards = build_index(vectors, nearest, shard_vectors)
    asked = stored(vectors.where(is_query).dropDuplicates(["vec_id"]), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    to_shards = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    to_blocks = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["dim", "shard", "block"]
    found = to_blocks.groupBy(*key).cogroup(to_shards.groupBy(*key)).applyInPandas(_search_shard(nearest + 1), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id").withColumn(
        "rank", F.row_number().over(best)
    ).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
