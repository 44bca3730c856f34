"""Exact search for the highest inner products, by a three-phase uniform threshold.

Vectors are cut into lists of neighbouring components, so a score is the sum of
one part per list.  First every list gives some of each query's highest
parts, every block of it an equal number.  The exact scores of those vectors
give a cutoff that the answer must reach, and a vector that reaches it has a part of at least an equal share in some list.
Second, every list gives all parts from that share on.  Third, the parts still
unknown of these vectors are looked up in the other lists.

All lists of a block of vectors are stored together, queries in blocks of their
own; a task multiplies one block with another.  It looks parts up on the spot,
so only exact scores leave it, and in the end only those that reach the cutoff.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.plans.workspace import stored

#: Lists into which every vector is cut.
LISTS = 2
#: Parts that a list gives at first, for every result wanted: more of them raise the cutoff.
GATHERED = 6
#: Vectors of a block, and queries of a block, about.
BLOCK_VECTORS = BLOCK_QUERIES = 4_096
#: Queries multiplied at a time within a block.
ROWS_AT_ONCE = 256
#: Components are whole numbers below this, either way.
LARGEST = 1 << 31
CELL = ("dim", "block", "query_block")
BLOCKS = "dim int, block int, nodes array<long>, parts array<binary>"
SCORES = "dim int, query long, node long, score long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, vector)``: every component times ``scale``, rounded down."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    usable = rows.select("vec_id", scaled.alias("vector")).where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    return usable.select("vec_id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))


def _blocks(nodes: DataFrame, per_block: int, lists: int) -> tuple[DataFrame, int]:
    """Vectors packed by length and block, their parts list by list, and the number of blocks."""
    count = max(1, -(-nodes.count() // per_block))

    def pack(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("node")
        dim, block = key
        matrix = np.zeros((len(own), 0), np.int32) if dim == 0 else np.stack(own["vector"].to_numpy()).astype(np.int32)
        parts = np.array_split(matrix, lists, axis=1)
        ids = own["node"].tolist()
        return pd.DataFrame([(dim, block, ids, [part.tobytes() for part in parts])], columns=["dim", "block", "nodes", "parts"])

    dealt = nodes.select(F.size("vector").alias("dim"), _block_of("node", count).alias("block"), "node", "vector")
    return stored(dealt.groupBy("dim", "block").applyInPandas(pack, BLOCKS), "vector-blocks"), count


def _block_of(node: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(blocks)).cast("int")


def _exact_type(parts: np.ndarray, asked: np.ndarray) -> type:
    """A type in which whole numbers up to the largest possible sum are exact."""
    bound = parts.shape[1] * max(1, *(int(np.abs(x.astype(np.int64)).max(initial=0)) for x in (parts, asked))) ** 2
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


class _Cell:
    """One block of vectors beside one block of queries, both cut into the same lists."""

    def __init__(self, rows: pd.DataFrame):
        self.row = rows.iloc[0]
        self.nodes, self.queries = (np.asarray(self.row[c], np.int64) for c in ("nodes", "queries"))
        matrices = lambda column, ids: [np.frombuffer(part, np.int32).reshape(len(ids), -1) for part in self.row[column]]
        self.parts, self.asked = matrices("parts", self.nodes), matrices("asked", self.queries)

    def products(self):
        """Number of the first query and its products with all vectors in each list, for a few queries at a time."""
        across = [parts.T.astype(_exact_type(parts, asked)) for parts, asked in zip(self.parts, self.asked)]
        for start in range(0, len(self.queries), ROWS_AT_ONCE):
            yield start, [asked[start : start + ROWS_AT_ONCE].astype(a.dtype) @ a for asked, a in zip(self.asked, across)]

    def scores(self, start: int, products: list[np.ndarray], taken: np.ndarray, cutoffs: np.ndarray | None = None) -> pd.DataFrame:
        """Exact scores of the ``taken`` vectors that reach their query's cutoff: the sum of their parts in all lists."""
        query, node = np.nonzero(taken)
        parts = [p[query, node] for p in products]
        score = sum(p.astype(np.int64) for p in parts)
        if any(p.dtype == np.int64 for p in parts) and np.abs(sum(p.astype(np.float64) for p in parts)).max(initial=0) >= 1 << 63:
            raise OverflowError("an inner product has more than 64 bits")
        query += start
        high = slice(None) if cutoffs is None else score >= cutoffs[query]
        return pd.DataFrame({"dim": self.row["dim"], "query": self.queries[query[high]], "node": self.nodes[node[high]], "score": score[high]})


def _highest_parts(share: int):
    def highest(rows: pd.DataFrame) -> pd.DataFrame:
        cell, out = _Cell(rows), []
        few = min(share, len(cell.nodes))
        for start, products in cell.products():
            taken = np.zeros(products[0].shape, bool)
            for part in products:
                np.put_along_axis(taken, np.argpartition(-part, few - 1, axis=1)[:, :few], True, axis=1)
            out.append(cell.scores(start, products, taken))
        return pd.concat(out)

    return highest


def _parts_from_share(lists: int):
    def above(rows: pd.DataFrame) -> pd.DataFrame:
        cell, out = _Cell(rows), []
        # Queries without a cutoff take every part.
        cutoffs, shares = np.full((2, len(cell.queries)), np.iinfo(np.int64).min)
        if cell.row["cut_queries"] is not None:
            known, at = np.asarray(cell.row["cutoffs"], np.int64), np.searchsorted(cell.queries, cell.row["cut_queries"])
            cutoffs[at], shares[at] = known, -(-known // lists)
        for start, products in cell.products():
            share = shares[start : start + ROWS_AT_ONCE, None]
            out.append(cell.scores(start, products, np.any([part >= share for part in products], axis=0), cutoffs))
        return pd.concat(out)

    return above


class ThresholdSearch:
    """The three phases over stored blocks of ``nodes(node, vector)`` and of those among them that are ``asked``."""

    def __init__(self, nodes: DataFrame, asked: DataFrame, wanted: int, lists: int, block_vectors: int, block_queries: int):
        self.wanted, self.lists = wanted, lists
        self.vectors, self.blocks = _blocks(nodes, block_vectors, lists)
        self.queries, self.query_blocks = _blocks(asked, block_queries, lists)

    def cells(self, queries: DataFrame | None = None) -> DataFrame:
        """Every block of vectors beside every block of ``queries``, by default those asked.

        Queries are repeated for each block, more than Spark foresees, so they are merged and never pass the driver.
        """
        numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        queries = self.queries if queries is None else queries
        asked = queries.withColumnsRenamed({"block": "query_block", "nodes": "queries", "parts": "asked"}).withColumn("block", numbers(self.blocks))
        return self.vectors.withColumn("query_block", numbers(self.query_blocks)).join(asked.hint("merge"), list(CELL))

    def highest_parts(self) -> DataFrame:
        """First phase: exact scores of the vectors with the highest parts of every list for every query, as many from each block."""
        share = -(-GATHERED * self.wanted // self.blocks)
        return self.cells().groupBy(*CELL).applyInPandas(_highest_parts(share), SCORES)

    def cutoffs(self, scores: DataFrame) -> DataFrame:
        """``(dim, query, cutoff)``: the lowest of each query's wanted number of highest known scores."""
        return self.ranked(scores).where(F.col("place") == self.wanted).select("dim", "query", F.col("score").alias("cutoff"))

    def parts_from_share(self, cutoffs: DataFrame) -> DataFrame:
        """Second and third phase: exact scores from the cutoff on, of vectors with a part that reaches an equal share of it."""
        packed = cutoffs.groupBy("dim", _block_of("query", self.query_blocks).alias("block")).agg(
            F.collect_list(F.struct("query", "cutoff")).alias("c")
        ).select("dim", "block", F.col("c.query").alias("cut_queries"), F.col("c.cutoff").alias("cutoffs"))
        queries = self.queries.join(packed.hint("merge"), ["dim", "block"], "left")
        return self.cells(queries).groupBy(*CELL).applyInPandas(_parts_from_share(self.lists), SCORES)

    def ranked(self, scores: DataFrame) -> DataFrame:
        """``scores`` with their ``place`` among those of their query, ties to the smaller node."""
        return scores.withColumn("place", F.row_number().over(Window.partitionBy("query", "dim").orderBy(F.desc("score"), "node")))

    def best(self) -> DataFrame:
        """``(query, node, score)`` of each query's highest scores, ties to the smaller node."""
        cutoffs = stored(self.cutoffs(self.highest_parts()), "cutoffs")
        return self.ranked(self.parts_from_share(cutoffs)).where(F.col("place") <= self.wanted).select("query", "node", "score")


def highest_products(
    rows: DataFrame, is_query: Column, wanted: int = 20, scale: int = 64, lists: int = LISTS,
    block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``wanted`` other rows with the highest scores for every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Components are multiplied by ``scale`` and rounded down; the
    score is the inner product of these whole numbers, ties to the smaller id.
    Rows without an id, and vectors that are NULL or hold NULL, non-finite or
    (times ``scale``) 32-bit components or larger take no part.  Vectors of
    different lengths never meet.  Repeated rows count once; of several vectors
    under one id the least counts.
    """
    vectors = stored(whole_vectors(rows, scale).groupBy("vec_id").agg(F.min("vector").alias("vector")), "whole-vectors")
    # Equal vectors are one node, named by their least id, with as many ids as any result can need.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = stored(
        vectors.withColumn("place", place).where(F.col("place") <= wanted + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(
            F.col("ids")[0].alias("node"), "vector", "ids"
        ),
        "nodes",
    )
    queries = stored(vectors.where(is_query).join(nodes.select("vector", "node").hint("merge"), "vector").select("vec_id", F.col("node").alias("query")), "queries")
    asked = nodes.join(queries.select(F.col("query").alias("node")).distinct(), "node", "left_semi")
    best = ThresholdSearch(nodes, asked, wanted + 1, lists, block_vectors, block_queries).best()
    # A node's answer is sorted once for all queries with its vector.
    ids = best.join(nodes.select("node", "ids").hint("merge"), "node").groupBy("query").agg(
        F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("below"), i.alias("vec_id"))))).alias("found")
    ).select("query", F.slice(F.sort_array("found"), 1, wanted + 1).alias("found"))
    others = F.slice(F.filter("found", lambda f: f.vec_id != F.col("query_id")), 1, wanted)
    return queries.withColumnRenamed("vec_id", "query_id").join(ids.hint("merge"), "query").select("query_id", F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", (-F.col("f.below")).alias("score")
    )
