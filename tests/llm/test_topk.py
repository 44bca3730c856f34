"""Highest inner products against all products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.topk import ThresholdSearch, highest_products

SCHEMA = "vec_id long, embedding array<float>, node string"


def brute_force(rows, wanted, step, scale=64):
    vectors = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[i] = [math.floor(scale * x) for x in v]
    found = {}
    for q in (i for i in vectors if i % step == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        found.update({(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:wanted], 1)})
    return found


def check(spark, rows, wanted, step, **sizes):
    table = spark.createDataFrame(rows, SCHEMA)
    got = highest_products(table, F.col("vec_id") % step == 0, wanted, **sizes).collect()
    assert len(got) == len({(r.query_id, r["rank"]) for r in got})
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == brute_force(rows, wanted, step)


def test_all_products(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 9)) / 4
    rows = [(i, (centres[i % 6] + rng.normal(size=9) / 8).astype(np.float32).tolist(), "x") for i in range(500)]
    rows += [(600 + i, rows[20][1], "copy") for i in range(90)]  # one vector many times
    rows += [(700 + i, [0.0] * 9, "zero") for i in range(30)] + [(800, [1.0, 2.0], "x"), (820, [2.0, 1.0], "x"), (840, [], "x"), (860, [3e6] * 9, "large")]
    rows += [(None, rows[1][1], "x"), (900, None, None), (920, [float("nan")] * 9, "x"), (940, [None] + [1.0] * 8, "x"), (960, [float("-inf")] * 9, "x"), rows[40]]
    check(spark, rows, 7, 20, block_vectors=150, block_queries=20)
    check(spark, rows, 3, 50, lists=3, block_vectors=1000)


def test_few_rows(spark):
    check(spark, [(0, [0.5, -0.5], "a"), (1, [0.25, 0.5], "a"), (2, [-0.5, 0.5], "a"), (20, [0.5, -0.5], "a")], 20, 20)
    assert highest_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_queries_never_pass_the_driver(spark, capsys):
    nodes = spark.createDataFrame([(i, [i, -i]) for i in range(40)], "node long, vector array<int>")
    search = ThresholdSearch(nodes, nodes.where("node < 8"), 3, 2, 10, 4)
    search.cells().explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_scores_from_the_cutoff_on_leave_the_blocks(spark):
    vectors = np.random.default_rng(5).integers(-50, 50, size=(300, 6))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<int>")
    search = ThresholdSearch(nodes, nodes.where("node < 9"), 4, 2, 100, 5)
    cutoffs = search.cutoffs(search.highest_parts())
    least = {r["query"]: r.cutoff for r in cutoffs.collect()}
    products = vectors @ vectors.T
    assert least.keys() == set(range(9))
    got = search.parts_from_share(cutoffs).collect()
    assert sorted((r["query"], r.node, r.score) for r in got) == [(q, n, products[q, n]) for q in range(9) for n in range(300) if products[q, n] >= least[q]]


def test_scores_beyond_64_bits_are_an_error(spark):
    rows = [(i, [3.3e7] * 3, "large") for i in range(2)]
    with pytest.raises(Exception, match="(?i)overflow"):
        highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
