"""Nearest neighbours against brute force in double precision."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(vectors: dict[int, np.ndarray], query: int, nearest: int) -> list[int]:
    q = vectors[query]
    cosine = {i: float(v @ q / np.sqrt((v @ v) * (q @ q))) for i, v in vectors.items() if i != query}
    return sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:nearest]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    vectors = {i: (centres[i % 20] + 0.4 * rng.normal(size=16)).astype(np.float32).astype(float) for i in range(1500)}
    for i in range(0, 600, 3):
        vectors[i] = vectors[0]  # a large group of copies
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    # Rows that take no part, and a repeated one.
    rows += [(None, rows[1][1], "x"), (5000, None, None), (5001, [0.0] * 16, "x"), (5002, [float("nan")] + [1.0] * 15, "x"), (5003, [None] + [1.0] * 15, "x"), (5004, [], "x"), (5005, [float("inf")] * 16, "x"), rows[7]]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 5, shard_vectors=300).collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in vectors if i % 50 == 0}
    hits = 0
    for query, own in found.items():
        own.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        for r in own:
            v, q = vectors[r.vec_id], vectors[query]
            assert abs(r.score - v @ q / np.sqrt((v @ v) * (q @ q))) < 1e-12
        hits += len({r.vec_id for r in own} & set(brute_force(vectors, query, 5)))
    assert hits >= 0.95 * 5 * len(found)


def test_few_rows_and_lengths(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 1.0], "a"), (2, [2.0, 0.0], "a"), (3, [1.0, 0.0, 0.0], "a"), (4, [1.0, 0.0], "a")]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 2), (2, 4), (3, 1)]
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(none, F.col("vec_id") == 0).count() == 0
