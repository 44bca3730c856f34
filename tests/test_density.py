"""Density clusters against plain DBSCAN on made-up points."""

from __future__ import annotations

import math
import random

import pytest

from blotter.operators import density
from blotter.operators.density import incident_density_clusters


def plain_clusters(points: dict[str, tuple[float, float]], reach: float, one_in: int) -> dict[str, tuple[str | None, bool]]:
    near = {a: [b for b, (u, v) in points.items() if (x - u) ** 2 + (y - v) ** 2 <= reach**2] for a, (x, y) in points.items()}
    core = sorted((i for i in points if len(near[i]) * one_in >= len(points)), key=int)
    cluster: dict[str, str] = {}
    for first in core:
        queue = [] if first in cluster else [first]
        while queue:
            i = queue.pop()
            if i not in cluster:
                cluster[i] = first
                queue += [j for j in near[i] if j in core]
    border = lambda i: min((cluster[j] for j in near[i] if j in cluster), key=int, default=None)
    return {i: (cluster.get(i) or border(i), i in cluster) for i in points}


@pytest.mark.parametrize("one_in, compared", [(15, 100), (60, 100), (400, 100), (60, 1)])
def test_equals_plain_dbscan(spark, monkeypatch, one_in, compared):
    monkeypatch.setattr(density, "COMPARED", compared)  # with few comparisons allowed, cells are cut many times
    rng = random.Random(one_in)
    points = {}
    for i in range(900):
        kind = i % 5
        if kind == 0:  # scattered
            x, y = rng.uniform(-9000, 9000), rng.uniform(-9000, 9000)
        elif kind in (1, 2):  # a ring, and a dense centre inside it
            turn, away = rng.uniform(0, 6.28), 3000 if kind == 1 else rng.uniform(0, 300)
            x, y = away * math.cos(turn), away * math.sin(turn)
        else:  # a line of points exactly at reach, and repeated points
            x, y = 500 * (i // 5 % 12), (-6000, -5000)[kind - 3]
        points[str(1000 - i) if i % 7 else str(20000 + i)] = (round(x), round(y))
    rows = [(i, f"{x}.0", str(y)) for i, (x, y) in points.items()]
    rows += rows[:30] + [(None, "0", "0"), ("9", None, "1"), ("8", "x", "1"), ("7", "NaN", "1")]
    clean = spark.createDataFrame(rows, "id string, x_coordinate string, y_coordinate string")
    got = {r.id: (r.cluster_id, r.is_core) for r in incident_density_clusters(clean, one_in=one_in).collect()}
    assert got == plain_clusters(points, 500, one_in)


def test_no_incidents(spark):
    clean = spark.createDataFrame([], "id string, x_coordinate string, y_coordinate string")
    assert incident_density_clusters(clean).count() == 0
