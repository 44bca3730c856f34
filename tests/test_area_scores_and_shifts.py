"""Neighbouring areas and level shifts against direct computation, on areas and series made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from fractions import Fraction
from blotter.operators.level_shifts import level_runs, monthly_level_shifts

AREAS = "area_num_1 string, the_geom string"


def ring(*corners: tuple[str, str]) -> str:
    return "(" + ", ".join(f"{x} {y}" for x, y in (*corners, corners[0])) + ")"


def square(west: float, south: float, size: float) -> str:
    a, b, c, d = (f"{v:.12f}" for v in (west, south, west + size, south + size))
    return ring((a, b), (c, b), (c, d), (a, d))


def shapes() -> dict[str, str]:
    """Squares in a row: touching at a border, at a corner, nested, in a hole, and apart."""
    return {
        "1": f"MULTIPOLYGON (({square(0, 0, 0.02)}))",
        "2": f"MULTIPOLYGON (({square(0.02, 0.005, 0.01)}))",  # part of a border
        "3": f"MULTIPOLYGON (({square(0.03, 0.015, 0.004)}))",  # one corner of 2
        "4": f"MULTIPOLYGON (({square(0.004, 0.004, 0.001)}))",  # inside 1
        "5": f"MULTIPOLYGON (({square(0.1, 0.1, 0.03)}, {square(0.11, 0.11, 0.01)}))",  # with a hole
        "6": f"MULTIPOLYGON (({square(0.112, 0.112, 0.002)}))",  # in the hole
        "7.0": f"MULTIPOLYGON (({ring(('0.034000000001', '0'), ('0.05', '0'), ('0.034000000001', '0.05'))}))",  # a hair's breadth from 3
        "8": f"MULTIPOLYGON (({ring(('-0.01', '0.01'), ('0.01', '0.03'), ('-0.01', '0.03'))}))",  # its slope meets a corner of 1
    }


def all_cuts(counts: list[int]) -> list[tuple[int, int]]:
    """The best of all segmentations, tried one by one."""
    n = len(counts)
    noise = Fraction(sum((a - b) ** 2 for a, b in zip(counts, counts[1:])), 2 * (n - 1))
    best = None
    for k in range(n):
        for inner in itertools.combinations(range(1, n), k):
            starts = (0, *inner, n)
            parts = [counts[a:b] for a, b in zip(starts, starts[1:])]
            exact = sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
            total = float(exact) + 2 * math.log(n) * float(noise) * len(parts)
            same = best is not None and (exact, len(parts)) == (best[1], best[2])
            if best is None or (not same and total < best[0] - 1e-12) or (same and starts < best[3]):
                best = total, exact, len(parts), starts
    return [(a, b - 1) for a, b in zip(best[3], best[3][1:])]


def test_all_cuts_of_short_series():
    rng = random.Random(4)
    series = [[rng.choice((0, 0, 1, 9, 10)) for _ in range(rng.randint(2, 10))] for _ in range(120)]
    # Ties between mirrored cuts, and series without any change.
    for counts in series + [[0, 5, 5, 0], [0, 0, 9, 0, 0], [3] * 9, [0] * 5, [1, 0, 1, 0, 1, 0], [0, 9, 0, 9, 0]]:
        assert level_runs(counts) == all_cuts(counts), counts


def test_series_of_districts(spark):
    # Two incidents a month until June 2009, seven from then on; repeated ids, and times outside the years.
    rows, number = [], 0
    for month in range(180):
        for _ in range(2 if month < 89 else 7):
            rows.append((str(number), 4, dt.datetime(2002 + month // 12, month % 12 + 1, 3)))
            number += 1
    rows += rows[:500] + [("a", 4, dt.datetime(2001, 12, 31)), ("b", 4, None), (None, 4, dt.datetime(2002, 1, 1)), ("c", 5, dt.datetime(2010, 1, 1))]
    clean = spark.createDataFrame(rows, "id string, district int, ts timestamp_ntz")
    day = dt.date
    got = sorted(map(tuple, monthly_level_shifts(clean).collect()))
    assert got[:2] == [(4, day(2002, 1, 1), day(2009, 5, 1), 2.0), (4, day(2009, 6, 1), day(2016, 12, 1), 7.0)]
    assert sum(r[0] == 5 for r in got) == len(got) - 2 and got[-1][2] == day(2016, 12, 1)
    assert monthly_level_shifts(clean.limit(0)).count() == 0
