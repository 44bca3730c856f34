"""Months in which a district's incident level shifted, by exact segmentation of its monthly counts."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 2002, 2016
#: Totals closer than this, relative to their size, are compared exactly.
CLOSE = 1e-9


def _less(one: tuple[Fraction, int], other: tuple[Fraction, int], noise: Fraction, months: int) -> bool:
    """Whether the first total is smaller; each is a sum of squares and a number of runs, costing ``noise * 2 ln(months)`` each."""
    squares, runs = one[0] - other[0], (one[1] - other[1]) * noise
    if not runs or not squares:
        return (squares, runs, one[1]) < (0, 0, other[1])
    # The logarithm is irrational, so the two never cancel out, and enough digits tell.
    with localcontext() as context:
        context.prec = 60
        exact = lambda x: Decimal(x.numerator) / x.denominator
        return exact(squares) + exact(runs) * 2 * Decimal(months).ln() < 0


def level_runs(counts: list[int]) -> list[tuple[int, int]]:
    """First and last index of every run of the cheapest segmentation.

    The cost is the squared deviation from each run's mean, plus for every run
    ``2 ln(months)`` times half the mean squared difference of neighbouring
    months.  Among equal totals the fewest runs win, then the earlier start at
    the first run whose starts differ.
    """
    n = len(counts)
    noise = Fraction(sum((a - b) ** 2 for a, b in zip(counts, counts[1:])), 2 * (n - 1)) if n > 1 else Fraction(0)
    sums, squares = ([0, *np.cumsum(np.array(x, dtype=object))] for x in (counts, [c * c for c in counts]))
    each = 2 * math.log(n) * float(noise)
    quick_sums, quick_squares = (np.array(x, float) for x in (sums, squares))
    # Best ways to cut the months from each one on: exact total, its estimate, and the next run's start.
    best: list[tuple[Fraction, int]] = [(Fraction(0), 0)] * (n + 1)
    estimate, following = np.zeros(n + 1), [n] * (n + 1)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        totals = quick_squares[ends] - quick_squares[i] - (quick_sums[ends] - quick_sums[i]) ** 2 / (ends - i) + each + estimate[ends]
        chosen = None
        for end in ends[totals <= totals.min() + CLOSE * (1 + quick_squares[n])].tolist():
            own = squares[end] - squares[i] - Fraction((sums[end] - sums[i]) ** 2, end - i)
            total = (own + best[end][0], best[end][1] + 1)
            if chosen is None or _less(total, chosen, noise, n):
                chosen, following[i], estimate[i] = total, end, totals[end - i - 1]
        best[i] = chosen
    runs, at = [], 0
    while at < n:
        runs.append((at, following[at] - 1))
        at = following[at]
    return runs


def monthly_level_shifts(clean: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Runs of months over which a district's incidents stayed at one level, with the mean monthly count.

    Each incident id counts once; months without incidents count zero.  A task
    holds one count per month of a district, however many incidents there are.
    """
    months = 12 * (last_year - first_year + 1)
    index = (F.year("ts") - first_year) * 12 + F.month("ts") - 1
    counts = clean.where(F.col("id").isNotNull() & F.year("ts").between(first_year, last_year)).select("id", "district", index.alias("month")).dropDuplicates(
        ["id"]
    ).groupBy("district", "month").agg(F.count(F.lit(1)).alias("n"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        series = [0] * months
        for month, n in zip(rows["month"], rows["n"]):
            series[month] = int(n)
        day = lambda i: dt.date(first_year + i // 12, i % 12 + 1, 1)
        found = [(rows["district"].iloc[0], day(a), day(b), sum(series[a : b + 1]) / (b + 1 - a)) for a, b in level_runs(series)]
        return pd.DataFrame(found, columns=["district", "first_month", "last_month", "mean_n"])

    return counts.groupBy("district").applyInPandas(shifts, "district int, first_month date, last_month date, mean_n double")
