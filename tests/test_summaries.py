"""Monthly summaries of blocks against exact sets, on incidents made up here."""

from __future__ import annotations

import datetime as dt
import random

from blotter.operators.sketches import blocks_hit_in_any_months, monthly_block_summaries


def test_every_span_is_close_to_the_exact_number(spark):
    rng, months = random.Random(8), 36
    blocks = [{f"block {int(rng.paretovariate(0.4)) % 9000}" for _ in range(0 if m in (5, 20) else 2500)} for m in range(months)]
    rows = [(b, dt.datetime(2010 + m // 12, m % 12 + 1, 28, 23)) for m, own in enumerate(blocks) for b in own]
    rows += rows[:100] + [("late", dt.datetime(2013, 1, 1)), ("early", dt.datetime(2009, 12, 31)), ("never", None)]
    clean = spark.createDataFrame(rows, "block string, ts timestamp_ntz")
    found = blocks_hit_in_any_months(monthly_block_summaries(clean, 2010, 2012), 2010, 2012).collect()
    assert len(found) == len({(r.first_month, r.last_month) for r in found}) == months * (months + 1) // 2
    number = lambda day: (day.year - 2010) * 12 + day.month - 1
    for r in found:
        a, b = number(r.first_month), number(r.last_month)
        now, before = set().union(*blocks[a : b + 1]), set().union(*blocks[max(0, a - 12) : a])
        assert abs(r.n_blocks - len(now)) <= 0.05 * len(now)
        assert abs(r.n_again - len(now & before)) <= 0.05 * len(now | before)


def test_no_incidents(spark):
    none = spark.createDataFrame([], "block string, ts timestamp_ntz")
    found = blocks_hit_in_any_months(monthly_block_summaries(none)).collect()
    assert len(found) == 16290 and {(r.n_blocks, r.n_again) for r in found} == {(0.0, 0.0)}
