"""Patterns of offence categories, on incidents made up for these tests."""

from __future__ import annotations

import pandas as pd

from blotter.operators.sequences import _blocks_by_pattern


def test_tasks_count_blocks_by_pattern():
    rows = [("a", 1, "X"), ("a", 1, "X"), ("a", 5, "Y"), ("a", 30, "X"), ("b", 2, "X"), ("b", 9, "Y"), ("b", 12, "X"), (None, 3, "Y")]
    # Blocks may be cut between two frames.
    frames = [pd.DataFrame(part, columns=["block", "at", "primary_type"], dtype=object) for part in (rows[:2], rows[2:6], rows[6:])]
    found = pd.concat(_blocks_by_pattern(10)(iter(frames)))
    assert {tuple(r[:3]): r[3] for r in found.itertuples(index=False)} == {
        (None, None, None): 2, ("X", None, None): 2, ("Y", None, None): 3, ("X", "Y", None): 2, ("Y", "X", None): 1, ("X", "X", None): 1, ("X", "Y", "X"): 1,
    }
