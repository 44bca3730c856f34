"""Offence categories that follow one another at the same street block within a year.

Incidents stream by in order of time.  For every category the latest incident is
remembered, and for every pair the latest start of one followed by the other:
that is all it takes to tell which patterns the next incident completes, so
memory depends on the number of categories only, however busy a block is.  Tasks
add up their blocks, so only counts of patterns are shuffled after that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.runs import timed_incidents
from blotter.plans.workspace import stored

WITHIN_HOURS = 8760
#: A pattern is shown if at least one in so many blocks has it.
ONE_IN = 10_000
PATTERN = ("first_type", "second_type", "third_type")
PATTERNS = "first_type string, second_type string, third_type string, n_blocks long"
#: Patterns whose blocks a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000


def patterns(events: Iterable[tuple[int, str]], within: int) -> set[tuple]:
    """All patterns of one to three categories in ``(time, category)``, ordered by time.

    Times rise strictly along a pattern, by at most ``within`` in all.
    """
    found: set[tuple] = set()
    latest: dict[str, int] = {}
    pairs: dict[tuple[str, str], int] = {}
    for time, together in groupby(events, key=lambda e: e[0]):
        now = {category for _, category in together}
        longer = [pair for pair, start in pairs.items() if time - start <= within]
        begun = [(category, start) for category, start in latest.items() if time - start <= within]
        for category in now:
            found.add((category, None, None))
            found.update((*pair, category) for pair in longer)
            found.update((first, category, None) for first, _ in begun)
            pairs.update(((first, category), start) for first, start in begun)
        latest.update(dict.fromkeys(now, time))
    return found


def _blocks_by_pattern(within: int):
    """A function that counts the blocks of every pattern; all blocks with a name count under a pattern without categories."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        table = lambda counts: pd.DataFrame([(*pattern, n) for pattern, n in counts.items()], columns=[*PATTERN, "n_blocks"])
        counts: Counter = Counter()
        for block, own in groupby(rows, key=lambda r: r[0]):
            counts.update(patterns((r[1:] for r in own), within))
            counts[None, None, None] += block is not None
            if len(counts) > COUNTED_AT_ONCE:
                yield table(counts)
                counts.clear()
        if counts:
            yield table(counts)

    return read


def offence_sequences_per_block(clean: DataFrame, within_hours: int = WITHIN_HOURS, one_in: int = ONE_IN) -> DataFrame:
    """Patterns of two or three categories, how many blocks have them, and what share of those with all but the last.

    Other incidents may lie between those of a pattern.  Incidents without a
    category or time are left out.
    """
    within = within_hours * 3600
    at = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', ts)")
    moments = timed_incidents(clean).where(F.col("primary_type").isNotNull()).select("block", at.alias("at"), "primary_type")
    ordered = moments.repartition("block").sortWithinPartitions("block", "at")
    found = ordered.mapInPandas(_blocks_by_pattern(within), PATTERNS)
    counts = stored(found.groupBy(*PATTERN).agg(F.sum("n_blocks").alias("n_blocks")), "pattern-counts")
    blocks = F.coalesce(counts.where(F.col("first_type").isNull()).select("n_blocks").scalar(), F.lit(0))
    second, third = F.col("second_type"), F.col("third_type")
    shown = counts.where(second.isNotNull() & (F.col("n_blocks") * one_in >= blocks)).withColumn("before", F.when(third.isNotNull(), second))
    shorter = counts.where(third.isNull()).select("first_type", second.alias("before"), F.col("n_blocks").alias("n_before"))
    same = (shown["first_type"] == shorter["first_type"]) & shown["before"].eqNullSafe(shorter["before"])
    return shown.join(shorter, same).select(*(shown[c] for c in PATTERN), "n_blocks", (F.col("n_blocks") / F.col("n_before")).alias("share_continued"))
