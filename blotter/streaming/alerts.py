"""Surge alerts from a stream of incident reports.

The stream keeps the number of incidents of every district at every moment;
repeated rows are dropped, late ones still count.  Alerts are read off that
table, so each batch may raise, correct or withdraw them, and neither the order
of rows nor their division into batches or runs changes the final ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.operators.surges import surge_alerts
from blotter.streaming.counts import instant_counts, streaming_counts
from blotter.streaming.sink import current_table

KEYS = ["district", "ts"]


def live_surge_alerts(raw_stream: DataFrame, areas: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Alerts after all rows available now, or the running query; ``current_alerts`` reads those of the latter."""
    counts = streaming_counts(raw_stream, areas, instant_counts, KEYS, output, checkpoint, dedupe=True, available_now=available_now)
    return surge_alerts(counts) if available_now else counts


def current_alerts(spark, output: str) -> DataFrame:
    """The alerts that hold after the last finished batch of a running query."""
    return surge_alerts(current_table(spark, output, KEYS, ["n"]))
