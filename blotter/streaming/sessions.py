"""Runs of incidents at one block, from a stream of incident reports.

The stream keeps one row per incident id, so repeated and late reports leave
the same table in any order; the runs are read off it as from a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean_incidents
from blotter.operators.runs import block_incident_sessions
from blotter.streaming.sink import current_table, run_upserting

FIELDS = ["block", "ts", "primary_type"]


def streamed_block_sessions(raw_stream: DataFrame, areas: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Runs after all rows available now, or the running query; ``current_sessions`` reads those of the latter."""
    incidents = clean_incidents(raw_stream, areas).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    latest = incidents.groupBy("id").agg(F.min(F.struct(*FIELDS)).alias("row")).select("id", "row.*")
    query = run_upserting(latest, output, checkpoint, available_now=available_now)
    return current_sessions(raw_stream.sparkSession, output) if available_now else query


def current_sessions(spark, output: str) -> DataFrame:
    """The runs that hold after the last finished batch."""
    return block_incident_sessions(current_table(spark, output, ["id"], FIELDS))
