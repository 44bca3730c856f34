"""The correction feed applied as a stream.

A stateful aggregation keeps, per incident id, the latest value of every
field (the same order-free maxima as the batch merge), so re-delivered and
late messages change nothing they should not; there is no watermark, as a
message 30 or more days late must still apply.  Each micro-batch upserts the
ids it changed into the change table; the incident state is the base table
with those changes applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from blotter.operators.updates import UPDATED_FIELDS, apply_changes, incident_base, latest_changes
from blotter.streaming.sink import current_table, run_upserting


def stream_incident_updates(updates_stream: DataFrame, clean: DataFrame, output: str,
                            checkpoint: str, available_now: bool = True):
    """Apply the ``updates_stream`` to the incidents of ``clean``.

    Returns the incident state once an ``available_now`` run has finished,
    else the running query.
    """
    query = run_upserting(latest_changes(updates_stream), output, checkpoint, available_now=available_now)
    if query is not None:
        return query
    changes = current_table(
        updates_stream.sparkSession, output, ["id"], [*UPDATED_FIELDS, "last_updated"]
    )
    return apply_changes(incident_base(clean), changes)

