"""Merging the correction feed into the incident table.

Every field is merged on its own: its new value comes from the latest
update (by ``updated_on``, then ``update_id``) that carries a value for it.
The merge is a ``max`` over ``(updated_on, update_id, value)`` structs, which
is order-free and unaffected by re-delivered messages, so the same function
serves a batch merge and the per-key state of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Incident fields the feed may correct, with their types in the state table.
UPDATED_FIELDS = ("primary_type", "location_description", "arrest", "district", "community_area")
STATE_COLUMNS = ("id", *UPDATED_FIELDS, "last_updated")


def incident_base(clean: DataFrame, *others: str) -> DataFrame:
    """One row per non-NULL incident id with its correctable fields and the ``others``.

    Rows of one id agree on these fields (an area listed twice in the lookup
    only repeats the row), so any one row stands for the id.
    """
    return clean.where(F.col("id").isNotNull()).select("id", *UPDATED_FIELDS, *others).dropDuplicates(["id"])


def _latest(field: str) -> Column:
    return F.max(
        F.when(F.col(field).isNotNull(), F.struct("updated_on", "update_id", F.col(field).alias("v")))
    ).alias(f"_{field}")


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per incident id (as decimal text): the latest value of each field and the last change time.

    A pure aggregate of maxima, so repeats and arrival order do not matter and
    partial aggregation bounds the cost of an id with many messages.
    """
    keyed = updates.withColumn("_id", F.col("id").cast("string"))
    agg = keyed.groupBy("_id").agg(
        *[_latest(f) for f in UPDATED_FIELDS], F.max("updated_on").alias("last_updated")
    )
    return agg.select(
        F.col("_id").alias("id"),
        *[F.col(f"_{f}").getField("v").alias(f) for f in UPDATED_FIELDS],
        "last_updated",
    )


def apply_changes(base: DataFrame, changes: DataFrame, *others: str) -> DataFrame:
    """Base fields overridden by the latest change of each field; ids without changes and ``others`` unchanged."""
    c = changes.select(
        F.col("id").alias("_cid"), *[F.col(f).alias(f"_new_{f}") for f in UPDATED_FIELDS], "last_updated"
    )
    merged = base.join(c, base["id"] == c["_cid"], "left")
    return merged.select(
        "id",
        *[F.coalesce(F.col(f"_new_{f}"), base[f]).alias(f) for f in UPDATED_FIELDS],
        F.col("last_updated"),
        *others,
    )


def apply_incident_updates(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """The merged incident state: one row per known id, fields at their latest corrected values."""
    return apply_changes(incident_base(clean), latest_changes(updates))


def orphan_updates(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct correction messages whose incident id matches no known incident."""
    known = incident_base(clean).select(F.col("id").alias("_known"))
    distinct = updates.dropDuplicates()
    return distinct.join(known, distinct["id"].cast("string") == known["_known"], "left_anti")


def correction_counts_per_field(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Per correctable field: known incidents the feed touched and those whose value it changed.

    ``n_touched`` counts incidents with at least one message carrying a value
    for the field; ``n_changed`` those whose merged value differs from the
    extract's (a correction to the same value is not a change).  Both come
    from one aggregation over the join of the per-id base and latest changes,
    which meet already partitioned by id.
    """
    base = incident_base(clean)
    changes = latest_changes(updates).select(
        F.col("id").alias("_cid"), *[F.col(f).alias(f"_new_{f}") for f in UPDATED_FIELDS]
    )
    joined = base.join(changes, base["id"] == changes["_cid"], "inner")
    sums = []
    for f in UPDATED_FIELDS:
        new = F.col(f"_new_{f}")
        sums.append(F.count(new).alias(f"_t_{f}"))
        sums.append(F.count(F.when(new.isNotNull() & ~new.eqNullSafe(base[f]), 1)).alias(f"_c_{f}"))
    totals = joined.agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_t_{f}").alias("n_touched"), F.col(f"_c_{f}").alias("n_changed"))
        for f in UPDATED_FIELDS
    ])
    return totals.select(F.inline(rows))


def update_latency_profile(updates: DataFrame, accuracy: int = 10_000, late_days: int = 30) -> DataFrame:
    """Per month of receipt: distinct messages and how long after the change they arrived.

    Latency is whole seconds from ``updated_on`` to ``received_at``.  The
    quantiles are Greenwald-Khanna estimates with rank error at most
    ``1 / accuracy`` of the month's count; the count, maximum and number of
    messages later than ``late_days`` days are exact.  Re-delivered messages
    repeat the whole row and are counted once.
    """
    distinct = updates.dropDuplicates()
    latency = F.timestamp_diff("SECOND", F.col("updated_on"), F.col("received_at"))
    month = F.date_format(F.col("received_at"), "yyyy-MM")
    timed = distinct.select(month.alias("receipt_month"), latency.alias("_s"))
    q = F.percentile_approx("_s", [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("receipt_month").agg(
        F.count(F.lit(1)).alias("n_messages"),
        q.alias("_q"),
        F.max("_s").alias("max_latency_s"),
        F.count(F.when(F.col("_s") > late_days * 86_400, 1)).alias("n_late"),
    )
    return agg.select(
        "receipt_month",
        "n_messages",
        F.col("_q")[0].alias("p50_latency_s"),
        F.col("_q")[1].alias("p90_latency_s"),
        F.col("_q")[2].alias("p99_latency_s"),
        "max_latency_s",
        "n_late",
    )


def late_corrections_per_field(updates: DataFrame, late_days: int = 30) -> DataFrame:
    """Per month of receipt and correctable field: corrections, late ones and their truncated percentage.

    A correction is a distinct message carrying a value for the field; it is
    late when it arrives more than ``late_days`` days after the change.  Each
    message becomes one row per field it carries before one grouped count, so
    the work stays a partially combined aggregation.
    """
    distinct = updates.dropDuplicates()
    late = F.timestamp_diff("SECOND", F.col("updated_on"), F.col("received_at")) > late_days * 86_400
    fields = F.filter(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in UPDATED_FIELDS]), lambda x: x.isNotNull())
    rows = distinct.select(
        F.date_format(F.col("received_at"), "yyyy-MM").alias("receipt_month"),
        late.alias("_late"),
        F.explode(fields).alias("field"),
    )
    agg = rows.groupBy("receipt_month", "field").agg(
        F.count(F.lit(1)).alias("n_corrections"), F.count(F.when(F.col("_late"), 1)).alias("n_late")
    )
    ratio = F.try_divide(F.col("n_late"), F.col("n_corrections")) * 100
    return agg.select("receipt_month", "field", "n_corrections", "n_late", ratio.cast("int").alias("late_ratio"))
