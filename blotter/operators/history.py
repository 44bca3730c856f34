"""What the correction feed did to the incidents over time, and to the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.updates import UPDATED_FIELDS, apply_changes, incident_base, latest_changes

HOMICIDE = "HOMICIDE"


def incident_version_history(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of an incident's correctable fields, with the time span in which it held.

    Version 1 is the extract's; each later change time of the feed starts one
    more.  A field keeps its value until a message carries another.  Order and
    time of receipt do not matter; changes of unknown incidents are left out.
    """
    newest = lambda f: F.max(F.when(F.col(f).isNotNull(), F.struct("update_id", F.col(f).alias("v"))))
    changes = updates.where("updated_on is not null").groupBy(F.col("id").cast("string").alias("id"), "updated_on").agg(
        *[newest(f).alias(f) for f in UPDATED_FIELDS]
    ).select("id", F.col("updated_on").alias("valid_from"), *[F.col(f"{f}.v").alias(f) for f in UPDATED_FIELDS], F.lit(False).alias("is_base"))
    base = incident_base(clean).select("id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *UPDATED_FIELDS, F.lit(True).alias("is_base"))
    order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return base.unionByName(changes).select(
        "id",
        F.row_number().over(order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        *[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in UPDATED_FIELDS],
        F.first("is_base").over(so_far).alias("known"),
    ).where("known").drop("known")


def restated_reports(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Figures of the main reports before and after the corrections, per ``report`` and ``item``.

    Each incident gives its old and new place in every report, summed up in one
    grouped count.  Years are never corrected.  A NULL item is one of its own.
    """
    base = incident_base(clean, "year")
    old = {f: F.col(f"old.{f}") for f in UPDATED_FIELDS}
    new = {f: F.col(f"new.{f}") for f in UPDATED_FIELDS}
    both = apply_changes(base.withColumn("old", F.struct(*UPDATED_FIELDS)), latest_changes(updates), "year", "old").select(
        "year", "old", F.struct(*UPDATED_FIELDS).alias("new")
    )

    def place(report: str, item: Column, before: Column, after: Column) -> Column:
        as_number = lambda holds: F.coalesce(holds, F.lit(False)).cast("int")
        return F.struct(F.lit(report).alias("report"), item.cast("string").alias("item"), as_number(before).alias("b"), as_number(after).alias("a"))

    yes, no = F.lit(True), F.lit(False)
    killed = [fields["primary_type"] == HOMICIDE for fields in (old, new)]
    places = [
        place("homicides_per_year", F.col("year"), *killed),
        place("arrests_per_year", F.col("year"), old["arrest"], new["arrest"]),
    ]
    for report, field, before, after in (
        ("location_counts", "location_description", yes, yes),
        ("incidents_per_type", "primary_type", yes, yes),
        ("incidents_per_district", "district", yes, yes),
        ("homicides_per_district", "district", *killed),
        ("homicides_per_area", "community_area", *killed),
    ):
        places += [place(report, old[field], before, no), place(report, new[field], no, after)]
    return both.select(F.inline(F.array(*places))).where("a + b > 0").groupBy("report", "item").agg(
        F.sum("b").alias("n_before"), F.sum("a").alias("n_after")
    )


def _places(year: Column, fields: Column, change: int) -> Column:
    """Where one version of an incident counts in the reports, each with ``change``."""
    killed = fields["primary_type"] == HOMICIDE
    items = (
        ("homicides_per_year", year, killed), ("arrests_per_year", year, fields["arrest"]),
        ("location_counts", fields["location_description"], F.lit(True)), ("incidents_per_type", fields["primary_type"], F.lit(True)),
        ("incidents_per_district", fields["district"], F.lit(True)), ("homicides_per_district", fields["district"], killed),
        ("homicides_per_area", fields["community_area"], killed),
    )
    rows = [F.when(holds, F.struct(F.lit(report).alias("report"), item.cast("string").alias("item"), F.lit(change).alias("change"))) for report, item, holds in items]
    return F.filter(F.array(*rows), lambda row: row.isNotNull())


def figures_as_known_each_month(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Figures of the main reports at the end of each month, from the corrections received by then.

    Two times matter: ``received_at`` says from which month on a message is
    known, ``updated_on`` which of the known messages wins.  An incident moves
    between report items only in months with a message for it; these moves are
    added up over the months, so quiet incidents cost one row whatever the number of months.
    """
    month = F.trunc("received_at", "month")
    first, last = updates.agg(F.min(month), F.max(month)).first()
    newest = lambda f: F.max(F.when(F.col(f).isNotNull(), F.struct("updated_on", "update_id", F.col(f).alias("v")))).alias(f"new_{f}")
    received = updates.where(F.col("received_at").isNotNull()).groupBy(F.col("id").cast("string").alias("id"), month.alias("month")).agg(*map(newest, UPDATED_FIELDS))
    base = incident_base(clean, "year").withColumns({"month": F.lit(first).cast("date"), "is_base": F.lit(True)})
    order = Window.partitionBy("id").orderBy("month", F.col("is_base").desc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = [F.coalesce(F.max(f"new_{f}").over(so_far)["v"], F.first(f).over(so_far)).alias(f) for f in UPDATED_FIELDS]
    versions = base.unionByName(received, allowMissingColumns=True).select(
        "id", "month", "is_base", F.first("year").over(so_far).alias("year"), F.first("is_base").over(so_far).alias("known"), F.struct(*known).alias("now")
    ).where("known")
    moves = versions.withColumn("before", F.lag("now").over(order)).select(
        "month", F.inline(F.concat(_places(F.col("year"), F.col("now"), 1), F.when(F.col("before").isNull(), F.array()).otherwise(_places(F.col("year"), F.col("before"), -1))))
    )
    steps = moves.groupBy("report", "item", "month").agg(F.sum("change").alias("change"))
    item = Window.partitionBy("report", "item").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(item), -1), F.lit(last).cast("date"))
    spans = steps.select("report", "item", "month", until.alias("until"), F.sum("change").over(item).alias("n"))
    return spans.where("n > 0").select(F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("known_month"), "report", "item", "n")
