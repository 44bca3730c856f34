"""What happens at one street block over time: runs of incidents, and how long it stays quiet after one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_HOURS = 168


def timed_incidents(clean: DataFrame) -> DataFrame:
    """``id, block, ts, primary_type`` of every incident with a time, each id once."""
    return clean.where(F.col("id").isNotNull() & F.col("ts").isNotNull()).select("id", "block", "ts", "primary_type").dropDuplicates(["id"])


def block_incident_sessions(incidents: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Runs of incidents at one block with no gap above ``gap_hours``: start, end, number and sorted categories.

    ``incidents`` as from ``timed_incidents``.  Incidents at one moment are
    counted together before they are put in order.
    """
    moments = incidents.groupBy("block", "ts").agg(F.count(F.lit(1)).alias("n"), F.collect_set("primary_type").alias("types"))
    block = Window.partitionBy("block").orderBy("ts")
    starts = F.coalesce(F.col("ts") > F.lag("ts").over(block) + F.expr(f"interval {gap_hours} hours"), F.lit(True))
    runs = moments.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(block))
    return runs.groupBy("block", "run").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.sum("n").alias("n"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("types")))).alias("primary_types"),
    ).drop("run")


def time_to_next_incident(incidents: DataFrame) -> DataFrame:
    """Per category and number of days: how likely a block stays quiet longer after such an incident.

    This is the Kaplan-Meier estimate.  A wait runs to the next later date with
    any incident at the block; where none follows, it is cut off at the last
    date of all and counts as still going until then.
    """
    per_day = incidents.groupBy("block", F.to_date("ts").alias("day"), "primary_type").agg(F.count(F.lit(1)).alias("n"))
    last = per_day.select(F.max("day")).scalar()
    days = per_day.groupBy("block", "day").agg(F.collect_list(F.struct("primary_type", "n")).alias("own")).withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("block").orderBy("day"))
    )
    waits = days.select(
        F.datediff(F.coalesce("next_day", last), "day").alias("days"), F.col("next_day").isNotNull().alias("ended"), F.inline("own")
    ).groupBy("primary_type", "days").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("ended"), F.col("n")).otherwise(0)).alias("n_ended"))
    category = Window.partitionBy("primary_type")
    going = waits.withColumn("n_waiting", F.sum("n").over(category.orderBy(F.desc("days")))).where("n_ended > 0")
    quiet = F.product(1 - F.col("n_ended") / F.col("n_waiting")).over(category.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return going.select("primary_type", "days", "n_waiting", "n_ended", quiet.alias("p_quiet"))
