"""Incidents that come in bursts: near repeats of one category, and days far above a district's level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.rules import finite_number
from blotter.operators.reports import daily_counts_by_district
from blotter.plans.workspace import stored

NEAR_DAYS = 14
NEAR_DISTANCE = 1000
BASELINE_DAYS = 28
DEVIATIONS = 3


def district_surge_days(clean: DataFrame, days: int = BASELINE_DAYS, deviations: int = DEVIATIONS) -> DataFrame:
    """Days on which a district had more incidents than the ``days`` before them let expect.

    A day is flagged if its count is above the mean of the days before plus
    ``deviations`` times their standard deviation.  Days without incidents
    count as zero; a district's first ``days`` days are never flagged.  The test
    runs on whole numbers, so equality is exact.
    """
    return expected_days(daily_counts_by_district(clean), days).where(exceeds(F.col("n_day"), days, deviations)).select(
        "district", "incident_date", "n_day", (F.col("total") / days).alias("baseline_mean")
    )


def expected_days(daily: DataFrame, days: int) -> DataFrame:
    """``daily(district, incident_date, n)`` as ``n_day``, with ``total`` and ``squares`` of the counts of the ``days`` before.

    A district's first ``days`` days are left out.
    """
    daily = daily.withColumnRenamed("n", "n_day")
    day = F.unix_date("incident_date")
    before = Window.partitionBy("district").orderBy(day).rangeBetween(-days, -1)
    total = F.coalesce(F.sum("n_day").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("n_day").cast("decimal(18,0)") * F.col("n_day")).over(before), F.lit(0))
    first = F.min("incident_date").over(Window.partitionBy("district"))
    known = daily.select("*", total.alias("total"), squares.cast("decimal(36,0)").alias("squares"), first.alias("first"))
    return known.where(F.datediff("incident_date", "first") >= days).drop("first")


def exceeds(count: Column, days: int, deviations: int) -> Column:
    """Whether ``count`` is above the mean of the days before plus so many standard deviations, in whole numbers."""
    # Both sides of the comparison times the number of days, then squared.
    above = (count * days - F.col("total")).cast("decimal(18,0)")
    spread = F.col("squares") * days - F.col("total").cast("decimal(18,0)") * F.col("total").cast("decimal(18,0)")
    return (above > 0) & (above * above > spread * deviations**2)


def surge_alerts(instants: DataFrame, days: int = BASELINE_DAYS, deviations: int = DEVIATIONS) -> DataFrame:
    """When each surge day first passed its limit, and the day's count by then.

    ``instants`` has ``district``, ``ts`` and ``n``, the incidents at that time.
    The days are those of ``district_surge_days``; incidents at one instant
    count together.
    """
    dated = instants.where(F.col("ts").isNotNull()).withColumn("incident_date", F.to_date("ts"))
    daily = expected_days(dated.groupBy("district", "incident_date").agg(F.sum("n").alias("n")), days).where(exceeds(F.col("n_day"), days, deviations))
    so_far = F.sum("n").over(Window.partitionBy("district", "incident_date").orderBy("ts"))
    running = dated.join(daily, ["district", "incident_date"]).withColumn("so_far", so_far).where(exceeds(F.col("so_far"), days, deviations))
    return running.groupBy("district", "incident_date").agg(F.min("ts").alias("alert_at"), F.min("so_far").alias("n_at_alert"))


def near_repeat_incidents(clean: DataFrame, days: int = NEAR_DAYS, distance: float = NEAR_DISTANCE) -> DataFrame:
    """Per incident, ``n_prior``: earlier ones of its category within ``days`` days and ``distance`` grid units.

    Cells of a grid over space and time hold the places of their own incidents.
    An incident is copied to every cell where it may count for one, and meets
    the places there.  All that is near a place is then in one task, which
    counts it along time, so pairs are never shuffled and many incidents at one
    place cost a row each.
    """
    seconds = days * 86_400
    located = clean.where(F.col("id").isNotNull()).select(
        "id", "primary_type", "ts", finite_number("x_coordinate").alias("x"), finite_number("y_coordinate").alias("y")
    ).dropna().dropDuplicates(["id"])
    at = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', ts)")
    incidents = stored(located.withColumn("at", at), "located-incidents")
    # The wider the cells, the fewer copies of an incident, but the more places it meets in vain.
    period = lambda shift=0: F.floor((F.col("at") + shift) / (2 * seconds))
    cell = lambda c, shift=0: F.floor((F.col(c) + shift) / (4 * distance))
    own = {"period": period(), "cell_x": cell("x"), "cell_y": cell("y")}
    touched = {
        "period": F.sequence(period(), period(seconds)),
        "cell_x": F.sequence(cell("x", -distance), cell("x", distance)),
        "cell_y": F.sequence(cell("y", -distance), cell("y", distance)),
    }
    key = ["primary_type", *own]
    places = incidents.withColumns(own).repartition(*key).groupBy(*key, F.col("x").alias("place_x"), F.col("y").alias("place_y")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    copies = incidents
    for name, cells in touched.items():
        copies = copies.withColumn(name, F.explode(cells))
    # Only the copy in an incident's own cell can become a row of the result.
    is_own = (F.col("period") == own["period"]) & (F.col("cell_x") == own["cell_x"]) & (F.col("cell_y") == own["cell_y"])
    copies = copies.select(*key, "x", "y", "at", F.when(is_own, F.col("id")).alias("id"), F.when(is_own, F.col("ts")).alias("ts"))
    dx, dy = F.col("x") - F.col("place_x"), F.col("y") - F.col("place_y")
    near = copies.join(places.hint("merge"), key).where(
        (dx * dx + dy * dy <= distance * distance) & F.col("at").between(F.col("first") - seconds, F.col("last"))
    )
    at_place = F.col("id").isNotNull() & (F.col("x") == F.col("place_x")) & (F.col("y") == F.col("place_y"))
    # The difference of two running counts takes the same time however many incidents a span of days holds.
    along = Window.partitionBy(*key, "place_x", "place_y").orderBy("at")
    until = lambda end: F.count(F.lit(1)).over(along.rangeBetween(Window.unboundedPreceding, end))
    return near.select(
        "id", "primary_type", "ts", at_place.alias("at_place"), (until(-1) - until(-seconds - 1)).alias("n_prior")
    ).where("at_place").select("id", "primary_type", "ts", "n_prior")
