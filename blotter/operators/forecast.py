"""Daily incident forecast per district.

A seasonal mean model: the forecast for a future day is the district's mean
count on the same weekday over its whole history, in which a week counts half
as much as one ``half_life`` weeks later.  Days without incidents count as
zero.  Weekday is the dominant cycle in daily incident counts, and the falling
weights follow level changes while staying stable day to day.

Everything runs on daily counts, which are stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.reports import daily_counts_by_district
from blotter.plans.workspace import stored

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 6.0
#: The history ends on the last day that has two others within so many days before it.
CLOSE_DAYS = 28


def last_day(daily: DataFrame) -> DataFrame:
    """One row ``last``: where the history ends, whatever single days are dated far ahead of it."""
    dates = daily.select("incident_date").where("incident_date is not null").distinct()  # at most one row a day
    earlier = F.lag("incident_date", 2).over(Window.orderBy("incident_date"))
    close = F.datediff("incident_date", earlier) <= CLOSE_DAYS
    return dates.withColumn("close", close).agg(
        F.coalesce(F.max(F.when(F.col("close"), F.col("incident_date"))), F.max("incident_date")).alias("last")
    )


def daily_incident_forecast(df: DataFrame, horizon: int = HORIZON_DAYS, half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """``district, forecast_date, n_forecast`` for the ``horizon`` days after the last day of history."""
    daily = stored(daily_counts_by_district(df), "daily-counts")
    last = last_day(daily).scalar()
    fades = 0.5 ** (1 / half_life)
    history = daily.where(F.col("incident_date") <= last)
    weeks_ago = F.floor(F.datediff(last, "incident_date") / 7)
    first = history.select(F.min("incident_date")).scalar()
    all_weights = (1 - F.pow(F.lit(fades), F.floor(F.datediff(last, first) / 7) + 1)) / (1 - fades)
    means = history.withColumn("weight", F.pow(F.lit(fades), weeks_ago)).groupBy(
        "district", F.dayofweek("incident_date").alias("weekday")
    ).agg(F.sum(F.col("n") * F.col("weight")).alias("weighted"))

    days = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("forecast_date")
    future = daily.select("district").distinct().select("district", days).withColumn("weekday", F.dayofweek("forecast_date"))
    return future.join(means, ["district", "weekday"], "left").select(
        "district", "forecast_date", F.coalesce(F.col("weighted") / all_weights, F.lit(0.0)).alias("n_forecast")
    )
