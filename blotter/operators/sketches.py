"""Approximate reports built on Spark's mergeable sketches.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
behind ``percentile_approx``; both merge per task before the shuffle, so a
hot group costs one sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.reports import daily_counts_by_district, location_counts
from blotter.plans.workspace import stored

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Logarithm of the size of a month's summary: a relative standard error of about 0.6%, in 32 kilobytes.
SUMMARY_LOG_SIZE = 15
# Quantile accuracy: rank error at most 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_locations(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL place categories."""
    return df.agg(F.approx_count_distinct("location_description", rsd).cast("double").alias("n_locations"))


def approx_distinct_cases_per_year(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL case numbers per year."""
    return df.groupBy("year").agg(F.approx_count_distinct("case_number", rsd).cast("double").alias("n_cases"))


def approx_daily_count_quantiles_by_district(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of each district's daily incident counts."""
    daily = daily_counts_by_district(df)
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return daily.groupBy("district").agg(q.alias("_q")).select(
        "district", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def heavy_hitter_locations(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Non-NULL place categories holding at least ``share`` of all clean incidents.

    Counts are exact grouped counts (map-side combined), stored so that the
    incidents are read once; the total is a scalar subquery over them.
    """
    counts = stored(location_counts(df), "place-counts")
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("location_description").isNotNull() & (F.col("n") >= total * F.lit(share)))


def monthly_block_summaries(df: DataFrame, first_year: int = 2002, last_year: int = 2016) -> DataFrame:
    """``(month, summary)``: a mergeable sketch of the blocks with incidents, for every month that has some.

    Months are counted from January of ``first_year``.  Later months can be
    added to a stored table without reading earlier incidents again.
    """
    month = (F.year("ts") - first_year) * 12 + F.month("ts") - 1
    dated = df.where(F.year("ts").between(first_year, last_year)).select(month.alias("month"), "block")
    return dated.groupBy("month").agg(F.hll_sketch_agg("block", SUMMARY_LOG_SIZE).alias("summary"))


def _merged(one: Column, other: Column) -> Column:
    """Union of two summaries, either of which may be missing."""
    return F.coalesce(F.hll_union(one, other), one, other)


def blocks_hit_in_any_months(summaries: DataFrame, first_year: int = 2002, last_year: int = 2016, before: int = 12) -> DataFrame:
    """For every span of months: about how many blocks had incidents, and how many of them also in the ``before`` months.

    Only ``summaries`` are read.  They are merged into spans of 1, 2, 4 and so
    on months; any span is the union of two of these, as blocks may count
    twice.  Blocks in both periods are those of each less those of either.
    """
    months = 12 * (last_year - first_year + 1)
    levels = range(months.bit_length())
    calendar = summaries.sparkSession.range(months).select(F.col("id").cast("int").alias("month"))
    # One row per month of the calendar, so a single task may order them.
    merged, order = calendar.join(summaries, "month", "left").withColumnRenamed("summary", "l0"), Window.orderBy("month")
    for level in levels[1:]:
        own = F.col(f"l{level - 1}")
        merged = merged.withColumn(f"l{level}", _merged(own, F.lead(own, 1 << (level - 1)).over(order)))
    spans = stored(
        merged.select("month", F.posexplode(F.array(*(f"l{level}" for level in levels))).alias("level", "summary")), "span-summaries"
    )

    def union(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
        """``rows`` with the summary of months ``first`` to ``last``; the table of spans has a fixed size, whatever the input."""
        level = F.floor(F.log2(F.col(last) - F.col(first) + 1)).cast("int")
        for part, start in ((f"{name}_a", F.col(first)), (f"{name}_b", F.col(last) + 1 - F.expr(f"shiftleft(1, {name}_level)"))):
            rows = rows.withColumn(f"{name}_level", level).withColumn("at", start)
            table = F.broadcast(spans.select(F.col("month").alias("at"), F.col("level").alias(f"{name}_level"), F.col("summary").alias(part)))
            rows = rows.join(table, ["at", f"{name}_level"], "left").drop("at", f"{name}_level")
        return rows.withColumn(name, _merged(F.col(f"{name}_a"), F.col(f"{name}_b"))).drop(f"{name}_a", f"{name}_b")

    starts = calendar.select(F.col("month").alias("first"), F.greatest(F.col("month") - before, F.lit(0)).alias("early"), (F.col("month") - 1).alias("late"))
    earlier = union(starts, "early", "late", "past")
    every = earlier.withColumn("last", F.explode(F.sequence("first", F.lit(months - 1))))
    size = lambda summary: F.coalesce(F.hll_sketch_estimate(summary), F.lit(0)).cast("double")
    sized = union(every, "first", "last", "now").select("first", "last", size("now").alias("n"), size("past").alias("p"), size(_merged(F.col("now"), F.col("past"))).alias("u"))
    day = lambda c: F.add_months(F.lit(f"{first_year}-01-01").cast("date"), F.col(c))
    again = F.greatest(F.least(F.col("n") + F.col("p") - F.col("u"), "n", "p"), F.lit(0.0))
    return sized.select(day("first").alias("first_month"), day("last").alias("last_month"), F.col("n").alias("n_blocks"), again.alias("n_again"))
