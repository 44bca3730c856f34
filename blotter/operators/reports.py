"""Reports over the clean incident table.

Every report takes the table built by :func:`blotter.operators.cleaning.clean_incidents`
and returns a lazy DataFrame.  Counts are ``count(*)`` over rows unless the
report says it counts non-NULL incident ids.  Top-k reports break ties at the
cut by the grouping key ascending, NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.rules import hour_label, whole_number
from blotter.operators.shapes import (
    conditional_rate,
    group_extreme,
    grouped_count,
    mean_of_counts,
    ranked_within,
    top_k,
)

HOMICIDE = "HOMICIDE"
# Offence categories profiled hour by hour.
HOURLY_PROFILE_TYPES = ("HOMICIDE", "BURGLARY", "ARSON", "THEFT")

LOCATION = "location_description"
TYPE = "primary_type"
COMMUNITY = "community_description"


def _is_type(t: str):
    return F.col(TYPE) == F.lit(t)


# Locations

def location_counts(df: DataFrame) -> DataFrame:
    """Incidents per place category; NULL is a group."""
    return grouped_count(df, LOCATION)


def singleton_locations(df: DataFrame) -> DataFrame:
    """Place categories (NULL included) that occur exactly once."""
    return location_counts(df).where(F.col("n") == 1).select(LOCATION)


def singleton_location_incidents(df: DataFrame) -> DataFrame:
    """The incidents at non-NULL place categories that occur exactly once.

    One aggregation, no join: each place keeps its count and any one of its
    rows, and a place counted once holds exactly that row.  Partial
    aggregation keeps one row per place and task before the shuffle, so a
    place holding a third of all incidents costs no more than a rare one, and
    the clean table is never shuffled whole.
    """
    shown = (TYPE, "date_text", "case_number")
    per_place = df.where(F.col(LOCATION).isNotNull()).groupBy(LOCATION).agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*shown)).alias("_row")
    )
    return per_place.where(F.col("_n") == 1).select(LOCATION, *[F.col("_row").getField(c).alias(c) for c in shown])


def top_locations(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent place categories."""
    return top_k(location_counts(df), "n", LOCATION, k)


def top_locations_per_district(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent place categories within each district, numbered by place."""
    counts = grouped_count(df, ["district", LOCATION])
    return ranked_within(counts, "district", "n", LOCATION, k).select("district", "place", LOCATION, "n")


# Years

def homicides_per_year(df: DataFrame, primary_type: str = HOMICIDE) -> DataFrame:
    """Yearly count of one offence category; years without any are absent."""
    return grouped_count(df, "year", where=_is_type(primary_type)).orderBy("year")


def incidents_per_year(df: DataFrame) -> DataFrame:
    """Yearly incident count."""
    return grouped_count(df, "year").orderBy("year")


def arrests_per_year(df: DataFrame) -> DataFrame:
    """Yearly count of incidents with an arrest."""
    return grouped_count(df, "year", where=F.col("arrest")).orderBy("year")


def arrest_ratio_per_year(df: DataFrame) -> DataFrame:
    """Arrests as a truncated percentage of incidents per year, both by non-NULL id."""
    return arrest_ratio(df, "year").orderBy("year")


def arrest_ratio(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Truncated arrest percentage per group, counting non-NULL ids."""
    return conditional_rate(df, keys, "arrest", "id", name="arrest_ratio")


def arrest_ratio_per_district(df: DataFrame) -> DataFrame:
    return arrest_ratio(df, "district")


def arrest_ratio_per_type(df: DataFrame) -> DataFrame:
    return arrest_ratio(df, TYPE)


def arrest_ratio_per_community(df: DataFrame) -> DataFrame:
    return arrest_ratio(df, COMMUNITY)


def arrest_ratio_per_hour(df: DataFrame) -> DataFrame:
    """Truncated arrest percentage per hour of day ('00' to '23'; NULL for unreadable times), by non-NULL id."""
    return arrest_ratio(df.withColumn("hour", hour_label(F.col("ts"))), "hour").orderBy(F.col("hour").asc_nulls_last())


def _is_domestic() -> Column:
    return F.lower(F.col("domestic")) == F.lit("true")


def domestic_ratio_per_year(df: DataFrame) -> DataFrame:
    """Truncated percentage of each year's incidents flagged domestic ('true' in any case), counting rows."""
    flagged = df.withColumn("_domestic", _is_domestic()).withColumn("_row", F.lit(1))
    return conditional_rate(flagged, "year", "_domestic", "_row", name="domestic_ratio").orderBy("year")


def arrest_ratio_per_beat(df: DataFrame) -> DataFrame:
    """Truncated arrest percentage per beat (the four-digit patrol unit, as written), by non-NULL id."""
    return arrest_ratio(df, "beat")


def beats_in_several_districts(df: DataFrame) -> DataFrame:
    """Non-NULL beats whose incidents name more than one district, a sign of extract errors.

    Per beat: the number of districts, the incident count, and the districts
    with their counts, largest first.  Counting by beat and district first
    means each beat's list holds at most one entry per district.
    """
    per_pair = grouped_count(df.where(F.col("beat").isNotNull()), ["beat", "district"])
    per_beat = per_pair.groupBy("beat").agg(
        F.count(F.lit(1)).alias("n_districts"),
        F.sum("n").cast("bigint").alias("n"),
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("_order"), "district", "n"))).alias("_d"),
    )
    return per_beat.where(F.col("n_districts") > 1).select(
        "beat", "n_districts", "n",
        F.transform("_d", lambda e: F.struct(e["district"].alias("district"), e["n"].alias("n"))).alias("districts"),
    )


def domestic_incidents_by_type_year(df: DataFrame) -> DataFrame:
    """Incidents flagged domestic ('true' in any case) per year and offence category."""
    return grouped_count(df, ["year", TYPE], where=_is_domestic())


def incidents_per_ward_year(df: DataFrame) -> DataFrame:
    """Incidents per ward and year; ``21`` and ``21.0`` are ward 21, other or missing text the NULL ward."""
    return grouped_count(df.withColumn("ward", whole_number("ward")), ["ward", "year"])


def incidents_per_district_year(df: DataFrame) -> DataFrame:
    return grouped_count(df, ["district", "year"])


def incidents_per_type_year(df: DataFrame) -> DataFrame:
    return grouped_count(df, ["year", TYPE])


def homicides_per_community_year(df: DataFrame, primary_type: str = HOMICIDE) -> DataFrame:
    return grouped_count(df, [COMMUNITY, "year"], where=_is_type(primary_type))


def type_change_year_over_year(df: DataFrame) -> DataFrame:
    """Each category's yearly count, last year's count and the change.

    ``n_prev`` is kept only if the row before is of the year before, so a gap
    year gives NULL rather than the count of an older year.
    """
    years = Window.partitionBy(TYPE).orderBy("year")
    is_next = F.lag("year").over(years) == F.col("year") - 1
    counts = grouped_count(df, [TYPE, "year"]).withColumn("n_prev", F.when(is_next, F.lag("n").over(years)))
    return counts.select(TYPE, "year", "n", "n_prev", (F.col("n") - F.col("n_prev")).alias("change"))


# Offence categories

def _type_counts_per_year(df: DataFrame) -> DataFrame:
    return grouped_count(df, ["year", TYPE])


def most_common_type_per_year(df: DataFrame) -> DataFrame:
    """Each year's most frequent category, all ties kept."""
    return group_extreme(_type_counts_per_year(df), "year", "n", largest=True).orderBy("year", TYPE)


def least_common_type_per_year(df: DataFrame) -> DataFrame:
    """Each year's rarest observed category, all ties kept."""
    return group_extreme(_type_counts_per_year(df), "year", "n", largest=False).orderBy("year", TYPE)


def top_types_by_yearly_average(df: DataFrame, k: int = 10) -> DataFrame:
    """Categories ranked by the truncated mean of their yearly counts."""
    return top_k(mean_of_counts(df, "year", TYPE), "avg_n", TYPE, k)


def top_arrest_types_by_yearly_average(df: DataFrame, k: int = 10) -> DataFrame:
    """Categories ranked by the truncated mean of their yearly arrest counts."""
    return top_k(mean_of_counts(df, "year", TYPE, where=F.col("arrest")), "avg_n", TYPE, k)


# Time of day and calendar

def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", hour_label(F.col("ts")))


def average_incidents_by_hour(df: DataFrame) -> DataFrame:
    """Truncated mean over dates of each hour's incident count; rows without a time form the NULL hour."""
    dated = _with_hour(df).withColumn("_date", F.to_date(F.col("ts")))
    return mean_of_counts(dated, "_date", "hour").orderBy(F.col("avg_n").desc(), F.col("hour").asc_nulls_last())


def hourly_counts_by_type(df: DataFrame, types: Sequence[str] = HOURLY_PROFILE_TYPES) -> DataFrame:
    """Total incidents per hour for each listed category, in one pass."""
    return grouped_count(_with_hour(df), [TYPE, "hour"], where=F.col(TYPE).isin(*types)).orderBy(
        TYPE, F.col("hour").asc_nulls_last()
    )


def monthly_incident_counts(df: DataFrame) -> DataFrame:
    """Incidents per calendar month ('yyyy-MM') of the wall-clock time."""
    month = F.when(
        F.col("ts").isNotNull(),
        F.concat_ws("-", F.lpad(F.year("ts").cast("string"), 4, "0"), F.lpad(F.month("ts").cast("string"), 2, "0")),
    )
    return grouped_count(df.withColumn("incident_month", month), "incident_month")


def weekday_hour_profile(df: DataFrame) -> DataFrame:
    """Incidents per day of week (1 = Monday) and hour."""
    weekday = (F.dayofweek(F.to_date("ts")) + 5) % 7 + 1
    return grouped_count(_with_hour(df).withColumn("weekday", weekday), ["weekday", "hour"])


def daily_counts_by_district(df: DataFrame) -> DataFrame:
    """Incidents per district and calendar date; rows without a time left out."""
    dated = df.where(F.col("ts").isNotNull()).withColumn("incident_date", F.to_date("ts"))
    return grouped_count(dated, ["district", "incident_date"])


def rolling_28_day_counts_by_district(df: DataFrame, days: int = 28) -> DataFrame:
    """Per district and date, that day's count and the count over the last ``days`` days.

    A range frame over the day number counts calendar days, so quiet days
    count as zero.  The window runs over daily aggregates, at most one row per
    district and day.
    """
    daily = daily_counts_by_district(df).withColumnRenamed("n", "n_day")
    day_no = F.unix_date(F.col("incident_date"))
    w = Window.partitionBy("district").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("n_28", F.sum("n_day").over(w).cast("bigint")).select(
        "district", "incident_date", "n_day", "n_28"
    )


def unparsable_dates(df: DataFrame) -> DataFrame:
    """Date texts of clean incidents that do not read as a time, with their counts."""
    return grouped_count(df, "date_text", where=F.col("ts").isNull())


# Districts and communities

def district_summary(df: DataFrame) -> DataFrame:
    """Per district: non-NULL id count and the sorted set of community names seen."""
    return df.groupBy("district").agg(
        F.count("id").alias("n"),
        F.sort_array(F.collect_set(COMMUNITY)).alias("communities"),
    )


def _district_id_counts(df: DataFrame) -> DataFrame:
    return grouped_count(df, "district", counted="id")


def lowest_incident_districts(df: DataFrame, k: int = 5) -> DataFrame:
    return top_k(_district_id_counts(df), "n", "district", k, largest=False)


def highest_incident_districts(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(_district_id_counts(df), "n", "district", k, largest=True)


def _homicides_by(df: DataFrame, key: str, primary_type: str) -> DataFrame:
    return grouped_count(df, key, where=_is_type(primary_type))


def lowest_homicide_districts(df: DataFrame, k: int = 5, primary_type: str = HOMICIDE) -> DataFrame:
    return top_k(_homicides_by(df, "district", primary_type), "n", "district", k, largest=False)


def highest_homicide_districts(df: DataFrame, k: int = 10, primary_type: str = HOMICIDE) -> DataFrame:
    return top_k(_homicides_by(df, "district", primary_type), "n", "district", k, largest=True)


def lowest_homicide_communities(df: DataFrame, k: int = 3, primary_type: str = HOMICIDE) -> DataFrame:
    return top_k(_homicides_by(df, COMMUNITY, primary_type), "n", COMMUNITY, k, largest=False)


def highest_homicide_communities(df: DataFrame, k: int = 5, primary_type: str = HOMICIDE) -> DataFrame:
    return top_k(_homicides_by(df, COMMUNITY, primary_type), "n", COMMUNITY, k, largest=True)


# Raw-table profiles

def multi_incident_cases(raw: DataFrame) -> DataFrame:
    """Case numbers covering at least two distinct non-NULL ids, header lines left out."""
    rows = raw.where(F.col("id").isNotNull() & (F.col("id") != F.lit("ID")))
    pairs = rows.select("case_number", "id").distinct()
    return grouped_count(pairs, "case_number", name="n_ids").where(F.col("n_ids") >= 2)


# Subtotals and causes

def incident_subtotals(df: DataFrame) -> DataFrame:
    """Incidents and arrests by year, district and category, with all subtotals and the grand total.

    ``by_year``, ``by_district`` and ``by_type`` tell a subtotal from a NULL
    category.  Rows are counted once at the finest level; the others add up its counts.
    """
    finest = df.groupBy("year", "district", TYPE).agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("n_arrests"))
    split = lambda c, name: (F.grouping(c) == 0).alias(name)
    return finest.cube("year", "district", TYPE).agg(
        split("year", "by_year"), split("district", "by_district"), split(TYPE, "by_type"), F.sum("n").alias("n"), F.sum("n_arrests").alias("n_arrests")
    ).where(F.col("n") > 0).select("by_year", "by_district", "by_type", "year", "district", TYPE, "n", "n_arrests")


def arrest_ratio_change_by_cause(df: DataFrame) -> DataFrame:
    """Each year's change of the arrest percentage, split by category into two effects.

    ``mix_effect`` is the part due to the category's share of all incidents,
    ``rate_effect`` that due to how often its incidents led to an arrest.
    Together they add up to the whole change.  Years that follow a gap are left out.
    """
    counts = df.where(F.col("id").isNotNull()).groupBy("year", TYPE).agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("hits"))
    # Every count once for its own year and once as the year before of the next.
    both = counts.select(F.inline(F.array(
        F.struct("year", TYPE, F.col("n").alias("n1"), F.col("hits").alias("hits1"), F.lit(0).alias("n0"), F.lit(0).alias("hits0")),
        F.struct((F.col("year") + 1).alias("year"), TYPE, F.lit(0).alias("n1"), F.lit(0).alias("hits1"), F.col("n").alias("n0"), F.col("hits").alias("hits0")),
    ))).groupBy("year", TYPE).agg(*(F.sum(c).alias(c) for c in ("n1", "hits1", "n0", "hits0")))
    year = Window.partitionBy("year")
    share = [F.try_divide(F.col(f"n{i}"), F.sum(f"n{i}").over(year)) for i in (0, 1)]
    rate = [F.try_divide(F.col(f"hits{i}"), F.col(f"n{i}")) for i in (0, 1)]
    known = both.select("year", TYPE, *(s.alias(f"share{i}") for i, s in enumerate(share)), F.coalesce(rate[0], rate[1]).alias("rate0"), F.coalesce(rate[1], rate[0]).alias("rate1"))
    return known.where("share0 is not null and share1 is not null").select(
        "year", TYPE,
        (100 * (F.col("share1") - F.col("share0")) * (F.col("rate0") + F.col("rate1")) / 2).alias("mix_effect"),
        (100 * (F.col("rate1") - F.col("rate0")) * (F.col("share0") + F.col("share1")) / 2).alias("rate_effect"),
    )
