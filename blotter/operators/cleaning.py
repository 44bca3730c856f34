"""Cleaning, profiling and enrichment of raw incident rows.

The clean table is built in a fixed order: category rule, district rule, year
rule, then the inner join to the area lookup.  Each step is a plain
``DataFrame -> DataFrame`` function usable on its own with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.rules import (
    arrest_flag,
    district_number,
    incident_time,
    normalized_primary_type,
    whole_number,
)

FIRST_YEAR = 2002
LAST_YEAR = 2016

# Rejection reasons, in the order the rules are checked.
REASON_DISTRICT = "district"
REASON_YEAR = "year"
REASON_AREA = "community_area"
REJECTION_REASONS = (REASON_DISTRICT, REASON_YEAR, REASON_AREA)

# Leading columns of the clean table; other raw columns follow in input order.
CLEAN_LEADING = ("id", "case_number", "date_text", "ts")


def _type_of(df: DataFrame, name: str):
    return df.schema[name].dataType


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; NULL is one row."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_last())


def normalize_primary_type(df: DataFrame, column: str = "primary_type") -> DataFrame:
    """Merge offence category spellings; every other column is unchanged."""
    return df.withColumn(column, normalized_primary_type(column))


def clean_district(df: DataFrame, column: str = "district") -> DataFrame:
    """District as an integer; rows whose district is not a number are dropped."""
    out = df.withColumn(column, district_number(column, _type_of(df, column)))
    return out.where(F.col(column).isNotNull())


def keep_valid_years(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, column: str = "year") -> DataFrame:
    """Rows whose year is a whole number from ``first`` to ``last``; year becomes int."""
    out = df.withColumn(column, whole_number(column, _type_of(df, column)))
    return out.where(F.col(column).between(first, last))


def area_dimension(areas: DataFrame) -> DataFrame:
    """The lookup as ``community_area int, community_description string``.

    Repeated area numbers are kept: an incident in such an area joins once per
    spelling of its name.
    """
    return areas.select(
        whole_number("area_num_1", _type_of(areas, "area_num_1")).alias("community_area"),
        F.col("community").alias("community_description"),
    )


def attach_community(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join to the area dimension on ``community_area``.

    Incidents with a NULL, non-whole or unknown area are dropped; an area listed
    twice in the lookup yields two rows.  Spark ships the dimension to all tasks
    if its bytes allow; otherwise adaptive execution splits skewed areas.
    """
    keyed = df.withColumn(
        "community_area", whole_number("community_area", _type_of(df, "community_area"))
    )
    dim = dimension.where(F.col("community_area").isNotNull())
    return keyed.join(dim, "community_area", "inner").select(*keyed.columns, "community_description")


def _clean_column_order(columns: list[str]) -> list[str]:
    rest = [c for c in columns if c not in CLEAN_LEADING and c != "community_description"]
    return [*CLEAN_LEADING, *rest, "community_description"]


def drop_duplicate_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct row, comparing every column (NULL equals NULL).

    Map-side partial aggregation removes most repeats before the shuffle.
    ``partitions`` optionally compacts the result to that many partitions.
    """
    out = df.dropDuplicates()
    if partitions:
        out = out.coalesce(partitions)
    return out


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: raw row count, distinct row count and their difference."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    totals = per_row.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )
    return totals.withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def clean_incidents(raw: DataFrame, areas: DataFrame, dedupe: bool = False,
                    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The clean incident table every report reads.

    ``dedupe`` first removes raw rows that repeat another raw row in every
    column, before any column is changed.  Then: category rule, district rule,
    year rule, area join; ``arrest`` becomes a boolean and ``ts`` the
    wall-clock incident time (NULL when the text is not a valid time; the row
    is kept).
    """
    src = drop_duplicate_rows(raw) if dedupe else raw
    typed = (
        src.transform(normalize_primary_type)
        .transform(clean_district)
        .transform(lambda d: keep_valid_years(d, first_year, last_year))
        .withColumn("arrest", arrest_flag("arrest", _type_of(src, "arrest")))
        .withColumn("ts", incident_time("date_text"))
    )
    joined = attach_community(typed, area_dimension(areas))
    return joined.select(*_clean_column_order(joined.columns))


def rejection_reason(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first cleaning rule they fail, or NULL if kept.

    Each raw row appears exactly once, even when the lookup lists its area
    twice: the area test is a membership test against the distinct keys.
    """
    keys = area_dimension(areas).select("community_area").where(F.col("community_area").isNotNull()).distinct()
    keys = keys.withColumn("_known_area", F.lit(True))
    district = district_number("district", _type_of(raw, "district"))
    year = whole_number("year", _type_of(raw, "year"))
    marked = raw.withColumn(
        "_area_key", whole_number("community_area", _type_of(raw, "community_area"))
    ).join(keys, F.col("_area_key") == keys["community_area"], "left")
    reason: Column = (
        F.when(district.isNull(), F.lit(REASON_DISTRICT))
        .when(~F.coalesce(year.between(FIRST_YEAR, LAST_YEAR), F.lit(False)), F.lit(REASON_YEAR))
        .when(F.col("_known_area").isNull(), F.lit(REASON_AREA))
    )
    return marked.select(*[raw[c] for c in raw.columns], reason.alias("reason"))


def quarantine_rejected_rows(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Every raw row that cleaning removes, unchanged, with its first failing rule."""
    return rejection_reason(raw, areas).where(F.col("reason").isNotNull())


def cleaning_rejection_counts(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows removed by each rule, rows kept, and kept rows with an unreadable time.

    One pass and one global aggregate; every reason row is present, 0 if none.
    """
    marked = rejection_reason(raw, areas).select(
        "reason", incident_time("date_text").isNull().alias("_bad_date")
    )
    kept = F.col("reason").isNull()
    totals = marked.agg(
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECTION_REASONS],
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(kept & F.col("_bad_date"), 1)).alias("bad_date"),
    )
    names = [*REJECTION_REASONS, "kept", "bad_date"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {pairs}) as (reason, n_rows)").select(
        "reason", F.col("n_rows").cast("bigint")
    )
