"""Profile of a raw table's columns, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: gaps, blanks, distinct values, text lengths and the most common value.

    Values are compared exactly, as text.  Blank values are empty or hold only
    spaces; lengths are in characters; of equally common values the smallest
    counts.  Every value is counted once for all measures, so a frequent value
    costs one row per task.  A table without rows still has a row per column.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    values = text.unpivot([], list(df.columns), "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    every_column = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], counts.schema)
    value, n = F.col("value"), F.col("n")
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("less"), value.alias("value"))))
    return counts.union(every_column).groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), n).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.trim(value) == "", n).otherwise(0)).alias("n_blank"),
        F.count(value).alias("n_distinct"),
        F.min(F.char_length(value)).alias("min_length"),
        F.max(F.char_length(value)).alias("max_length"),
        top.alias("top"),
    ).select(
        "column_name", "n_null", "n_blank", "n_distinct", "min_length", "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("n_top"),
    )


CODED_COLUMNS = ("beat", "district", "ward", "community_area", "iucr", "fbi_code", "primary_type", "description")


def code_dependencies(raw: DataFrame, columns: tuple[str, ...] = CODED_COLUMNS) -> DataFrame:
    """For every ordered pair of columns: does the first determine the second, and how many rows break the rule.

    Repeated rows count once and header lines not at all.  ``7.0`` equals ``7``.
    ``n_rows`` have both values; ``n_exceptions`` of them do not hold the most
    frequent second value of their first one.
    """
    value = lambda c: F.regexp_replace(c, r"^([0-9]+)[.]0\z", "$1").alias(c)
    rows = raw.distinct().where(F.col("id").isNull() | (F.col("id") != "ID")).select(*map(value, columns))
    codes = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    named = lambda a, b: F.struct(F.lit(a).alias("one"), F.lit(b).alias("other"), F.col(a).alias("a"), F.col(b).alias("b"))
    unordered = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    pairs = codes.select("n", F.explode(F.array(*(named(a, b) for a, b in unordered))).alias("p")).select("n", "p.*").dropna().groupBy("one", "other", "a", "b").agg(F.sum("n").alias("n"))
    both = pairs.select("n", F.inline(F.array(
        F.struct(F.col("one").alias("determinant"), F.col("other").alias("dependent"), F.col("a").alias("value")),
        F.struct(F.col("other").alias("determinant"), F.col("one").alias("dependent"), F.col("b").alias("value")),
    )))
    rule = ["determinant", "dependent"]
    counts = both.groupBy(*rule, "value").agg(F.sum("n").alias("n"), F.max("n").alias("most")).groupBy(*rule).agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - F.col("most")).alias("n_exceptions")
    )
    every = raw.sparkSession.createDataFrame([(a, b) for a in columns for b in columns if a != b], "determinant string, dependent string")
    return every.join(counts, rule, "left").fillna(0, ["n_rows", "n_exceptions"])
