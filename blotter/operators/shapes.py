"""General report shapes, with column names as arguments.

Each shape is one lazy plan.  Grouped counts use partial (map-side)
aggregation, so a hot key costs one row per task before the shuffle; the
windowed shapes run only over already-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def grouped_count(df: DataFrame, keys: str | Sequence[str], where: Column | None = None,
                  counted: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or non-NULL values of ``counted``) per group, after an optional filter.

    Only observed groups appear; NULL keys form their own group.
    """
    src = df.where(where) if where is not None else df
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return src.groupBy(*_cols(keys)).agg(measure.cast("bigint").alias(name))


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int, largest: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) measure.

    Ties at the cut go to the smaller key, NULL keys last.  ``orderBy`` next to
    ``limit`` plans as a per-task top-k, never a full sort.
    """
    order = [F.col(measure).desc() if largest else F.col(measure).asc()]
    order += [F.col(c).asc_nulls_last() for c in _cols(keys)]
    return df.orderBy(*order).limit(k)


def ranked_within(df: DataFrame, group: str | Sequence[str], measure: str, keys: str | Sequence[str],
                  k: int, largest: bool = True, rank_name: str = "place") -> DataFrame:
    """The ``k`` best rows of each group, numbered 1 to k; ties by key, NULL last."""
    order = [F.col(measure).desc() if largest else F.col(measure).asc()]
    order += [F.col(c).asc_nulls_last() for c in _cols(keys)]
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def group_extreme(df: DataFrame, group: str | Sequence[str], measure: str, largest: bool = True) -> DataFrame:
    """Rows whose measure equals their group's largest (or smallest); all ties kept."""
    w = Window.partitionBy(*_cols(group)).orderBy(
        F.col(measure).desc() if largest else F.col(measure).asc()
    )
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def conditional_rate(df: DataFrame, keys: str | Sequence[str], flag: str, counted: str,
                     name: str = "rate") -> DataFrame:
    """Truncated percentage of non-NULL ``counted`` values whose ``flag`` is true.

    A group appears only if one of its rows has a true flag, even one whose
    ``counted`` value is NULL.  The quotient is taken in double precision
    before scaling, then truncated; a zero divisor gives NULL.
    """
    counts = df.groupBy(*_cols(keys)).agg(
        F.count(F.when(F.col(flag), F.col(counted))).alias("_hits"),
        F.count(F.col(counted)).alias("_all"),
        F.bool_or(F.coalesce(F.col(flag), F.lit(False))).alias("_any"),
    )
    ratio = F.try_divide(F.col("_hits").cast("double"), F.col("_all").cast("double")) * F.lit(100.0)
    return counts.where("_any").select(*_cols(keys), ratio.try_cast("int").alias(name))


def mean_of_counts(df: DataFrame, inner: str | Sequence[str], outer: str | Sequence[str],
                   where: Column | None = None, name: str = "avg_n") -> DataFrame:
    """Truncated mean, per ``outer`` group, of row counts per ``inner`` group.

    Only observed inner groups enter the mean: missing ones are not zeros.
    """
    counts = grouped_count(df, [*_cols(outer), *_cols(inner)], where=where, name="_n")
    return counts.groupBy(*_cols(outer)).agg(F.avg("_n").try_cast("int").alias(name))
