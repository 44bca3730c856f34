"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def packed(docs: DataFrame, carried: tuple[str, ...] = ("*",), **columns: Column) -> DataFrame:
    """Every row of ``docs`` as one struct ``row`` of its ``carried`` columns, beside the named ones.

    Operators work on the named columns and unpack ``row`` at the end, so no
    column of the caller's can clash with theirs.
    """
    return docs.select(F.struct(*carried).alias("row"), *(column.alias(name) for name, column in columns.items()))


def hashed_sample(rows: DataFrame, most: int, key: str) -> DataFrame:
    """At most ``most`` rows, those with the lowest hash of column ``key``; the same rows give the same sample.

    Only about twice as many rows as wanted are sorted, however many there are.
    """
    share = min(1.0, (2 * most + 1_000) / max(1, rows.count()))
    order = F.xxhash64(F.lit("sample"), F.col(key))
    highest = min(2**63 - 1, int(share * 2**64) - 2**63)
    return rows.where(order <= highest).orderBy(order, key).limit(most)
