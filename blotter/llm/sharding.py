"""Contiguous shards of near-equal size from global prefix sums of byte sizes.

Documents are sorted over partitions by id.  Each partition's total gives the
bytes before it; a running sum inside it does the rest, and shards are cut at
equal steps of the grand total.  Only partition totals meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import packed
from blotter.plans.workspace import stored


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and its line end; NULL is an empty line."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def byte_shards(docs: DataFrame, shards: int, size: Column) -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), ``size``, ``shard`` and ``slot``, both from 0.

    Shards follow the order of ``doc_id``, NULL first, and among equal ids that
    of size and content; repeated rows take places of their own.  A document
    belongs to the shard in which its middle byte falls, so a shard misses its
    even share by less than the documents at its two ends.  ``size`` must be
    positive.
    """
    # Rows that are equal in all columns get a number, so that they can be dealt to several partitions.
    content = F.xxhash64(F.to_json(F.struct("*")))
    keyed = packed(docs, doc_id=F.col("doc_id"), size=size, content=content, place=F.monotonically_increasing_id())
    order = ["doc_id", "size", "content", "place"]
    ranged = stored(keyed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranged")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows")).select(
        "part",
        F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    placed = ranged.join(F.broadcast(totals), "part").select(  # totals has a row for each partition
        "row",
        "size",
        "total",
        (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
        (F.col("rows_before") + F.row_number().over(inside)).alias("rank"),
    )
    # Twice the middle byte keeps to whole numbers.
    cut = stored(placed.withColumn("shard", F.expr(f"cast(cast({shards} as decimal(10,0)) * (end * 2 - size) div (total * 2) as int)")), "cut")
    first = cut.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = (F.col("rank") - F.col("first")).alias("slot")
    return cut.join(F.broadcast(first), "shard").select("row", "size", "shard", slot)  # first has a row for each shard
