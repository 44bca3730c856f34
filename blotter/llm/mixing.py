"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Every document of a source expects the same number of copies: the source's
target size over its own size.  Documents are laid in a fixed order, expected
copies are summed up along it from one random start, and a document is taken
once for each whole number that the sum passes in it.  The order goes by size
class first, so short and long documents are taken in proportion and the
words taken come near the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import packed, word_count

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3.0
#: Size classes per doubling of the size.
CLASSES = 4
#: Parts of each size class of a source; a hot source is spread over all of them.
SPREAD = 1_024


def _source_key(source: Column) -> Column:
    # Texts sort by code point; '0' before every source keeps NULL apart, '1' puts it last.
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes(source_key, source_size)``.

    Sources take the weights in turn, ordered by key.  Targets share the whole
    size by weight; one above ``most_repeats`` times its source's size stops
    there, and the rest is shared again by weight until none is above.  Works
    on one row per source: sources fill up in the order of size over weight,
    so running sums give the level at which sharing ends.
    """
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    most = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("most", most).withColumn("level", level)
    is_open = F.col("level") * F.col("weight") <= F.col("most")
    shared = F.min_by(F.when(is_open, F.col("level")), F.when(is_open, F.col("most") / F.col("weight"))).over(everything)
    target = F.when(F.col("level") * F.col("weight") > F.col("most"), F.col("most")).otherwise(
        F.least("most", shared * F.col("weight"))
    )
    return levels.select("source_key", "source_size", F.coalesce(target, F.col("most")).alias("target"))


def mix_sources(
    docs: DataFrame, weights=WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 42, carried: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Per row of ``docs``: ``row`` (its ``carried`` columns, by default all), ``size``, ``source_size``, ``target`` and ``copies``.

    The size is the number of words of ``text`` (NULL: 0).  NULL is a source
    of its own, ordered last.  A source without words is not taken.  The same
    rows and ``seed`` give the same copies, however the rows are partitioned.
    """
    keyed = packed(
        docs,
        carried,
        size=word_count(F.col("text")),
        source_key=_source_key(F.col("source")),
        place=F.xxhash64(F.lit(seed), F.col("doc_id")),
        content=F.xxhash64("text"),
    ).withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * CLASSES).cast("int")).withColumn(
        "part", F.pmod("place", F.lit(SPREAD)).cast("int")
    )
    cell = ["source_key", "size_class", "part"]
    cells = keyed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("cell_size"))
    targets = source_targets(cells.groupBy("source_key").agg(F.sum("cell_size").alias("source_size")), weights, most_repeats)
    before = Window.partitionBy("source_key").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(targets, "source_key").select(
        *cell, "before", "source_size", "target"
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*cell).orderBy("place", "size", "content"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source_key")), F.lit(1 << 16)) / F.lit(float(1 << 16))
    passed = F.floor(F.col("rank") * each + start) - F.floor((F.col("rank") - 1) * each + start)
    return keyed.join(placed, cell).withColumn("rank", rank).select(
        "row", "size", "source_size", "target", F.least(passed, F.lit(math.ceil(most_repeats))).cast("long").alias("copies")
    )


def mixed_documents(docs: DataFrame, weights=WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, weights, most_repeats, seed).where("copies > 0")
    return mixed.select("row", F.explode(F.expr("sequence(1L, copies)"))).select("row.*")
