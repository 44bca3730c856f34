"""Density clusters of incidents: hotspots of any shape and number, with scattered incidents set apart.

Points are counted over a grid whose cells are so small that all points of one
lie near each other.  A cell with enough incidents makes all its points core,
and a cell whose surroundings hold too few makes none.  Cells between the two
are cut into smaller ones, so few points are counted one by one.  Clusters are then joined cell by
cell, never point by point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.rules import finite_number
from blotter.operators.components import connected_components
from blotter.plans.workspace import stored

REACH = 500.0
#: A core incident has at least one in so many of all incidents near it.
ONE_IN = 1000
#: Cells around one that hold points within reach lie at most so many cells away.
AROUND = 2
CELL = ("cell_x", "cell_y")
#: Cells are cut in four until about so many comparisons are left for each point, and at most so often.
COMPARED, DEEPEST = 1000, 20
#: Directions in which a cell's outermost core points are tried first.
DIRECTIONS = ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (1, -1), (-1, 1), (-1, -1))


def _near(ax, ay, bx, by, reach: float) -> Column:
    return (ax - bx) * (ax - bx) + (ay - by) * (ay - by) <= reach * reach


def _spread(points: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Every row once for each of the cells so many steps away, as ``near_x`` and ``near_y``."""
    step = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps)))
    return points.withColumn("step", step).withColumns(
        {"near_x": F.col("cell_x") + F.col("step.x"), "near_y": F.col("cell_y") + F.col("step.y")}
    ).drop("step")


def _all_steps() -> list[tuple[int, int]]:
    return [(x, y) for x in range(-AROUND, AROUND + 1) for y in range(-AROUND, AROUND + 1)]


def _at_near_cell(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({"cell_x": "near_x", "cell_y": "near_y"})


def _at_level(points: DataFrame, level: int, reach: float) -> DataFrame:
    """Points with their cell, whose sides are halved at each level."""
    # A little less than reach over the square root of two, so the corners of a cell are near each other.
    side = 0.7 * reach / 2**level
    return points.withColumns({"cell_x": F.floor(F.col("x") / side), "cell_y": F.floor(F.col("y") / side)})


def _boxes(points: DataFrame, *more: Column) -> DataFrame:
    """Every cell with its number of points, their extent and ``more`` about them."""
    extent = F.min("x").alias("west"), F.max("x").alias("east"), F.min("y").alias("south"), F.max("y").alias("north")
    return points.groupBy(*CELL).agg(F.struct(F.count(F.lit(1)).alias("points"), *extent, *more).alias("box"))


def _met(pairs: DataFrame, reach: float) -> DataFrame:
    """Those ``pairs`` of boxes ``a`` and ``b`` that may hold points near each other, and whether ``all_near``."""
    gap = lambda low, high: F.greatest(F.col(f"a.{low}") - F.col(f"b.{high}"), F.col(f"b.{low}") - F.col(f"a.{high}"), F.lit(0.0))
    span = lambda low, high: F.greatest(F.col(f"a.{high}") - F.col(f"b.{low}"), F.col(f"b.{high}") - F.col(f"a.{low}"))
    within = lambda size: size("west", "east") * size("west", "east") + size("south", "north") * size("south", "north") <= reach * reach
    return pairs.where(within(gap)).withColumn("all_near", within(span))


def _cut(left: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """The pairs ``left`` with both cells cut in four, from the boxes ``a`` and ``b`` one level deeper; other columns stay."""
    above = {"in_x": F.expr("shiftright(cell_x, 1)"), "in_y": F.expr("shiftright(cell_y, 1)")}
    parts = left.drop("a", "b", "all_near").withColumnsRenamed({"cell_x": "in_x", "cell_y": "in_y", "near_x": "by_x", "near_y": "by_y"})
    beside = _at_near_cell(b.withColumns(above).withColumnsRenamed({"in_x": "by_x", "in_y": "by_y", "box": "b"}))
    cut = parts.join(a.withColumns(above).withColumnRenamed("box", "a"), ["in_x", "in_y"]).join(beside, ["by_x", "by_y"])
    return cut.drop("in_x", "in_y", "by_x", "by_y")


def _comparisons(left: DataFrame) -> float:
    return left.agg(F.sum(F.col("a.points") * F.col("b.points").cast("double"))).first()[0] or 0


def _core_points(points: DataFrame, total: int, reach: float, one_in: int) -> DataFrame:
    """The points with enough incidents within reach.

    Two cells whose points are all near each other, or all apart, are counted
    as a whole.  Where that leaves a cell open, it and those partly near it are
    cut in four, until few points are left to compare.
    """
    incidents = F.sum("n").alias("n")
    boxes = _boxes(points, incidents)
    own = boxes.select(*CELL, F.col("box").alias("a"), F.lit(0).cast("long").alias("known"))
    other = _at_near_cell(boxes.select(*CELL, F.col("box").alias("b")))
    pairs = _met(_spread(own, _all_steps()).join(other, ["near_x", "near_y"]), reach)
    most_compared = COMPARED * points.count()
    core, level = [], 0
    while True:
        pairs = stored(pairs, "near-cells")
        judged = pairs.groupBy(*CELL).agg(
            (F.max("known") + F.sum(F.when(F.col("all_near"), F.col("b.n")).otherwise(0))).alias("known"), (F.max("known") + F.sum("b.n")).alias("most")
        )
        enough = F.col("known") * one_in >= total
        core.append(_at_level(points, level, reach).join(judged.where(enough), list(CELL), "left_semi").select("x", "y"))
        open_ = judged.where(~enough & (F.col("most") * one_in >= total)).select(*CELL, "known")
        left = stored(pairs.where("not all_near").drop("known").join(open_, list(CELL)), "open-cells")
        if _comparisons(left) <= most_compared or level == DEEPEST:
            break
        level += 1
        finer = _boxes(_at_level(points, level, reach), incidents)
        pairs = _met(_cut(left, finer, finer), reach)
    here = _at_level(points, level, reach)
    others = _at_near_cell(here.select(*CELL, F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("n").alias("on")))
    counted = here.select(*CELL, "x", "y").join(left.select(*CELL, "near_x", "near_y", "known"), list(CELL)).join(others, ["near_x", "near_y"]).where(
        _near(F.col("x"), F.col("y"), F.col("ox"), F.col("oy"), reach)
    ).groupBy("x", "y").agg((F.max("known") + F.sum("on")).alias("near")).where(F.col("near") * one_in >= total)
    return points.join(reduce(DataFrame.union, core, counted.select("x", "y")), ["x", "y"], "left_semi").select(*points.columns)


def _border_points(rest: DataFrame, core: DataFrame, reach: float) -> DataFrame:
    """``(x, y, cluster)``: the smallest cluster with a core point near, for those of the ``rest`` that have one.

    Cells are compared as wholes and cut, as for the core points.
    """
    cluster = F.min("cluster").alias("cluster")
    other = _at_near_cell(_boxes(core, cluster).withColumnRenamed("box", "b"))
    pairs = _met(_spread(_boxes(rest).withColumnRenamed("box", "a"), _all_steps()).join(other, ["near_x", "near_y"]), reach)
    most_compared = COMPARED * rest.count()
    found, level = [], 0
    while True:
        pairs = stored(pairs, "border-cells")
        sure = pairs.where("all_near").groupBy(*CELL).agg(F.min("b.cluster").alias("cluster"))
        found.append(_at_level(rest, level, reach).join(sure, list(CELL)).select("x", "y", "cluster"))
        smaller = F.col("cluster").isNull() | (F.col("b.cluster") < F.col("cluster"))
        left = stored(pairs.where("not all_near").join(sure, list(CELL), "left").where(smaller).drop("cluster"), "open-border-cells")
        if _comparisons(left) <= most_compared or level == DEEPEST:
            break
        level += 1
        pairs = _met(_cut(left, _boxes(_at_level(rest, level, reach)), _boxes(_at_level(core, level, reach), cluster)), reach)
    others = _at_near_cell(_at_level(core, level, reach).select(*CELL, F.col("x").alias("ox"), F.col("y").alias("oy"), "cluster"))
    compared = _at_level(rest, level, reach).select(*CELL, "x", "y").join(left.select(*CELL, "near_x", "near_y"), list(CELL)).join(
        others, ["near_x", "near_y"]
    ).where(_near(F.col("x"), F.col("y"), F.col("ox"), F.col("oy"), reach)).select("x", "y", "cluster")
    return reduce(DataFrame.union, found, compared).groupBy("x", "y").agg(cluster)


def _cell_links(core: DataFrame, reach: float) -> DataFrame:
    """Links between cells with core points near each other, named by their smallest incidents.

    The outermost points of both cells settle most pairs of cells.  Only cells
    that are still apart then, but whose extents lie within reach, compare all points.
    """
    ends = [F.max_by(F.struct("x", "y"), F.col("x") * dx + F.col("y") * dy) for dx, dy in DIRECTIONS]
    cells = stored(
        core.groupBy(*CELL).agg(
            F.min("first").alias("node"), F.array(*ends).alias("ends"),
            F.min("x").alias("west"), F.max("x").alias("east"), F.min("y").alias("south"), F.max("y").alias("north"),
        ),
        "core-cells",
    )
    forward = [step for step in _all_steps() if step > (0, 0)]
    other = _at_near_cell(cells).withColumnsRenamed({c: f"o_{c}" for c in ("node", "ends", "west", "east", "south", "north")})
    pairs = _spread(cells, forward).join(other, ["near_x", "near_y"])
    gap = lambda low, high, o_low, o_high: F.greatest(F.col(low) - F.col(o_high), F.col(o_low) - F.col(high), F.lit(0.0))
    across, up = gap("west", "east", "o_west", "o_east"), gap("south", "north", "o_south", "o_north")
    touching = F.exists("ends", lambda a: F.exists("o_ends", lambda b: _near(a.x, a.y, b.x, b.y, reach)))
    tried = stored(
        pairs.where(across * across + up * up <= reach * reach).select(*CELL, "near_x", "near_y", F.col("node").alias("a"), F.col("o_node").alias("b"), touching.alias("linked")),
        "cell-pairs",
    )
    sure = tried.where("linked").select("a", "b")
    group = connected_components(sure)
    named = lambda end: group.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
    apart = tried.where("not linked").join(named("a"), "a", "left").join(named("b"), "b", "left").where(
        F.coalesce("a_group", "a") != F.coalesce("b_group", "b")
    )
    more = apart.join(core.select(*CELL, "x", "y"), list(CELL)).join(
        _at_near_cell(core.select(*CELL, F.col("x").alias("ox"), F.col("y").alias("oy"))), ["near_x", "near_y"]
    ).where(_near(F.col("x"), F.col("y"), F.col("ox"), F.col("oy"), reach)).select("a", "b").distinct()
    return cells.select(*CELL, "node"), sure.union(more)


def incident_density_clusters(clean: DataFrame, reach: float = REACH, one_in: int = ONE_IN) -> DataFrame:
    """Per incident id with coordinates: its ``cluster_id``, NULL if it lies apart, and whether it ``is_core``.

    A core incident has at least one in ``one_in`` of all incidents, itself
    included, within ``reach``.  Core incidents joined by a chain of near ones
    are a cluster, named by its smallest core id (as a whole number; other
    texts follow).  Any other incident takes the smallest such name near it.
    """
    number = F.col("id").try_cast("decimal(38,0)")
    incidents = stored(
        clean.select("id", finite_number("x_coordinate").alias("x"), finite_number("y_coordinate").alias("y")).dropna().dropDuplicates(["id"]).withColumn(
            "first", F.struct(number.isNull().alias("is_text"), number.alias("number"), F.col("id").alias("text"))
        ),
        "located-incidents",
    )
    points = stored(
        _at_level(incidents.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first")), 0, reach), "incident-points"
    )
    core = stored(_core_points(points, incidents.count(), reach, one_in), "core-points")
    cells, links = _cell_links(core, reach)
    clusters = cells.join(connected_components(links), "node", "left").select(*CELL, F.coalesce("component", "node").alias("cluster"))
    named = stored(core.join(clusters, list(CELL)).select("x", "y", *CELL, "cluster"), "clustered-points")
    rest = stored(points.join(named.select("x", "y"), ["x", "y"], "left_anti").select("x", "y", *CELL), "other-points")
    border = _border_points(rest, named, reach)
    found = named.select("x", "y", "cluster", F.lit(True).alias("is_core")).union(border.select("x", "y", "cluster", F.lit(False)))
    return incidents.join(found, ["x", "y"], "left").select("id", F.col("cluster.text").alias("cluster_id"), F.coalesce("is_core", F.lit(False)).alias("is_core"))
