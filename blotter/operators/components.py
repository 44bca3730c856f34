"""Connected components of an edge list, as DataFrame joins and grouped minima.

Every node points at smaller nodes.  A round first lets each link jump to the
smallest parent of its parent, then hangs a node's parents under the smallest
of them (the large-star and small-star steps), so the number of rounds grows
with the logarithm of the longest chain.  Each round is written to the shared
checkpoint folder: a lost executor recomputes one round, and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.workspace import stored

#: Up to so many links are sent to all tasks for a join; more of them are shuffled, so that they never pass the driver.
SENT_WHOLE = 100_000


def _smallest_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _jump(links: DataFrame, how: str) -> DataFrame:
    """Point every link at the smallest parent of its parent, where that has one; ``how`` names the kind of join."""
    above = _smallest_parents(links).select(F.col("node").alias("parent"), "smallest")
    return links.join(above.hint(how), "parent", "left").select("node", F.coalesce("smallest", "parent").alias("parent")).distinct()


def _gather(links: DataFrame, how: str) -> DataFrame:
    """Hang a node and all its parents under the smallest of the parents."""
    smallest = _smallest_parents(links)
    parents = links.join(smallest.hint(how), "node").where(F.col("parent") > F.col("smallest"))
    return parents.select(F.col("parent").alias("node"), F.col("smallest").alias("parent")).union(
        smallest.select("node", F.col("smallest").alias("parent"))
    ).distinct()


def _state(links: DataFrame):
    mark = F.xxhash64("node", "parent").cast("decimal(38,0)")
    return links.agg(F.count(F.lit(1)), F.sum(mark)).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` that has a smaller node in its component.

    ``component`` is the smallest node reachable.  The smallest node of each
    component, and nodes without links, have no row.  Both columns take one
    orderable type; links with a NULL end and links of a node to itself count
    for nothing.
    """
    links = stored(
        edges.where(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        ).distinct(),
        "links",
    )
    before = _state(links)
    while True:
        how = "broadcast" if before[0] <= SENT_WHOLE else "merge"
        links = stored(_gather(_jump(links, how), how), "links")
        after = _state(links)
        if after == before:
            return links.select("node", F.col("parent").alias("component"))
        before = after
