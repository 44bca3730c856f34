"""Incidents linked through shared case numbers: connected components.

Every id of a case is linked to the case's smallest id, so a case of millions
of ids costs one row for each and none is paired with another.  Groups are the
connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_components

HEADER_ID = "ID"


def incident_case_links(raw: DataFrame) -> DataFrame:
    """Distinct (id, case_number) pairs over rows with an id, header lines left out."""
    rows = raw.where(F.col("id").isNotNull() & (F.col("id") != F.lit(HEADER_ID)))
    return rows.select("id", "case_number").distinct()


def _label() -> Column:
    """Ids compare as whole numbers, other texts after them; the text breaks ties between spellings."""
    number = F.col("id").try_cast("decimal(38,0)")
    return F.struct(number.isNull().alias("is_text"), number.alias("num"), F.col("id").alias("text"))


def case_linked_incident_groups(raw: DataFrame) -> DataFrame:
    """Per distinct id: its group's smallest id and the group's size."""
    links = incident_case_links(raw).withColumn("label", _label())
    cases = links.where(F.col("case_number").isNotNull())
    smallest = cases.groupBy("case_number").agg(F.min("label").alias("smallest"))
    edges = cases.join(smallest, "case_number").select(F.col("label").alias("a"), F.col("smallest").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "label")
    grouped = links.select("label").distinct().join(components, "label", "left").select(
        "label.text", F.coalesce("component", "label").getField("text").alias("group_id")
    )
    sized = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sized, "group_id").select(F.col("text").alias("id"), "group_id", F.col("group_size").cast("bigint"))
