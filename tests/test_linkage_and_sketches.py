"""Case linkage against a union-find; sketches against exact counts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.operators import linkage, sketches
from blotter.operators.cleaning import clean_incidents
from blotter.plans.tables import raw_areas, raw_incidents
from tests.conftest import data_dir


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, c in pairs:
        parent.setdefault(("i", i), ("i", i))
        if c is not None:
            parent.setdefault(("c", c), ("c", c))
            a, b = find(("i", i)), find(("c", c))
            if a != b:
                parent[a] = b
    members = {}
    for node in parent:
        if node[0] == "i":
            members.setdefault(find(node), []).append(node[1])
    out = {}
    for ids in members.values():
        smallest = min(ids, key=lambda s: (Decimal(s), s))
        for i in ids:
            out[i] = (smallest, len(ids))
    return out


def test_chained_cases_built_here(spark):
    # Made-up ids and cases: 1-2 share A, 2-3 share B, 3-4 share C (a chain); 5 alone; 6 and 7 share D.
    rows = [("1", "A"), ("2", "A"), ("2", "B"), ("3", "B"), ("3", "C"), ("4", "C"), ("5", "E"),
            ("6", "D"), ("7", "D"), ("7", "D"), (None, "D"), ("ID", "Case Number"), ("10", "F"), ("9", "F")]
    raw = spark.createDataFrame(rows, "id string, case_number string")
    got = {r.id: (r.group_id, r.group_size) for r in linkage.case_linked_incident_groups(raw).collect()}
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "4": ("1", 4), "5": ("5", 1),
                   "6": ("6", 2), "7": ("6", 2), "9": ("9", 2), "10": ("9", 2)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_groups_match_union_find(spark, scale):
    raw = raw_incidents(spark, data_dir(scale))
    pairs = [(r.id, r.case_number) for r in linkage.incident_case_links(raw).collect()]
    want = union_find_groups(pairs)
    got = {r.id: (r.group_id, r.group_size) for r in linkage.case_linked_incident_groups(raw).collect()}
    assert got == want


def test_sketches_close_to_exact(spark):
    clean = clean_incidents(raw_incidents(spark, data_dir("sf0.01")), raw_areas(spark, data_dir("sf0.01")))
    exact_locations = clean.select(F.countDistinct("location_description")).first()[0]
    approx_locations = sketches.approx_distinct_locations(clean).first()[0]
    assert abs(approx_locations - exact_locations) <= 0.05 * exact_locations

    exact_cases = {r.year: r.n for r in clean.groupBy("year").agg(F.countDistinct("case_number").alias("n")).collect()}
    for r in sketches.approx_distinct_cases_per_year(clean).collect():
        assert abs(r.n_cases - exact_cases[r.year]) <= 0.05 * exact_cases[r.year]

    daily = clean.where(F.col("ts").isNotNull()).groupBy("district", F.to_date("ts")).count().toPandas()
    for r in sketches.approx_daily_count_quantiles_by_district(clean).collect():
        counts = sorted(daily[daily["district"] == r.district]["count"])
        k = len(counts)
        # Rank error of the summary is at most k / accuracy, below one rank here.
        assert r.p50 in counts[max(0, (k - 1) // 2 - 1):(k - 1) // 2 + 2]
        assert r.p90 in counts[max(0, int(0.9 * k) - 2):int(0.9 * k) + 2]

    total = clean.count()
    exact_heavy = {r.location_description for r in clean.groupBy("location_description").count().collect()
                   if r.location_description is not None and r["count"] >= 0.01 * total}
    assert {r.location_description for r in sketches.heavy_hitter_locations(clean).collect()} == exact_heavy
