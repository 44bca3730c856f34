"""Profiles of the correction feed: per-field change counts, arrival latency and late corrections.

The small feeds below are made up for the test.  The latency profile's exact
columns are checked against a brute-force pandas computation over the whole
feed, and its quantiles against the ranks they promise.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from blotter.operators import updates
from blotter.plans import tables
from tests.conftest import data_dir

T0 = dt.datetime(2016, 3, 1, 8, 0, 0)
FEED_SCHEMA = (
    "update_id bigint, id bigint, updated_on timestamp_ntz, received_at timestamp_ntz, primary_type string, "
    "location_description string, arrest boolean, district int, community_area int"
)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def base(spark):
    # Incident 1 is listed twice, as whole-row duplicates are in the extracts.
    rows = [
        ("1", "THEFT", "STREET", True, 7, 25),
        ("1", "THEFT", "STREET", True, 7, 25),
        ("2", "BATTERY", None, False, 3, 8),
        ("3", "ASSAULT", "ALLEY", False, 4, 9),
    ]
    return spark.createDataFrame(
        rows, "id string, primary_type string, location_description string, arrest boolean, district int, "
              "community_area int"
    )


def test_correction_counts_per_field(spark, base):
    feed = spark.createDataFrame([
        # Incident 1: type changed, then changed back to its extract value; arrest set to its current value.
        (10, 1, _at(0), _at(1), "ROBBERY", None, None, None, None),
        (11, 1, _at(2), _at(3), "THEFT", None, True, None, None),
        # Incident 2: place filled in where the extract had none; the message is delivered twice.
        (12, 2, _at(0), _at(5), None, "PARK", None, None, None),
        (12, 2, _at(0), _at(5), None, "PARK", None, None, None),
        # Incident 3: district and area moved.
        (13, 3, _at(1), _at(2), None, None, None, 5, 10),
        # No such incident.
        (14, 99, _at(1), _at(2), "HOMICIDE", "PARK", True, 1, 1),
    ], FEED_SCHEMA)
    got = {r.field: (r.n_touched, r.n_changed) for r in updates.correction_counts_per_field(base, feed).collect()}
    assert got == {
        "primary_type": (1, 0),
        "location_description": (1, 1),
        "arrest": (1, 0),
        "district": (1, 1),
        "community_area": (1, 1),
    }


def test_correction_counts_of_an_empty_feed_are_zero(spark, base):
    feed = spark.createDataFrame([], FEED_SCHEMA)
    got = {r.field: (r.n_touched, r.n_changed) for r in updates.correction_counts_per_field(base, feed).collect()}
    assert got == {f: (0, 0) for f in updates.UPDATED_FIELDS}


def test_latency_profile_small_feed(spark):
    feed = spark.createDataFrame([
        (1, 1, _at(0), _at(1), "THEFT", None, None, None, None),
        (1, 1, _at(0), _at(1), "THEFT", None, None, None, None),
        (2, 2, _at(0), _at(24 * 31), None, "PARK", None, None, None),
        (3, 3, _at(-24 * 40), _at(2), None, None, True, None, None),
        (4, 4, _at(24 * 30), dt.datetime(2016, 4, 2), None, None, None, 3, None),
    ], FEED_SCHEMA)
    got = {r.receipt_month: r for r in updates.update_latency_profile(feed).collect()}
    assert set(got) == {"2016-03", "2016-04"}
    march = got["2016-03"]
    assert (march.n_messages, march.max_latency_s, march.n_late) == (2, 40 * 86400 + 7200, 1)
    april = got["2016-04"]
    assert april.n_messages == 2 and april.n_late == 1
    assert april.max_latency_s == 31 * 86400


NO_MONTH = "<no receipt time>"


def _rank_ok(values: list[int], estimate: int, p: float, slack: float) -> bool:
    below = sum(v < estimate for v in values)
    at_or_below = sum(v <= estimate for v in values)
    target = p * len(values)
    return estimate in values and below <= target + slack and at_or_below >= target - slack


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_latency_profile_matches_brute_force(spark, scale):
    feed = tables.incident_updates(spark, data_dir(scale))
    got = {r.receipt_month: r for r in updates.update_latency_profile(feed).collect()}

    pdf = feed.toPandas().drop_duplicates()
    pdf["month"] = pdf["received_at"].dt.strftime("%Y-%m").fillna(NO_MONTH)
    # Whole seconds, truncated toward zero.
    pdf["s"] = (pdf["received_at"] - pdf["updated_on"]).dt.total_seconds().map(
        lambda x: None if pd.isna(x) else math.trunc(x)
    )
    got = {NO_MONTH if k is None else k: v for k, v in got.items()}
    assert set(got) == set(pdf["month"])
    for month, group in pdf.groupby("month"):
        row = got[month]
        lat = [int(v) for v in group["s"].dropna()]
        assert row.n_messages == len(group)
        assert row.n_late == sum(v > 30 * 86400 for v in lat)
        assert row.max_latency_s == (max(lat) if lat else None)
        if not lat:
            assert row.p50_latency_s is None
            continue
        for p, est in ((0.5, row.p50_latency_s), (0.9, row.p90_latency_s), (0.99, row.p99_latency_s)):
            assert _rank_ok(lat, est, p, slack=1 + len(lat) / 10_000), (month, p, est)


def test_late_corrections_per_field_small_feed(spark):
    feed = spark.createDataFrame([
        # One message carrying two fields, delivered twice, 31 days late.
        (1, 1, _at(0), _at(24 * 31), "THEFT", None, True, None, None),
        (1, 1, _at(0), _at(24 * 31), "THEFT", None, True, None, None),
        # Exactly 30 days after the change is not late.
        (2, 2, _at(0), _at(24 * 30), "BATTERY", None, None, None, None),
        # A message with no field values counts for no field.
        (3, 3, _at(0), _at(1), None, None, None, None, None),
    ], FEED_SCHEMA)
    got = {(r.receipt_month, r.field): (r.n_corrections, r.n_late, r.late_ratio)
           for r in updates.late_corrections_per_field(feed).collect()}
    assert got == {
        ("2016-04", "primary_type"): (1, 1, 100),
        ("2016-04", "arrest"): (1, 1, 100),
        ("2016-03", "primary_type"): (1, 0, 0),
    }
