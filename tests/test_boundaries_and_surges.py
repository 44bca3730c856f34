"""Areas by coordinates, repaired rows, bursts, versions and restated figures, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from blotter.operators.history import incident_version_history, restated_reports
from blotter.operators.profiles import profile_columns
from blotter.operators.surges import district_surge_days, near_repeat_incidents
from blotter.sources.extracts import AREA_COLUMNS, INCIDENT_COLUMNS


def square(west: float, south: float, size: float) -> str:
    corners = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    return "(" + ", ".join(f"{west + x * size} {south + y * size}" for x, y in corners) + ")"


@pytest.fixture(scope="module")
def areas(spark):
    """Area 1 with a hole and an island, area 2 over part of it, and an area without a boundary."""
    shapes = {
        "1": f"MULTIPOLYGON (({square(0, 0, 10)}, {square(4, 4, 2)}), ({square(20, 0, 1)}))",
        "2": f"MULTIPOLYGON (({square(8, 8, 10)}))",
        "3": None,
    }
    rows = [dict.fromkeys(AREA_COLUMNS) | {"area_num_1": number, "community": f"AREA {number}", "the_geom": shape} for number, shape in shapes.items()]
    return spark.createDataFrame(rows + rows[:1], ", ".join(f"{c} string" for c in AREA_COLUMNS))


def raw(spark, *rows: dict):
    usual = {"case_number": "C", "date_text": "03/04/2010 05:06:07 PM", "primary_type": "THEFT", "arrest": "true", "district": "7", "year": "2010"}
    return spark.createDataFrame([dict.fromkeys(INCIDENT_COLUMNS) | usual | r for r in rows], ", ".join(f"{c} string" for c in INCIDENT_COLUMNS))


def point(i: int, lon: object, lat: object, area: str | None = None, **more) -> dict:
    return {"id": str(i), "longitude": str(lon), "latitude": str(lat), "community_area": area} | more


def test_near_repeats(spark):
    start = dt.datetime(2010, 1, 15)
    days = lambda n: start + dt.timedelta(days=n)
    rows = [
        ("a", "THEFT", start, "0", "0"), ("b", "THEFT", days(14), "1000", "0"), ("c", "THEFT", days(14.1), "0", "0"),
        ("d", "ARSON", days(1), "0", "0"), ("e", "THEFT", start, "0", "0"), ("f", "THEFT", days(1), "-800", "-601"),
        ("f", "THEFT", days(1), "-800", "-601"), ("g", "THEFT", days(1), "inf", "0"), ("h", "THEFT", None, "0", "0"),
    ]
    clean = spark.createDataFrame(rows, "id string, primary_type string, ts timestamp_ntz, x_coordinate string, y_coordinate string")
    assert {r.id: r.n_prior for r in near_repeat_incidents(clean).collect()} == {"a": 0, "b": 2, "c": 1, "d": 0, "e": 0, "f": 0}


INCIDENTS = "id string, primary_type string, ts timestamp_ntz, x_coordinate string, y_coordinate string"


def test_near_repeats_across_cells(spark):
    rng = random.Random(4)
    start = dt.datetime(2010, 1, 15)
    rows = [
        (str(i), rng.choice(("THEFT", "ARSON")), start + dt.timedelta(hours=rng.randrange(2400)), str(250 * rng.randrange(-20, 20)), str(250 * rng.randrange(-8, 8)))
        for i in range(600)
    ]
    rows += [(f"busy {i}", "THEFT", start + dt.timedelta(hours=i // 2), "0", "-0.0") for i in range(200)]
    near = lambda a, b: (
        a[1] == b[1] and dt.timedelta() < a[2] - b[2] <= dt.timedelta(days=14)
        and (float(a[3]) - float(b[3])) ** 2 + (float(a[4]) - float(b[4])) ** 2 <= 1000**2
    )
    odd = [(None, *rows[0][1:]), ("no type", None, *rows[0][2:]), ("no x", *rows[0][1:3], None, "0"), ("blank y", *rows[0][1:4], ""), rows[1], rows[1]]
    got = near_repeat_incidents(spark.createDataFrame(rows + odd, INCIDENTS)).collect()
    assert sorted(map(tuple, got)) == sorted((*a[:3], sum(near(a, b) for b in rows)) for a in rows)
    assert near_repeat_incidents(spark.createDataFrame([], INCIDENTS)).collect() == []


def test_near_pairs_are_not_shuffled(spark, capsys):
    near_repeat_incidents(spark.createDataFrame([("a", "THEFT", dt.datetime(2010, 1, 15), "0", "0")], INCIDENTS)).explain()
    above, join, below = capsys.readouterr().out.partition("SortMergeJoin")
    assert "Window" in above and join and "Exchange" not in above and below.count("Exchange") == 2


def test_surge_must_exceed_the_limit(spark):
    first = dt.datetime(2010, 1, 1, 12)
    count = lambda quiet, last: [(7, first + dt.timedelta(days=d)) for d in range(28) for _ in range(quiet[d % 2])] + [(7, first + dt.timedelta(days=28))] * last
    # Days of 1 and 3 have a mean of 2 and a deviation of 1, so the limit is 5.
    for last, flagged in ((5, []), (6, [(7, dt.date(2010, 1, 29), 6, 2.0)])):
        clean = spark.createDataFrame(count((1, 3), last), "district int, ts timestamp_ntz")
        assert [tuple(r) for r in district_surge_days(clean).collect()] == flagged


def test_versions_and_restated_figures(spark):
    clean = spark.createDataFrame(
        [("1", "THEFT", "STREET", False, 7, 1, 2010), ("2", "HOMICIDE", None, True, 7, 1, 2011)],
        "id string, primary_type string, location_description string, arrest boolean, district int, community_area int, year int",
    )
    t = lambda day: dt.datetime(2015, 1, day)
    # The second change of day 2 has the larger number; the message of day 1 arrives last.
    updates = spark.createDataFrame(
        [(5, 1, t(2), "ARSON", None), (6, 1, t(2), "HOMICIDE", None), (7, 1, t(3), None, 8), (7, 1, t(3), None, 8), (9, 1, t(1), "ROBBERY", 9), (10, 99, t(1), "ARSON", 1)],
        "update_id long, id long, updated_on timestamp_ntz, primary_type string, district int",
    ).selectExpr("*", "cast(null as string) location_description", "cast(null as boolean) arrest", "cast(null as int) community_area")
    rows = incident_version_history(clean, updates).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.valid_from, r.valid_to, r.primary_type, r.district) for r in rows] == [
        ("1", 1, None, t(1), "THEFT", 7), ("1", 2, t(1), t(2), "ROBBERY", 9), ("1", 3, t(2), t(3), "HOMICIDE", 9),
        ("1", 4, t(3), None, "HOMICIDE", 8), ("2", 1, None, None, "HOMICIDE", 7),
    ]
    figures = {(r.report, r.item): (r.n_before, r.n_after) for r in restated_reports(clean, updates).collect()}
    assert figures["homicides_per_year", "2010"] == (0, 1) and figures["incidents_per_district", "7"] == (2, 1)
    assert figures["location_counts", None] == (1, 1) and figures["incidents_per_type", "THEFT"] == (1, 0)


def test_profile_of_odd_columns(spark):
    table = spark.createDataFrame([("b", None), ("a", None), ("  ", None), ("b", None), ("a", None), ("é𝄞x", None)], "x string, y string")
    rows = {r.column_name: tuple(r)[1:] for r in profile_columns(table).collect()}
    assert rows == {"x": (0, 1, 4, 1, 3, "a", 2), "y": (6, 0, 0, None, None, None, 0)}
    assert {tuple(r)[1:] for r in profile_columns(table.limit(0)).collect()} == {(0, 0, 0, None, None, None, 0)}
