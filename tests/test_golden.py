"""A fifteen-row extract small enough to check every report by hand.

The rows are made up for the test.  Areas are 1 NORTH, 2 SOUTH and 3 WEST.
The header line repeated inside the extract is deliberate, and case A4 falls
in an hour that US daylight saving skips.
"""

from __future__ import annotations

import pytest

from blotter.operators import cleaning, reports

COLUMNS = ("id", "case_number", "date_text", "primary_type", "location_description", "arrest", "district",
           "community_area", "year")
HEADER = ("ID", "Case Number", "Date", "Primary Type", "Location Description", "Arrest", "District",
          "Community Area", "Year")
ROWS = [
    ("1", "A1", "01/05/2002 12:10:00 AM", "THEFT", "STREET", "True", "1.0", "1.0", "2002"),
    ("1", "A1", "01/05/2002 12:10:00 AM", "THEFT", "STREET", "True", "1.0", "1.0", "2002"),
    ("2", "A2", "01/06/2002 12:20:00 AM", "HOMICIDE", "STREET", "False", "1", "2", "2002"),
    (None, "A3", "01/06/2002 12:30:00 PM", "HOMICIDE", "ALLEY", "False", "2", "2", "2002"),
    ("4", "A4", "03/13/2016 02:30:00 AM", "OTHER NARCOTIC VIOLATION", "ALLEY", "False", "2.9", "2", "2016"),
    ("5", "A5", "not a date", "NON - CRIMINAL", "PIER", "False", "2", "2", "2016"),
    ("6", "A6", "07/04/2016 11:59:59 PM", "NON-CRIMINAL (SUBJECT SPECIFIED)", None, None, "3", "1", "2016"),
    HEADER,
    ("7", "B1", "01/01/2010 01:00:00 AM", "THEFT", "PIER", "True", "Beat", "1", "2010"),
    ("8", "B2", "01/01/2010 01:00:00 AM", "THEFT", "STREET", "True", None, "1", "2010"),
    ("9", "B3", "01/01/2001 01:00:00 AM", "THEFT", "STREET", "True", "1", "1", "2001"),
    ("10", "B4", "01/01/2017 01:00:00 AM", "THEFT", "STREET", "True", "1", "1", "2017"),
    ("11", "B5", "01/01/2010 01:00:00 AM", "THEFT", "STREET", "True", "1", "1", "41.78"),
    ("12", "B6", "01/01/2010 01:00:00 AM", "THEFT", "STREET", "True", "1", "99", "2010"),
    ("13", "B7", "01/01/2010 01:00:00 AM", "THEFT", "STREET", "True", "1", None, "2010"),
]
AREAS = [("1", "NORTH"), ("2", "SOUTH"), ("3", "WEST")]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))


@pytest.fixture(scope="module")
def clean(spark, raw):
    areas = spark.createDataFrame(AREAS, "area_num_1 string, community string")
    return cleaning.clean_incidents(raw, areas)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_counts(spark, raw, clean):
    assert cleaning.clean_district(raw).count() == 12
    assert cleaning.keep_valid_years(cleaning.clean_district(raw)).count() == 9
    assert clean.count() == 7
    assert sorted({r.case_number for r in clean.collect()}) == ["A1", "A2", "A3", "A4", "A5", "A6"]
    assert rows(cleaning.duplicate_audit(raw)) == [(15, 14, 1)]
    areas = spark.createDataFrame(AREAS, "area_num_1 string, community string")
    assert cleaning.clean_incidents(raw, areas, dedupe=True).count() == 6


def test_location_reports(clean):
    assert sorted(rows(reports.location_counts(clean)), key=str) == sorted(
        [("STREET", 3), ("ALLEY", 2), ("PIER", 1), (None, 1)], key=str
    )
    assert rows(reports.top_locations(clean)) == [("STREET", 3), ("ALLEY", 2), ("PIER", 1), (None, 1)]
    assert sorted(rows(reports.singleton_locations(clean)), key=str) == sorted([("PIER",), (None,)], key=str)
    assert rows(reports.singleton_location_incidents(clean)) == [("PIER", "NON-CRIMINAL", "not a date", "A5")]


def test_yearly_reports(clean):
    assert rows(reports.homicides_per_year(clean)) == [(2002, 2)]
    assert rows(reports.incidents_per_year(clean)) == [(2002, 4), (2016, 3)]
    assert rows(reports.arrests_per_year(clean)) == [(2002, 2)]
    assert rows(reports.arrest_ratio_per_year(clean)) == [(2002, 66)]
    assert sorted(rows(reports.most_common_type_per_year(clean))) == [
        (2002, "HOMICIDE", 2), (2002, "THEFT", 2), (2016, "NON-CRIMINAL", 2)
    ]
    assert sorted(rows(reports.least_common_type_per_year(clean))) == [
        (2002, "HOMICIDE", 2), (2002, "THEFT", 2), (2016, "NARCOTICS", 1)
    ]
    assert rows(reports.top_types_by_yearly_average(clean)) == [
        ("HOMICIDE", 2), ("NON-CRIMINAL", 2), ("THEFT", 2), ("NARCOTICS", 1)
    ]
    assert rows(reports.top_arrest_types_by_yearly_average(clean)) == [("THEFT", 2)]


def test_hour_reports(clean):
    assert sorted(rows(reports.average_incidents_by_hour(clean)), key=str) == sorted(
        [("00", 1), ("02", 1), ("12", 1), ("23", 1), (None, 1)], key=str
    )
    assert rows(reports.hourly_counts_by_type(clean)) == [("HOMICIDE", "00", 1), ("HOMICIDE", "12", 1),
                                                          ("THEFT", "00", 2)]


def test_district_and_community_reports(clean):
    assert sorted(rows(reports.district_summary(clean))) == [(1, 3, ["NORTH", "SOUTH"]), (2, 2, ["SOUTH"]),
                                                             (3, 1, ["NORTH"])]
    assert rows(reports.lowest_incident_districts(clean)) == [(3, 1), (2, 2), (1, 3)]
    assert rows(reports.highest_incident_districts(clean)) == [(1, 3), (2, 2), (3, 1)]
    assert rows(reports.lowest_homicide_districts(clean)) == [(1, 1), (2, 1)]
    assert rows(reports.highest_homicide_districts(clean)) == [(1, 1), (2, 1)]
    assert rows(reports.lowest_homicide_communities(clean)) == [("SOUTH", 2)]
    assert rows(reports.highest_homicide_communities(clean)) == [("SOUTH", 2)]
