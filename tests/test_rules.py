"""Cleaning rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.rules import (
    arrest_flag,
    district_number,
    finite_number,
    hour_label,
    incident_time,
    normalized_primary_type,
    whole_number,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_district_text(spark):
    values = ["7", "7.0", " 7 ", "2.9", "11.", "Beat", "", None, "1e2", ".5", "-3", "99999999999"]
    assert one_column(spark, values, district_number) == [7, 7, 7, 2, 11, None, None, None, None, None, -3, None]


def test_whole_numbers(spark):
    values = ["2005", "2005.0", "2005.00", "2005.5", " 2005", "25", "25.0", "0.0", "", None, "41.88"]
    assert one_column(spark, values, whole_number) == [2005, 2005, 2005, None, None, 25, 25, 0, None, None, None]


def test_decimal_numbers(spark):
    values = ["1.5", "-2", "+.5", "3.", " 7 ", "1e3", "1d", "5D", "2f", "NaN", "Infinity", "1e999", "0x10", "1,5", "", None]
    assert one_column(spark, values, finite_number) == [1.5, -2.0, 0.5, 3.0, 7.0, 1000.0] + [None] * 10


def test_times_need_all_their_digits(spark):
    values = ["01/02/+12010 01:05:00 AM", "01/02/-2010 01:05:00 AM", "01/02/12010 01:05:00 AM", "01/02/010 01:05:00 AM",
              "1/02/2010 01:05:00 AM", "01/02/2010 1:05:00 AM", "01/02/2010 01:05:00 am", "01/02/2010 01:05:00 AM ", "01/02/2010 01:05:00AM"]
    assert one_column(spark, values, incident_time) == [None] * len(values)


def test_primary_type(spark):
    values = ["NON - CRIMINAL", "NON-CRIMINAL", "NON-CRIMINAL (SUBJECT SPECIFIED)", "non-criminal",
              "NARCOTICS", "OTHER NARCOTIC VIOLATION", "narcotics", "THEFT ", None]
    assert one_column(spark, values, normalized_primary_type) == [
        "NON-CRIMINAL", "NON-CRIMINAL", "NON-CRIMINAL", "non-criminal",
        "NARCOTICS", "NARCOTICS", "narcotics", "THEFT ", None,
    ]


def test_arrest_flag(spark):
    values = ["True", "False", "TRUE", "false", "Y", "1", "no", "", None]
    assert one_column(spark, values, arrest_flag) == [True, False, True, False, None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_incident_time_is_wall_clock(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        values = ["03/13/2016 02:30:00 AM", "01/02/2010 12:05:00 AM", "01/02/2010 12:05:00 PM",
                  "1/2/2010 1:05:00 PM", "13/01/2010 01:00:00 AM", "junk", "", None]
        got = one_column(spark, values, incident_time)
        assert got == [
            dt.datetime(2016, 3, 13, 2, 30), dt.datetime(2010, 1, 2, 0, 5), dt.datetime(2010, 1, 2, 12, 5),
            None, None, None, None, None,
        ]
        hours = spark.createDataFrame([(v,) for v in values[:3]], "v string").select(
            hour_label(incident_time(F.col("v")))
        ).collect()
        assert [r[0] for r in hours] == ["02", "00", "12"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rules_hold_under_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert one_column(spark, ["2.9", "Beat"], district_number) == [2, None]
        assert one_column(spark, ["2005.0", "25.5"], whole_number) == [2005, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
