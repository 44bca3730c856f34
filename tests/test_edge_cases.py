"""Inputs that ordinary extracts rarely hold: uneven files, stopped loads, empty results, stray values.

All rows and files are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.rules import district_number, whole_number
from blotter.operators.forecast import daily_incident_forecast
from blotter.operators.hotspots import located_incidents
from blotter.operators.linkage import case_linked_incident_groups
from blotter.operators.reports import monthly_incident_counts
from blotter.plans import incremental, workspace
from blotter.sources.extracts import AREA_COLUMNS, INCIDENT_COLUMNS, read_incident_extracts

HEADER = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location"


def line(i: int, year: str = "2010") -> str:
    return f"{i},HX{i},01/02/{year} 03:04:05 PM,B,1,THEFT,D,STREET,True,False,1,7,1,25,1,1.0,1.0,{year},,1,1,"


@pytest.fixture
def areas(spark):
    return spark.createDataFrame([("25", "AUSTIN", *["0"] * 8)], ", ".join(f"{c} string" for c in AREA_COLUMNS))


def test_extra_column_of_the_smaller_file_stays(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *map(line, range(500))]))
    (tmp_path / "b.csv").write_text(f"{HEADER},Shift Code\n{line(900)},night\n")
    rows = read_incident_extracts(spark, str(tmp_path))
    assert rows.columns == [*INCIDENT_COLUMNS, "shift_code"]
    assert rows.count() == 501 and [r.id for r in rows.where("shift_code = 'night'").collect()] == ["900"]


def test_stopped_reload_keeps_the_loaded_rows(spark, tmp_path, areas, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "year 2010.csv").write_text("\n".join([HEADER, line(1), line(2)]))
    (tmp_path / "in" / "none.csv").write_text("\n".join([HEADER, line(3, "1999")]))  # no row survives
    files = incremental.list_extract_files(spark, str(tmp_path / "in"))
    table = str(tmp_path / "table")
    assert incremental.load_extracts(spark, files, areas, table) == files
    schema = incremental.clean_incidents(read_incident_extracts(spark, files[0]), areas).schema
    ids = lambda: sorted(r.id for r in incremental.clean_table(spark, table, schema).collect())
    assert ids() == ["1", "2"]
    monkeypatch.setattr(incremental, "_ledger_dir", lambda _: 1 / 0)  # stops after the rows, before the record
    with pytest.raises(ZeroDivisionError):
        incremental.load_file(spark, files[-1], areas, table)
    monkeypatch.undo()
    assert ids() == ["1", "2"] and incremental.load_extracts(spark, files, areas, table) == []
    incremental.load_file(spark, files[-1], areas, table)
    assert ids() == ["1", "2"]


def test_tables_without_rows_read_back(spark, tmp_path):
    empty = spark.createDataFrame([], "id string, year int")
    back = workspace.write_partitioned_by_year(empty, str(tmp_path / "t"))
    assert back.count() == 0 and back.columns == ["id", "year"]


def test_years_are_written_to_few_files(spark, tmp_path):
    rows = spark.range(2000).repartition(12).select(F.col("id"), (F.col("id") % 15 + 2002).cast("int").alias("year"))
    workspace.write_partitioned_by_year(rows, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("year=*/*.parquet"))) <= 30


def test_a_long_chain_of_cases_is_one_group(spark):
    links = [(str(i), f"C{i // 2}") for i in range(1, 601)] + [(str(i), f"D{(i + 1) // 2}") for i in range(1, 601)]
    rows = spark.createDataFrame([*links, ("x7", "Z"), ("9001", "Z"), ("5000", None), ("ID", "Case")], "id string, case_number string")
    got = {r.id: (r.group_id, r.group_size) for r in case_linked_incident_groups(rows).collect()}
    assert {got[str(i)] for i in range(1, 601)} == {("1", 600)}
    assert got["x7"] == got["9001"] == ("9001", 2) and got["5000"] == ("5000", 1) and len(got) == 603


def test_line_break_after_a_number_is_no_number(spark):
    rows = spark.createDataFrame([("2005\n",), ("2005.0",)], "x string")
    assert [tuple(r) for r in rows.select(whole_number("x"), district_number("x")).collect()] == [(None, None), (2005, 2005)]


def test_months_of_early_years_have_four_digits(spark):
    rows = spark.createDataFrame([(dt.datetime(201, 3, 1),)], "ts timestamp_ntz")
    assert [r.incident_month for r in monthly_incident_counts(rows).collect()] == ["0201-03"]


def test_infinite_coordinates_are_left_out(spark):
    rows = spark.createDataFrame([("Infinity", "1", "1", "1"), ("NaN", "1", "1", "1"), ("2.5", "1", "1", "1")], "x_coordinate string, y_coordinate string, latitude string, longitude string")
    assert [r.x for r in located_incidents(rows).collect()] == [2.5]


def test_forecast_uses_all_history_and_no_stray_date(spark):
    day = dt.datetime(2015, 1, 1)
    rows = [(7, day + dt.timedelta(days=i)) for i in range(364) for _ in range(4 if i < 180 else 1)]
    forecast = lambda rows: {r.forecast_date: r.n_forecast for r in daily_incident_forecast(spark.createDataFrame(rows, "district int, ts timestamp_ntz")).collect()}
    base = forecast(rows)
    assert min(base) == dt.date(2015, 12, 31) and len(base) == 28
    assert all(1.05 < n < 1.6 for n in base.values())  # the older, busier half still counts
    assert forecast([*rows, (7, dt.datetime(2061, 1, 1))]) == pytest.approx(base)
