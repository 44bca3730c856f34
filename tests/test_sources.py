"""CSV extract readers: files written here, with repeated headers, blanks, NULLs and extra columns."""

from __future__ import annotations

import os
import tempfile

from blotter.sources import extracts

HEADER = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,"
          "Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,"
          "Longitude,Location")

# Made-up incident lines for the test.
LINE_A = ('1,AA1,01/02/2010 01:05:00 PM,012XX N OAK AVE,0820,THEFT,SIMPLE,STREET,True,False,0418,7.0,21.0,'
          '25.0,06,1.0,2.0,2010,01/02/2010 01:05:00 PM,41.1,-87.1,"(41.1, -87.1)"')
LINE_B = ('2,AA2,,012XX N OAK AVE,0820,THEFT,SIMPLE,"",True,False,0418, 7 ,,25,06,,,2010,'
          '01/02/2010 01:05:00 PM,,,')


def write(folder, name, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_read_incident_extracts_keeps_every_data_line(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    write(folder, "a.csv", [HEADER, LINE_A, LINE_B, LINE_A])
    write(folder, "b.csv", [HEADER, HEADER, LINE_B])
    df = extracts.read_incident_extracts(spark, folder)
    assert tuple(df.columns) == extracts.INCIDENT_COLUMNS
    rows = df.collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r.id == "ID" and r.case_number == "Case Number") == 1
    b = [r for r in rows if r.id == "2"][0]
    assert b.date_text is None and b.location_description == "" and b.district == " 7 " and b.ward is None
    assert all(isinstance(v, (str, type(None))) for r in rows for v in r)


def test_extra_trailing_column_passes_through(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    write(folder, "a.csv", [HEADER + ",Historical Wards", LINE_A + ",5"])
    df = extracts.read_incident_extracts(spark, folder)
    assert df.columns[-1] == "historical_wards" and df.collect()[0].historical_wards == "5"


def test_line_breaks_quotes_and_gaps_come_back(spark):
    # Made-up fields that a careless reader splits, trims or drops.
    odd = ["a\nb", "a\r\nb", "\n", 'say "hi"\n', "x,\ny", "", None, " pad ", "\\", "a\rb", "ü\n\n🎉"]
    names = list(extracts.INCIDENT_COLUMNS)
    rows = [tuple(odd[(i + j) % len(odd)] for j in range(len(names))) for i in range(len(odd))]
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    folder = tempfile.mkdtemp(prefix="extracts-") + "/files"
    untouched = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    table.toDF(*HEADER.split(",")).repartition(3).write.options(**untouched).csv(folder)
    for columns in (None, extracts.INCIDENT_COLUMNS):
        got = extracts.read_incident_extracts(spark, folder, columns=columns)
        assert got.columns == names and sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows))


def test_read_area_lookup(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    write(folder, "areas.csv", [
        "AREA_NUM_1,COMMUNITY,AREA_NUMBE,PERIMETER,AREA,COMAREA,COMAREA_ID,SHAPE_AREA,SHAPE_LEN,the_geom",
        '76,OHARE,76,0,0,0,0,1.5,2.5,"MULTIPOLYGON (((0 0, 1 1, 0 0)))"',
        '76,O\'HARE ,76,0,0,0,0,1.5,2.5,"MULTIPOLYGON (((0 0, 1 1, 0 0)))"',
    ])
    rows = extracts.read_area_lookup(spark, folder).collect()
    assert [r.community for r in rows] == ["OHARE", "O'HARE "]
    assert rows[0].the_geom.startswith("MULTIPOLYGON")


def test_inferred_types(spark):
    rows = [("1", "+7", "1.5", "TRUE", "1", None), ("", "3000000000", "-2", "false", "true", ""), ("0012", None, ".5", None, None, None)]
    text = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    typed = extracts.typed_table(text)
    assert dict(typed.dtypes) == {"a": "int", "b": "bigint", "c": "double", "d": "boolean", "e": "string", "f": "string"}
    assert [r.a for r in typed.collect()] == [1, None, 12]


def test_schema_of_extracts_and_lookup(spark):
    incidents, lookup = (tempfile.mkdtemp(prefix="extracts-") for _ in range(2))
    write(incidents, "a.csv", [HEADER, LINE_A, LINE_A])
    write(incidents, "b.csv", [HEADER, LINE_B])
    write(lookup, "areas.csv", ["AREA_NUM_1,COMMUNITY", "76,OHARE"])
    rows = extracts.infer_extract_schema(spark, incidents, lookup).collect()
    types = {(r.table_name, r.column_name): r.type for r in rows}
    assert len(rows) == len(types) == len(extracts.INCIDENT_COLUMNS) + 2
    assert types["incident_reports", "id"] == "int" and types["incident_reports", "latitude"] == "double"
    assert types["incident_reports", "arrest"] == "boolean" and types["incident_reports", "location"] == "string"
    assert types["community_areas", "area_num_1"] == "int" and types["community_areas", "community"] == "string"


def test_column_names():
    assert extracts.column_name("Case Number") == "case_number"
    assert extracts.column_name("Date") == "date_text"
    assert extracts.column_name("X Coordinate") == "x_coordinate"
