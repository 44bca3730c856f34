"""Incremental loading survives stops and repeats; the full run matches the single reports."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import reports
from blotter.operators.cleaning import clean_incidents
from blotter.plans import full_run, incremental
from blotter.sources import extracts
from tests.conftest import data_dir, spark_rows

WRITE = {"header": "true", "quote": '"', "escape": '"',
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_copies(spark, tables, files=3):
    """The incident and lookup tables of ``tables`` as headered CSV folders."""
    folder = tempfile.mkdtemp(prefix="csv-")
    raw = spark.read.parquet(f"{tables}/incident_reports.parquet")
    raw.repartition(files).write.options(**WRITE).csv(f"{folder}/extracts")
    spark.read.parquet(f"{tables}/community_areas.parquet").coalesce(1).write.options(**WRITE).csv(f"{folder}/areas")
    return f"{folder}/extracts", f"{folder}/areas"


def test_csv_round_trip_equals_table(spark):
    tables = data_dir("odd")
    extracts_dir, areas_dir = csv_copies(spark, tables)
    assert spark_rows(extracts.read_incident_extracts(spark, extracts_dir)) == spark_rows(
        spark.read.parquet(f"{tables}/incident_reports.parquet")
    )


def test_incremental_load_with_stop_and_repeats(spark):
    tables = data_dir("odd")
    extracts_dir, areas_dir = csv_copies(spark, tables, files=3)
    files = incremental.list_extract_files(spark, f"{extracts_dir}/*.csv")
    assert len(files) == 3
    areas = extracts.read_area_lookup(spark, areas_dir)
    table = tempfile.mkdtemp(prefix="incremental-") + "/clean"

    assert incremental.load_extracts(spark, list(reversed(files)), areas, table, max_files=1) == [files[-1]]
    # A stopped run: the next file's rows are written but the file is not recorded.
    stopped = incremental.pending_files(spark, files, table)[0]
    clean_incidents(extracts.read_incident_extracts(spark, stopped), areas).write.partitionBy("year").parquet(
        f"{table}/data/source={incremental.file_key(stopped)}"
    )
    schema = clean_incidents(extracts.read_incident_extracts(spark, files[0]), areas).schema
    partial = incremental.clean_table(spark, table, schema)
    assert partial.count() == clean_incidents(extracts.read_incident_extracts(spark, files[-1]), areas).count()

    assert sorted(incremental.load_extracts(spark, files, areas, table)) == sorted(files[:-1])
    assert incremental.load_extracts(spark, files, areas, table) == []
    incremental.load_file(spark, files[0], areas, table)

    want = clean_incidents(extracts.read_incident_extracts(spark, extracts_dir), areas)
    got = incremental.clean_table(spark, table, schema)
    assert got.schema == schema
    assert spark_rows(got) == spark_rows(want)


def test_full_run_writes_every_report(spark):
    tables = data_dir("sf0.001")
    extracts_dir, areas_dir = csv_copies(spark, tables)
    out = tempfile.mkdtemp(prefix="full-run-") + "/out"
    summary = {r.table: r for r in full_run.full_report_run(spark, extracts_dir, areas_dir, out).collect()}
    assert set(summary) == {full_run.CLEAN_TABLE, *full_run.REPORTS}
    clean = clean_incidents(
        extracts.read_incident_extracts(spark, extracts_dir), extracts.read_area_lookup(spark, areas_dir)
    )
    for name in ("arrest_ratio_per_year", "most_common_type_per_year", "district_summary"):
        want = spark_rows(getattr(reports, name)(clean))
        got = spark_rows(spark.read.parquet(summary[name].path))
        assert got == want, name
        assert summary[name].n_rows == sum(want.values())
    stored = spark.read.parquet(summary[full_run.CLEAN_TABLE].path)
    assert stored.count() == clean.count()
    assert Counter(r.year for r in stored.select("year").collect()) == Counter(
        r.year for r in clean.select("year").collect()
    )
    assert stored.where(F.col("year").isNull()).count() == 0


def test_full_run_command_line(spark, capsys):
    extracts_dir, areas_dir = csv_copies(spark, data_dir("sf0.001"), files=2)
    out = tempfile.mkdtemp(prefix="full-run-cli-") + "/out"
    full_run.main([f"{extracts_dir}/*.csv", areas_dir, out, "--dedupe"])
    assert "arrest_ratio_per_year" in capsys.readouterr().out
    assert spark.read.parquet(f"{out}/{full_run.CLEAN_TABLE}").count() > 0


def test_a_load_shuffles_no_rows(spark, tmp_path):
    path, areas = tmp_path / "one.csv", tmp_path / "areas.csv"
    path.write_text(",".join(extracts.INCIDENT_COLUMNS) + "\n" + ",".join("7" if c in ("id", "district", "community_area") else "2010" for c in extracts.INCIDENT_COLUMNS) + "\n")
    areas.write_text(",".join(extracts.AREA_COLUMNS) + "\n" + ",".join("7" for _ in extracts.AREA_COLUMNS) + "\n")
    lookup = extracts.read_area_lookup(spark, str(areas))
    context = spark.sparkContext
    context.setJobGroup("one load", "")
    incremental.load_file(spark, str(path), lookup, str(tmp_path / "table"))
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(i) for i in context.statusTracker().getJobIdsForGroup("one load")]
    assert len(jobs) > 1 and all(len(job.stageIds) == 1 for job in jobs)
    assert len(list((tmp_path / "table").glob("data/source=*/year=2010/*.parquet"))) == 1


def test_only_current_folders_are_read(spark, tmp_path):
    schema = "id string, year int"
    table = tmp_path / "table"
    record = "file_key string, path string, source string, loaded_at timestamp"
    for day, source in enumerate(("first-old", "first-new", "second"), 1):
        spark.createDataFrame([(source, 2010)], schema).write.partitionBy("year").parquet(str(table / f"data/source={source}"))
        spark.createDataFrame([(source[:5], "", source, dt.datetime(2015, 1, day))], record).write.json(str(table / f"loaded/{source}"))
    # Made up for this test: files that cannot be read, of a stopped load and of a replaced one.
    for source in ("stopped", "first-old"):
        (table / f"data/source={source}/year=2010").mkdir(parents=True, exist_ok=True)
        (table / f"data/source={source}/year=2010/part-broken.parquet").write_bytes(b"PAR1 broken PAR1")
    rows = lambda: sorted(map(tuple, incremental.clean_table(spark, str(table), T.StructType.fromDDL(schema)).collect()))
    assert rows() == [("first-new", 2010), ("second", 2010)]
