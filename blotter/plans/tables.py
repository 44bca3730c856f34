"""The project's stored tables, read by name from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_REPORTS = "incident_reports"
COMMUNITY_AREAS = "community_areas"
INCIDENT_UPDATES = "incident_updates"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw incident rows, every field as exported text."""
    return read_named(spark, tables_dir, INCIDENT_REPORTS)


def raw_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area lookup as exported, all text."""
    return read_named(spark, tables_dir, COMMUNITY_AREAS)


def incident_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction feed, one row per delivered message."""
    return read_named(spark, tables_dir, INCIDENT_UPDATES)


def table_files(tables_dir: str, name: str) -> str:
    """A file pattern matching the files of table ``name``, whether it is one file or a folder of parts.

    File streams take a folder or a pattern, never a bare file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet,{name}.parquet/*.parquet}}"
