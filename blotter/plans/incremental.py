"""Load extract files one at a time into the clean table, exactly once each.

Layout under ``table_dir``::

    data/source=<load>/year=<year>/part-*.parquet   clean rows of one load of one file
    loaded/<load>/part-*.json                        one ledger row per finished load

Every load of a file writes to a new folder, and its ledger row follows only
when the rows are committed.  The table is the newest finished load of each
file.  So a stop at any point, also while a file is loaded once more, neither
loses nor doubles its rows: the folder without a ledger row is left out.
Files named in the ledger are not loaded again unless asked for.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.cleaning import clean_incidents
from blotter.sources.extracts import read_incident_extracts

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])


def file_key(path: str) -> str:
    """A stable folder-safe name for one input file.

    The leading letter keeps partition discovery from reading the key as a number.
    """
    return "f" + hashlib.sha1(path.encode("utf-8")).hexdigest()


def list_extract_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files a path, folder or glob names, from the file index alone (no data is read)."""
    return sorted(map(unquote, spark.read.text(pattern).inputFiles()))


def _data_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/data"


def _ledger_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/loaded"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ledger: one row per file whose rows are committed to the table."""
    ledger = _ledger_dir(table_dir)
    if not _exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).json(f"{ledger}/*")


def pending_files(spark: SparkSession, files: Iterable[str], table_dir: str) -> list[str]:
    """The given files that the ledger does not name yet, in the given order."""
    files = list(files)
    if not files:
        return []
    asked = spark.createDataFrame([(file_key(f),) for f in files], "file_key string")
    pending = {r.file_key for r in asked.join(loaded_files(spark, table_dir), "file_key", "left_anti").collect()}
    return [f for f in files if file_key(f) in pending]


def load_file(spark: SparkSession, path: str, areas: DataFrame, table_dir: str,
              csv_options: dict | None = None) -> None:
    """Clean one extract file into a new folder of the table, then record it in the ledger.

    Until the record is written, an earlier load of the file stays current.
    One task reads a file and writes each of its years once, so rows are not shuffled.
    """
    key = file_key(path)
    source = f"{key}-{uuid.uuid4().hex}"
    clean = clean_incidents(read_incident_extracts(spark, path, csv_options), areas)
    clean.write.partitionBy("year").parquet(f"{_data_dir(table_dir)}/source={source}")
    record = spark.createDataFrame([(key, path, source)], "file_key string, path string, source string").select(
        "file_key", "path", "source", F.current_timestamp().alias("loaded_at")
    )
    record.coalesce(1).write.json(f"{_ledger_dir(table_dir)}/{source}")


def load_extracts(spark: SparkSession, files: Sequence[str], areas: DataFrame, table_dir: str,
                  max_files: int | None = None, csv_options: dict | None = None,
                  concurrent_files: int = 4) -> list[str]:
    """Load the files not yet in the ledger, at most ``max_files`` of them; returns those loaded.

    Files are independent (own folder, own ledger row), so up to
    ``concurrent_files`` loads are submitted at once from driver threads.
    """
    todo = pending_files(spark, files, table_dir)
    if max_files is not None:
        todo = todo[:max_files]
    with ThreadPoolExecutor(max_workers=max(1, concurrent_files)) as pool:
        list(pool.map(lambda path: load_file(spark, path, areas, table_dir, csv_options), todo))
    return todo


def clean_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The loaded clean table: rows of the newest finished load of every file, with ``schema``'s columns.

    The ledger names the folder of each, and only these folders are read.
    """
    data = _data_dir(table_dir)
    if not _exists(spark, data):
        return spark.createDataFrame([], schema)
    current = loaded_files(spark, table_dir).groupBy("file_key").agg(F.max_by("source", F.struct("loaded_at", "source")).alias("source"))
    stored_schema = T.StructType([*schema.fields, T.StructField("source", T.StringType())])
    rows = spark.read.schema(stored_schema).option("basePath", data).parquet(data)
    return rows.where(F.col("source").isin([r.source for r in current.collect()])).select(*schema.names)
