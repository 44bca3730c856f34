"""Incident extract and area lookup readers.

Extracts are headered CSV files.  Columns are taken by position and named
from the header: ``ID`` becomes ``id``, ``Date`` becomes ``date_text`` and the
rest are lower-cased with blanks turned into underscores.  Every column is
read as text with no inference pass, so a dirty line (such as a header line
repeated inside a file) never changes the table's types; typing happens in
the cleaning step.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw extract columns, in file order, under their table names.
INCIDENT_COLUMNS = (
    "id", "case_number", "date_text", "block", "iucr", "primary_type",
    "description", "location_description", "arrest", "domestic", "beat",
    "district", "ward", "community_area", "fbi_code", "x_coordinate",
    "y_coordinate", "year", "updated_on", "latitude", "longitude", "location",
)

# Raw lookup columns, in file order.
AREA_COLUMNS = (
    "area_num_1", "community", "area_numbe", "perimeter", "area", "comarea",
    "comarea_id", "shape_area", "shape_len", "the_geom",
)

# Header names whose table name is not simply the lower-cased header.
_RENAMED_HEADERS = {"id": "id", "date": "date_text"}

# CSV dialect of the exports: RFC 4180 quoting, quotes escaped by doubling;
# a quoted field may hold line breaks, so each file is read by one task.
# An empty unquoted field is NULL and a quoted empty field ("") is the empty
# string.  Spark turns any field equal to ``nullValue`` into NULL, and the
# parser hands back ``nullValue`` for empty unquoted fields, so a character
# that never occurs in text keeps the two apart.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",
}


def column_name(header: str) -> str:
    """Table name for a CSV header: lower case, runs of blanks to underscores."""
    name = re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")
    return _RENAMED_HEADERS.get(name, name)


def _header(spark: SparkSession, uri: str, separator: str) -> list[str]:
    """The fields of a file's first line, read alone."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return next(csv.reader([reader.readLine() or ""], delimiter=separator), [])
    finally:
        reader.close()


def _read_text_csv(spark: SparkSession, path: str, names: tuple[str, ...], options: dict | None, columns: tuple[str, ...] | None) -> DataFrame:
    opts = dict(CSV_OPTIONS)
    opts.update(options or {})
    out = columns
    if out is None:
        # The widest header of all files names the columns, so that none is lost.
        with ThreadPoolExecutor(max_workers=16) as pool:
            read = lambda uri: _header(spark, uri, opts.get("sep", ","))
            headers = max(pool.map(read, sorted(spark.read.text(path).inputFiles())), key=len, default=[])
        out = [names[i] if i < len(names) else column_name(h) for i, h in enumerate(headers)]
    return spark.read.options(**opts).schema(T.StructType([T.StructField(name, T.StringType()) for name in out])).csv(path)


def read_incident_extracts(
    spark: SparkSession, path: str, options: dict | None = None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """All extract files under ``path`` (a directory, file or glob) as one raw text table.

    Every record of every file becomes one row; the first line of each file is
    its header.  Repeated rows, header lines repeated inside a file, blanks,
    NULLs and line breaks within quotes stay as written.  Extra trailing columns
    pass through under their header names.  To find those, the first line of
    every file is read beforehand; give the names of all ``columns`` to skip
    this on large loads.  A file is read by one task, so exports should come in
    files of some hundred megabytes at most.
    """
    return _read_text_csv(spark, path, INCIDENT_COLUMNS, options, columns)


def read_area_lookup(
    spark: SparkSession, path: str, options: dict | None = None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """The community area lookup as a raw text table, rows as written; ``columns`` as for the extracts."""
    return _read_text_csv(spark, path, AREA_COLUMNS, options, columns)


# Column types from narrow to wide; a column of whole numbers and fractions is 'double'.
COLUMN_TYPES = ("int", "bigint", "double", "boolean", "string")
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _STRING = range(len(COLUMN_TYPES))


def column_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type that all values of each text column fit, found in one pass over all rows.

    NULL and empty values fit every type; a column without others is 'string'.
    """
    def kind(name: str) -> Column:
        c = F.col(name)
        whole = c.rlike(r"^[+-]?[0-9]+\z")
        return (
            F.when(whole & c.try_cast("int").isNotNull(), _INT)
            .when(whole & c.try_cast("bigint").isNotNull(), _BIGINT)
            .when(c.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"), _DOUBLE)
            .when(F.lower(c).isin("true", "false"), _BOOLEAN)
            .when(c != "", _STRING)
        )

    found = text.agg(*[F.struct(F.min(kind(c)), F.max(kind(c))).alias(c) for c in text.columns]).first()
    # Truth values and numbers have only text in common.
    return {
        name: COLUMN_TYPES[_STRING if high is None or (high == _BOOLEAN and low != high) else high]
        for name, (low, high) in zip(text.columns, found)
    }


def typed_table(text: DataFrame) -> DataFrame:
    """A text table with every column cast to the narrowest type that all its values fit.

    This costs an extra pass over the files, and one dirty line turns a numeric
    column into text; the cleaning step does not rely on it.
    """
    return text.select(*[F.col(c).try_cast(kind).alias(c) for c, kind in column_types(text).items()])


def infer_extract_schema(spark: SparkSession, extracts_path: str, lookup_path: str, options: dict | None = None) -> DataFrame:
    """``table_name, column_name, type`` of the extracts and the area lookup, with types inferred from all data."""
    tables = {
        "incident_reports": typed_table(read_incident_extracts(spark, extracts_path, options)),
        "community_areas": typed_table(read_area_lookup(spark, lookup_path, options)),
    }
    rows = [(table, f.name, f.dataType.simpleString()) for table, df in tables.items() for f in df.schema]
    return spark.createDataFrame(rows, "table_name string, column_name string, type string")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table stored as Parquet at ``path``."""
    return spark.read.parquet(path)
