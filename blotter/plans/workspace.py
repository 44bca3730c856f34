"""Where jobs keep the tables and checkpoints they write.

Everything goes under the session's checkpoint directory, the shared folder
the cluster names in ``spark.checkpoint.dir``, so that files outlive a lost
executor.  A fresh sub-folder is taken for every job run.  Only when the
session names no checkpoint directory and runs on one machine (as in tests)
is a temporary one set; a cluster session without one is an error, because
executors would write to disks that the others cannot read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Bytes of a row group that a task gathers before it writes them: small, as tables may hold long texts.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors of this cluster share")
        configured = tempfile.mkdtemp(prefix="blotter-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the checkpoint directory and read back.

    Cuts the lineage like a checkpoint, but stores compressed columns, so the
    copy is smaller and later reads take only the columns they need.  Read with
    the known schema, so that a table without rows comes back empty.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_by_year(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by year and return it read back, columns in order.

    Rows of a year are gathered first, so that each year has few files; large
    years are split.  The known schema reads a table without rows as well.
    """
    df.hint("rebalance", F.col("year")).write.mode("errorifexists").partitionBy("year").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
