"""Streams stopped and restarted on the same checkpoint end equal to the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile

from blotter.operators import  updates
from blotter.operators.cleaning import clean_incidents
from blotter.plans.tables import incident_updates, raw_areas, raw_incidents
from blotter.streaming import  updates as stream_updates
from tests.conftest import data_dir, spark_rows


def split_into_files(df, folder, parts):
    """``df`` as ``parts`` Parquet files in ``folder``, returned in name order."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.repartition(parts).write.parquet(f"{staging}/t")
    names = sorted(n for n in os.listdir(f"{staging}/t") if n.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    return [os.path.join(staging, "t", n) for n in names]


def test_update_stream_equals_batch_merge(spark):
    tables = data_dir("odd")
    feed = incident_updates(spark, tables)
    clean = clean_incidents(raw_incidents(spark, tables), raw_areas(spark, tables), dedupe=True)
    work = tempfile.mkdtemp(prefix="feed-")
    source = f"{work}/source"
    files = split_into_files(feed, source, 4)

    def run():
        stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(source)
        return stream_updates.stream_incident_updates(stream, clean, f"{work}/changes", f"{work}/checkpoint")

    for f in files[:2]:
        shutil.copy(f, source)
    run()
    for f in files[2:]:
        shutil.copy(f, source)
    got = run().select(*updates.STATE_COLUMNS)
    want = updates.apply_incident_updates(clean, feed)
    assert spark_rows(got) == spark_rows(want)
