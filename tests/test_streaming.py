"""Streaming and incremental jobs: results equal the batch jobs whatever the
delivery split, and a stop and restart neither loses nor repeats a delivery."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from .oracle import assert_same, duck


def _deliveries(data_dir, table, key, groups):
    """Split a table into delivery files in arrival order, ``groups`` files in all."""
    df = pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()
    order = df[key].rank(method="first").astype(int)
    df = df.assign(_g=((order - 1) * groups // len(df)))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pq.read_schema(f"{data_dir}/{table}.parquet")
    paths = []
    for g, part in df.groupby("_g", sort=True):
        path = f"{out}/delivery-{g:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(part.drop(columns="_g"), schema=schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _feed(paths, k):
    """A source folder holding the first ``k`` delivery files."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths[:k]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    return src


def _add(src, paths):
    for p in paths:
        target = f"{src}/{os.path.basename(p)}"
        if not os.path.exists(target):
            os.link(p, target)


def _run_twice(spark, start, paths, files_per_batch=1):
    """Run a stream over the first half of the deliveries, stop, add the rest
    and restart from the same checkpoint."""
    table_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _feed(paths, len(paths) // 2)
    start(spark, src, table_dir, files_per_batch).awaitTermination()
    _add(src, paths)
    start(spark, src, table_dir, files_per_batch).awaitTermination()
    return table_dir


def test_current_readings_table_equals_batch(spark, sf0001):
    from agrocube.plans import climate as CP
    from agrocube.streaming import current
    paths = _deliveries(sf0001, "climate_hourly", "received_at", 5)
    table_dir = _run_twice(spark, current.current_stream, paths)
    assert_same(current.read_current(spark, table_dir).toPandas(), duck(CP.CLIMATE_HOURLY_CURRENT_SQL, sf0001))
