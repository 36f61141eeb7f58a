"""Stored feature tables after deliveries that empty them, and after batches that stopped half-way."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from agrocube.plans.solar import SOLAR_FEATURE_COLUMNS, dli_cube, solar_features
from agrocube.sources.features import NANOS_AS_LONG, scan_features

COLUMNS = ["time", "lat", "value"]


def table(spark, rows):
    return spark.createDataFrame(rows, "day string, lat double, value double").select(
        F.col("day").cast("timestamp_ntz").alias("time"), "lat", "value")


def test_nanosecond_stamps_do_not_depend_on_the_session_zone(spark):
    import pandas as pd

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/features.parquet"
    pd.DataFrame({"time": pd.to_datetime(["2025-01-31", "2025-07-31"]).astype("datetime64[ns]"), "v": [1, 2]}).to_parquet(path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        stamps = [str(r["time"]) for r in scan_features(spark, path).orderBy("time").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert stamps == ["2025-01-31 00:00:00", "2025-07-31 00:00:00"]
    assert spark.conf.get(NANOS_AS_LONG, "false") == "false"
