"""Sources and sinks: Latin-1 CSV catalogues, nanosecond feature tables, packed values, compressed cubes."""

import datetime as dt
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from agrocube.plans.crops import crop_features
from agrocube.sources.crops import normalize_headers, scan_crop_csv
from agrocube.sources.features import scan_features
from agrocube.sources.packed import decode_packed
from agrocube.sources.grids import CLIMATE_HOURLY_SCHEMA, concat_time, read_climate_files
from agrocube.sources.sinks import write_compressed
from agrocube.operators.grid import sort_grid


def test_latin1_csv_with_duplicate_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/crops.csv"
    header = ("ECOPORTCODE, LIFO ,HABI,LISPA,PHYS,CAT,PLAT,PHOTO,CLIZ,CLIZ,TOPMN,TOPMX,TMIN,TMAX,"
              "ROPMN,ROPMX,RMIN,RMAX,PHOPMN,PHOPMX,LATMN,LATMX,GMIN,GMAX,"
              "LIOPMN,LIOPMX,LIMN,LIMX,DEP\n")
    # Made-up catalogue rows for the test, with accented text and a quoted comma.
    body = ('1,annual,herb,short,erect,cereal,"grain, seed",neutral,temperate,second,10,20,5,30,'
            '500,900,300,1200,5.5,7,-40,60,90,150,'
            'light shade,very bright,heavy shade,clear skies,profondé\n'
            '2,NA,tree,long,erect,fruit,fruit,short day,tropical,x,abc,25,-60,30,'
            ',,,,,,,95,,,'
            'light shade,very bright,heavy shade,clear skies,\n')
    with open(path, "w", encoding="latin-1") as fh:
        fh.write(header + body)
    raw = scan_crop_csv(spark, path)
    crops = normalize_headers(raw)
    assert crops.columns[:10] == ["ecoportcode", "lifo", "habi", "lispa", "phys", "cat", "plat", "photo", "cliz",
                                  "topmn"]
    assert crops.filter(F.col("ecoportcode") == "1").first()["cliz"] == "temperate"
    out = crop_features(raw).collect()
    assert len(out) == 1  # the second crop lacks a usable topmn and tmin
    assert out[0]["dep"] == "profondé" and out[0]["plat"] == 1 and out[0]["lifo"] == 0
    assert out[0]["temp_opt_range"] == 10.0 and out[0]["light_center"] == 3.0 and out[0]["lat_range"] == 100.0


def test_nanosecond_feature_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/features.parquet"
    frame = pd.DataFrame({"time": pd.to_datetime(["2025-01-01", "2025-02-01"]).astype("datetime64[ns]"),
                          "lat": [47.0, 47.1], "DLI_value": [1.5, None]})
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), path, coerce_timestamps=None,
                   version="2.6")
    df = scan_features(spark, path)
    assert dict(df.dtypes)["time"] == "timestamp_ntz"
    assert [r["time"] for r in df.orderBy("time").collect()] == [dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)]


def test_decode_packed_masks_fill_and_nan(spark):
    df = spark.createDataFrame([(100,), (-32767,), (None,)], "raw int")
    got = [r[0] for r in df.select(decode_packed("raw", 0.5, 250.0, -32767)).collect()]
    assert got == [300.0, None, None]


def test_compressed_cube_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1), 47.05, 5.05, 10.0)],
                               "time timestamp_ntz, lat double, lon double, DLI double")
    write_compressed(df, f"{folder}/cube")
    assert spark.read.parquet(f"{folder}/cube").collect() == df.collect()
    assert any(name.endswith(".gz.parquet") for name in __import__("os").listdir(f"{folder}/cube"))


def test_concat_keeps_repeats_and_sort(spark):
    a = spark.createDataFrame([(dt.datetime(2025, 2, 1), 47.0, 5.0)], "time timestamp_ntz, lat double, lon double")
    b = spark.createDataFrame([(dt.datetime(2025, 1, 1), 47.0, 5.0)], "time timestamp_ntz, lat double, lon double")
    both = concat_time([a, b, b])
    assert both.count() == 3
    assert sort_grid(both).first()["time"] == dt.datetime(2025, 1, 1)


def test_files_with_different_columns_append(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hour = dt.datetime(2025, 1, 1)
    nan = float("nan")
    # Made-up files: one lacks the member number and t2m and has its columns in another order.
    full = pd.DataFrame([(hour, 47.0, 5.0, 3, "0001", hour, 280.0, nan, 1.0, 0.1, 0.2)] * 2, columns=CLIMATE_HOURLY_SCHEMA.names)
    full.to_parquet(f"{folder}/a.parquet", coerce_timestamps="us", index=False)
    full[["swvl2", "received_at", "expver", "longitude", "latitude", "valid_time"]].to_parquet(
        f"{folder}/b.parquet", coerce_timestamps="us", index=False)
    row = (hour, 47.0, 5.0, 3, "0001", hour, 280.0, None, 1.0, 0.1, 0.2)
    bare = (hour, 47.0, 5.0, None, "0001", hour, None, None, None, None, 0.2)
    out = read_climate_files(spark, folder)
    assert out.schema.names == CLIMATE_HOURLY_SCHEMA.names
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, [row, row, bare, bare]))
    assert read_climate_files(spark, [folder, folder]).count() == 8
