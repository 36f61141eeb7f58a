"""Declared-schema scans of the gridded inputs.

Grids arrive as long Parquet tables: one row per cell and time step, one column
per variable. Missing measures may come as NULL or as NaN; every scan turns NaN
into NULL so that comparisons and aggregates skip them (``NaN > 35`` is true in
Spark, but a missing reading must never raise a flag).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLIMATE_MEASURES = ["t2m", "stl1", "stl2", "swvl1", "swvl2"]

CLIMATE_HOURLY_SCHEMA = T.StructType([
    T.StructField("valid_time", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("number", T.LongType()),
    T.StructField("expver", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in CLIMATE_MEASURES],
])

PAR_MONTHLY_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("PAR", T.DoubleType()),
    T.StructField("PARC", T.DoubleType()),
    T.StructField("PAR_dms", T.IntegerType()),
    T.StructField("record_status", T.IntegerType()),
])

CROP_SURVEY_SCHEMA = T.StructType([
    T.StructField("survey_id", T.LongType()),
    T.StructField("surveyed_at", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("crop_code", T.StringType()),
    T.StructField("grown", T.IntegerType()),
    T.StructField("yield_t_ha", T.DoubleType()),
])


def nan_to_null(c: str | Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def concat_time(grids: list[DataFrame]) -> DataFrame:
    """Append grids of different time steps, keeping repeated rows."""
    return reduce(DataFrame.unionByName, grids)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_grid(spark: SparkSession, paths: str | list[str], schema: T.StructType,
              variables: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """Read a glob or list of grid files with a declared schema.

    Keeps ``keys`` plus the named ``variables`` (all columns when both are
    omitted) and turns NaN measures into NULL. Column pruning and any later
    filter on the key columns reach the Parquet scan.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(schema).parquet(*paths)
    if variables is not None or keys is not None:
        df = df.select(*(keys or []), *(variables or []))
    coordinates = {"lat", "lon", "latitude", "longitude"}
    measures = [f.name for f in schema.fields
                if isinstance(f.dataType, T.DoubleType) and f.name in df.columns
                and f.name not in coordinates]
    return df.withColumns({c: nan_to_null(c) for c in measures})


def read_climate_hourly(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Hourly readings, all columns as delivered, NaN measures as NULL."""
    return scan_grid(spark, paths, CLIMATE_HOURLY_SCHEMA)


def read_climate_files(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Append all files below one or more folders into one hourly table.

    Values go to the column of their name, whatever a file's order of columns; a column
    that a file lacks is NULL in its rows. Repeated rows stay, and a folder given twice
    is read twice. Folder names say nothing about the rows.
    """
    reader = spark.read.schema(CLIMATE_HOURLY_SCHEMA).option("recursiveFileLookup", "true")
    table = concat_time([reader.parquet(folder) for folder in ([folders] if isinstance(folders, str) else folders)])
    return table.withColumns({c: nan_to_null(c) for c in CLIMATE_MEASURES})


def read_par_monthly(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Monthly sunlight pixels, all columns as delivered, NaN PAR as NULL."""
    return scan_grid(spark, paths, PAR_MONTHLY_SCHEMA)


def read_crop_survey(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Crop field records with a declared schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(CROP_SURVEY_SCHEMA).parquet(*paths)
