"""Hand out areas of the agro-climate matrix from a table stored in order of place.

The rows are laid along a Z-shaped curve over latitude and longitude, which keeps
neighbouring cells together, and cut into files of similar size. A small table beside
them holds the bounds of each file, so that an area is read from the few files that
can hold some of it, however large the matrix is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.grid import Box, sort_grid, subset_bbox
from ..session import table_dir
from ..sources.sinks import stored
from . import matrix as matrix_plan

DEFAULT_AREA = Box(47.0, 47.2, 5.1, 5.3)
ROWS_PER_FILE = 1_000_000
# A tenth of a degree fits 12 bits of longitude around the globe.
_AXIS_BITS = 12


def place_key(lat: str = "lat", lon: str = "lon") -> Column:
    """Position of a place along the curve: the bits of its two cell numbers in turn."""
    row, column = F.floor((F.col(lat) + 90) * 10 + 0.5), F.floor((F.col(lon) + 180) * 10 + 0.5)
    key = F.lit(0).cast("long")
    for bit in range(_AXIS_BITS):
        for axis, place in ((row, 2 * bit + 1), (column, 2 * bit)):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(axis, bit).bitwiseAND(F.lit(1).cast("long")), place))
    return key


def store_by_place(matrix: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``matrix`` (with lat and lon) at ``path`` in order of place, and the bounds of its files beside it."""
    matrix = matrix.checkpoint()
    files = max(1, -(-matrix.count() // rows_per_file))
    (matrix.withColumn("_place", place_key()).repartitionByRange(files, "_place").sortWithinPartitions("_place", "time")
     .drop("_place").write.mode("overwrite").parquet(path))
    table = matrix.sparkSession.read.schema(matrix.schema).parquet(path)
    bounds = table.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        *[f(c).alias(f"{c}_{name}") for c in ("lat", "lon") for name, f in (("min", F.min), ("max", F.max))])
    stored(bounds.coalesce(1), f"{path}_bounds")


def files_of_area(spark: SparkSession, path: str, area: Box) -> list[str]:
    """The files of a table stored by place that can hold rows of ``area``."""
    bounds = spark.read.parquet(f"{path}_bounds").where(
        (F.col("lat_max") >= area.lat_min) & (F.col("lat_min") <= area.lat_max)
        & (F.col("lon_max") >= area.lon_min) & (F.col("lon_min") <= area.lon_max))
    return [f"{path}/{r['file']}" for r in bounds.select("file").collect()]


def read_area(spark: SparkSession, path: str, area: Box = DEFAULT_AREA) -> DataFrame:
    """All rows of ``area`` (ends inclusive) in order of lat, lon and time; only files that can hold some are read."""
    files = files_of_area(spark, path, area)
    schema = spark.read.parquet(path).schema
    table = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return sort_grid(subset_bbox(table, area), by_cell=True)


def matrix_area_extract_job(spark: SparkSession, data_dir: str, area: Box = DEFAULT_AREA) -> DataFrame:
    """Store the matrix in order of place and return all months of one area."""
    path = f"{table_dir(spark, 'matrix_by_place')}/matrix"
    store_by_place(matrix_plan.matrix_table(spark, data_dir), path)
    return read_area(spark, path, area)


MATRIX_AREA_EXTRACT_SQL = f"""{matrix_plan.AGRO_CLIMATE_MATRIX_SQL}
WHERE lat BETWEEN 47.0 AND 47.2 AND lon BETWEEN 5.1 AND 5.3 ORDER BY lat, lon, time"""
