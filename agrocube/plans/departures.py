"""Departures of monthly climate means from their long-term normals.

The archive of earlier years stores each measure as small integers with
packing parameters per file. Box and years are filtered in the archive's scan;
its rows shuffle once to drop exact repeats, and the normals, twelve rows per
cell, are partially aggregated before their exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.climate import kelvin_to_celsius
from ..operators.grid import DEFAULT_BOX, Box, small_side, subset_bbox
from ..sources.grids import table_path
from ..sources.packed import decode_packed
from . import climate as climate_plan

# Column of the monthly means -> measure in the archive.
ARCHIVED = {"Temp": "t2m", "SoilTemp_L1": "stl1", "SoilTemp_L2": "stl2", "SWVL1": "swvl1", "SWVL2": "swvl2"}
KELVIN = ("t2m", "stl1", "stl2")


def archived_values(archive: DataFrame, files: DataFrame) -> DataFrame:
    """The archive's rows, each once, with their ``measure`` and unpacked ``value``; rows of files not in ``files`` are left out."""
    parameters = small_side(files.select("file_id", "measure", "scale_factor", "add_offset", "fill_value").distinct())
    return (archive.select("file_id", "time", "latitude", "longitude", "packed").distinct()
            .join(parameters, "file_id")
            .withColumn("value", decode_packed("packed", F.col("scale_factor"), F.col("add_offset"), F.col("fill_value"))))


def monthly_normals(archive: DataFrame, files: DataFrame, first_year: int = 1991, last_year: int = 2020,
                    box: Box = DEFAULT_BOX) -> DataFrame:
    """Mean of every measure per cell and calendar month over the given years.

    ``files`` holds the packing parameters; archive rows of other files are left out.
    """
    start, end = (F.lit(f"{year}-01-01").cast("timestamp_ntz") for year in (first_year, last_year + 1))
    rows = subset_bbox(archive, box, lat="latitude", lon="longitude").filter((F.col("time") >= start) & (F.col("time") < end))
    values = archived_values(rows, files)
    means = {name: F.avg(F.when(F.col("measure") == measure, F.col("value"))) for name, measure in ARCHIVED.items()}
    return (values.groupBy(F.month("time").alias("month"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
            .agg(*[(kelvin_to_celsius(mean) if ARCHIVED[name] in KELVIN else mean).alias(f"{name}_Normal")
                   for name, mean in means.items()]))


def departures(monthly: DataFrame, normals: DataFrame) -> DataFrame:
    """Every monthly row with its normals and its differences from them; NULL where either is missing."""
    joined = monthly.withColumn("month", F.month("time")).join(normals, ["month", "lat", "lon"], "left")
    pairs = [column for name in ARCHIVED for column in (
        F.col(f"{name}_Normal"), (F.col(name) - F.col(f"{name}_Normal")).alias(f"{name}_Departure"))]
    return joined.select("time", "lat", "lon", *pairs)


def climate_departures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, files = (spark.read.parquet(table_path(data_dir, name)) for name in ("climate_archive", "climate_archive_files"))
    return departures(climate_plan.climate_monthly_means_job(spark, data_dir), monthly_normals(archive, files))


CLIMATE_DEPARTURES_SQL = f"""WITH {climate_plan._MONTHLY_CTE}, archived AS (
  SELECT month(time) AS month, latitude AS lat, longitude AS lon, measure,
         CASE WHEN packed <> fill_value THEN packed * scale_factor + add_offset END AS value
  FROM (SELECT DISTINCT * FROM climate_archive) JOIN (SELECT DISTINCT * FROM climate_archive_files) USING (file_id)
  WHERE year(time) BETWEEN 1991 AND 2020
), normals AS (
  SELECT month, lat, lon,
""" + ",\n".join(f"         avg(value) FILTER (measure = '{m}'){' - 273.15' if m in KELVIN else ''} AS {name}_Normal"
                 for name, m in ARCHIVED.items()) + """
  FROM archived GROUP BY ALL
)
SELECT m.time, m.lat, m.lon, """ + ", ".join(f"{name}_Normal, {name} - {name}_Normal AS {name}_Departure" for name in ARCHIVED) + """
FROM monthly m LEFT JOIN normals n ON n.month = month(m.time) AND n.lat = m.lat AND n.lon = m.lon"""
