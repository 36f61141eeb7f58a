"""How fast the climate of each cell has changed over the archived years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.grids import table_path
from .departures import archived_values

_PLACE = ["lat", "lon", "measure"]


def climate_trends(archive: DataFrame, files: DataFrame) -> DataFrame:
    """The least-squares slope of the yearly means per cell and measure, in units per ten years.

    A year counts only if all of its twelve months have a value; a half year would pass
    for a warm or a cold one. Cells stay in the result without any full year, and the slope is
    NULL with fewer than two. Each step shrinks the rows before the next exchange.
    """
    months = archived_values(archive, files).groupBy(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "measure",
        F.year("time").alias("year"), F.month("time").alias("month")).agg(F.avg("value").alias("value"))
    years = months.groupBy(*_PLACE, "year").agg(F.when(F.count("value") == 12, F.avg("value")).alias("value"))
    return years.groupBy(*_PLACE).agg(
        F.count("value").alias("years"),
        F.when(F.count("value") > 1, 10 * F.regr_slope("value", F.col("year").cast("double"))).alias("trend_per_decade"))


def climate_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_trends(*(spark.read.parquet(table_path(data_dir, name)) for name in ("climate_archive", "climate_archive_files")))


CLIMATE_TRENDS_SQL = """WITH month_values AS (
  SELECT latitude AS lat, longitude AS lon, measure, year(time) AS year, month(time) AS month,
         avg(CASE WHEN packed <> fill_value THEN packed * scale_factor + add_offset END) AS value
  FROM (SELECT DISTINCT * FROM climate_archive) JOIN (SELECT DISTINCT * FROM climate_archive_files) USING (file_id)
  GROUP BY ALL
), year_values AS (
  SELECT lat, lon, measure, year, CASE WHEN count(value) = 12 THEN avg(value) END AS value FROM month_values GROUP BY ALL
)
SELECT lat, lon, measure, count(value) AS years,
       CASE WHEN count(value) > 1 THEN 10 * regr_slope(value, year) END AS trend_per_decade
FROM year_values GROUP BY ALL"""
