"""Solar pipeline: monthly PAR pixels -> 0.1 degree blocks -> DLI cube -> features.

Plan at scale: the scan keeps four columns and the box filter reaches Parquet;
the regrid joins pixels to the two small axis maps (broadcast by adaptive
execution once measured) and partially aggregates per block before its
exchange; the dense block grid is generated per slice of the latitude axis;
the per-block statistics share one exchange by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import flag
from ..functions.solar import (LIGHT_THRESHOLDS, daily_light_integral, daylength_hours, light_flags,
                               regime_code, regime_name, stability)
from ..operators.grid import DEFAULT_BOX, Box, coarsen, crop_to_footprint, subset_bbox
from ..operators.series import (cell_amplitude, cell_mean, cell_peak_time, cell_std, cell_window,
                                ordered_window, step_gradient)
from ..session import table_dir
from ..sources.features import published_features
from ..sources.grids import read_par_monthly, scan_grid, table_path, PAR_MONTHLY_SCHEMA
from ..sources.sinks import stored, write_compressed

SOLAR_FEATURE_COLUMNS = [
    "time", "lat", "lon", "DLI_value", "Daylight_hours", "DLI_gradient", "Above_Annual_Mean",
    "Is_Peak_Month", "Suitable_Low", "Suitable_Mid", "Suitable_High", "Optimal_hours",
    "Mean_Annual_DLI", "Annual_Amplitude", "Radiation_Stability", "Solar_Regime",
]


# --------------------------------------------------------------------------- builders

def scan_par(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Coordinates and PAR only, NaN as NULL, exact repeats once."""
    return scan_grid(spark, paths, PAR_MONTHLY_SCHEMA, variables=["PAR"],
                     keys=["time", "lat", "lon"]).distinct()


def coarse_grid(par: DataFrame, box: Box = DEFAULT_BOX, factor: int = 2) -> DataFrame:
    """Dense 0.1 degree block grid of mean PAR from a scanned pixel table."""
    return coarsen(subset_bbox(par, box), "PAR", factor)


def daylength_table(coarse: DataFrame) -> DataFrame:
    return (coarse.select("lat", "time").distinct()
            .withColumn("Daylight_hours", daylength_hours("lat", "time")))


def dli_grid(coarse: DataFrame) -> DataFrame:
    """Uncropped DLI per block and month."""
    return coarse.select("time", "lat", "lon",
                         daily_light_integral("PAR", daylength_hours("lat", "time")).alias("DLI"))


def dli_cube(coarse: DataFrame) -> DataFrame:
    """DLI cropped to the bounding box of the blocks ever observed."""
    return crop_to_footprint(dli_grid(coarse), "DLI")


def solar_features(cube: DataFrame, thresholds=LIGHT_THRESHOLDS) -> DataFrame:
    """The 16-column solar feature table from a DLI cube."""
    cell, ordered = cell_window(), ordered_window()
    dli = F.col("DLI")
    hours = daylength_hours("lat", "time")
    flags = light_flags(dli, thresholds)
    step1 = cube.select(
        "time", "lat", "lon", dli.alias("DLI_value"), hours.alias("Daylight_hours"),
        step_gradient(dli, ordered).alias("DLI_gradient"),
        cell_mean(dli, cell).alias("Mean_Annual_DLI"),
        cell_amplitude(dli, cell).alias("Annual_Amplitude"),
        cell_std(dli, cell).alias("_std"),
        cell_peak_time(dli, "time", cell).alias("_peak"),
        *[v.alias(k) for k, v in flags.items()],
    )
    mean = F.col("Mean_Annual_DLI")
    stab = stability(F.col("_std"), mean)
    return step1.select(
        "time", "lat", "lon", "DLI_value", "Daylight_hours", "DLI_gradient",
        flag(F.col("DLI_value") > mean).alias("Above_Annual_Mean"),
        flag(F.col("time") == F.col("_peak")).alias("Is_Peak_Month"),
        "Suitable_Low", "Suitable_Mid", "Suitable_High",
        (F.col("Daylight_hours") * F.col("Suitable_Mid")).alias("Optimal_hours"),
        "Mean_Annual_DLI", "Annual_Amplitude", stab.alias("Radiation_Stability"),
        regime_name(regime_code(mean, stab)).alias("Solar_Regime"),
    )


def map_layers(cube: DataFrame) -> DataFrame:
    """Per-block data behind the solar maps."""
    d = F.col("DLI")
    per_block = cube.groupBy("lat", "lon").agg(
        F.stddev_pop(d).alias("dli_std"), F.avg(d).alias("dli_mean"),
        (F.max(d) - F.min(d)).alias("dli_amplitude"))
    cv = stability(F.col("dli_std"), F.col("dli_mean"))
    return per_block.select("lat", "lon", "dli_std", cv.alias("dli_cv"), "dli_mean", "dli_amplitude",
                            regime_code("dli_mean", cv).alias("regime"))


def light_month_counts(cube: DataFrame, thresholds=LIGHT_THRESHOLDS) -> DataFrame:
    """Per block, months with enough light for low-, moderate- and high-light crops."""
    low, mid, high = thresholds
    d = F.col("DLI")
    return cube.groupBy("lat", "lon").agg(
        F.count_if(d >= low).alias("low_months"), F.count_if(d >= mid).alias("mid_months"),
        F.count_if(d >= high).alias("high_months"))


# --------------------------------------------------------------------------- jobs

def _coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block grid, computed once and checkpointed to the shared folder:
    the DLI crop and the reports refer to it several times."""
    # Exact repeats of a row count once; rows that differ in any column all count.
    pixels = read_par_monthly(spark, table_path(data_dir, "par_monthly")).distinct().select("time", "lat", "lon", "PAR")
    return coarse_grid(pixels).checkpoint()


def par_monthly_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_par(spark, table_path(data_dir, "par_monthly"))


def par_coarse_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coarse(spark, data_dir)


def daylength_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daylength_table(_coarse(spark, data_dir))


def dli_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DLI cube and store it compressed."""
    path = f"{table_dir(spark, 'dli_cube')}/dli_cube"
    write_compressed(dli_cube(_coarse(spark, data_dir)), path)
    return spark.read.parquet(path)


def solar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the DLI cube, then build and store the solar feature table from it."""
    out = table_dir(spark, "solar_features")
    write_compressed(dli_cube(_coarse(spark, data_dir)), f"{out}/dli_cube")
    cube = spark.read.parquet(f"{out}/dli_cube")
    return stored(solar_features(cube), f"{out}/solar_features")


def solar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published solar features where there are any, else built from the sunlight pixels."""
    published = published_features(spark, "solar_features")
    return solar_features(dli_cube(_coarse(spark, data_dir))) if published is None else published


def solar_map_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_layers(dli_cube(_coarse(spark, data_dir)))


def light_suitability_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return light_month_counts(dli_cube(_coarse(spark, data_dir)))


def read_par(spark: SparkSession, data_dir: str) -> DataFrame:
    """All par_monthly columns, NaN PAR as NULL."""
    return read_par_monthly(spark, table_path(data_dir, "par_monthly"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables; used as test oracles.

_SCAN_CTE = """scan AS (
  SELECT DISTINCT time, lat, lon, CASE WHEN isnan(PAR) THEN NULL ELSE PAR END AS PAR FROM par_monthly
)"""

PAR_MONTHLY_SCAN_SQL = f"WITH {_SCAN_CTE}\nSELECT * FROM scan"

_COARSE_CTE = _SCAN_CTE + """, box AS (
  SELECT * FROM scan WHERE lat BETWEEN 47 AND 55 AND lon BETWEEN 5 AND 15
), lat_rank AS (
  SELECT lat, (row_number() OVER (ORDER BY lat) - 1) // 2 AS blk FROM (SELECT DISTINCT lat FROM box)
), lat_map AS (
  SELECT r.lat, b.blat FROM lat_rank r
  JOIN (SELECT blk, avg(lat) AS blat FROM lat_rank GROUP BY blk HAVING count(*) = 2) b USING (blk)
), lon_rank AS (
  SELECT lon, (row_number() OVER (ORDER BY lon) - 1) // 2 AS blk FROM (SELECT DISTINCT lon FROM box)
), lon_map AS (
  SELECT r.lon, b.blon FROM lon_rank r
  JOIN (SELECT blk, avg(lon) AS blon FROM lon_rank GROUP BY blk HAVING count(*) = 2) b USING (blk)
), blocks AS (
  SELECT time, blat AS lat, blon AS lon, avg(PAR) AS PAR
  FROM box JOIN lat_map USING (lat) JOIN lon_map USING (lon) GROUP BY ALL
), coarse AS (
  SELECT t.time, a.lat, o.lon, b.PAR
  FROM (SELECT DISTINCT time FROM box) t
  CROSS JOIN (SELECT DISTINCT blat AS lat FROM lat_map) a
  CROSS JOIN (SELECT DISTINCT blon AS lon FROM lon_map) o
  LEFT JOIN blocks b ON b.time = t.time AND b.lat = a.lat AND b.lon = o.lon
), daylength AS (
  SELECT lat, time,
         24 / pi() * acos(CASE WHEN x > 1 THEN 1.0 WHEN x < -1 THEN -1.0 ELSE x END) AS Daylight_hours
  FROM (SELECT lat, time, -tan(radians(lat)) * tan(0.409 * sin(2 * pi() * dayofyear(time) / 365 - 1.39)) AS x
        FROM (SELECT DISTINCT lat, time FROM coarse))
), dli AS (
  SELECT c.time, c.lat, c.lon, c.PAR * d.Daylight_hours * 0.0036 AS DLI
  FROM coarse c JOIN daylength d USING (lat, time)
), bounds AS (
  SELECT min(lat) AS lat0, max(lat) AS lat1, min(lon) AS lon0, max(lon) AS lon1 FROM dli WHERE DLI IS NOT NULL
), cube AS (
  SELECT dli.* FROM dli, bounds WHERE lat BETWEEN lat0 AND lat1 AND lon BETWEEN lon0 AND lon1
)"""

PAR_COARSE_GRID_SQL = f"WITH {_COARSE_CTE}\nSELECT time, lat, lon, PAR FROM coarse"
DAYLENGTH_TABLE_SQL = f"WITH {_COARSE_CTE}\nSELECT lat, time, Daylight_hours FROM daylength"
DLI_CUBE_SQL = f"WITH {_COARSE_CTE}\nSELECT time, lat, lon, DLI FROM cube"

_SOLAR_CTE = _COARSE_CTE + """, stats AS (
  SELECT c.time, c.lat, c.lon, c.DLI, d.Daylight_hours,
         c.DLI - lag(c.DLI) OVER (PARTITION BY c.lat, c.lon ORDER BY c.time) AS DLI_gradient,
         avg(c.DLI) OVER cell AS mean_dli, max(c.DLI) OVER cell AS max_dli,
         max(c.DLI) OVER cell - min(c.DLI) OVER cell AS amplitude,
         stddev_pop(c.DLI) OVER cell / nullif(avg(c.DLI) OVER cell, 0) AS stab
  FROM cube c JOIN daylength d USING (lat, time)
  WINDOW cell AS (PARTITION BY c.lat, c.lon)
), peaks AS (
  SELECT lat, lon, min(time) AS peak FROM stats WHERE DLI = max_dli GROUP BY lat, lon
), solar AS (
  SELECT s.time, s.lat, s.lon, s.DLI AS DLI_value, s.Daylight_hours, s.DLI_gradient,
         CAST(coalesce(s.DLI > s.mean_dli, false) AS INTEGER) AS Above_Annual_Mean,
         CAST(coalesce(s.time = p.peak, false) AS INTEGER) AS Is_Peak_Month,
         CAST(coalesce(s.DLI >= 12, false) AS INTEGER) AS Suitable_Low,
         CAST(coalesce(s.DLI >= 20, false) AS INTEGER) AS Suitable_Mid,
         CAST(coalesce(s.DLI >= 30, false) AS INTEGER) AS Suitable_High,
         s.Daylight_hours * CAST(coalesce(s.DLI >= 20, false) AS INTEGER) AS Optimal_hours,
         s.mean_dli AS Mean_Annual_DLI, s.amplitude AS Annual_Amplitude, s.stab AS Radiation_Stability,
         CASE WHEN s.mean_dli > 20 AND s.stab < 0.20 THEN 'Bright_Stable'
              WHEN s.mean_dli > 20 AND s.stab >= 0.20 THEN 'Bright_Seasonal'
              WHEN s.mean_dli <= 12 AND s.stab < 0.30 THEN 'Moderate_Stable'
              ELSE 'Low_Unstable' END AS Solar_Regime
  FROM stats s LEFT JOIN peaks p USING (lat, lon)
)"""

SOLAR_FEATURES_SQL = f"WITH {_SOLAR_CTE}\nSELECT * FROM solar"

SOLAR_MAP_LAYERS_SQL = f"""WITH {_COARSE_CTE}
SELECT lat, lon, stddev_pop(DLI) AS dli_std, stddev_pop(DLI) / nullif(avg(DLI), 0) AS dli_cv,
       avg(DLI) AS dli_mean, max(DLI) - min(DLI) AS dli_amplitude,
       CAST(CASE WHEN avg(DLI) > 20 AND stddev_pop(DLI) / nullif(avg(DLI), 0) < 0.20 THEN 1
                 WHEN avg(DLI) > 20 AND stddev_pop(DLI) / nullif(avg(DLI), 0) >= 0.20 THEN 2
                 WHEN avg(DLI) <= 12 AND stddev_pop(DLI) / nullif(avg(DLI), 0) < 0.30 THEN 3
                 ELSE 4 END AS INTEGER) AS regime
FROM cube GROUP BY lat, lon"""

LIGHT_SUITABILITY_MAP_SQL = f"""WITH {_COARSE_CTE}
SELECT lat, lon, count(*) FILTER (WHERE DLI >= 12) AS low_months,
       count(*) FILTER (WHERE DLI >= 20) AS mid_months, count(*) FILTER (WHERE DLI >= 30) AS high_months
FROM cube GROUP BY lat, lon"""
