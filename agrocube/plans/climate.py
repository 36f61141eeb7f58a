"""Climate pipeline: hourly readings -> monthly means -> cleaned grid -> features.

Plan at scale: the box filter and column pruning reach the Parquet scan; the
current-version merge shuffles once by month and cell; the
monthly mean is partially aggregated before its (small) exchange; cleaning
and the per-cell statistics run on the monthly grid, which holds one row per
cell and month, with a single exchange by cell shared by every window column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.climate import (active_month, joint_suitability, kelvin_to_celsius,
                                 moisture_flags, monthly_gdd, thermal_flags)
from ..functions.coords import month_end
from ..operators.grid import DEFAULT_BOX, Box, resample_monthly, small_side, standardize_climate, subset_bbox
from ..operators.readings import READING_KEY, current_readings, dealt_by_cell
from ..operators.series import (anomaly, backfill, cell_amplitude, cell_cv, cell_mean, cell_std,
                                ordered_window, rolling_max_sum, step_gradient)
from ..session import table_dir
from ..sources.features import published_features
from ..sources.grids import read_climate_files, read_climate_hourly, table_path
from ..sources.sinks import stored

MONTHLY_MEASURES = ["Temp", "SoilTemp_L1", "SoilTemp_L2", "SWVL1", "SWVL2"]
GRADIENT_COLUMNS = ["Temp_Gradient", "SWVL1_Gradient", "SWVL2_Gradient"]
CLIMATE_FEATURE_COLUMNS = [
    "time", "lat", "lon",
    "Temp", "Temp_Gradient", "Temp_Anomaly", "Heat_Stress", "Cold_Stress", "Optimal_Temp_Flag",
    "SoilTemp_L1", "SoilTemp_L2", "SWVL1", "SWVL2", "SWVL1_Gradient", "SWVL2_Gradient",
    "SWVL1_Anomaly", "SWVL2_Anomaly", "Vertical_Moisture_Gradient", "Deep_Drought_Flag",
    "Optimal_Deep_Moisture_Flag", "Joint_Suitability_Flag",
    "GDD_Annual", "Active_GDD_Months", "SWVL2_Mean", "SWVL2_CV", "Deep_Drought_Persistence",
    "Temp_STD", "Temp_CV", "Temp_Amplitude", "SoilTemp_L1_STD", "SoilTemp_L1_CV",
    "SoilTemp_L2_STD", "SoilTemp_L2_CV",
]
CV_EPS = 1e-6


# --------------------------------------------------------------------------- builders

def monthly_means(hourly: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Monthly means per cell of the current readings inside ``box``.

    Every ensemble member counts as a reading alike. Temperatures are converted
    to degrees Celsius after the mean.
    """
    inside = subset_bbox(hourly, box, lat="latitude", lon="longitude").withColumn("month", month_end("valid_time"))
    # Dealt by month and cell, readings are shuffled once, and each cell's month leaves its task as one row.
    current = standardize_climate(current_readings(dealt_by_cell(inside), key=["month", "cell", *READING_KEY]))
    monthly = resample_monthly(current, ["t2m", "stl1", "stl2", "swvl1", "swvl2"])
    return monthly.select(
        "time", "lat", "lon",
        kelvin_to_celsius("t2m").alias("Temp"),
        kelvin_to_celsius("stl1").alias("SoilTemp_L1"),
        kelvin_to_celsius("stl2").alias("SoilTemp_L2"),
        F.col("swvl1").alias("SWVL1"),
        F.col("swvl2").alias("SWVL2"))


def _null_measures(measures: list[str]) -> F.Column:
    return reduce(lambda a, b: a + b, [F.col(m).isNull().cast("long") for m in measures])


def clean_grid(monthly: DataFrame, scope: str = "line",
               measures: list[str] = MONTHLY_MEASURES) -> tuple[DataFrame, DataFrame]:
    """Drop incomplete parts of the dense monthly grid.

    The dense grid is every distinct time x lat x lon; an absent row counts as
    missing in every measure. ``scope='line'`` drops each latitude holding any
    missing value; what remains has no gap, so no longitude is ever dropped.
    ``scope='cell'`` drops only the cells (lat, lon) with a missing value.

    The dense grid is never materialised: a line (or cell) is complete exactly
    when it has every expected row and no NULL measure. Counts per latitude,
    at most one row for each, decide which rows stay. Returns ``(kept_rows, dropped)``; ``dropped`` has (axis,
    coordinate, null_values) for lines, and (lat, lon, null_values) for the
    cells of the table that were dropped, where null_values counts the NULL
    measure values dropped (an absent row counting all of them); it is
    computed only when used.
    """
    width = F.lit(len(measures))
    g = monthly.withColumn("_nulls", _null_measures(measures))
    n_time = g.select(F.countDistinct("time")).scalar()
    rows = F.count(F.lit(1))
    if scope == "cell":
        cell = Window.partitionBy("lat", "lon")
        flagged = g.withColumn("_missing", F.sum("_nulls").over(cell) + width * (n_time - rows.over(cell)))
        kept = flagged.filter(F.col("_missing") == 0).drop("_nulls", "_missing")
        dropped = (flagged.filter(F.col("_missing") > 0).groupBy("lat", "lon")
                   .agg(F.first("_missing").cast("long").alias("null_values")))
        return kept, dropped
    if scope != "line":
        raise ValueError(f"unknown cleaning scope {scope!r}")

    # A latitude without a gap holds every longitude and month, so once the
    # others are gone no longitude can have a gap either.
    n_lon = g.select(F.countDistinct("lon")).scalar()
    lines = small_side(g.groupBy("lat").agg((F.sum("_nulls") + width * (n_time * n_lon - rows)).cast("long").alias("null_values")))
    kept = g.join(lines.filter("null_values = 0"), "lat", "left_semi").drop("_nulls")
    dropped = (lines.filter("null_values > 0")
               .select(F.lit("lat").alias("axis"), F.col("lat").alias("coordinate"), "null_values"))
    return kept, dropped


def climate_features(clean: DataFrame, by_year: bool = False) -> DataFrame:
    """The 33-column monthly climate feature table from a cleaned monthly grid.

    Gradients follow the cell's months in time order (NULL in the first);
    anomalies and the per-cell statistics are over all of the cell's months,
    or over each calendar year when ``by_year`` is set.
    """
    ordered = ordered_window()
    keys = ["lat", "lon"] + ([F.year("time")] if by_year else [])
    cell = Window.partitionBy(*keys)
    cell_ordered = cell.orderBy("time")
    t, m1, m2 = F.col("Temp"), F.col("SWVL1"), F.col("SWVL2")
    thermal = thermal_flags(t)
    moisture = moisture_flags(m2)
    step1 = clean.select(
        "time", "lat", "lon", "Temp", "SoilTemp_L1", "SoilTemp_L2", "SWVL1", "SWVL2",
        step_gradient(t, ordered).alias("Temp_Gradient"),
        anomaly(t, cell).alias("Temp_Anomaly"),
        *[v.alias(k) for k, v in thermal.items()],
        step_gradient(m1, ordered).alias("SWVL1_Gradient"),
        step_gradient(m2, ordered).alias("SWVL2_Gradient"),
        anomaly(m1, cell).alias("SWVL1_Anomaly"),
        anomaly(m2, cell).alias("SWVL2_Anomaly"),
        (m1 - m2).alias("Vertical_Moisture_Gradient"),
        *[v.alias(k) for k, v in moisture.items()],
        F.sum(monthly_gdd(t, "time")).over(cell).alias("GDD_Annual"),
        F.sum(active_month(t)).over(cell).cast("long").alias("Active_GDD_Months"),
        cell_mean(m2, cell).alias("SWVL2_Mean"),
        cell_cv(m2, CV_EPS, cell).alias("SWVL2_CV"),
        rolling_max_sum(moisture["Deep_Drought_Flag"], 2, cell_ordered).alias("_drought_pair"),
        cell_std(t, cell).alias("Temp_STD"),
        cell_cv(t, CV_EPS, cell).alias("Temp_CV"),
        cell_amplitude(t, cell).alias("Temp_Amplitude"),
        cell_std("SoilTemp_L1", cell).alias("SoilTemp_L1_STD"),
        cell_cv("SoilTemp_L1", CV_EPS, cell).alias("SoilTemp_L1_CV"),
        cell_std("SoilTemp_L2", cell).alias("SoilTemp_L2_STD"),
        cell_cv("SoilTemp_L2", CV_EPS, cell).alias("SoilTemp_L2_CV"),
    )
    step2 = step1.withColumns({
        "Joint_Suitability_Flag": joint_suitability("Optimal_Temp_Flag", "Optimal_Deep_Moisture_Flag"),
        "Deep_Drought_Persistence": F.max("_drought_pair").over(cell),
    })
    return step2.select(*CLIMATE_FEATURE_COLUMNS)


def backfill_gradients(features: DataFrame, columns: list[str] = GRADIENT_COLUMNS) -> DataFrame:
    """Fill NULL gradients with the cell's next non-null value of the same column."""
    return features.withColumns({c: backfill(c) for c in columns}).select(*features.columns)


def materialized_monthly(hourly: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Monthly means computed once and checkpointed to the shared folder.

    Cleaning refers to the monthly grid several times (axis sizes, line
    statistics, the kept rows); without this each reference would re-run the
    hourly merge and its full shuffle. The monthly grid holds one row per cell
    and month, so the checkpoint is small next to the hourly input.
    """
    return monthly_means(hourly, box).checkpoint()


def features_from_hourly(hourly: DataFrame, box: Box = DEFAULT_BOX, scope: str = "line",
                         by_year: bool = False) -> DataFrame:
    kept, _ = clean_grid(materialized_monthly(hourly, box), scope)
    return climate_features(kept, by_year=by_year)


def annual_gdd(monthly: DataFrame) -> DataFrame:
    """GDD per cell over all its months with a non-null Temp; 0 when none."""
    return (monthly.groupBy("lat", "lon")
            .agg(F.coalesce(F.sum(monthly_gdd("Temp", "time")), F.lit(0.0)).alias("GDD_Annual")))


def per_cell(features: DataFrame, *columns: str) -> DataFrame:
    """One row per cell with the named per-cell columns (repeated on every row)."""
    return features.groupBy("lat", "lon").agg(*[F.first(c).alias(c) for c in columns])


def extra_cell_stats(features: DataFrame) -> DataFrame:
    """Per-cell statistics the feature table leaves out."""
    m1 = F.col("SWVL1")
    return (features.groupBy("lat", "lon").agg(
        F.try_divide(F.stddev_pop(m1), F.avg(m1) + F.lit(CV_EPS)).alias("SWVL1_CV"),
        F.sum("Heat_Stress").cast("long").alias("Heat_Months"),
        F.sum("Cold_Stress").cast("long").alias("Cold_Months"),
        F.sum("Optimal_Deep_Moisture_Flag").cast("long").alias("Optimal_Moisture_Months"))
        .withColumns({"heat_ever": (F.col("Heat_Months") > 0).cast("int"),
                      "cold_ever": (F.col("Cold_Months") > 0).cast("int")}))


def map_layers(features: DataFrame) -> DataFrame:
    """Per-cell data behind the climate maps."""
    return (features.groupBy("lat", "lon")
            .agg(F.first("GDD_Annual").alias("GDD_Annual"), F.first("SWVL2_Mean").alias("SWVL2_Mean"),
                 F.max("Deep_Drought_Flag").cast("int").alias("drought_ever")))


# --------------------------------------------------------------------------- jobs

def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings: the monthly files in the folders that ``spark.agrocube.climate_files`` names, or climate_hourly.parquet."""
    folders = spark.conf.get("spark.agrocube.climate_files", None)
    return read_climate_files(spark, folders.split(",")) if folders else read_climate_hourly(spark, table_path(data_dir, "climate_hourly"))


def climate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published climate features where there are any, else built from the readings."""
    published = published_features(spark, "climate_features")
    return features_from_hourly(_hourly(spark, data_dir)) if published is None else published


def climate_hourly_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_readings(_hourly(spark, data_dir))


def climate_monthly_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_means(_hourly(spark, data_dir))


def annual_gdd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_gdd(monthly_means(_hourly(spark, data_dir)))


def climate_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the climate feature table and store it (33 columns, in order)."""
    features = features_from_hourly(_hourly(spark, data_dir))
    return stored(features, f"{table_dir(spark, 'climate_features')}/climate_features")


def climate_features_backfilled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_gradients(climate_table(spark, data_dir))


def climate_features_cell_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from_hourly(_hourly(spark, data_dir), scope="cell")


def climate_features_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from_hourly(_hourly(spark, data_dir), by_year=True)


def dropped_climate_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dropped = clean_grid(materialized_monthly(_hourly(spark, data_dir)))
    return dropped


def climate_extra_cell_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extra_cell_stats(climate_table(spark, data_dir))


def climate_map_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_layers(climate_table(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables, registered as views under their own
# names. They state what the builders above return and are used as test oracles.

_RAW_HOURLY_CTE = """raw_hourly AS (
  SELECT valid_time, latitude, longitude, number, expver, received_at,
         CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m,
         CASE WHEN isnan(stl1) THEN NULL ELSE stl1 END AS stl1,
         CASE WHEN isnan(stl2) THEN NULL ELSE stl2 END AS stl2,
         CASE WHEN isnan(swvl1) THEN NULL ELSE swvl1 END AS swvl1,
         CASE WHEN isnan(swvl2) THEN NULL ELSE swvl2 END AS swvl2
  FROM climate_hourly
), latest AS (
  SELECT *, max(received_at) OVER (PARTITION BY valid_time, latitude, longitude, number) AS _latest
  FROM raw_hourly
), current_readings AS (
  SELECT valid_time, latitude, longitude, number, max(expver) AS expver, max(received_at) AS received_at,
         avg(t2m) AS t2m, avg(stl1) AS stl1, avg(stl2) AS stl2, avg(swvl1) AS swvl1, avg(swvl2) AS swvl2
  FROM latest WHERE received_at = _latest
  GROUP BY valid_time, latitude, longitude, number
)"""

CLIMATE_HOURLY_CURRENT_SQL = f"WITH {_RAW_HOURLY_CTE}\nSELECT * FROM current_readings"

_MONTHLY_CTE = _RAW_HOURLY_CTE + """, monthly AS (
  SELECT CAST(last_day(valid_time) AS TIMESTAMP) AS time, latitude AS lat, longitude AS lon,
         avg(t2m) - 273.15 AS Temp, avg(stl1) - 273.15 AS SoilTemp_L1, avg(stl2) - 273.15 AS SoilTemp_L2,
         avg(swvl1) AS SWVL1, avg(swvl2) AS SWVL2
  FROM current_readings
  WHERE latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15
  GROUP BY ALL
)"""

CLIMATE_MONTHLY_MEANS_SQL = f"WITH {_MONTHLY_CTE}\nSELECT * FROM monthly"

ANNUAL_GDD_SQL = f"""WITH {_MONTHLY_CTE}
SELECT lat, lon,
       coalesce(sum(CASE WHEN Temp > 10 THEN (Temp - 10) * dayofmonth(last_day(time))
                         WHEN Temp IS NOT NULL THEN 0.0 END), 0.0) AS GDD_Annual
FROM monthly GROUP BY lat, lon"""

_DENSE_BASE_CTE = _MONTHLY_CTE + """, dense AS (
  SELECT t.time, a.lat, o.lon, m.Temp, m.SoilTemp_L1, m.SoilTemp_L2, m.SWVL1, m.SWVL2,
         (CASE WHEN m.Temp IS NULL THEN 1 ELSE 0 END + CASE WHEN m.SoilTemp_L1 IS NULL THEN 1 ELSE 0 END
          + CASE WHEN m.SoilTemp_L2 IS NULL THEN 1 ELSE 0 END + CASE WHEN m.SWVL1 IS NULL THEN 1 ELSE 0 END
          + CASE WHEN m.SWVL2 IS NULL THEN 1 ELSE 0 END) AS nulls
  FROM (SELECT DISTINCT time FROM monthly) t
  CROSS JOIN (SELECT DISTINCT lat FROM monthly) a
  CROSS JOIN (SELECT DISTINCT lon FROM monthly) o
  LEFT JOIN monthly m ON m.time = t.time AND m.lat = a.lat AND m.lon = o.lon
"""

_LINE_CLEAN_CTE = """), bad_lat AS (
  SELECT lat, sum(nulls) AS null_values FROM dense GROUP BY lat HAVING sum(nulls) > 0
), rest AS (
  SELECT * FROM dense WHERE lat NOT IN (SELECT lat FROM bad_lat)
), bad_lon AS (
  SELECT lon, sum(nulls) AS null_values FROM rest GROUP BY lon HAVING sum(nulls) > 0
), clean AS (
  SELECT * FROM rest WHERE lon NOT IN (SELECT lon FROM bad_lon)
)"""

_CELL_CLEAN_CTE = """), bad_cell AS (
  SELECT lat, lon FROM dense GROUP BY lat, lon HAVING sum(nulls) > 0
), clean AS (
  SELECT d.* FROM dense d ANTI JOIN bad_cell b ON d.lat = b.lat AND d.lon = b.lon
)"""

_DENSE_CTE = _DENSE_BASE_CTE + _LINE_CLEAN_CTE


DROPPED_CLIMATE_LINES_SQL = f"""WITH {_DENSE_CTE}
SELECT 'lat' AS axis, lat AS coordinate, CAST(null_values AS BIGINT) AS null_values FROM bad_lat
UNION ALL
SELECT 'lon', lon, CAST(null_values AS BIGINT) FROM bad_lon"""

_FEATURE_STEPS = """, step1 AS (
  SELECT time, lat, lon, Temp,
         Temp - lag(Temp) OVER w AS Temp_Gradient,
         Temp - avg(Temp) OVER c AS Temp_Anomaly,
         CAST(CASE WHEN Temp > 35 THEN 1 ELSE 0 END AS INTEGER) AS Heat_Stress,
         CAST(CASE WHEN Temp < 5 THEN 1 ELSE 0 END AS INTEGER) AS Cold_Stress,
         CAST(CASE WHEN Temp BETWEEN 18 AND 30 THEN 1 ELSE 0 END AS INTEGER) AS Optimal_Temp_Flag,
         SoilTemp_L1, SoilTemp_L2, SWVL1, SWVL2,
         SWVL1 - lag(SWVL1) OVER w AS SWVL1_Gradient,
         SWVL2 - lag(SWVL2) OVER w AS SWVL2_Gradient,
         SWVL1 - avg(SWVL1) OVER c AS SWVL1_Anomaly,
         SWVL2 - avg(SWVL2) OVER c AS SWVL2_Anomaly,
         SWVL1 - SWVL2 AS Vertical_Moisture_Gradient,
         CAST(CASE WHEN SWVL2 < 0.15 THEN 1 ELSE 0 END AS INTEGER) AS Deep_Drought_Flag,
         CAST(CASE WHEN SWVL2 BETWEEN 0.20 AND 0.40 THEN 1 ELSE 0 END AS INTEGER) AS Optimal_Deep_Moisture_Flag,
         sum(CASE WHEN Temp > 10 THEN (Temp - 10) * dayofmonth(last_day(time)) ELSE 0.0 END) OVER c AS GDD_Annual,
         CAST(sum(CASE WHEN Temp > 10 THEN 1 ELSE 0 END) OVER c AS BIGINT) AS Active_GDD_Months,
         avg(SWVL2) OVER c AS SWVL2_Mean,
         stddev_pop(SWVL2) OVER c / nullif(avg(SWVL2) OVER c + 0.000001, 0) AS SWVL2_CV,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2
              THEN CAST(sum(CASE WHEN SWVL2 < 0.15 THEN 1 ELSE 0 END)
                        OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS drought_pair,
         stddev_pop(Temp) OVER c AS Temp_STD,
         stddev_pop(Temp) OVER c / nullif(avg(Temp) OVER c + 0.000001, 0) AS Temp_CV,
         max(Temp) OVER c - min(Temp) OVER c AS Temp_Amplitude,
         stddev_pop(SoilTemp_L1) OVER c AS SoilTemp_L1_STD,
         stddev_pop(SoilTemp_L1) OVER c / nullif(avg(SoilTemp_L1) OVER c + 0.000001, 0) AS SoilTemp_L1_CV,
         stddev_pop(SoilTemp_L2) OVER c AS SoilTemp_L2_STD,
         stddev_pop(SoilTemp_L2) OVER c / nullif(avg(SoilTemp_L2) OVER c + 0.000001, 0) AS SoilTemp_L2_CV
  FROM clean
  WINDOW w AS (PARTITION BY lat, lon ORDER BY time), c AS (PARTITION BY lat, lon)
), features AS (
  SELECT time, lat, lon, Temp, Temp_Gradient, Temp_Anomaly, Heat_Stress, Cold_Stress, Optimal_Temp_Flag,
         SoilTemp_L1, SoilTemp_L2, SWVL1, SWVL2, SWVL1_Gradient, SWVL2_Gradient, SWVL1_Anomaly, SWVL2_Anomaly,
         Vertical_Moisture_Gradient, Deep_Drought_Flag, Optimal_Deep_Moisture_Flag,
         CAST(Optimal_Temp_Flag * Optimal_Deep_Moisture_Flag AS INTEGER) AS Joint_Suitability_Flag,
         GDD_Annual, Active_GDD_Months, SWVL2_Mean, SWVL2_CV,
         max(drought_pair) OVER (PARTITION BY lat, lon) AS Deep_Drought_Persistence,
         Temp_STD, Temp_CV, Temp_Amplitude, SoilTemp_L1_STD, SoilTemp_L1_CV, SoilTemp_L2_STD, SoilTemp_L2_CV
  FROM step1
)"""

_FEATURES_CTE = _DENSE_CTE + _FEATURE_STEPS
_CELL_SCOPE_CTE = _DENSE_BASE_CTE + _CELL_CLEAN_CTE + _FEATURE_STEPS

CLIMATE_FEATURES_SQL = f"WITH {_FEATURES_CTE}\nSELECT * FROM features"
CLIMATE_FEATURES_CELL_SCOPE_SQL = f"WITH {_CELL_SCOPE_CTE}\nSELECT * FROM features"

_BACKFILLED_CTE = _FEATURES_CTE + """, backfilled AS (
  SELECT * REPLACE (
    coalesce(Temp_Gradient, first_value(Temp_Gradient IGNORE NULLS) OVER f) AS Temp_Gradient,
    coalesce(SWVL1_Gradient, first_value(SWVL1_Gradient IGNORE NULLS) OVER f) AS SWVL1_Gradient,
    coalesce(SWVL2_Gradient, first_value(SWVL2_Gradient IGNORE NULLS) OVER f) AS SWVL2_Gradient)
  FROM features
  WINDOW f AS (PARTITION BY lat, lon ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""

CLIMATE_FEATURES_BACKFILLED_SQL = f"WITH {_BACKFILLED_CTE}\nSELECT * FROM backfilled"

CLIMATE_EXTRA_CELL_STATS_SQL = f"""WITH {_FEATURES_CTE}
SELECT lat, lon,
       stddev_pop(SWVL1) / nullif(avg(SWVL1) + 0.000001, 0) AS SWVL1_CV,
       CAST(sum(Heat_Stress) AS BIGINT) AS Heat_Months, CAST(sum(Cold_Stress) AS BIGINT) AS Cold_Months,
       CAST(sum(Optimal_Deep_Moisture_Flag) AS BIGINT) AS Optimal_Moisture_Months,
       CAST(sum(Heat_Stress) > 0 AS INTEGER) AS heat_ever, CAST(sum(Cold_Stress) > 0 AS INTEGER) AS cold_ever
FROM features GROUP BY lat, lon"""

CLIMATE_MAP_LAYERS_SQL = f"""WITH {_FEATURES_CTE}
SELECT lat, lon, any_value(GDD_Annual) AS GDD_Annual, any_value(SWVL2_Mean) AS SWVL2_Mean,
       CAST(max(Deep_Drought_Flag) AS INTEGER) AS drought_ever
FROM features GROUP BY lat, lon"""
