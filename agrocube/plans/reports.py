"""Reports over the solar and climate grids, each a small DataFrame.

Per-cell reports group the feature tables by cell (partial aggregation before
a small exchange); regional curves group by time step. Reports that pick
steps by position rank only the distinct time steps. A "cell" counts once,
whatever its number of months: per-cell values are taken once per cell before
any regional statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.audit import null_audit
from ..operators.grid import step_index
from . import climate as climate_plan
from . import solar as solar_plan
from .climate import backfill_gradients, climate_table
from .solar import daylength_table, dli_cube, dli_grid, light_month_counts, solar_table


def _earliest_by(value: F.Column, time: str = "time", largest: bool = True) -> F.Column:
    """Time of the largest (or smallest) non-null value, the earliest on ties."""
    key = F.struct((-value if largest else value).alias("v"), F.col(time).alias("t"))
    return F.min_by(F.col(time), F.when(value.isNotNull(), key))


def _pct(part: F.Column, whole: F.Column) -> F.Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


# --------------------------------------------------------------------------- solar builders

def regional_curve(grid: DataFrame, value: str, name: str) -> DataFrame:
    """Plain spatial mean per time step, not weighted by area."""
    return grid.groupBy("time").agg(F.avg(value).alias(name))


def step_means(grid: DataFrame, value: str, steps=(0, 6)) -> DataFrame:
    """Mean of ``value`` at the given 0-based time positions, as one row."""
    g = step_index(grid)
    return g.agg(*[F.avg(F.when(F.col("_step") == s, F.col(value))).alias(f"_step{s}") for s in steps])


def dli_summary(coarse: DataFrame) -> DataFrame:
    m = step_means(dli_grid(coarse), "DLI")
    return m.select(F.col("_step0").alias("jan_mean_dli"), F.col("_step6").alias("jul_mean_dli"))


def radiation_seasonality(curve: DataFrame) -> DataFrame:
    v = F.col("mean_dli")
    return curve.agg(_earliest_by(v).alias("brightest_month"),
                     _earliest_by(v, largest=False).alias("darkest_month"),
                     (F.max(v) - F.min(v)).alias("light_range"))


def seasonal_curve_summary(curve: DataFrame) -> DataFrame:
    # The curve has one row per time step, so this window is over a handful of rows.
    change = F.col("mean_dli") - F.lag("mean_dli").over(Window.orderBy("time"))
    return (curve.withColumns({"_change": change, "_mean": F.avg("mean_dli").over(Window.partitionBy())})
            .agg(F.max("_change").alias("max_rise"), F.min("_change").alias("max_decline"),
                 F.count_if(F.col("mean_dli") > F.col("_mean")).alias("season_months")))


def peak_structure(curve: DataFrame, fraction: float = 0.5) -> DataFrame:
    # The curve has one row per time step; the whole-curve window is small.
    peak = F.max("mean_dli").over(Window.partitionBy())
    return (curve.withColumn("_peak", peak)
            .agg(F.max("mean_dli").alias("peak_dli"),
                 F.count_if(F.col("mean_dli") >= F.lit(fraction) * F.col("_peak")).alias("months_above_half")))


def light_suitability_summary(cube: DataFrame) -> DataFrame:
    counts = light_month_counts(cube)
    return counts.agg(*[F.bround(F.avg(c), 0).cast("long").alias(c)
                        for c in ("low_months", "mid_months", "high_months")])


def solar_ranges(features: DataFrame) -> DataFrame:
    cells = features.groupBy("lat", "lon").agg(F.first("Mean_Annual_DLI").alias("m"),
                                               F.first("Radiation_Stability").alias("s"))
    return cells.agg(F.min("m").alias("mean_dli_min"), F.max("m").alias("mean_dli_max"),
                     F.min("s").alias("stability_min"), F.max("s").alias("stability_max"))


def photoperiod_profile(coarse: DataFrame) -> DataFrame:
    h = F.col("Daylight_hours")
    return (daylength_table(coarse).groupBy("lat")
            .agg(F.avg(h).alias("mean_daylight"), F.max(h).alias("max_daylight"),
                 F.min(h).alias("min_daylight"), _earliest_by(h).alias("peak_time")))


def photoperiod_summary(profile: DataFrame) -> DataFrame:
    first_lat = F.min_by(F.col("peak_time"), F.col("lat"))
    return profile.agg(F.avg("mean_daylight").alias("mean_daylight"),
                       F.max("max_daylight").alias("longest_daylight"),
                       F.min("min_daylight").alias("shortest_daylight"),
                       F.date_format(first_lat, "yyyy-MM").alias("peak_month"))


def grid_profile(grid: DataFrame, stage: str) -> DataFrame:
    return grid.agg(F.lit(stage).alias("stage"),
                    F.countDistinct("time").alias("time_steps"), F.countDistinct("lat").alias("latitudes"),
                    F.countDistinct("lon").alias("longitudes"), F.countDistinct("lat", "lon").alias("cells"),
                    F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
                    F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))


def solar_preview(features: DataFrame, n: int = 5) -> DataFrame:
    return features.orderBy("time", "lat", "lon").limit(n)


# --------------------------------------------------------------------------- climate builders

def _cells(features: DataFrame) -> DataFrame:
    return features.groupBy("lat", "lon")


def climate_grid_profile(features: DataFrame) -> DataFrame:
    return (features.agg(F.countDistinct("time").alias("time_steps"),
                         F.countDistinct("lat").alias("latitudes"),
                         F.countDistinct("lon").alias("longitudes"))
            .withColumn("total_cells", F.col("latitudes") * F.col("longitudes")))


def temperature_regime(features: DataFrame) -> DataFrame:
    g = step_index(features)
    t = F.col("Temp")
    return g.agg(F.avg(F.when(F.col("_step") == 0, t)).alias("jan_temp"),
                 F.avg(F.when(F.col("_step") == 6, t)).alias("jul_temp"),
                 F.avg(t).alias("annual_mean_temp"))


def growing_season_summary(features: DataFrame) -> DataFrame:
    cells = _cells(features).agg(F.first("GDD_Annual").alias("g"), F.first("Active_GDD_Months").alias("a"))
    return cells.agg(F.avg("g").alias("gdd_mean"), F.min("g").alias("gdd_min"), F.max("g").alias("gdd_max"),
                     F.avg("a").alias("active_months_mean"))


def seasonal_transitions(features: DataFrame) -> DataFrame:
    return features.agg(F.max("Temp_Gradient").alias("max_warming"), F.min("Temp_Gradient").alias("max_cooling"))


def stress_summary(features: DataFrame, flag: str) -> DataFrame:
    cells = _cells(features).agg(F.sum(flag).alias("months"))
    return cells.agg(F.count_if(F.col("months") > 0).alias("cells_ever"),
                     _pct(F.count_if(F.col("months") > 0), F.count("*")).alias("percent_ever"),
                     F.avg("months").cast("double").alias("mean_months"))


def soil_moisture_summary(features: DataFrame) -> DataFrame:
    cells = _cells(features).agg(F.first("SWVL2_Mean").alias("m"))
    return cells.agg((F.avg("m") * 100).alias("moisture_mean_pct"), (F.min("m") * 100).alias("moisture_min_pct"),
                     (F.max("m") * 100).alias("moisture_max_pct"))


def drought_summary(features: DataFrame) -> DataFrame:
    cells = _cells(features).agg(F.max("Deep_Drought_Flag").alias("d"),
                                 F.first("Deep_Drought_Persistence").alias("p"))
    n = F.count("*")
    return cells.agg(F.count_if(F.col("d") == 1).alias("drought_cells"),
                     _pct(F.count_if(F.col("d") == 1), n).alias("drought_pct"),
                     F.count_if(F.col("p") >= 2).alias("persistent_cells"),
                     _pct(F.count_if(F.col("p") >= 2), n).alias("persistent_pct"))


def soil_temperature_summary(features: DataFrame) -> DataFrame:
    cells = _cells(features).agg(F.sum("SoilTemp_L2").alias("_sum"), F.count("SoilTemp_L2").alias("_n"),
                                 F.first("SoilTemp_L2_STD").alias("s"))
    return cells.agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("soil_temp_mean"),
                     F.avg("s").alias("soil_temp_std_mean"))


def climate_stability_summary(features: DataFrame) -> DataFrame:
    cells = _cells(features).agg(F.first("Temp_CV").alias("t"), F.first("SWVL2_CV").alias("m"))
    return cells.agg(F.avg("t").alias("temp_cv_mean"), F.avg("m").alias("moisture_cv_mean"))


# --------------------------------------------------------------------------- jobs

def _coarse(spark, data_dir):
    return solar_plan._coarse(spark, data_dir)


def _cube(spark, data_dir):
    return dli_cube(_coarse(spark, data_dir))


def _curve(spark, data_dir):
    return regional_curve(_cube(spark, data_dir), "DLI", "mean_dli")


def dli_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dli_summary(_coarse(spark, data_dir))


def dli_regional_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curve(spark, data_dir)


def radiation_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return radiation_seasonality(_curve(spark, data_dir))


def seasonal_curve_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_curve_summary(_curve(spark, data_dir))


def peak_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_structure(_curve(spark, data_dir))


def light_suitability_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return light_suitability_summary(_cube(spark, data_dir))


def solar_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return solar_ranges(solar_table(spark, data_dir))


def photoperiod_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return photoperiod_profile(_coarse(spark, data_dir))


def photoperiod_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return photoperiod_summary(photoperiod_profile(_coarse(spark, data_dir)))


def solar_grid_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    coarse = _coarse(spark, data_dir)
    return grid_profile(coarse, "regridded").unionByName(grid_profile(dli_cube(coarse), "cropped"))


def solar_null_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_audit(solar_table(spark, data_dir))


def solar_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return solar_preview(solar_table(spark, data_dir))


def climate_grid_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_grid_profile(climate_table(spark, data_dir))


def temperature_regime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_regime(climate_table(spark, data_dir))


def growing_season_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growing_season_summary(climate_table(spark, data_dir))


def seasonal_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_transitions(climate_table(spark, data_dir))


def heat_stress_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stress_summary(climate_table(spark, data_dir), "Heat_Stress")


def cold_stress_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stress_summary(climate_table(spark, data_dir), "Cold_Stress")


def soil_moisture_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return soil_moisture_summary(climate_table(spark, data_dir))


def drought_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drought_summary(climate_table(spark, data_dir))


def soil_temperature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return soil_temperature_summary(climate_table(spark, data_dir))


def climate_stability_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_stability_summary(climate_table(spark, data_dir))


def temperature_regional_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_curve(climate_table(spark, data_dir), "Temp", "mean_temp")


def climate_null_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_audit(backfill_gradients(climate_table(spark, data_dir)))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables; used as test oracles.

_S = solar_plan._SOLAR_CTE
_C = climate_plan._FEATURES_CTE
_CURVE = _S + ", curve AS (SELECT time, avg(DLI) AS mean_dli FROM cube GROUP BY time)"

DLI_SUMMARY_SQL = f"""WITH {_S}, steps AS (SELECT time, row_number() OVER (ORDER BY time) - 1 AS step
                                FROM (SELECT DISTINCT time FROM dli))
SELECT avg(DLI) FILTER (WHERE step = 0) AS jan_mean_dli, avg(DLI) FILTER (WHERE step = 6) AS jul_mean_dli
FROM dli JOIN steps USING (time)"""

DLI_REGIONAL_CURVE_SQL = f"WITH {_CURVE}\nSELECT * FROM curve"

RADIATION_SEASONALITY_SQL = f"""WITH {_CURVE}
SELECT (SELECT time FROM curve WHERE mean_dli IS NOT NULL ORDER BY mean_dli DESC, time LIMIT 1) AS brightest_month,
       (SELECT time FROM curve WHERE mean_dli IS NOT NULL ORDER BY mean_dli, time LIMIT 1) AS darkest_month,
       (SELECT max(mean_dli) - min(mean_dli) FROM curve) AS light_range"""

SEASONAL_CURVE_SUMMARY_SQL = f"""WITH {_CURVE}, ch AS (
  SELECT mean_dli, mean_dli - lag(mean_dli) OVER (ORDER BY time) AS change FROM curve)
SELECT max(change) AS max_rise, min(change) AS max_decline,
       count(*) FILTER (WHERE mean_dli > (SELECT avg(mean_dli) FROM curve)) AS season_months FROM ch"""

PEAK_STRUCTURE_SQL = f"""WITH {_CURVE}
SELECT max(mean_dli) AS peak_dli,
       count(*) FILTER (WHERE mean_dli >= 0.5 * (SELECT max(mean_dli) FROM curve)) AS months_above_half FROM curve"""

LIGHT_SUITABILITY_SUMMARY_SQL = f"""WITH {_S}, counts AS (
  SELECT lat, lon, count(*) FILTER (WHERE DLI >= 12) AS l, count(*) FILTER (WHERE DLI >= 20) AS m,
         count(*) FILTER (WHERE DLI >= 30) AS h FROM cube GROUP BY lat, lon)
SELECT CAST(round_even(avg(l), 0) AS BIGINT) AS low_months, CAST(round_even(avg(m), 0) AS BIGINT) AS mid_months,
       CAST(round_even(avg(h), 0) AS BIGINT) AS high_months FROM counts"""

SOLAR_RANGES_SQL = f"""WITH {_S}, cells AS (
  SELECT DISTINCT lat, lon, Mean_Annual_DLI AS m, Radiation_Stability AS s FROM solar)
SELECT min(m) AS mean_dli_min, max(m) AS mean_dli_max, min(s) AS stability_min, max(s) AS stability_max FROM cells"""

_PROFILE = _S + """, profile AS (
  SELECT lat, avg(Daylight_hours) AS mean_daylight, max(Daylight_hours) AS max_daylight,
         min(Daylight_hours) AS min_daylight, arg_min(time, (-Daylight_hours, time)) AS peak_time
  FROM daylength GROUP BY lat)"""

PHOTOPERIOD_PROFILE_SQL = f"WITH {_PROFILE}\nSELECT * FROM profile"

PHOTOPERIOD_SUMMARY_SQL = f"""WITH {_PROFILE}
SELECT avg(mean_daylight) AS mean_daylight, max(max_daylight) AS longest_daylight,
       min(min_daylight) AS shortest_daylight, strftime(arg_min(peak_time, lat), '%Y-%m') AS peak_month
FROM profile"""

SOLAR_GRID_PROFILE_SQL = f"""WITH {_S}
SELECT 'regridded' AS stage, count(DISTINCT time) AS time_steps, count(DISTINCT lat) AS latitudes,
       count(DISTINCT lon) AS longitudes, count(DISTINCT (lat, lon)) AS cells, min(lat) AS lat_min,
       max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max FROM coarse
UNION ALL
SELECT 'cropped', count(DISTINCT time), count(DISTINCT lat), count(DISTINCT lon), count(DISTINCT (lat, lon)),
       min(lat), max(lat), min(lon), max(lon) FROM cube"""

SOLAR_NULL_AUDIT_SQL = f"WITH {_S}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM solar"
    for i, c in enumerate(solar_plan.SOLAR_FEATURE_COLUMNS))

SOLAR_PREVIEW_SQL = f"WITH {_S}\nSELECT * FROM solar ORDER BY time, lat, lon LIMIT 5"

CLIMATE_GRID_PROFILE_SQL = f"""WITH {_C}
SELECT count(DISTINCT time) AS time_steps, count(DISTINCT lat) AS latitudes, count(DISTINCT lon) AS longitudes,
       count(DISTINCT lat) * count(DISTINCT lon) AS total_cells FROM features"""

TEMPERATURE_REGIME_SQL = f"""WITH {_C}, steps AS (
  SELECT time, row_number() OVER (ORDER BY time) - 1 AS step FROM (SELECT DISTINCT time FROM features))
SELECT avg(Temp) FILTER (WHERE step = 0) AS jan_temp, avg(Temp) FILTER (WHERE step = 6) AS jul_temp,
       avg(Temp) AS annual_mean_temp FROM features JOIN steps USING (time)"""

_CELLS = _C + """, cells AS (
  SELECT lat, lon, any_value(GDD_Annual) AS gdd, any_value(Active_GDD_Months) AS active,
         sum(Heat_Stress) AS heat, sum(Cold_Stress) AS cold, any_value(SWVL2_Mean) AS m2,
         max(Deep_Drought_Flag) AS drought, any_value(Deep_Drought_Persistence) AS persist,
         any_value(SoilTemp_L2_STD) AS l2std, any_value(Temp_CV) AS tcv, any_value(SWVL2_CV) AS mcv
  FROM features GROUP BY lat, lon)"""

GROWING_SEASON_SUMMARY_SQL = f"""WITH {_CELLS}
SELECT avg(gdd) AS gdd_mean, min(gdd) AS gdd_min, max(gdd) AS gdd_max, avg(active) AS active_months_mean FROM cells"""

SEASONAL_TRANSITIONS_SQL = f"""WITH {_C}
SELECT max(Temp_Gradient) AS max_warming, min(Temp_Gradient) AS max_cooling FROM features"""


def _stress_sql(col: str) -> str:
    return f"""WITH {_CELLS}
SELECT count(*) FILTER (WHERE {col} > 0) AS cells_ever,
       100.0 * count(*) FILTER (WHERE {col} > 0) / nullif(count(*), 0) AS percent_ever,
       CAST(avg({col}) AS DOUBLE) AS mean_months FROM cells"""


HEAT_STRESS_SUMMARY_SQL = _stress_sql("heat")
COLD_STRESS_SUMMARY_SQL = _stress_sql("cold")

SOIL_MOISTURE_SUMMARY_SQL = f"""WITH {_CELLS}
SELECT avg(m2) * 100 AS moisture_mean_pct, min(m2) * 100 AS moisture_min_pct, max(m2) * 100 AS moisture_max_pct
FROM cells"""

DROUGHT_SUMMARY_SQL = f"""WITH {_CELLS}
SELECT count(*) FILTER (WHERE drought = 1) AS drought_cells,
       100.0 * count(*) FILTER (WHERE drought = 1) / nullif(count(*), 0) AS drought_pct,
       count(*) FILTER (WHERE persist >= 2) AS persistent_cells,
       100.0 * count(*) FILTER (WHERE persist >= 2) / nullif(count(*), 0) AS persistent_pct FROM cells"""

SOIL_TEMPERATURE_SUMMARY_SQL = f"""WITH {_CELLS}
SELECT (SELECT avg(SoilTemp_L2) FROM features) AS soil_temp_mean, avg(l2std) AS soil_temp_std_mean FROM cells"""

CLIMATE_STABILITY_SUMMARY_SQL = f"""WITH {_CELLS}
SELECT avg(tcv) AS temp_cv_mean, avg(mcv) AS moisture_cv_mean FROM cells"""

TEMPERATURE_REGIONAL_CURVE_SQL = f"""WITH {_C}
SELECT time, avg(Temp) AS mean_temp FROM features GROUP BY time"""

CLIMATE_NULL_AUDIT_SQL = f"WITH {climate_plan._BACKFILLED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM backfilled"
    for i, c in enumerate(climate_plan.CLIMATE_FEATURE_COLUMNS))
