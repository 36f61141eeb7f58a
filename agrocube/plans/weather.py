"""Reports on the hourly readings of single cells: weather before field visits, and frosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.climate import kelvin_to_celsius
from ..functions.coords import half_up_cell, month_start
from ..operators.grid import DEFAULT_BOX, Box, subset_bbox
from ..operators.readings import READING_KEY, current_readings, dealt_by_day
from ..sources.grids import read_crop_survey, table_path
from . import climate as climate_plan

DAYS_BEFORE = 60
# Days whose figures are also added up, so that a long period takes few rows.
SPAN = 8
FREEZING_K = 273.15
_CELL = ["lat", "lon"]


# --------------------------------------------------------------------------- weather before visits

def _combined() -> list[Column]:
    """Aggregates that add up partial figures of readings."""
    return [F.sum("readings").alias("readings"), F.sum("temps").alias("temps"), F.sum("temp_sum").alias("temp_sum"),
            F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max"),
            F.sum("moistures").alias("moistures"), F.sum("moisture_sum").alias("moisture_sum")]


def weather_before(survey: DataFrame, readings: DataFrame, days: int = DAYS_BEFORE) -> DataFrame:
    """The weather of the ``days`` before each visit, to the exact time: one row per ``survey_id``.

    ``readings`` holds current hourly readings. They are first added up per place and
    hour, however many members a place has, then per day and per ``SPAN`` days. A visit takes
    the whole days of its period from these figures; only its first and last day are matched by the hour.
    Periods thus never meet single readings, and the days of a busy cell go to different tasks.
    The periods have many more rows than their table's size suggests, so their joins are never broadcast.
    """
    if "part" not in readings.columns:
        readings = dealt_by_day(readings.withColumn("day", F.to_date("valid_time")))
    place = ["day", "part", "latitude", "longitude"]
    cell = [half_up_cell("latitude").alias("lat"), half_up_cell("longitude").alias("lon")]
    by_hour = readings.groupBy(*place, "valid_time").agg(
        F.count("*").alias("readings"), F.count("t2m").alias("temps"), F.sum("t2m").alias("temp_sum"),
        F.min("t2m").alias("temp_min"), F.max("t2m").alias("temp_max"),
        F.count("swvl2").alias("moistures"), F.sum("swvl2").alias("moisture_sum"))
    hourly = by_hour.select(*cell, "*").drop("part", "latitude", "longitude")
    daily = by_hour.groupBy(*place).agg(*_combined()).select(*cell, F.unix_date("day").alias("start"), F.lit(1).alias("size"), "*").drop(*place)
    spans = (daily.groupBy(*_CELL, (F.col("start") - F.pmod("start", F.lit(SPAN))).alias("start"), F.lit(SPAN).alias("size"))
             .agg(*_combined()))

    located = ~(F.isnan("lat") | F.isnan("lon"))
    visits = survey.dropDuplicates(["survey_id"]).select(
        "survey_id", "surveyed_at", *[F.when(located, half_up_cell(c)).alias(c) for c in _CELL])
    until = F.col("surveyed_at")
    since = until - F.expr(f"INTERVAL {int(days)} DAY")
    periods = visits.where("lat IS NOT NULL AND lon IS NOT NULL").select(*_CELL, "surveyed_at").distinct()
    first, end = F.unix_date(F.to_date(since)) + 1, F.unix_date(F.to_date(until))
    in_span = lambda day: (day >= F.ceil(first / SPAN) * SPAN) & (day < F.floor(end / SPAN) * SPAN)
    wanted = F.filter(F.when(first < end, F.sequence(first, end - 1)), lambda day: ~in_span(day) | (F.pmod(day, F.lit(SPAN)) == 0))
    sized = F.transform(wanted, lambda day: F.struct(day.alias("start"), F.when(in_span(day), SPAN).otherwise(1).alias("size")))
    whole = (periods.select("*", F.inline(sized)).join(daily.unionByName(spans).hint("merge"), [*_CELL, "start", "size"])
             .drop("start", "size"))
    ends = (periods.withColumn("day", F.explode(F.array_distinct(F.array(F.to_date(since), F.to_date(until)))))
            .join(hourly.hint("merge"), [*_CELL, "day"]).where((F.col("valid_time") >= since) & (F.col("valid_time") < until)))
    weather = whole.unionByName(ends.drop("day", "valid_time")).groupBy(*_CELL, "surveyed_at").agg(*_combined())
    mean = lambda total, count: F.try_divide(F.col(total), F.col(count))
    return visits.join(weather, [*_CELL, "surveyed_at"], "left").select(
        "survey_id", F.coalesce("readings", F.lit(0)).alias("readings"),
        kelvin_to_celsius(mean("temp_sum", "temps")).alias("temp_mean"), kelvin_to_celsius("temp_min").alias("temp_min"),
        kelvin_to_celsius("temp_max").alias("temp_max"), mean("moisture_sum", "moistures").alias("moisture_mean"))


def survey_weather_before_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather of the 60 days before each crop survey record."""
    survey = read_crop_survey(spark, table_path(data_dir, "crop_survey"))
    hourly = dealt_by_day(climate_plan._hourly(spark, data_dir).withColumn("day", F.to_date("valid_time")))
    return weather_before(survey, current_readings(hourly, key=["day", "part", *READING_KEY]))


# --------------------------------------------------------------------------- frosts

def cell_temperatures(hourly: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """``lat, lon, valid_time, t2m``: one temperature (K) per cell and time, the mean of its current readings."""
    current = current_readings(subset_bbox(hourly, box, lat="latitude", lon="longitude"), measures=["t2m"])
    return (current.groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "valid_time")
            .agg(F.avg("t2m").alias("t2m")).where("t2m IS NOT NULL"))


def frost_spells(temperatures: DataFrame, limit: float = FREEZING_K) -> DataFrame:
    """Every unbroken series of temperatures below ``limit`` of a cell.

    Freezing times with the same number of warmer times before them are one spell.
    Warmer times are counted within each month and carried on over a cell's months, so a
    long record is spread over many tasks and a spell may cross any number of months.
    """
    month, frozen = month_start("valid_time"), F.col("t2m") < limit
    so_far = Window.partitionBy(*_CELL, "month").orderBy("valid_time").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*_CELL).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = temperatures.groupBy(*_CELL, month.alias("month")).agg(F.count_if(~frozen).alias("warm"))
    before = months.select(*_CELL, "month", F.coalesce(F.sum("warm").over(earlier), F.lit(0)).alias("before"))
    counted = (temperatures.withColumn("month", month).withColumn("warm", F.sum((~frozen).cast("long")).over(so_far)).where(frozen)
               .groupBy(*_CELL, "month", "warm").agg(
                   F.min("valid_time").alias("started_at"), F.max("valid_time").alias("ended_at"),
                   F.count("*").alias("hours"), F.min("t2m").alias("lowest")))
    return (counted.join(before, [*_CELL, "month"]).groupBy(*_CELL, (F.col("before") + F.col("warm")).alias("spell")).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hours").alias("hours"),
        kelvin_to_celsius(F.min("lowest")).alias("min_temp")).drop("spell"))


def frost_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, length and lowest temperature of every frost of every cell."""
    return frost_spells(cell_temperatures(climate_plan._hourly(spark, data_dir)))


# --------------------------------------------------------------------------- reference SQL

SURVEY_WEATHER_BEFORE_SQL = f"""WITH {climate_plan._RAW_HOURLY_CTE}, visits AS (
  SELECT DISTINCT survey_id, surveyed_at,
         CASE WHEN NOT isnan(lat) AND NOT isnan(lon) THEN floor(lat * 10 + 0.5) / 10 END AS lat,
         CASE WHEN NOT isnan(lat) AND NOT isnan(lon) THEN floor(lon * 10 + 0.5) / 10 END AS lon
  FROM crop_survey
)
SELECT survey_id, count(valid_time) AS readings, avg(t2m) - 273.15 AS temp_mean, min(t2m) - 273.15 AS temp_min,
       max(t2m) - 273.15 AS temp_max, avg(swvl2) AS moisture_mean
FROM visits LEFT JOIN current_readings ON lat = latitude AND lon = longitude
     AND valid_time >= surveyed_at - INTERVAL 60 DAY AND valid_time < surveyed_at
GROUP BY survey_id"""

FROST_SPELLS_SQL = f"""WITH {climate_plan._RAW_HOURLY_CTE}, temps AS (
  SELECT latitude AS lat, longitude AS lon, valid_time, avg(t2m) AS t2m FROM current_readings
  WHERE latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15 GROUP BY ALL HAVING avg(t2m) IS NOT NULL
), counted AS (
  SELECT *, count(*) FILTER (t2m >= 273.15) OVER (PARTITION BY lat, lon ORDER BY valid_time) AS spell FROM temps
)
SELECT lat, lon, min(valid_time) AS started_at, max(valid_time) AS ended_at, count(*) AS hours, min(t2m) - 273.15 AS min_temp
FROM counted WHERE t2m < 273.15 GROUP BY lat, lon, spell"""
