"""Regional crop calendar: in how many cells a month's temperature suits a crop.

Crops are never paired with cells. Cells whose temperature lies between the
same two neighbouring crop limits suit the same crops, so each month is first
counted per such step; a crop then adds up the steps within its limits. The
steps are bounded by the catalogue's distinct limits, whatever the grid's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import climate as climate_plan
from . import crops as crops_plan

LIMITS = {"cells_optimal": ("topmn", "topmx"), "cells_possible": ("tmin", "tmax")}


def crop_calendar(crops: DataFrame, features: DataFrame) -> DataFrame:
    """One row per crop and month with the number of cells in its optimal and in its possible range.

    ``crops`` needs ``ecoportcode`` and the four temperature limits, ``features`` one row per cell and month.
    """
    limits = crops.select(F.explode(F.array(*[c for pair in LIMITS.values() for c in pair])).alias("limit"))
    levels = limits.select(F.collect_set("limit")).scalar()
    steps = (features.select("time", "Temp", levels.alias("levels"))
             .groupBy("time", F.size(F.filter("levels", lambda x: x < F.col("Temp"))).alias("under"),
                      F.size(F.filter("levels", lambda x: x <= F.col("Temp"))).alias("reached"))
             .agg(F.min("Temp").alias("temp"), F.count("Temp").alias("cells")))
    months = steps.groupBy("time").agg(F.collect_list(F.struct("temp", "cells")).alias("steps"))
    calendar = months.select(F.collect_list(F.struct("time", "steps"))).scalar()

    def cells(low: str, high: str) -> F.Column:
        return F.aggregate("month.steps", F.lit(0).cast("long"), lambda total, step: total + F.when(
            step["temp"].between(F.col(low), F.col(high)), step["cells"]).otherwise(0))

    return (crops.withColumn("month", F.explode(calendar))
            .select("ecoportcode", "month.time", *[cells(*pair).alias(name) for name, pair in LIMITS.items()]))


def crop_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crop_calendar(crops_plan.crop_features_keyed_job(spark, data_dir), climate_plan.climate_features_job(spark, data_dir))


CROP_CALENDAR_SQL = f"""WITH {climate_plan._FEATURES_CTE}, crops AS ({crops_plan.CROP_FEATURES_KEYED_SQL})
SELECT ecoportcode, time, count(*) FILTER (Temp BETWEEN topmn AND topmx) AS cells_optimal,
       count(*) FILTER (Temp BETWEEN crops.tmin AND crops.tmax) AS cells_possible
FROM crops CROSS JOIN features GROUP BY ecoportcode, time"""
