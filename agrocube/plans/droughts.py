"""Connected droughts over neighbouring cells and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.regions import connected_regions
from . import climate as climate_plan

DRY_BELOW = 0.15
# Steps of a row's number for the next longitude, latitude and month; 4096 exceeds the tenths of a degree of either axis.
_STEPS = (1, 4096, 4096 * 4096)


def drought_regions(monthly: DataFrame, dry_below: float = DRY_BELOW) -> DataFrame:
    """One row per region of dry cells and months that are linked by steps of one cell or month.

    Rows are numbered by month, latitude and longitude, so that a neighbour's number
    is known without a search, and the least number of a region is its first row.
    """
    tenths = lambda c, shift: F.floor(F.col(c) * 10 + 0.5) + shift
    number = ((F.year("time") * 12 + F.month("time")).cast("long") * _STEPS[2] + tenths("lat", 900) * _STEPS[1] + tenths("lon", 1800))
    dry = monthly.where(F.col("SWVL2") < dry_below).select("time", "lat", "lon", "SWVL2", number.alias("node")).checkpoint()
    nodes = dry.select("node").distinct()
    ahead = dry.select(F.col("node").alias("a"), F.explode(F.array(*[F.col("node") + s for s in _STEPS])).alias("b"))
    regions = connected_regions(ahead.join(nodes.withColumnRenamed("node", "b"), "b"))
    labelled = dry.join(regions, "node", "left").withColumn("region", F.coalesce("region", "node"))
    # Months of a cell first, so that counting a region's cells needs no distinct aggregate.
    cells = labelled.groupBy("region", "lat", "lon").agg(
        F.min(F.struct("time", "lat", "lon")).alias("first"), F.max("time").alias("last_time"),
        F.count("*").alias("months"), F.min("SWVL2").alias("min_swvl2"))
    return (cells.groupBy("region").agg(
        F.min("first").alias("first"), F.max("last_time").alias("last_time"), F.count("*").alias("cells"),
        F.sum("months").alias("cell_months"), F.min("min_swvl2").alias("min_swvl2"))
        .select("first.time", "first.lat", "first.lon", "last_time", "cells", "cell_months", "min_swvl2"))


def drought_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent, duration and depth of every connected drought."""
    return drought_regions(climate_plan.climate_monthly_means_job(spark, data_dir))
