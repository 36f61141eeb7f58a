"""Monthly temperature quantiles per cell, kept current while deliveries arrive.

The table is built from daily summaries that can be merged. A summary lists
temperatures in ascending order, each standing for itself and for the readings
just below it. It never stands for more than ``PRECISION`` of the day's readings beyond
those equal to it, so a month's quantile is off by at most that share of the month's
readings. A cell with few readings a day is summarised without any loss; one with
millions keeps some 200 temperatures a day.

A delivery changes the summaries of the days it touches and the months that hold
them. Corrected readings replace earlier ones because a day is summarised anew from its
current readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.climate import kelvin_to_celsius
from ..functions.coords import month_end
from ..operators.grid import DEFAULT_BOX, Box
from ..session import path_exists, table_dir as stored_dir
from ..sources.grids import table_path
from .ingest import FILES_PER_BATCH
from .monthly import _overwrite_partitions, day_key, log_delivery, month_key, start_stream

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
PRECISION = 0.005
_CELL = ["time", "lat", "lon"]
_SUMMARY_SCHEMA = "time timestamp_ntz, lat double, lon double, t2m double, readings long, day string"
_TABLE_SCHEMA = ("time timestamp_ntz, lat double, lon double, readings long, "
                 + ", ".join(f"{name} double" for name in QUANTILES) + ", month string")


def daily_summaries(readings: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Summaries of current readings: ``time, lat, lon, day, t2m, readings``, several rows per cell and day.

    Equal temperatures are counted before the exchange, so a cell with very many members sends
    each task no more than its distinct temperatures. A day without any temperature keeps one row
    with ``readings`` 0.
    """
    counted = (readings.groupBy(month_end("valid_time").alias("time"), F.col("latitude").alias("lat"),
                                F.col("longitude").alias("lon"), day_key("valid_time").alias("day"), "t2m")
               .agg(F.count("t2m").alias("n")))
    day = Window.partitionBy(*_CELL, "day")
    below = F.sum("n").over(day.orderBy("t2m").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    step = F.greatest(F.lit(1.0), precision * F.sum("n").over(day))
    return (counted.select(*_CELL, "day", "t2m", "n", F.floor(below / step).alias("part"))
            .groupBy(*_CELL, "day", "part").agg(F.max("t2m").alias("t2m"), F.sum("n").alias("readings")).drop("part"))


def monthly_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles in degrees Celsius per cell and month from the summaries of its days; NULL without any temperature."""
    month = Window.partitionBy(*_CELL)
    reached = F.sum("readings").over(month.orderBy("t2m").rowsBetween(Window.unboundedPreceding, 0))
    merged = (summaries.groupBy(*_CELL, "t2m").agg(F.sum("readings").alias("readings"))
              .withColumns({"reached": reached, "total": F.sum("readings").over(month)}))
    return merged.groupBy(*_CELL).agg(
        F.sum("readings").alias("readings"),
        *[kelvin_to_celsius(F.min(F.when(F.col("reached") >= share * F.col("total"), F.col("t2m")))).alias(name)
          for name, share in QUANTILES.items()])


class QuantilesBatch:
    """The ``foreachBatch`` body keeping ``table_dir``/quantiles current."""

    def __init__(self, table_dir: str, box: Box = DEFAULT_BOX):
        self.log_path = f"{table_dir}/log"
        self.summaries_path = f"{table_dir}/summaries"
        self.quantiles_path = f"{table_dir}/quantiles"
        self.box = box

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days, readings = log_delivery(batch, batch_id, self.log_path, self.box)
        if not days:
            return
        _overwrite_partitions(daily_summaries(readings), self.summaries_path, ["day"])
        months = sorted({day[:7] for day in days})
        summaries = (batch.sparkSession.read.schema(_SUMMARY_SCHEMA).parquet(self.summaries_path)
                     .filter(F.substring("day", 1, 7).isin(months)))
        _overwrite_partitions(monthly_quantiles(summaries).withColumn("month", month_key("time")), self.quantiles_path, ["month"])


def quantiles_stream(spark: SparkSession, source: str, table_dir: str, files_per_batch: int | None = FILES_PER_BATCH):
    """Take the available deliveries in ``source`` into the table below ``table_dir``; a later run goes on from there."""
    return start_stream(spark, source, table_dir, QuantilesBatch(table_dir), files_per_batch)


def read_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/quantiles"
    table = spark.read.schema(_TABLE_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _TABLE_SCHEMA)
    return table.drop("month")


def temperature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How cold and how warm each cell gets in each month: its 5, 50 and 95 % temperatures."""
    table_dir = stored_dir(spark, "temperature_quantiles")
    quantiles_stream(spark, table_path(data_dir, "climate_hourly"), table_dir).awaitTermination()
    return read_quantiles(spark, table_dir)
