"""Current versions of hourly readings.

A reading is identified by (valid_time, latitude, longitude, number). Late
deliveries and final data replace earlier rows: of a reading's rows the ones
with the greatest ``received_at`` win; rows that tie form one row whose
measures are the means of their non-null values and whose ``expver`` is the
greatest among them. The merge is order-independent and idempotent.

Plan: two aggregations. The first, per (key, received_at), is partially
aggregated inside each task before its exchange, so repeated copies of a
reading - however many - collapse to one row per task before anything is
shuffled; the second, per key, picks the sums of the latest delivery. Both
exchanges hash fine-grained keys (time, place and member), so a cell holding a
large share of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.grids import CLIMATE_MEASURES

READING_KEY = ["valid_time", "latitude", "longitude", "number"]
# Rows that one task takes where readings are dealt by day.
ROWS_PER_TASK = 250_000


def dealt_by_day(readings: DataFrame, day: str = "day") -> DataFrame:
    """``readings`` with the rows of a day together, or those of a large day in several parts by place.

    The added column ``part`` tells the parts of a day apart. Grouping by ``day``, ``part`` and
    more columns, and writing by ``day``, then need no further exchange, and the memory
    of a task does not grow with the table.
    """
    sizes = [r["count"] for r in readings.groupBy(day).count().collect()]
    parts, tasks = (max(1, -(-n // ROWS_PER_TASK)) for n in (max(sizes, default=0), sum(sizes)))
    part = F.pmod(F.xxhash64("latitude", "longitude"), F.lit(parts)).cast("int")
    return readings.withColumn("part", part).repartition(tasks, day, "part")


def dealt_by_cell(readings: DataFrame, month: str = "month") -> DataFrame:
    """``readings`` with all rows of a place and month in one task, about ``ROWS_PER_TASK`` to each.

    The added column ``cell`` stands for the place. Grouping by ``month``, ``cell`` and more columns
    then needs no further exchange, and means per place and month leave one row of each.
    """
    tasks = max(-(-readings.count() // ROWS_PER_TASK), readings.sparkSession.sparkContext.defaultParallelism)
    return readings.withColumn("cell", F.hash("latitude", "longitude")).repartition(tasks, month, "cell")


def current_readings(hourly: DataFrame, measures: list[str] = CLIMATE_MEASURES,
                     key: list[str] = READING_KEY) -> DataFrame:
    """One row per reading: its latest delivery, ties averaged."""
    per_delivery = (
        hourly.groupBy(*key, "received_at")
        .agg(F.max("expver").alias("expver"),
             *[F.sum(m).alias(f"_sum_{m}") for m in measures],
             *[F.count(m).alias(f"_n_{m}") for m in measures])
    )
    # One aggregate per column: numbers then stay in hash aggregation, and
    # columns that nobody reads are pruned.
    newest = ["expver", *[f"_sum_{m}" for m in measures], *[f"_n_{m}" for m in measures]]
    latest = per_delivery.groupBy(*key).agg(
        *[F.max_by(c, "received_at").alias(c) for c in newest], F.max("received_at").alias("received_at"))
    return latest.select(
        *key, "expver", "received_at",
        *[F.try_divide(F.col(f"_sum_{m}"), F.col(f"_n_{m}")).alias(m) for m in measures])
