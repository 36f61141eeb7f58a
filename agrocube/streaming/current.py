"""A stored table of current hourly readings, merged delivery by delivery.

Each micro-batch appends its rows to a delivery log partitioned by (day of
valid_time, batch id) - overwriting only its own partitions, so a batch
replayed after a restart replaces itself - and rebuilds the current version of
every reading on the days it touches from the log of those days. The current
table is partitioned by day, so a late or corrected reading rewrites one day,
not the month or the table. The result equals the batch merge over all rows
received so far, whatever the delivery split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.readings import READING_KEY, current_readings, dealt_by_day
from ..session import table_dir as stored_dir
from ..sources.grids import CLIMATE_HOURLY_SCHEMA, CLIMATE_MEASURES, nan_to_null, table_path
from .ingest import FILES_PER_BATCH, _exists
from .monthly import _write_partitions, start_stream, touched

COLUMNS = [f.name for f in CLIMATE_HOURLY_SCHEMA.fields]
_LOG_SCHEMA = T.StructType(CLIMATE_HOURLY_SCHEMA.fields + [T.StructField("day", T.StringType()),
                                                           T.StructField("batch_id", T.LongType())])
_TABLE_SCHEMA = T.StructType(CLIMATE_HOURLY_SCHEMA.fields + [T.StructField("day", T.StringType())])


def _day(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


class CurrentReadingsBatch:
    """The ``foreachBatch`` body keeping ``table_dir``/current up to date."""

    def __init__(self, table_dir: str):
        self.log_path = f"{table_dir}/log"
        self.current_path = f"{table_dir}/current"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.withColumns({c: nan_to_null(c) for c in CLIMATE_MEASURES})
                .withColumns({"day": _day("valid_time"), "batch_id": F.lit(batch_id)}))
        days = touched(rows, "day")
        if not days:
            return
        _write_partitions(dealt_by_day(rows).drop("part"), self.log_path, ["day", "batch_id"])
        log = spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).filter(F.col("day").isin(days)).drop("batch_id")
        current = current_readings(dealt_by_day(log), key=["day", "part", *READING_KEY])
        _write_partitions(current.select(*COLUMNS, "day"), self.current_path, ["day"])


def current_stream(spark: SparkSession, source: str, table_dir: str, files_per_batch: int | None = FILES_PER_BATCH):
    return start_stream(spark, source, table_dir, CurrentReadingsBatch(table_dir), files_per_batch)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/current"
    if not _exists(spark, path):
        return spark.createDataFrame([], CLIMATE_HOURLY_SCHEMA)
    return spark.read.schema(_TABLE_SCHEMA).parquet(path).select(*COLUMNS)


def climate_hourly_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a stored current-readings table and return it."""
    table_dir = stored_dir(spark, "climate_hourly_current")
    current_stream(spark, table_path(data_dir, "climate_hourly"), table_dir).awaitTermination()
    return read_current(spark, table_dir)
