"""One alert per cell and frost, raised while hourly deliveries stream in.

Readings may arrive up to ``ALLOWED_DELAY_DAYS`` after their hour; later ones change no
alert. Once a row has arrived that was received more than that delay after some hour, the
hour is settled: nothing can change it any more. A frost is reported when its first hour
is settled, without waiting for its end, and an alert is never withdrawn.

Between deliveries the job keeps the readings of hours not yet settled (those of the
last days) and the last settled temperature of each cell, which tells whether a
frost goes on. Each batch reads what the batch before it left and writes under its own
number, so a batch that is replayed after a restart writes the same alerts again in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.climate import kelvin_to_celsius
from ..operators.grid import DEFAULT_BOX, Box, subset_bbox
from ..plans.climate import _RAW_HOURLY_CTE
from ..plans.weather import FREEZING_K, cell_temperatures
from ..session import path_exists, table_dir as stored_dir
from ..sources.grids import nan_to_null, table_path
from .ingest import ALLOWED_DELAY_DAYS, FILES_PER_BATCH
from .monthly import _overwrite_partitions, day_key, start_stream

_CELL = ["lat", "lon"]
_PENDING = ["valid_time", "latitude", "longitude", "number", "expver", "received_at", "t2m"]
_PENDING_SCHEMA = ("valid_time timestamp_ntz, latitude double, longitude double, number long, expver string, "
                   "received_at timestamp_ntz, t2m double, day string, batch_id long")
# The row without a place holds the hour up to which everything is settled.
_STATE_SCHEMA = "lat double, lon double, valid_time timestamp_ntz, t2m double, batch_id long, slot int"
_ALERT_SCHEMA = "lat double, lon double, started_at timestamp_ntz, temp double, batch_id long"


def frost_starts(temperatures: DataFrame, limit: float = FREEZING_K) -> DataFrame:
    """The rows of ``lat, lon, valid_time, t2m`` that freeze while the cell's temperature before them did not."""
    before = F.lag("t2m").over(Window.partitionBy(*_CELL).orderBy("valid_time"))
    return temperatures.withColumn("before", before).where(
        (F.col("t2m") < limit) & (F.col("before").isNull() | (F.col("before") >= limit))).drop("before")


class FrostAlertsBatch:
    """The ``foreachBatch`` body appending to ``table_dir``/alerts. Deliveries have to come in the order they were received."""

    def __init__(self, table_dir: str, box: Box = DEFAULT_BOX, delay_days: int = ALLOWED_DELAY_DAYS, limit: float = FREEZING_K):
        self.pending_path = f"{table_dir}/pending"
        self.state_path = f"{table_dir}/state"
        self.alerts_path = f"{table_dir}/alerts"
        self.box, self.limit = box, limit
        self.delay = F.expr(f"INTERVAL {int(delay_days)} DAY")

    def _left_by_earlier(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame | None, object]:
        """The last settled temperatures that the batch before ``batch_id`` left, and the hour it had settled."""
        if not path_exists(spark, self.state_path):
            return None, None
        state = spark.read.schema(_STATE_SCHEMA).parquet(self.state_path).where(F.col("batch_id") < batch_id)
        mark = state.where("lat IS NULL").orderBy(F.desc("batch_id")).first()
        if mark is None:
            return None, None
        return state.where((F.col("batch_id") == mark["batch_id"]) & F.col("lat").isNotNull()), mark["valid_time"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max(F.col("received_at") - self.delay)).first()[0]
        if newest is None:
            return
        known, since = self._left_by_earlier(spark, batch_id)
        until = newest if since is None else max(newest, since)
        open_from = lambda time: F.lit(True) if time is None else F.col("valid_time") >= F.lit(time).cast("timestamp_ntz")

        timely = (subset_bbox(batch, self.box, lat="latitude", lon="longitude")
                  .where((F.col("received_at") <= F.col("valid_time") + self.delay) & open_from(since))
                  .withColumn("t2m", nan_to_null("t2m")).select(*_PENDING))
        rows = timely
        if since is not None and path_exists(spark, self.pending_path):
            rows = timely.unionByName(spark.read.schema(_PENDING_SCHEMA).parquet(self.pending_path).where(
                (F.col("day") >= since.strftime("%Y-%m-%d")) & (F.col("batch_id") < batch_id) & open_from(since)).select(*_PENDING))
        temperatures = cell_temperatures(rows.where(~open_from(until)), self.box)
        if known is not None:
            temperatures = temperatures.unionByName(known.select(*temperatures.columns))
        temperatures = temperatures.checkpoint()

        _overwrite_partitions(timely.where(open_from(until)).withColumns({"day": day_key("valid_time"), "batch_id": F.lit(batch_id)}),
                              self.pending_path, ["day", "batch_id"])
        alerts = frost_starts(temperatures, self.limit).where(open_from(since)).select(
            *_CELL, F.col("valid_time").alias("started_at"), kelvin_to_celsius("t2m").alias("temp"), F.lit(batch_id).alias("batch_id"))
        _overwrite_partitions(alerts, self.alerts_path, ["batch_id"])
        # Two slots in turn: a batch overwrites what the last but one left, never what it starts from itself.
        last = temperatures.groupBy(*_CELL).agg(F.max("valid_time").alias("valid_time"), F.max_by("t2m", "valid_time").alias("t2m"))
        mark = spark.range(1).select(F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
                                     F.lit(until).cast("timestamp_ntz").alias("valid_time"), F.lit(None).cast("double").alias("t2m"))
        _overwrite_partitions(last.unionByName(mark).withColumns({"batch_id": F.lit(batch_id), "slot": F.lit(batch_id % 2)}),
                              self.state_path, ["slot"])


def frost_alerts_stream(spark: SparkSession, source: str, table_dir: str, files_per_batch: int | None = FILES_PER_BATCH):
    """Raise the alerts of the available deliveries in ``source``; a later run goes on from there."""
    return start_stream(spark, source, table_dir, FrostAlertsBatch(table_dir), files_per_batch)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/alerts"
    table = spark.read.schema(_ALERT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _ALERT_SCHEMA)
    return table.drop("batch_id")


def frost_alerts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, first hour and temperature of every frost whose start is certain."""
    table_dir = stored_dir(spark, "frost_alerts_stream")
    frost_alerts_stream(spark, table_path(data_dir, "climate_hourly"), table_dir).awaitTermination()
    return read_alerts(spark, table_dir)


_TIMELY_HOURLY_CTE = _RAW_HOURLY_CTE.replace(
    "FROM climate_hourly", "FROM climate_hourly WHERE received_at <= valid_time + INTERVAL 6 DAY")
FROST_ALERTS_SQL = f"""WITH {_TIMELY_HOURLY_CTE}, temps AS (
  SELECT latitude AS lat, longitude AS lon, valid_time, avg(t2m) AS t2m FROM current_readings
  WHERE latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15 GROUP BY ALL HAVING avg(t2m) IS NOT NULL
), followed AS (
  SELECT *, lag(t2m) OVER (PARTITION BY lat, lon ORDER BY valid_time) AS before FROM temps
)
SELECT lat, lon, valid_time AS started_at, t2m - 273.15 AS temp FROM followed
WHERE t2m < 273.15 AND coalesce(before >= 273.15, true)
  AND valid_time < (SELECT max(received_at) - INTERVAL 6 DAY FROM climate_hourly)"""
