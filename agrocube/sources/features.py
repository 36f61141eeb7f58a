"""Reading stored feature tables back.

Tables written by pandas store timestamps as nanoseconds, a Parquet type Spark
refuses to read by default. Such tables are read with nanoseconds as integers
and the time columns are turned into ``timestamp_ntz`` (microsecond precision).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
FEATURE_FOLDER = "spark.agrocube.features"


def scan_features(spark: SparkSession, path: str, time_columns: tuple[str, ...] = ("time",)) -> DataFrame:
    """Read a feature table; nanosecond ``time_columns`` become ``timestamp_ntz``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "NANOS" not in str(err).upper():
            raise
    # Only nanosecond columns are affected by this setting, and only while it is
    # set can they be read: the rows are taken now and the setting put back.
    before = spark.conf.get(NANOS_AS_LONG, "false")
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        df = spark.read.parquet(path)
        # Counted from a stamp without a zone, so that the session's zone has no say.
        stamp = "TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(floor(`{0}` / 1000) AS decimal(18, 0)) / 1000000)"
        fixes = {c: F.expr(stamp.format(c)) for c in time_columns
                 if c in df.columns and isinstance(df.schema[c].dataType, T.LongType)}
        return df.withColumns(fixes).checkpoint()
    finally:
        spark.conf.set(NANOS_AS_LONG, before)


def published_features(spark: SparkSession, name: str) -> DataFrame | None:
    """The table ``name`` in the folder that ``spark.agrocube.features`` names; None without that setting."""
    folder = spark.conf.get(FEATURE_FOLDER, None)
    return scan_features(spark, f"{folder.rstrip('/')}/{name}") if folder else None
