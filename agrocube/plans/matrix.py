"""Agro-climate matrix: solar features joined to climate features per cell and month.

Both inputs hold one row per cell and month, so the join shuffles two monthly
tables on (time, lat, lon); the gradient backfill that follows reuses a second
exchange by cell. Repeated keys (several solar blocks rounding to one cell)
multiply as an inner join must; they are never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.coords import month_start, shift_days, snap
from ..operators.audit import null_audit, null_total
from ..operators.series import backfill
from ..session import table_dir
from ..sources.features import FEATURE_FOLDER, published_features
from ..sources.sinks import stored
from . import climate as climate_plan
from . import solar as solar_plan
from .climate import CLIMATE_FEATURE_COLUMNS, GRADIENT_COLUMNS
from .solar import SOLAR_FEATURE_COLUMNS

MATRIX_COLUMNS = SOLAR_FEATURE_COLUMNS + CLIMATE_FEATURE_COLUMNS[3:]
SOLAR_START = "2025-01-31 00:00:00"


def _index_key(c: str, centred: bool) -> F.Column:
    """Integer 0.1 degree cell index: a climate cell centre maps to itself, a
    solar block (centred between two centres) to the centre below its middle."""
    x = F.col(c).cast("double") * F.lit(10.0)
    return (F.rint(x) if centred else F.ceil(x - F.lit(0.5) - F.lit(1e-6))).cast("long")


def agro_climate_matrix(solar: DataFrame, climate: DataFrame, align: str = "next_month",
                        keys: str = "round", solar_start: str = SOLAR_START) -> DataFrame:
    """Join solar and climate features into the 46-column matrix.

    ``align='next_month'`` keeps solar months from ``solar_start`` on and moves
    each month-end climate stamp one day on, so a month's climate meets the
    next month's sunlight; ``'same_month'`` pairs each month with its own.
    ``keys='round'`` snaps both grids to 0.1 degree with ties to even;
    ``'index'`` joins on integer cell indices, so no two blocks share a key.
    NULL climate gradients then take the cell's next non-null value.
    """
    if align == "next_month":
        solar = solar.filter(F.col("time") >= F.lit(solar_start).cast("timestamp_ntz"))
        climate = climate.withColumn("time", shift_days("time", 1))
    elif align == "same_month":
        climate = climate.withColumn("time", month_start("time"))
    else:
        raise ValueError(f"unknown alignment {align!r}")
    if keys == "round":
        solar = solar.withColumns({"lat": snap("lat"), "lon": snap("lon")})
        climate = climate.withColumns({"lat": snap("lat"), "lon": snap("lon")})
        joined = solar.join(climate, ["time", "lat", "lon"], "inner")
    elif keys == "index":
        solar = solar.withColumns({"_ilat": _index_key("lat", False), "_ilon": _index_key("lon", False)})
        climate = climate.withColumns({"_ilat": _index_key("lat", True), "_ilon": _index_key("lon", True)})
        joined = (solar.drop("lat", "lon").join(climate.drop("lat", "lon"), ["time", "_ilat", "_ilon"], "inner")
                  .withColumns({"lat": F.col("_ilat") / F.lit(10.0), "lon": F.col("_ilon") / F.lit(10.0)}))
    else:
        raise ValueError(f"unknown key mode {keys!r}")
    matrix = joined.select(*MATRIX_COLUMNS)
    return matrix.withColumns({c: backfill(c) for c in GRADIENT_COLUMNS}).select(*MATRIX_COLUMNS)


def key_collisions(matrix: DataFrame) -> DataFrame:
    return (matrix.groupBy("time", "lat", "lon").agg(F.count("*").alias("row_count"))
            .filter(F.col("row_count") > 1))


# --------------------------------------------------------------------------- jobs

def _features(spark: SparkSession, data_dir: str, store: bool = False) -> tuple[DataFrame, DataFrame]:
    if store and not spark.conf.get(FEATURE_FOLDER, None):
        return (solar_plan.solar_features_job(spark, data_dir),
                climate_plan.climate_features_job(spark, data_dir))
    return solar_plan.solar_table(spark, data_dir), climate_plan.climate_table(spark, data_dir)


def matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published matrix where there is one, else joined from the feature tables."""
    published = published_features(spark, "agro_climate_matrix")
    return agro_climate_matrix(*_features(spark, data_dir)) if published is None else published


def agro_climate_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both feature tables, join them from storage, store the matrix and
    its null audit (per column, and the row count with the total NULL count)."""
    out = table_dir(spark, "agro_climate_matrix")
    solar, climate = _features(spark, data_dir, store=True)
    matrix = stored(agro_climate_matrix(solar, climate), f"{out}/matrix")
    audit = stored(null_audit(matrix), f"{out}/null_audit")
    stored(null_total(audit), f"{out}/null_total")
    return matrix


def agro_climate_matrix_same_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    solar, climate = _features(spark, data_dir, store=True)
    return stored(agro_climate_matrix(solar, climate, align="same_month"),
                  f"{table_dir(spark, 'agro_climate_matrix_same_month')}/matrix")


def agro_climate_matrix_index_snap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    solar, climate = _features(spark, data_dir)
    return agro_climate_matrix(solar, climate, keys="index")


def matrix_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_collisions(matrix_table(spark, data_dir))


def matrix_null_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column NULL counts of the matrix, stored with the total beside them."""
    out = table_dir(spark, "matrix_null_audit")
    audit = stored(null_audit(matrix_table(spark, data_dir)), f"{out}/null_audit")
    stored(null_total(audit), f"{out}/null_total")
    return audit


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables; used as test oracles.

def _matrix_cte(align: str) -> str:
    if align == "next_month":
        solar_filter = "WHERE time >= TIMESTAMP '2025-01-31 00:00:00'"
        climate_time = "time + INTERVAL 1 DAY"
    else:
        solar_filter = ""
        climate_time = "CAST(date_trunc('month', time) AS TIMESTAMP)"
    gradients = ",\n    ".join(
        f"coalesce({c}, first_value({c} IGNORE NULLS) OVER f) AS {c}" for c in GRADIENT_COLUMNS)
    return (climate_plan._FEATURES_CTE + ", " + solar_plan._SOLAR_CTE.split("WITH ", 1)[-1] + f""",
s_snap AS (
  SELECT * REPLACE (round_even(lat * 10, 0) / 10 AS lat, round_even(lon * 10, 0) / 10 AS lon)
  FROM solar {solar_filter}
), c_snap AS (
  SELECT * REPLACE ({climate_time} AS time, round_even(lat * 10, 0) / 10 AS lat,
                    round_even(lon * 10, 0) / 10 AS lon)
  FROM features
), joined AS (
  SELECT s_snap.*, c_snap.* EXCLUDE (time, lat, lon) FROM s_snap JOIN c_snap USING (time, lat, lon)
), matrix AS (
  SELECT * REPLACE (
    {gradients})
  FROM joined
  WINDOW f AS (PARTITION BY lat, lon ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)""")


AGRO_CLIMATE_MATRIX_SQL = f"WITH {_matrix_cte('next_month')}\nSELECT * FROM matrix"
AGRO_CLIMATE_MATRIX_SAME_MONTH_SQL = f"WITH {_matrix_cte('same_month')}\nSELECT * FROM matrix"
MATRIX_KEY_COLLISIONS_SQL = f"""WITH {_matrix_cte('next_month')}
SELECT time, lat, lon, count(*) AS row_count FROM matrix GROUP BY time, lat, lon HAVING count(*) > 1"""
MATRIX_NULL_AUDIT_SQL = f"WITH {_matrix_cte('next_month')}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM matrix"
    for i, c in enumerate(MATRIX_COLUMNS))
