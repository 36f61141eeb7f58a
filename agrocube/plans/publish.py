"""Build all feature tables in one run and publish them in one folder.

Jobs of later sessions start from these tables instead of the raw readings once
``spark.agrocube.features`` names that folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import null_audit
from ..session import table_dir
from ..sources.features import FEATURE_FOLDER
from ..sources.sinks import stored
from . import climate, crops, solar
from .matrix import agro_climate_matrix


def publish_feature_tables(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Store the solar, climate and crop features and the matrix below ``folder``, replacing earlier ones.

    The matrix is joined from the stored tables. Returns ``table_name, row_count,
    column_count, null_count`` of each table as read back.
    """
    builders = {
        "solar_features": lambda _: solar.solar_features(solar.dli_cube(solar._coarse(spark, data_dir))),
        "climate_features": lambda _: climate.features_from_hourly(climate._hourly(spark, data_dir)),
        "crop_features": lambda _: crops.crop_features(crops._raw(spark, data_dir)),
        "agro_climate_matrix": lambda done: agro_climate_matrix(done["solar_features"], done["climate_features"]),
    }
    tables: dict[str, DataFrame] = {}
    for name, build in builders.items():
        tables[name] = stored(build(tables), f"{folder}/{name}")
    return reduce(DataFrame.unionByName, [
        null_audit(table).agg(F.max("row_count").alias("row_count"), F.count("*").cast("int").alias("column_count"),
                              F.sum("null_count").alias("null_count"))
        .select(F.lit(name).alias("table_name"), "row_count", "column_count", "null_count")
        for name, table in tables.items()])


def feature_tables_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the folder in ``spark.agrocube.features``, or beside the other stored tables without it."""
    folder = spark.conf.get(FEATURE_FOLDER, None) or table_dir(spark, "feature_tables")
    return publish_feature_tables(spark, data_dir, folder.rstrip("/"))
