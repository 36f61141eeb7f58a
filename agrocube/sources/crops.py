"""Crop catalogue scans: every value is read as text with the raw header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _csv_reader(spark: SparkSession, header: bool):
    return (spark.read.option("header", header).option("encoding", "ISO-8859-1")
            .option("multiLine", True).option("escape", '"').option("inferSchema", False))


def scan_crop_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a Latin-1 CSV catalogue with a header, all values as text.

    Columns are named from the raw header record (Spark would rename repeated
    names), so that header cleaning can keep the first of any duplicates.
    """
    names = list(_csv_reader(spark, False).csv(path).first())
    return _csv_reader(spark, True).csv(path).toDF(*[n if n is not None else "" for n in names])


def scan_crop_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue stored as Parquet, casting every column to text."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; keep the first of any duplicates."""
    names, seen, keep = [], set(), []
    for i, raw in enumerate(df.columns):
        name = raw.strip().lower()
        if name in seen:
            names.append(f"_dup_{i}")
        else:
            seen.add(name)
            names.append(name)
            keep.append(name)
    return df.toDF(*names).select(*keep)
