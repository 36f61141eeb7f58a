"""Completeness audits: NULL counts per column in one pass over the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_audit(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` in table order: column_name, position
    (1-based), row_count and null_count. A single aggregation computes every
    count (partial per task, then one tiny exchange); the one-row result is
    turned into rows with ``inline``."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                              F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"))
                     for i, c in enumerate(names)])
    return counts.select(F.inline(rows))


def null_total(audit: DataFrame) -> DataFrame:
    """Row count and total NULL count of an audited table, as one row."""
    return audit.agg(F.max("row_count").alias("row_count"), F.sum("null_count").alias("null_count"))
