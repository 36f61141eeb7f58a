"""Table sinks.

Feature tables are written as plain Parquet with no index column. The DLI cube
is written compressed. A written table also cuts the lineage of whatever reads
it next, which keeps long job chains cheap to recompute after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_features(df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` (replacing any table there by default)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_compressed(df: DataFrame, path: str, codec: str = "gzip", mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet compressed with ``codec`` (zlib-family by default)."""
    df.write.mode(mode).option("compression", codec).parquet(path)
    return path


def stored(df: DataFrame, path: str, **kw) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it."""
    write_features(df, path, **kw)
    return df.sparkSession.read.parquet(path)
