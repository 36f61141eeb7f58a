"""Column expressions and stored tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.session import run_dir
from agrocube.sources.sinks import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that, and faster, where every character is one byte."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def fold(key: Column, folds: int) -> Column:
    """The fold (0 to folds - 1) of a row, from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def passages(text: Column, size: int) -> Column:
    """``text`` cut every ``size`` characters, in one pass; what is left over joins the last cut if under a quarter of ``size``."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{size}}}(?:.{{1,{size // 4}}}\z)?"), F.lit(0))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps start from the stored rows, so a lost executor costs only its
    running tasks, and steps that read the rows twice do not compute them twice.
    """
    return stored(df, run_dir(df.sparkSession, name))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: str, how: str = "inner",
                shares: int = 16) -> DataFrame:
    """Join ``rows`` with ``facts`` (one row per key) when one key may hold a large part of ``rows``.

    The rows of a key are dealt to ``shares`` tasks by a hash of ``spread_by``, and
    each fact is sent to all of them.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(spread_by), F.lit(shares)))
    copied = facts.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    return dealt.join(copied, [*keys, "_share"], how).drop("_share")
