"""Coordinate snapping and time alignment for joins across grids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col


def snap(c: str | Column, decimals: int = 1) -> Column:
    """Round to ``decimals`` places with ties to even, in double arithmetic.

    Spark's ``round`` rounds ties away from zero; ``rint`` rounds them to even,
    which is what grid keys built as x.x5 block centres need to be stable.
    """
    scale = float(10 ** decimals)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def half_up_cell(c: str | Column, decimals: int = 1) -> Column:
    """floor(x * 10^d + 0.5) / 10^d: the grid cell a point falls in."""
    scale = float(10 ** decimals)
    return F.floor(col(c).cast("double") * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def shift_days(c: str | Column, days: int = 1) -> Column:
    return col(c) + F.expr(f"INTERVAL {int(days)} DAY")


def month_start(c: str | Column) -> Column:
    """Midnight of the first day of the stamp's month."""
    return F.trunc(col(c), "month").cast("timestamp_ntz")


def month_end(c: str | Column) -> Column:
    """Midnight of the last day of the stamp's month."""
    return F.last_day(col(c)).cast("timestamp_ntz")
