"""Per-cell time-series operators.

All of them are window expressions over ``partitionBy(lat, lon)``: the grid is
shuffled once by cell, sorted by time inside each partition, and every window
column of the same cell - ordered (lag, rolling sums, backfill) or not (means,
standard deviations) - is computed from that one exchange. A cell holds one row
per month, so no window ever holds more than a cell's time steps.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.common import col, safe_ratio


def cell_window(lat: str = "lat", lon: str = "lon") -> WindowSpec:
    return Window.partitionBy(lat, lon)


def ordered_window(lat: str = "lat", lon: str = "lon", time: str = "time") -> WindowSpec:
    return Window.partitionBy(lat, lon).orderBy(time)


def step_gradient(c: str | Column, w: WindowSpec | None = None) -> Column:
    """Value minus the previous step's value; NULL on the first step."""
    w = w or ordered_window()
    return col(c) - F.lag(col(c)).over(w)


def anomaly(c: str | Column, w: WindowSpec | None = None) -> Column:
    """Value minus the cell mean."""
    return col(c) - F.avg(col(c)).over(w or cell_window())


def cell_mean(c: str | Column, w: WindowSpec | None = None) -> Column:
    return F.avg(col(c)).over(w or cell_window())


def cell_std(c: str | Column, w: WindowSpec | None = None) -> Column:
    """Population standard deviation over the cell's steps."""
    return F.stddev_pop(col(c)).over(w or cell_window())


def cell_cv(c: str | Column, eps: float = 0.0, w: WindowSpec | None = None) -> Column:
    """std / (mean + eps); NULL when the denominator is 0 or NULL."""
    w = w or cell_window()
    return safe_ratio(F.stddev_pop(col(c)).over(w), F.avg(col(c)).over(w) + F.lit(eps))


def cell_amplitude(c: str | Column, w: WindowSpec | None = None) -> Column:
    w = w or cell_window()
    return F.max(col(c)).over(w) - F.min(col(c)).over(w)


def cell_peak_time(c: str | Column, time: str = "time", w: WindowSpec | None = None) -> Column:
    """Earliest time holding the cell's greatest non-null value; NULL if none."""
    v = col(c)
    key = F.when(v.isNotNull(), F.struct((-v).alias("v"), F.col(time).alias("t")))
    return F.min_by(F.col(time), key).over(w or cell_window())


def rolling_max_sum(c: str | Column, window: int = 2, w: WindowSpec | None = None,
                    cell: WindowSpec | None = None) -> Column:
    """Greatest sum of ``c`` over ``window`` consecutive steps, full windows
    only, as a double; NULL when the cell has fewer steps than the window."""
    w = w or ordered_window()
    frame = w.rowsBetween(-(window - 1), 0)
    full = F.when(F.count(F.lit(1)).over(frame) == window, F.sum(col(c)).over(frame))
    return full.cast("double")


def backfill(c: str | Column, w: WindowSpec | None = None, time: str = "time",
             lat: str = "lat", lon: str = "lon") -> Column:
    """The next non-null value of ``c`` in the cell, the value itself if
    present; trailing NULLs stay. Written as a running frame over descending
    time, so each row reads its frame once."""
    w = w or Window.partitionBy(lat, lon).orderBy(F.col(time).desc())
    return F.last(col(c), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
