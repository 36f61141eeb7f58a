"""Packed-value decoding.

Gridded files often store a measure as small integers with a per-file scale
factor, offset and fill value: ``value = raw * scale + offset``, and ``raw ==
fill`` (or NaN) means missing. Decoding is a column expression; per-file
parameters come from a small table (one row per file and variable) joined on
the file key, by broadcast once their number is known to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import col
from ..operators.grid import small_side


def decode_packed(raw: str | Column, scale: float | Column, offset: float | Column,
                  fill: float | int | Column) -> Column:
    """``raw * scale + offset``, NULL where raw equals the fill value or is NaN/NULL."""
    r = col(raw).cast("double")
    s = scale if isinstance(scale, Column) else F.lit(float(scale))
    o = offset if isinstance(offset, Column) else F.lit(float(offset))
    f = fill if isinstance(fill, Column) else F.lit(fill)
    return F.when((r != f.cast("double")) & ~F.isnan(r), r * s + o)


def decode_with_parameters(packed: DataFrame, parameters: DataFrame, file_key: str,
                           variables: list[str]) -> DataFrame:
    """Decode ``variables`` of ``packed`` with per-file parameters.

    ``parameters`` has one row per file with ``<v>_scale``, ``<v>_offset`` and
    ``<v>_fill`` for every variable ``v``.
    """
    joined = packed.join(small_side(parameters), file_key, "left")
    decoded = joined.withColumns({
        v: decode_packed(v, F.col(f"{v}_scale"), F.col(f"{v}_offset"), F.col(f"{v}_fill")) for v in variables})
    return decoded.select(*packed.columns)
