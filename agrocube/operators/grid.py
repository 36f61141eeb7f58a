"""Grid operators on long tables (one row per cell and time step).

Positional steps (pairing pixels into blocks, picking the n-th time step) rank
only the distinct axis values, which are few - bounded by the grid's extent
over its resolution - and join the ranks back. Those axis tables are
materialised and broadcast only when their measured row count is under a
limit; beyond it the join shuffles both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.coords import month_end


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box, both ends inclusive."""
    lat_min: float = 47.0
    lat_max: float = 55.0
    lon_min: float = 5.0
    lon_max: float = 15.0


DEFAULT_BOX = Box()

# Largest axis or key table broadcast to every task; beyond it joins shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its measured size is at most
    ``max_rows`` rows, else unchanged (the join then shuffles both sides).

    The table is checkpointed first, so the count and the join read the same
    materialised rows instead of computing them twice.
    """
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df


def subset_bbox(g: DataFrame, box: Box = DEFAULT_BOX, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows inside the box; the filter reaches the Parquet scan."""
    return g.filter(F.col(lat).between(box.lat_min, box.lat_max)
                    & F.col(lon).between(box.lon_min, box.lon_max))


def standardize_climate(g: DataFrame) -> DataFrame:
    """Rename valid_time/latitude/longitude to time/lat/lon."""
    return g.withColumnsRenamed({"valid_time": "time", "latitude": "lat", "longitude": "lon"})


def axis_ranks(g: DataFrame, c: str) -> DataFrame:
    """Distinct values of ``c`` with their 0-based ascending position ``_idx``.

    The window runs over the distinct axis only, which is small.
    """
    return (g.select(c).filter(F.col(c).isNotNull()).distinct()
            .withColumn("_idx", F.row_number().over(Window.orderBy(c)) - 1))


def pair_axis(g: DataFrame, c: str, factor: int = 2) -> DataFrame:
    """Map each value of axis ``c`` to its block coordinate.

    Values are numbered from 0 ascending and grouped ``factor`` at a time; an
    incomplete trailing block is dropped. The block coordinate is the mean of
    its members. Returns (``c``, ``_block_<c>``).
    """
    ranked = axis_ranks(g, c).withColumn("_blk", F.floor(F.col("_idx") / factor))
    blocks = (ranked.groupBy("_blk")
              .agg(F.avg(c).alias(f"_block_{c}"), F.count("*").alias("_members"))
              .filter(F.col("_members") == factor).drop("_members"))
    return ranked.join(blocks, "_blk").select(c, f"_block_{c}")


def densify(g: DataFrame, axes: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Every combination of the axis values, left-joined with ``g`` on ``keys``.

    ``axes`` maps each key to a DataFrame of its distinct values. The first axis
    stays a distributed DataFrame, spread over the shuffle partitions; each other
    axis (small: a grid's extent over its resolution) becomes one array-valued
    scalar subquery that every row explodes, so each task emits the dense rows
    for its own slice of the first axis.
    """
    first, *rest = keys
    parts = int(g.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = axes[first].select(first).distinct().repartition(parts)
    for k in rest:
        values = axes[k].select(F.collect_set(k)).scalar()
        base = base.withColumn(k, F.explode(values))
    return base.join(g, keys, "left")


def coarsen(g: DataFrame, value: str, factor: int = 2, time: str = "time",
            lat: str = "lat", lon: str = "lon", axes_from: DataFrame | None = None) -> DataFrame:
    """Block mean of ``value`` over ``factor`` x ``factor`` pixels.

    Blocks count by position from the first coordinate; a trailing partial
    block is trimmed; a block's coordinate is the mean of its members. The
    output is dense: one row per time x block lat x block lon, with a NULL
    mean where the block has no non-null value at that time.

    ``axes_from`` (a table with ``lat`` and ``lon``) fixes the pixel axes when
    ``g`` holds only some time steps of a larger grid; by default the axes are
    those of ``g``.
    """
    source = g if axes_from is None else axes_from
    lat_map = small_side(pair_axis(source, lat, factor))
    lon_map = small_side(pair_axis(source, lon, factor))
    blocked = (g.join(lat_map, lat).join(lon_map, lon)
               .groupBy(time, F.col(f"_block_{lat}").alias(lat), F.col(f"_block_{lon}").alias(lon))
               .agg(F.avg(value).alias(value)))
    axes = {lat: lat_map.select(F.col(f"_block_{lat}").alias(lat)),
            lon: lon_map.select(F.col(f"_block_{lon}").alias(lon)),
            time: g.select(time)}
    return densify(blocked, axes, [lat, lon, time]).select(time, lat, lon, value)


def resample_monthly(g: DataFrame, variables: list[str], time: str = "time",
                     keys: tuple[str, ...] = ("lat", "lon")) -> DataFrame:
    """Monthly means of ``variables`` per cell, stamped at midnight of the month's
    last day. Partial aggregation runs before the shuffle, so the exchange
    carries one row per cell, month and input partition."""
    return (g.groupBy(month_end(time).alias(time), *keys)
            .agg(*[F.avg(v).alias(v) for v in variables]))


def crop_to_footprint(g: DataFrame, observed: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep rows inside the bounding box of the rows where ``observed`` is not
    NULL; inner holes stay. Empty when nothing is observed. The bounds are one
    struct-valued scalar subquery (a single aggregate) referenced four times."""
    bounds = (g.filter(F.col(observed).isNotNull())
              .select(F.struct(F.min(lat).alias("lat0"), F.max(lat).alias("lat1"),
                               F.min(lon).alias("lon0"), F.max(lon).alias("lon1"))).scalar())
    b = F.col("_bounds")
    return (g.withColumn("_bounds", bounds)
            .filter(F.col(lat).between(b.lat0, b.lat1) & F.col(lon).between(b.lon0, b.lon1))
            .drop("_bounds"))


def step_index(g: DataFrame, time: str = "time") -> DataFrame:
    """``g`` with the 0-based position ``_step`` of its time among the distinct times."""
    return g.join(small_side(axis_ranks(g, time).withColumnRenamed("_idx", "_step")), time)


def sort_grid(g: DataFrame, by_cell: bool = False) -> DataFrame:
    """Order by time, or by lat, lon, time for per-cell output files."""
    return g.orderBy("lat", "lon", "time") if by_cell else g.orderBy("time")
