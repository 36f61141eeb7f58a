"""The nearest of many places to each of many points, without comparing every pair.

Places are sorted into square tiles of several sizes. A point looks at the largest tiles
first, keeps those that can still hold its nearest place, and goes on with the tiles inside
them, down to the places themselves. How many it keeps depends on the shape of the
covered area near it, not on the number of places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .grid import small_side

EARTH_RADIUS_KM = 6371.0
# Distances that differ by less count as equal.
TIE_KM = 1e-6
# Tile sides in degrees, each four times the next.
TILE_SIDES = (102.4, 25.6, 6.4, 1.6, 0.4)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    share = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), share)))


def _tile(side: float) -> Column:
    """The number of the tile that holds a place, counted from the south-west corner of the map."""
    row, column = (F.floor((F.col(c) + half) / side) for c, half in (("cell_lat", 90), ("cell_lon", 180)))
    return (row * 100_000 + column).alias("tile")


def _within_reach(pairs: DataFrame, point: list[str]) -> DataFrame:
    """Pairs whose tile may hold the point's nearest place: no place of another tile is surely nearer."""
    away = distance_km(F.col("lat"), F.col("lon"), F.col("mid_lat"), F.col("mid_lon"))
    surely = F.min(F.col("away") + F.col("radius")).over(Window.partitionBy(*point))
    return (pairs.withColumn("away", away).withColumn("surely", surely)
            .where(F.col("away") - F.col("radius") <= F.col("surely") + 1000 * TIE_KM))


def nearest_places(points: DataFrame, places: DataFrame, group: str) -> DataFrame:
    """``points`` (``group``, lat, lon) with ``cell_lat, cell_lon, distance_km`` of the nearest of ``places`` in their group.

    Of places equally near, the smallest latitude wins, then the smallest longitude. The three
    columns are NULL for points outside the range of coordinates or whose group has no place.
    Repeated points come out once.
    """
    point = [group, "lat", "lon"]
    points = points.select(*point).distinct()
    places = places.select(group, F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon")).distinct()
    spread = lambda c: F.max(c) - F.min(c)
    levels = []
    for side, parent in zip(TILE_SIDES, (None, *TILE_SIDES)):
        # The middle of the tile's places and the farthest that any of them can be from it.
        level = places.groupBy(group, _tile(side), *([_tile(parent).alias("parent")] if parent else [])).agg(
            *[((F.min(f"cell_{c}") + F.max(f"cell_{c}")) / 2).alias(f"mid_{c}") for c in ("lat", "lon")],
            (F.radians(spread("cell_lat") + spread("cell_lon")) / 2 * EARTH_RADIUS_KM).alias("radius"))
        levels.append(small_side(level))
    found = points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).join(levels[0], group)
    for level in levels[1:]:
        kept = _within_reach(found, point).select(*point, F.col("tile").alias("parent"))
        found = kept.join(level, [group, "parent"])
    kept = _within_reach(found, point).select(*point, "tile")
    leaves = small_side(places.withColumn("tile", _tile(TILE_SIDES[-1])))
    away = distance_km(F.col("lat"), F.col("lon"), F.col("cell_lat"), F.col("cell_lon"))
    measured = kept.join(leaves, [group, "tile"]).withColumn("distance_km", away)
    best = (measured.withColumn("least", F.min("distance_km").over(Window.partitionBy(*point)))
            .where(F.col("distance_km") <= F.col("least") + TIE_KM)
            .groupBy(*point).agg(F.min(F.struct("cell_lat", "cell_lon", "distance_km")).alias("best")))
    return points.join(best, point, "left").select(*point, "best.cell_lat", "best.cell_lon", "best.distance_km")
