"""The nearest of many points on the globe, exactly and without comparing all pairs.

Points are unit vectors in a tree of cubes, each divided into 4 x 4 x 4 smaller ones; only
cubes that hold points exist. Every place walks down the tree with the cubes that may hold
its nearest point: a cube is dropped once its near side is farther than the far side of
another. What remains at the finest level is a handful of cubes of about 3 km.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
LEVELS = 6
# The cubes of the first levels are few whatever the data: at most 64, and about 1,500
# that touch the globe's surface. They may always be broadcast.
SMALL_LEVELS = 2
AXES = ["x", "y", "z"]


def _vector(lat: str, lon: str) -> list[Column]:
    phi, theta = F.radians(lat), F.radians(lon)
    return [(F.cos(phi) * F.cos(theta)).alias("x"), (F.cos(phi) * F.sin(theta)).alias("y"), F.sin(phi).alias("z")]


def _edge(level: int) -> float:
    return 2.0 / 4**level


def _cube(level: int) -> Column:
    return F.struct(*[F.floor((F.col(a) + 1) / _edge(level)).alias(a) for a in AXES])


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance on a sphere."""
    h = (F.pow(F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(F.col(lon2) - F.col(lon1)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest(places: DataFrame, points: DataFrame) -> DataFrame:
    """(id, key, distance_km): the point (key, lat, lon) nearest to each place (id, lat,
    lon); of equally near ones the smallest key. No points, no rows. `points` is read once
    per level, so it should be stored."""
    points = points.groupBy("lat", "lon").agg(F.min("key").alias("key")).select("*", *_vector("lat", "lon"))
    found = places.select("id", F.col("lat").alias("__lat"), F.col("lon").alias("__lon"),
                          *[v.alias(f"__{a}") for a, v in zip(AXES, _vector("lat", "lon"))], F.lit(0).alias("cube"))
    for level in range(1, LEVELS + 1):
        parent = F.lit(0) if level == 1 else _cube(level - 1)
        cubes = points.select(parent.alias("cube"), _cube(level).alias("child")).distinct()
        if level <= SMALL_LEVELS:
            cubes = F.broadcast(cubes)
        away = F.sqrt(sum((F.pow((F.col(f"child.{a}") + 0.5) * _edge(level) - 1 - F.col(f"__{a}"), 2) for a in AXES),
                          F.lit(0.0)))
        # Half a cube's diagonal, and some more for rounding.
        radius = _edge(level) * 3**0.5 / 2 + 1e-9
        found = (found.join(cubes, "cube").withColumn("away", away)
                 .withColumn("closest", F.min("away").over(Window.partitionBy("id")))
                 .where(F.col("away") <= F.col("closest") + 2 * radius)
                 .select("id", "__lat", "__lon", *[f"__{a}" for a in AXES], F.col("child").alias("cube")))
    reached = found.join(points.withColumn("cube", _cube(LEVELS)), "cube").select(
        "id", F.struct(distance_km("__lat", "__lon", "lat", "lon").alias("km"), "key").alias("hit"))
    return reached.groupBy("id").agg(F.min("hit").alias("hit")).select(
        "id", "hit.key", F.col("hit.km").alias("distance_km"))
