"""Areas of a map whose outlines are split over several ways.

A row holds one area with all its members. Ways of the same role are joined end to end into
rings; each inner ring is a hole of the smallest outer ring around it.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHAPE_SCHEMA = "area_id long, complete boolean, outer_rings int, inner_rings int, area double, shape string"


def outline_ways(members: Column) -> Column:
    """The ways of an outline: role, and the coordinates x and y of their points."""
    ways = F.filter(members, lambda m: (m["type"] == "way") & m["role"].isin("outer", "inner") & (F.size(m["geometry"]) > 1))
    return F.transform(ways, lambda m: F.struct(
        m["role"].alias("role"), F.transform(m["geometry"], lambda p: p["lon"]).alias("x"),
        F.transform(m["geometry"], lambda p: p["lat"]).alias("y")))


def is_complete(ways: Column) -> Column:
    """Whether there are ways, and exactly two ends of a role meet wherever ways of it end."""
    def ends(way: Column) -> Column:
        return F.array(*[F.struct(way["role"], F.element_at(way["x"], i), F.element_at(way["y"], i)) for i in (1, -1)])

    in_order = F.array_sort(F.flatten(F.transform(ways, ends)))
    # Equal ends are neighbours now: each even place must equal the next one, and no further one.
    return (F.size(ways) > 0) & F.transform(F.array(in_order), lambda e: F.forall(
        F.sequence(F.lit(0), F.greatest(F.size(e) - 2, F.lit(0)), F.lit(2)),
        lambda i: (F.get(e, i) == F.get(e, i + 1)) & ~F.get(e, i + 1).eqNullSafe(F.get(e, i + 2))))[0]


def _rings(ways: list[np.ndarray]) -> list[np.ndarray]:
    """Ways as closed rings of points; wherever ways end, two ends meet."""
    at = defaultdict(list)
    for i, way in enumerate(ways):
        at[tuple(way[0])].append(i)
        at[tuple(way[-1])].append(i)
    rings, free = [], set(range(len(ways)))
    for i, way in enumerate(ways):
        if i not in free:
            continue
        free.remove(i)
        parts = [way]
        while tuple(parts[-1][-1]) != tuple(way[0]):
            end = tuple(parts[-1][-1])
            j = next(j for j in at[end] if j in free)
            free.remove(j)
            parts.append(ways[j] if tuple(ways[j][0]) == end else ways[j][::-1])
        rings.append(np.concatenate([way[:1], *(p[1:] for p in parts)]))
    return rings


def _area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return abs(float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))) / 2


def _crossings(ring: np.ndarray, y: float) -> np.ndarray:
    """Where the ring crosses the horizontal line at `y`, from left to right."""
    (x1, y1), (x2, y2) = ring[:-1].T, ring[1:].T
    cross = (y1 > y) != (y2 > y)
    return np.sort(x1[cross] + (y - y1[cross]) * (x2[cross] - x1[cross]) / (y2[cross] - y1[cross]))


def _point_inside(ring: np.ndarray) -> tuple[float, float] | None:
    """A point within the ring, away from its corners; null if it has no area."""
    levels = np.unique(ring[:, 1])
    if len(levels) < 2:
        return None
    y = (levels[len(levels) // 2 - 1] + levels[len(levels) // 2]) / 2
    x = _crossings(ring, y)
    widest = int(np.argmax(x[1::2] - x[::2]))
    return (x[2 * widest] + x[2 * widest + 1]) / 2, y


def _shape(ways: list) -> tuple[int, int, float, str]:
    rings = {role: _rings([np.column_stack([w["x"], w["y"]]) for w in ways if w["role"] == role]) for role in ("outer", "inner")}
    outer, holes = sorted(rings["outer"], key=_area), defaultdict(list)
    for ring in rings["inner"]:
        point = _point_inside(ring)
        around = (i for i, o in enumerate(outer) if point and np.sum(_crossings(o, point[1]) > point[0]) % 2)
        holes[next(around, None)].append(ring)

    def text(ring: np.ndarray) -> str:
        return "(" + ", ".join(f"{x!r} {y!r}" for x, y in ring.tolist()) + ")"

    polygons = ["(" + ", ".join(map(text, [ring, *holes[i]])) + ")" for i, ring in enumerate(outer)]
    area = sum(map(_area, outer)) - sum(map(_area, rings["inner"]))
    return len(outer), len(rings["inner"]), area, f"MULTIPOLYGON({', '.join(polygons)})"


def assemble(areas: DataFrame) -> DataFrame:
    """Map areas (area_id, members) -> complete, outer_rings, inner_rings, area and shape. The
    last four are null for an area that is not complete."""
    # Executors may lack this package: the functions travel with the task.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def assembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(area, bool(whole), *(_shape(ways) if whole else (None,) * 4))
                    for area, whole, ways in zip(batch["area_id"], batch["complete"], batch["ways"], strict=True)]
            found = pd.DataFrame(rows, columns=["area_id", "complete", "outer_rings", "inner_rings", "area", "shape"])
            yield found.astype({"outer_rings": "Int32", "inner_rings": "Int32", "area": "Float64"})

    ways = areas.select("area_id", outline_ways(F.col("members")).alias("ways"))
    return ways.withColumn("complete", is_complete(F.col("ways"))).mapInPandas(assembled, SHAPE_SCHEMA)


def outline_segments(areas: DataFrame) -> DataFrame:
    """(area, x1, y1, x2, y2) of all ways of complete areas, holes included; `area` is the
    area_id. Horizontal segments are left out, as no horizontal ray crosses them."""
    way = areas.select(F.col("area_id").alias("area"), outline_ways(F.col("members")).alias("ways")).where(
        is_complete(F.col("ways"))).select("area", F.explode("ways").alias("w"))
    step = F.explode(F.sequence(F.lit(1), F.size("w.x") - 1)).alias("i")
    return (way.select("area", "w", step).select(
        "area", *[F.element_at(f"w.{c}", F.col("i") + d).alias(f"{c}{d + 1}") for d in (0, 1) for c in ("x", "y")])
        .where("y1 != y2"))
