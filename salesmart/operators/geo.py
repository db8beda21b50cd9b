"""Reseller geography from a map extract: containment in state areas, boundary
rings, postcodes of address points, postal areas and their dissolved shapes.

Point-in-area is a ray-crossing count done as an equi-join: boundary segments are
copied to every latitude band they span, points join the segments of their own band,
and a point is inside an area when the crossings to its right are odd. No pair of
point and segment from different bands is ever formed.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.geo import normalize_postal_code, ring_of, tag
from salesmart.operators import polygon_union
from salesmart.operators.geocode import PLACE
from salesmart.store import checkpoint_dir

BAND = 0.25  # degrees of latitude per band
CELL = 1.0  # degrees per side of the bounding-box grid
STRIPS = 256  # strips that a place is divided into at most
STRIP_EDGES = 400  # edges that a strip should start with


def outer_rings(relations: DataFrame) -> DataFrame:
    """(relation_id, member_index, ring) for every outer way member with at least
    three distinct points, each closed on its own."""
    m = relations.select("relation_id", F.posexplode("members").alias("member_index", "m"))
    return (m.where((F.col("m.role") == "outer") & (F.col("m.type") == "way")
                    & F.col("m.geometry").isNotNull()
                    & (F.size(F.array_distinct("m.geometry")) >= 3))
            .select("relation_id", F.col("member_index").cast("int"),
                    ring_of(F.col("m.geometry")).alias("ring")))


def state_areas(relations: DataFrame) -> DataFrame:
    """Relations of admin_level 4 administrative boundaries, with their name."""
    t = F.col("tags")
    return relations.where((tag(t, "boundary") == "administrative")
                           & (tag(t, "admin_level") == "4")
                           & tag(t, "name").isNotNull()).select(
        "relation_id", tag(t, "name").alias("area"), "members")


def boundary_segments(areas: DataFrame) -> DataFrame:
    """(area, x1, y1, x2, y2) between consecutive points of every outer way member,
    ways not stitched together; horizontal segments never cross a ray and are left
    out."""
    m = areas.select("area", F.explode("members").alias("m")).where(
        (F.col("m.role") == "outer") & (F.col("m.type") == "way")
        & (F.size("m.geometry") >= 2))
    g = F.col("m.geometry")
    pairs = F.arrays_zip(F.slice(g, 1, F.size(g) - 1).alias("a"),
                         F.slice(g, 2, F.size(g) - 1).alias("b"))
    return (m.select("area", F.explode(pairs).alias("s"))
            .select("area", F.col("s.a.lon").alias("x1"), F.col("s.a.lat").alias("y1"),
                    F.col("s.b.lon").alias("x2"), F.col("s.b.lat").alias("y2"))
            .where(F.col("y1") != F.col("y2")))


def _band(y):
    return F.floor(y / F.lit(BAND)).cast("long")


def _cell(v):
    return F.floor(v / F.lit(CELL)).cast("long")


def area_boxes(segments: DataFrame) -> DataFrame:
    """Each area's bounding box, copied to every CELL-sized grid cell it touches."""
    boxes = segments.groupBy("area").agg(
        F.min(F.least("x1", "x2")).alias("xmin"), F.max(F.greatest("x1", "x2")).alias("xmax"),
        F.min(F.least("y1", "y2")).alias("ymin"), F.max(F.greatest("y1", "y2")).alias("ymax"))
    return boxes.select(
        "area", "xmin", "xmax", "ymin", "ymax",
        F.explode(F.sequence(_cell(F.col("ymin")), _cell(F.col("ymax")))).alias("cy"),
    ).select("*", F.explode(F.sequence(_cell(F.col("xmin")),
                                       _cell(F.col("xmax")))).alias("cx"))


def banded_segments(segments: DataFrame) -> DataFrame:
    """Segments copied to every latitude band they span."""
    return segments.withColumn("band", F.explode(F.sequence(
        _band(F.least("y1", "y2")), _band(F.greatest("y1", "y2")))))


def points_in_areas(points: DataFrame, segments: DataFrame, id_cols: list[str],
                    boxes: DataFrame | None = None,
                    banded: DataFrame | None = None) -> DataFrame:
    """(id_cols..., area) for every point (columns id_cols, x, y) strictly inside an
    area by the even-odd crossing rule; points on a boundary may go either way.
    `id_cols` must identify a point: crossings are counted per id and area.

    Two equi-joins keep the work local. Points first meet the areas whose bounding
    box covers their grid cell (`area_boxes`); then each (point, area) meets only
    that area's segments in the point's latitude band (`banded_segments`). Area
    outlines do not grow with the number of points, so Spark can broadcast both lookups;
    otherwise it splits a band crowded with points among tasks.
    `boxes` and `banded` may be passed in when already built.
    """
    boxes = area_boxes(segments) if boxes is None else boxes
    banded = banded_segments(segments) if banded is None else banded
    pts = points.withColumns({"cy": _cell(F.col("y")), "cx": _cell(F.col("x"))})
    cand = pts.join(boxes, ["cy", "cx"]).where(
        (F.col("x") >= F.col("xmin")) & (F.col("x") <= F.col("xmax"))
        & (F.col("y") >= F.col("ymin"))
        & (F.col("y") <= F.col("ymax"))).select(*id_cols, "x", "y", "area")
    j = cand.withColumn("band", _band(F.col("y"))).join(banded, ["area", "band"])
    crosses = (((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y")))
               & (F.col("x") < F.col("x1") + (F.col("y") - F.col("y1"))
                  * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))))
    return (j.where(crosses).groupBy(*id_cols, "area").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") % 2 == 1).select(*id_cols, "area"))


class MapLayers:
    """The frames a job derives from one map extract, each built once.

    Every layer is checkpointed the first time it is used, so the several steps of
    a geography job that need state outlines, rings or address points read them
    from one materialised copy instead of re-deriving them from the relations.
    Layers are small next to the map itself, and do not grow with the sales data.
    """

    def __init__(self, nodes: DataFrame | None, relations: DataFrame):
        self.nodes, self.relations = nodes, relations
        self._built: dict[str, DataFrame] = {}

    def _layer(self, name: str, build) -> DataFrame:
        if name not in self._built:
            checkpoint_dir(self.relations.sparkSession)
            self._built[name] = build().checkpoint()
        return self._built[name]

    @property
    def segments(self) -> DataFrame:
        return self._layer("segments", lambda: boundary_segments(state_areas(self.relations)))

    @property
    def boxes(self) -> DataFrame:
        return self._layer("boxes", lambda: area_boxes(self.segments))

    @property
    def banded(self) -> DataFrame:
        return self._layer("banded", lambda: banded_segments(self.segments))

    @property
    def rings(self) -> DataFrame:
        return self._layer("rings", lambda: outer_rings(self.relations))

    @property
    def admin_rings(self) -> DataFrame:
        """Rings of administrative relations with their name tag."""
        def build():
            t = F.col("tags")
            named = self.relations.where(tag(t, "boundary") == "administrative").select(
                "relation_id", tag(t, "name").alias("name"))
            return self.rings.join(named, "relation_id")
        return self._layer("admin_rings", build)

    @property
    def postal(self) -> DataFrame:
        return self._layer("postal", lambda: postal_relations(self.relations))

    @property
    def addresses(self) -> DataFrame:
        """(__city, __state, __postcode) of address nodes inside a state."""
        def build():
            t = F.col("tags")
            addr = self.nodes.where(tag(t, "addr:city").isNotNull()
                                    & tag(t, "addr:postcode").isNotNull())
            inside = self.inside(addr.select("node_id", F.col("lon").alias("x"),
                                              F.col("lat").alias("y")), ["node_id"])
            return addr.join(inside, "node_id").select(
                tag(t, "addr:city").alias("__city"), F.col("area").alias("__state"),
                tag(t, "addr:postcode").alias("__postcode"))
        return self._layer("addresses", build)

    def inside(self, points: DataFrame, id_cols: list[str]) -> DataFrame:
        """`points_in_areas` against the states of this map."""
        return points_in_areas(points, self.segments, id_cols, self.boxes, self.banded)


def nodes_in_states(nodes: DataFrame, relations: DataFrame) -> DataFrame:
    """(node_id, state) for map nodes strictly inside a state's area."""
    pts = nodes.select("node_id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    return MapLayers(nodes, relations).inside(pts, ["node_id"]).withColumnRenamed(
        "area", "state")


def pending_places(resellers: DataFrame, shape_only: bool = False) -> DataFrame:
    """Distinct places of resellers lacking a shape (or, unless `shape_only`, a
    latitude or longitude); null parts kept and equal to each other."""
    missing = F.col("CityShape").isNull()
    if not shape_only:
        missing = missing | F.col("Latitude").isNull() | F.col("Longitude").isNull()
    return resellers.where(missing).select(*PLACE).distinct()


def complete(places: DataFrame) -> DataFrame:
    return places.where(F.col("City").isNotNull() & F.col("StateProvince").isNotNull()
                        & F.col("CountryRegion").isNotNull())


def city_boundary_rings(places: DataFrame, layers: MapLayers) -> DataFrame:
    """Per place, the rings of administrative relations named after its city with a
    vertex inside its state, ordered by relation then member; null when none."""
    cand = complete(places).join(layers.admin_rings, F.col("City") == F.col("name"))
    vertices = (cand.select(*PLACE, "relation_id", F.explode("ring").alias("p"))
                .select(*PLACE, "relation_id", F.col("p.lon").alias("x"),
                        F.col("p.lat").alias("y")).distinct())
    # Each vertex is its own point: the crossing parity is taken per vertex.
    inside = layers.inside(vertices, PLACE + ["relation_id", "x", "y"])
    ok = (inside.where(F.col("area") == F.col("StateProvince"))
          .select(*PLACE, "relation_id").distinct())
    kept = cand.join(ok, PLACE + ["relation_id"], "left_semi")
    collected = kept.groupBy(*PLACE).agg(F.sort_array(F.collect_list(
        F.struct("relation_id", "member_index", "ring"))).alias("r"))
    collected = collected.select(*PLACE, F.transform("r", lambda x: x["ring"]).alias("rings"))
    return _with_places(places, collected, {"rings": None})


def _with_places(places: DataFrame, found: DataFrame, defaults: dict) -> DataFrame:
    """Left join `found` back onto every place, null parts matching null parts."""
    f = found.select(*[F.col(c).alias(f"__{c}") for c in PLACE],
                     *[c for c in found.columns if c not in PLACE])
    cond = None
    for c in PLACE:
        term = F.col(c).eqNullSafe(F.col(f"__{c}"))
        cond = term if cond is None else cond & term
    out = places.join(f, cond, "left").drop(*[f"__{c}" for c in PLACE])
    return out.withColumns({k: F.coalesce(F.col(k), v) for k, v in defaults.items()
                            if v is not None})


def place_postcodes(places: DataFrame, layers: MapLayers) -> DataFrame:
    """Per place, its sorted distinct normalised postcodes (empty when none)."""
    j = complete(places).join(layers.addresses, (F.col("City") == F.col("__city"))
                              & (F.col("StateProvince") == F.col("__state")))
    found = j.groupBy(*PLACE).agg(F.sort_array(F.collect_set(
        normalize_postal_code(F.col("__postcode"), F.col("CountryRegion")))).alias("codes"))
    return _with_places(places, found, {"codes": F.array().cast("array<string>")})


def postal_relations(relations: DataFrame) -> DataFrame:
    """(relation_id, raw, country, code) of relations with an addr:postcode tag."""
    t = F.col("tags")
    r = relations.where(tag(t, "addr:postcode").isNotNull()).select(
        "relation_id", tag(t, "addr:postcode").alias("raw"),
        tag(t, "is_in:country").alias("country"))
    return r.withColumn("code", normalize_postal_code(F.col("raw"), F.col("country")))


def postal_rings(places: DataFrame, layers: MapLayers) -> DataFrame:
    """(place..., relation_id, member_index, ring) of postal areas whose postcode,
    normalised by the place's country, is one of the place's codes."""
    codes = place_postcodes(places, layers).select(*PLACE, F.explode("codes").alias("code"))
    rel = layers.postal.where(F.col("country").isNotNull())
    matched = codes.join(rel, (F.col("CountryRegion") == F.col("country"))
                         & (codes["code"] == rel["code"]))
    return matched.select(*PLACE, "relation_id").distinct().join(
        layers.rings, "relation_id").select(*PLACE, "relation_id", "member_index", "ring")


def _strips(edges: DataFrame) -> DataFrame:
    """Per place the latitudes that divide it into strips of about STRIP_EDGES edges; one
    strip holds more only if the place has over STRIPS times as many edges."""
    parts = F.percentile_approx("y1", [i / STRIPS for i in range(1, STRIPS)], 10 * STRIPS)
    step = F.greatest(F.lit(1), F.floor(F.lit(STRIPS * STRIP_EDGES) / F.count(F.lit(1))))
    return edges.groupBy(*PLACE).agg(parts.alias("parts"), step.alias("step")).select(
        *[F.col(c).alias(f"__{c}") for c in PLACE],
        F.array_distinct(F.filter("parts", lambda _, i: (i + 1) % F.col("step") == 0)).alias("borders"))


def _in_strips(edges: DataFrame, strips: DataFrame) -> DataFrame:
    """Edges copied to every `strip` they touch; the one that holds an edge's middle is its `own`."""
    def strip(y):
        return F.size(F.filter("borders", lambda b: b <= y))

    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in PLACE]
    touched = F.sequence(strip(F.least("y1", "y2") - 1), strip(F.greatest("y1", "y2") + 1))
    return (edges.join(strips, same).select(*edges.columns, strip((F.col("y1") + F.col("y2")) / 2).alias("middle"),
                                            F.explode(touched).alias("strip"))
            .withColumn("own", F.col("middle") == F.col("strip")).drop("middle"))


def dissolve(rings: DataFrame) -> DataFrame:
    """Union of each place's rings (each ring filled by the even-odd rule).

    Edges are snapped to a grid of 1e-7 degrees and dealt to strips of latitude. Within a
    strip, edges are cut where they meet. A piece belongs to the boundary of the union if
    only one of its sides is inside a ring, which the pieces of its strip tell. So a task
    holds strips, however many areas a place has; only the boundary that is left, which
    the place's row has to hold anyway, is joined to rings in one task.
    """
    # Workers need not have this package installed: the kernels travel with the tasks,
    # pickled by value.
    cloudpickle.register_pickle_by_value(polygon_union)
    checkpoint_dir(rings.sparkSession)
    key = [*PLACE, "relation_id", "member_index"]

    def pairs(points):
        n = F.size(points) - 1
        return F.posexplode(F.arrays_zip(F.slice(points, 1, n).alias("a"), F.slice(points, 2, n).alias("b")))

    grid = F.transform("ring", lambda p: F.struct(F.rint(p["lon"] * polygon_union.GRID).alias("x"),
                                                  F.rint(p["lat"] * polygon_union.GRID).alias("y")))
    # Pieces run from left to right: the sides of an edge do not depend on its direction.
    low, high = F.least("s.a", "s.b"), F.greatest("s.a", "s.b")
    sides = [low["x"].alias("x1"), low["y"].alias("y1"), high["x"].alias("x2"), high["y"].alias("y2")]
    edges = (rings.where(F.size("ring") > 1).select(*key, grid.alias("ring")).select(*key, pairs(F.col("ring")).alias("pos", "s"))
             .where("s.a != s.b").select(*key, "pos", *sides).checkpoint())
    strips = _strips(edges)
    points = _in_strips(edges, strips).groupBy(*PLACE, "strip").applyInPandas(
        polygon_union.cut_points, polygon_union.POINTS_SCHEMA)
    # A meeting point may be found in several strips, but counts once.
    along = points.groupBy(*key, "pos").agg(F.array_sort(F.collect_set(F.struct("t", "x", "y"))).alias("p"))
    places = F.transform("p", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    pieces = (along.select(*key, places.alias("p")).select(*key, pairs(F.col("p")).alias("pos", "s"))
              .where("s.a != s.b").select(*key, *sides))
    boundary = _in_strips(pieces, strips).groupBy(*PLACE, "strip").applyInPandas(
        polygon_union.boundary, polygon_union.BOUNDARY_SCHEMA)
    return boundary.groupBy(*PLACE).applyInPandas(
        polygon_union.shape, polygon_union.DISSOLVED_SCHEMA)
