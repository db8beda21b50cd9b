"""Geography jobs: pending places, geocodes, boundaries, postcodes, dissolved postal
shapes, and the two passes that write them onto the Reseller table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import store
from salesmart.functions.geo import multipolygon_wkt, point_wkt
from salesmart.functions.text import clean_currency
from salesmart.operators import boundaries, geo
from salesmart.operators.geocode import (
    PLACE,
    best_by_exact_place,
    best_by_normalised_place,
    geocode_places,
    geocode_texts,
    place_key,
)
from salesmart.operators.joins import keyed_update
from salesmart.operators.nearest import nearest
from salesmart.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def pending_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places still lacking a latitude, a longitude or a city shape."""
    return geo.pending_places(_t(spark, data_dir, "resellers"))


def pending_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places still lacking a city shape."""
    return geo.pending_places(_t(spark, data_dir, "resellers"), shape_only=True)


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place pending geocoding with its best gazetteer coordinates, or nulls."""
    return geocode_places(pending_geocodes(spark, data_dir), _t(spark, data_dir, "gazetteer"))


def points_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map nodes strictly inside each state's boundary."""
    return geo.nodes_in_states(_t(spark, data_dir, "osm_nodes"),
                               _t(spark, data_dir, "osm_relations"))


def outer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outer way of every relation as its own closed ring."""
    return geo.outer_rings(_t(spark, data_dir, "osm_relations"))


def _layers(spark, data_dir) -> geo.MapLayers:
    return geo.MapLayers(_t(spark, data_dir, "osm_nodes"), _t(spark, data_dir, "osm_relations"))


def city_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary rings of each pending place's city inside its state, unmerged."""
    places = geo.complete(pending_geocodes(spark, data_dir))
    return geo.city_boundary_rings(places, _layers(spark, data_dir))


def normalize_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes of postal relations normalised by their country."""
    return geo.postal_relations(_t(spark, data_dir, "osm_relations"))


def city_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised postcodes of each shapeless place's city inside its state."""
    return geo.place_postcodes(pending_shapes(spark, data_dir), _layers(spark, data_dir))


def _postal_rings(spark, data_dir, places, layers=None):
    return geo.postal_rings(places, layers or _layers(spark, data_dir))


def postal_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer rings of the postal areas of each shapeless place."""
    return _postal_rings(spark, data_dir, pending_shapes(spark, data_dir))


def dissolve_city_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of each shapeless place's postal areas, with area, parts and holes."""
    return geo.dissolve(_postal_rings(spark, data_dir, pending_shapes(spark, data_dir)))


def _shape_or_point(spark, data_dir, resellers, layers=None):
    places = geo.pending_places(resellers, shape_only=True)
    coded = geocode_places(places, _t(spark, data_dir, "gazetteer"))
    shapes = geo.dissolve(_postal_rings(spark, data_dir, places, layers)).select(
        *PLACE, "shape")
    j = geo._with_places(coded, shapes, {})
    has_point = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    return j.select(
        *PLACE,
        F.when(F.col("shape").isNotNull(), "shape").when(has_point, "point")
        .otherwise("none").alias("kind"),
        "Latitude", "Longitude",
        F.coalesce(F.col("shape"), F.when(has_point, point_wkt(F.col("Longitude"),
                                                               F.col("Latitude"))))
        .alias("CityShape"))


def shape_or_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shapeless place's dissolved shape, else its geocoded point, else none."""
    return _shape_or_point(spark, data_dir, _t(spark, data_dir, "resellers"))


def _boundary_pass(spark, data_dir, resellers, layers=None):
    places = geo.complete(geo.pending_places(resellers))
    coded = geocode_places(places, _t(spark, data_dir, "gazetteer"))
    rings = geo.city_boundary_rings(places, layers or _layers(spark, data_dir))
    src = geo._with_places(coded, rings, {}).select(
        *PLACE, "Latitude", "Longitude", multipolygon_wkt(F.col("rings")).alias("CityShape"))
    return keyed_update(resellers, src, PLACE,
                        {"Latitude": "Latitude", "Longitude": "Longitude",
                         "CityShape": "CityShape"})


def _postal_pass(spark, data_dir, resellers, layers=None):
    src = _shape_or_point(spark, data_dir, resellers, layers).where(F.col("kind") != "none")
    return keyed_update(resellers, src, PLACE,
                        {"Latitude": "Latitude", "Longitude": "Longitude",
                         "CityShape": "CityShape"})


def enrich_resellers_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First pass: geocode and city boundary onto every reseller of a pending place."""
    out = _boundary_pass(spark, data_dir, _t(spark, data_dir, "resellers"))
    return store.write_parquet(out, store.table_path(spark, data_dir, "geo_boundary",
                                                     "Reseller"))


def enrich_resellers_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second pass: dissolved postal shape or geocoded point for shapeless places."""
    out = _postal_pass(spark, data_dir, _t(spark, data_dir, "resellers"))
    return store.write_parquet(out, store.table_path(spark, data_dir, "geo_postal",
                                                     "Reseller"))


def enrich_resellers_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both passes in order; the second starts from the first one's written table.
    The map layers are derived once and shared by both passes."""
    layers = _layers(spark, data_dir)
    first = store.write_parquet(
        _boundary_pass(spark, data_dir, _t(spark, data_dir, "resellers"), layers),
        store.table_path(spark, data_dir, "geo_boundary", "Reseller"))
    return store.write_parquet(_postal_pass(spark, data_dir, first, layers),
                               store.table_path(spark, data_dir, "curated", "Reseller"))


def keyed_update_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseller coordinates from the gazetteer's best row per exact place."""
    src = best_by_exact_place(_t(spark, data_dir, "gazetteer")).select(
        F.col("city").alias("City"), F.col("state").alias("StateProvince"),
        F.col("country").alias("CountryRegion"), "lat", "lon")
    return keyed_update(_t(spark, data_dir, "resellers"), src, PLACE,
                        {"Latitude": "lat", "Longitude": "lon"})


def reseller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gazetteer place with its nearest reseller and the distance to it.

    Resellers without coordinates of their own stand at their place's best gazetteer entry.
    """
    gazetteer = _t(spark, data_dir, "gazetteer")
    resellers = _t(spark, data_dir, "resellers").select("ResellerKey", "Latitude", "Longitude", *PLACE)
    own = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    places = geocode_places(resellers.where(~own).select(*PLACE).distinct(), gazetteer).where("place_id IS NOT NULL")
    located = resellers.where(~own).drop("Latitude", "Longitude").join(places, PLACE)
    columns = [F.col("ResellerKey").alias("key"), F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon")]
    points = store.write_parquet(resellers.where(own).select(columns).unionByName(located.select(columns)),
                                 store.run_path(spark, data_dir, "reseller_positions"))
    found = nearest(gazetteer.select(F.col("place_id").alias("id"), "lat", "lon"), points)
    return gazetteer.join(found.withColumnRenamed("id", "place_id"), "place_id", "left").select(
        "place_id", "city", "state", "country", F.col("key").alias("ResellerKey"), "distance_km")


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place meant by each typed address of a prospect, spelling mistakes included."""
    return geocode_texts(_t(spark, data_dir, "prospect_addresses"), _t(spark, data_dir, "gazetteer"))


def assemble_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area of the detailed map as one shape, joined from its ways."""
    return boundaries.assemble(_t(spark, data_dir, "map_areas"))


def sales_by_map_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resellers, order lines and sales within each complete area of the detailed map."""
    areas, lines = _t(spark, data_dir, "map_areas"), _t(spark, data_dir, "order_lines")
    resellers = _t(spark, data_dir, "resellers")
    found = best_by_normalised_place(_t(spark, data_dir, "gazetteer"))
    key = place_key(F.col("City"), F.col("StateProvince"), F.col("CountryRegion"))
    known = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    placed = resellers.select("ResellerKey", "Latitude", "Longitude", *[k.alias(f"__g{i}") for i, k in enumerate(key)]).join(
        found, ["__g0", "__g1", "__g2"], "left").select(
        "ResellerKey", F.when(known, F.col("Longitude")).otherwise(F.col("__best.lon")).alias("x"),
        F.when(known, F.col("Latitude")).otherwise(F.col("__best.lat")).alias("y")).where("x is not null and y is not null")
    inside = geo.points_in_areas(placed, boundaries.outline_segments(areas), ["ResellerKey"])
    # Lines are added up by reseller first, so a popular one is a single row in the join.
    sold = lines.where(F.col("ResellerKey").isNotNull()).groupBy("ResellerKey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(clean_currency("Sales")).alias("sales"))
    totals = inside.join(sold, "ResellerKey", "left").groupBy(F.col("area").alias("area_id")).agg(
        F.count(F.lit(1)).alias("resellers"), F.sum("lines").alias("lines"), F.sum("sales").cast("decimal(29,4)").alias("sales"))
    complete = boundaries.is_complete(boundaries.outline_ways(F.col("members")))
    counts = [F.when(F.col("complete"), F.coalesce(c, F.lit(0))).alias(c) for c in ("resellers", "lines")]
    return areas.select("area_id", "name", complete.alias("complete")).join(totals, "area_id", "left").select(
        "area_id", "name", "complete", *counts, "sales")
