"""Gazetteer lookups that stand in for a geocoding service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import strip_space

PLACE = ["City", "StateProvince", "CountryRegion"]


def place_key(city: Column, state: Column, country: Column) -> list[Column]:
    """Trimmed, lower-cased parts used to match a place to gazetteer rows."""
    return [F.lower(strip_space(c)) for c in (city, state, country)]


def _best(gazetteer: DataFrame, keys: list[Column]) -> DataFrame:
    """The best candidate per key: highest importance (null lowest), then smallest
    place_id. `min_by` combines map-side, so a popular key is not one task's work."""
    order = F.struct(F.col("importance").isNull(), -F.col("importance"), F.col("place_id"))
    return (gazetteer.select(*[k.alias(f"__g{i}") for i, k in enumerate(keys)],
                             "lat", "lon", "place_id", "importance")
            .groupBy("__g0", "__g1", "__g2")
            .agg(F.min_by(F.struct("lat", "lon", "place_id"), order).alias("__best")))


def best_by_normalised_place(gazetteer: DataFrame) -> DataFrame:
    """(__g0, __g1, __g2, __best) keyed by the trimmed, lower-cased triple."""
    return _best(gazetteer, place_key(F.col("city"), F.col("state"), F.col("country")))


def best_by_exact_place(gazetteer: DataFrame) -> DataFrame:
    """(city, state, country, lat, lon) best candidate per triple exactly as written."""
    b = _best(gazetteer, [F.col("city"), F.col("state"), F.col("country")])
    return b.select(F.col("__g0").alias("city"), F.col("__g1").alias("state"),
                    F.col("__g2").alias("country"), "__best.lat", "__best.lon")


def geocode_places(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Places (City, StateProvince, CountryRegion) with Latitude, Longitude and
    place_id of their best gazetteer candidate; nulls for a miss or a null part."""
    best = best_by_normalised_place(gazetteer)
    keys = place_key(F.col("City"), F.col("StateProvince"), F.col("CountryRegion"))
    p = places.select(*PLACE, *[k.alias(f"__p{i}") for i, k in enumerate(keys)])
    cond = ((p["__p0"] == best["__g0"]) & (p["__p1"] == best["__g1"])
            & (p["__p2"] == best["__g2"]))
    return p.join(best, cond, "left").select(
        *PLACE, F.col("__best.lat").alias("Latitude"),
        F.col("__best.lon").alias("Longitude"), F.col("__best.place_id").alias("place_id"))


def _shortened(name: Column) -> Column:
    """A name and all it becomes when one character is left out. Names that differ by one error
    have one of these in common."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.when(i == 0, name).otherwise(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))))


def typing_errors(typed: Column, name: Column) -> Column:
    """0 if the texts are equal; 1 if one character was inserted, deleted or replaced, or two
    neighbours were swapped; else null."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(typed, F.lit(1), i - 1), F.substring(typed, i + 1, F.lit(1)), F.substring(typed, i, F.lit(1)),
                        F.substring(typed, i + 2, F.length(typed))) == name

    swap = (F.length(typed) == F.length(name)) & (F.length(typed) > 1) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(typed) - 1, F.lit(1))), swapped)
    return F.when(typed == name, 0).when(F.levenshtein(typed, name, 1) == 1, 1).when(swap, 1)


def geocode_texts(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Typed addresses (prospect_id, address as 'city, state, country') with place_id, errors,
    Latitude and Longitude of the place they mean; nulls if none fits.

    Each part may hold one typing error; a missing state or country fits any. The place with the
    fewest errors counts, then the most important one. City names meet through an index of
    shortened names, so a name is compared only with those that are almost equal.
    """
    parts = F.split("address", ",")
    read = [F.lower(strip_space(F.get(parts, F.lit(i)))) for i in range(3)]
    typed = addresses.select("prospect_id", *[F.when((F.size(parts) <= 3) & (r != ""), r).alias(f"t{i}") for i, r in enumerate(read)])
    # Each different address is looked up once, and of equal places only the best one can win.
    wanted = typed.where(F.col("t0").isNotNull()).select("t0", "t1", "t2").distinct()
    order = F.struct(F.col("importance").isNull().alias("a"), (-F.col("importance")).alias("b"), F.col("place_id").alias("c"))
    names = [k.alias(f"g{i}") for i, k in enumerate(place_key(F.col("city"), F.col("state"), F.col("country")))]
    places = gazetteer.select(*names, "lat", "lon", order.alias("order")).groupBy("g0", "g1", "g2").agg(
        F.min_by(F.struct("order", "lat", "lon"), "order").alias("place"))

    cities = places.select("g0").distinct()
    # A text longer than every name by two characters fits none, however long it is.
    longest = cities.agg(F.max(F.length("g0"))).first()[0] or 0
    near = wanted.select("t0").distinct().where(F.length("t0") <= longest + 1)
    near = (near.select("t0", F.explode(_shortened(F.col("t0"))).alias("short"))
            .join(cities.select("g0", F.explode(_shortened(F.col("g0"))).alias("short")), "short").select("t0", "g0").distinct())
    near = near.withColumn("e0", typing_errors(F.col("t0"), F.col("g0"))).where(F.col("e0").isNotNull())

    fits = wanted.join(near, "t0").join(places, "g0").withColumns({
        f"e{i}": F.when(F.col(f"t{i}").isNull(), 0).otherwise(typing_errors(F.col(f"t{i}"), F.col(f"g{i}"))) for i in (1, 2)})
    errors = F.col("e0") + F.col("e1") + F.col("e2")
    best = fits.where(errors.isNotNull()).groupBy("t0", "t1", "t2").agg(
        F.min(F.struct(errors.alias("errors"), "place.order", "place.lat", "place.lon")).alias("best"))
    same = F.lit(True)
    for i in range(3):
        same &= typed[f"t{i}"].eqNullSafe(best[f"t{i}"])
    return typed.join(best, same, "left").select(
        "prospect_id", F.col("best.order.c").alias("place_id"), F.col("best.errors").cast("int").alias("errors"),
        F.col("best.lat").alias("Latitude"), F.col("best.lon").alias("Longitude"))
