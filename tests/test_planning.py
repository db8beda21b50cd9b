"""Planning jobs against plain Python over the same tables."""

import math

import pytest

from salesmart.operators.nearest import nearest
from salesmart.plans import geography
from salesmart.sources.tables import read_table


def forecast_by_hand(totals, keys, base):
    """The twelve months after number `base`, from `totals` by territory and number of the month."""
    years = max(1, (base - min(m for _, m in totals) + 1) // 12)
    sold = {(k, m): v for (k, m), v in totals.items() if k in keys and base - 12 * years < m <= base}
    by_year = [sum(v for (_, m), v in sold.items() if (base - m) // 12 == age) for age in range(years)]
    found = {}
    for k in keys:
        share = sum(0.5 ** ((base - m) // 12) * v / by_year[(base - m) // 12] for (t, m), v in sold.items() if t == k)
        share /= sum(0.5 ** age for age in range(years))
        for month in range(base + 1, base + 13):
            season = sum(v for (_, m), v in sold.items() if (m - month) % 12 == 0) / sum(by_year)
            found[k, month] = by_year[0] * share * season
    return found


def km(a, b):
    (la, lo), (lb, lp) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reseller_coverage(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    gazetteer = read_table(spark, d, "gazetteer").collect()

    def norm(*parts):
        return None if None in parts else tuple(p.strip().lower() for p in parts)

    best = {}
    for g in sorted(gazetteer, key=lambda g: (g["importance"] is None, -(g["importance"] or 0), g["place_id"])):
        best.setdefault(norm(g["city"], g["state"], g["country"]), (g["lat"], g["lon"]))
    best.pop(None, None)
    points = {}
    for r in read_table(spark, d, "resellers").collect():
        own = (r["Latitude"], r["Longitude"])
        at = own if None not in own else best.get(norm(r["City"], r["StateProvince"], r["CountryRegion"]))
        if at:
            points[r["ResellerKey"]] = at
    got = geography.reseller_coverage(spark, d).collect()
    assert len(got) == len(gazetteer)
    where = {g["place_id"]: (g["lat"], g["lon"]) for g in gazetteer}
    for r in got:
        far, key = min((km(where[r["place_id"]], p), k) for k, p in points.items())
        assert r["distance_km"] == pytest.approx(far, abs=1e-6)
        assert points[r["ResellerKey"]] == points[key] and r["ResellerKey"] == key


def test_nearest_across_poles_and_the_date_line(spark):
    points = [("a", 89.0, 10.0), ("b", 0.0, 179.9), ("c", -45.0, 0.0), ("d", -45.0, 0.0), ("e", 0.0, -170.0)]
    places = [(1, 89.5, -170.0), (2, 0.0, -179.9), (3, -45.0, 0.001), (4, 45.0, 180.0), (5, -90.0, 77.0), (6, 0.0, 0.0)]
    got = nearest(spark.createDataFrame(places, "id int, lat double, lon double"),
                  spark.createDataFrame(points, "key string, lat double, lon double")).collect()
    assert len(got) == len(places)
    for r in got:
        place = places[r["id"] - 1][1:]
        far, key = min((km(place, p[1:]), p[0]) for p in points)
        assert r["key"] == key and r["distance_km"] == pytest.approx(far, abs=1e-6)
