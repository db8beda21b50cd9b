"""Typed addresses and detailed map areas, against plain Python."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from salesmart.plans import geography


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def errors(typed, name):
    """Typing errors between two texts, 2 standing for more than one."""
    if typed == name:
        return 0
    if abs(len(typed) - len(name)) > 1:
        return 2
    i = next((i for i, (a, b) in enumerate(zip(typed, name, strict=False)) if a != b), min(len(typed), len(name)))
    one = (typed[i + 1:] == name[i:], typed[i:] == name[i + 1:], typed[i + 1:] == name[i + 1:],
           len(typed) == len(name) and typed[i:i + 2] == name[i:i + 2][::-1] and typed[i + 2:] == name[i + 2:])
    return 1 if any(one) else 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geocode_addresses(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    places = [(*(p[c].strip().lower() for c in ("city", "state", "country")), p) for p in rows(spark, d, "gazetteer")]
    expected, known = Counter(), {}
    for r in rows(spark, d, "prospect_addresses"):
        parts = tuple(p.strip().lower() for p in (r["address"] or "").split(","))
        if parts not in known:
            best = None
            if parts[0] and len(parts) <= 3:
                fits = []
                for *names, p in places:
                    found = [errors(a, b) for a, b in zip(parts, names, strict=False) if a]
                    if max(found) < 2:
                        fits.append((sum(found), p["importance"] is None, -(p["importance"] or 0), p["place_id"], p["lat"], p["lon"]))
                best = min(fits, default=None)
            known[parts] = (best[3], best[0], best[4], best[5]) if best else (None,) * 4
        expected[r["prospect_id"], *known[parts]] += 1
    assert Counter(map(tuple, geography.geocode_addresses(spark, d).collect())) == expected
    assert folder == "odd" or sum(k[2] == 1 for k in expected) > 50


def outline(area):
    """The ways of an area by role, and whether they close."""
    ways = defaultdict(list)
    for m in area["members"] or []:
        if m["type"] == "way" and m["role"] in ("outer", "inner") and m["geometry"]:
            ways[m["role"]].append([(p["lon"], p["lat"]) for p in m["geometry"]])
    ends = Counter((role, w[i]) for role, found in ways.items() for w in found for i in (0, -1))
    return ways, bool(ways) and set(ends.values()) == {2}


def crossed(segments, x, y):
    return sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for (x1, y1), (x2, y2) in segments) % 2


def steps(points):
    return list(zip(points, points[1:], strict=False))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assemble_boundaries(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    areas = {r["area_id"]: r for r in rows(spark, d, "map_areas")}
    found = geography.assemble_boundaries(spark, d).collect()
    assert sorted(r["area_id"] for r in found) == sorted(areas)
    for r in found:
        ways, complete = outline(areas[r["area_id"]])
        assert r["complete"] == complete
        if not complete:
            assert r["shape"] is r["area"] is r["outer_rings"] is r["inner_rings"] is None
            continue
        polygons = [[[tuple(map(float, p.split())) for p in ring.split(",")] for ring in re.findall(r"\(([^()]+)\)", polygon)]
                    for polygon in re.findall(r"\((\([^()]+\)(?:, \([^()]+\))*)\)", r["shape"])]
        rings = [ring for polygon in polygons for ring in polygon]
        assert (len(polygons), len(rings)) == (r["outer_rings"], r["outer_rings"] + r["inner_rings"])
        assert all(ring[0] == ring[-1] for ring in rings)
        # The rings have the very segments of the ways, and each hole lies within its polygon.
        both = [Counter(frozenset(s) for line in lines for s in steps(line)) for lines in (rings, [w for x in ways.values() for w in x])]
        assert both[0] == both[1]
        area = 0
        for outer, *holes in polygons:
            sizes = [abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in steps(ring))) / 2 for ring in (outer, *holes)]
            area += sizes[0] - sum(sizes[1:])
            for hole in holes:
                inside = sum(crossed(steps(outer), (x1 + x2) / 2, (y1 + y2) / 2) for (x1, y1), (x2, y2) in steps(hole))
                assert inside > len(hole) / 2
        assert r["area"] == pytest.approx(area, rel=1e-6)


def test_sales_by_map_area(spark, sf):
    best = {}
    for p in rows(spark, sf, "gazetteer"):
        key = tuple(p[c].strip().lower() for c in ("city", "state", "country"))
        rank = (p["importance"] is None, -(p["importance"] or 0), p["place_id"])
        best[key] = min(best.get(key, (rank, (p["lon"], p["lat"]))), (rank, (p["lon"], p["lat"])))
    sales, lines = defaultdict(lambda: None), Counter()
    for r in rows(spark, sf, "order_lines"):
        lines[r["ResellerKey"]] += 1
        text = (r["Sales"] or "").strip().replace("$", "").replace(",", "")
        if re.fullmatch(r"-?\d+(\.\d+)?", text):
            sales[r["ResellerKey"]] = (sales[r["ResellerKey"]] or 0) + Decimal(text)
    where = {}
    for r in rows(spark, sf, "resellers"):
        key = tuple((r[c] or "").strip().lower() for c in ("City", "StateProvince", "CountryRegion"))
        own = None not in (r["Latitude"], r["Longitude"])
        where[r["ResellerKey"]] = (r["Longitude"], r["Latitude"]) if own else best.get(key, (None, None))[1]
    expected = {}
    for area in rows(spark, sf, "map_areas"):
        ways, complete = outline(area)
        segments = [s for found in ways.values() for w in found for s in steps(w)]
        held = [k for k, p in where.items() if complete and p and crossed(segments, *p)]
        sold = [sales[k] for k in held if sales[k] is not None]
        expected[area["area_id"]] = (area["name"], complete, len(held), sum(lines[k] for k in held), sum(sold) if sold else None)
        if not complete:
            expected[area["area_id"]] = (area["name"], False, None, None, None)
    assert {r["area_id"]: tuple(r)[1:] for r in geography.sales_by_map_area(spark, sf).collect()} == expected
    assert sum((v[2] or 0) for v in expected.values()) > 0
