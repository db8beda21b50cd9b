"""Column profiles and the rhythm of resellers, against plain Python."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest

from salesmart.functions.text import NULL_TOKENS
from salesmart.plans import profile, reports
from salesmart.sources.tables import WAREHOUSE_NAMES


def day(text):
    """The date that a text names, or none."""
    found = re.fullmatch(r"(?:[A-Za-z]+, )?([A-Za-z]+ \d{1,2}, \d{4})", (text or "").strip())
    try:
        return found and datetime.strptime(found[1], "%B %d, %Y").date()
    except ValueError:
        return None


def kind(values):
    texts = [v.strip() for v in values]
    checks = {"integer": lambda t: re.fullmatch("-?[0-9]+", t), "date": day,
              "amount": lambda t: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t.replace("$", "").replace(",", ""))}
    return next((k for k in ("integer", "amount", "date") if texts and sum(bool(checks[k](t)) for t in texts) >= 0.99 * len(texts)), "text")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_landed_tables(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    found = {(r["table_name"], r["column_name"]): r for r in profile.profile_landed_tables(spark, d).collect()}
    columns = 0
    for name in WAREHOUSE_NAMES:
        table = spark.read.parquet(f"{d}/{name}.parquet")
        rows = table.collect()
        for column in (c for c, t in table.dtypes if t == "string"):
            columns += 1
            values = [r[column] for r in rows if r[column] is not None and r[column] not in NULL_TOKENS]
            r = found[name, column]
            assert (r["rows"], r["missing"], r["proposed_type"]) == (len(rows), len(rows) - len(values), kind(values)), column
            assert r["distinct_values"] == pytest.approx(len(set(values)), rel=0.05)
            assert r["is_key"] == (len(rows) > 0 and len(set(values)) == len(rows))
    assert len(found) == columns


def test_sketch_error_and_a_key_with_one_repeat(spark):
    # Made-up values: all different but for one.
    table = spark.range(200_000).selectExpr("cast(id as string) k", "cast(greatest(id, 1) as string) r", "cast(null as string) n")
    found = {r["column_name"]: r for r in profile.profile_tables(spark, {"t": table}).collect()}
    assert found["k"]["distinct_values"] == pytest.approx(200_000, rel=0.03)
    assert [found[c]["is_key"] for c in "krn"] == [True, False, False]
    assert (found["n"]["missing"], found["n"]["proposed_type"]) == (200_000, "text")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reseller_lapse(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    days = defaultdict(set)
    for r in spark.read.parquet(f"{d}/order_lines.parquet").collect():
        if found := day(r["OrderDate"]):
            days[r["ResellerKey"]].add(found)
    latest, expected = max(max(x) for x in days.values()), Counter()
    for r in spark.read.parquet(f"{d}/resellers.parquet").collect():
        own = sorted(days.get(r["ResellerKey"], []))
        gap = median((b - a).days for a, b in zip(own, own[1:], strict=False)) if len(own) > 1 else None
        silent = (latest - own[-1]).days if own else None
        expected[r["ResellerKey"], len(own), own[-1] if own else None, gap, silent, silent / gap if gap else None] += 1
    assert Counter(map(tuple, reports.reseller_lapse(spark, d).collect())) == expected
