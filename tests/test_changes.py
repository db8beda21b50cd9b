"""The change feed applied by Spark equals a one-change-at-a-time replay in Python."""

import datetime
from collections import Counter

import pytest
from salesmart.operators.facts import LINE_COLUMNS

CHANGE_SCHEMA = ("change_id bigint, change_ts timestamp, op string, OldSalesOrderKey string, "
                 "SalesOrderKey string, " + ", ".join(f"{c} string" for c in LINE_COLUMNS))
LINE_SCHEMA = ", ".join(f"{c} string" for c in LINE_COLUMNS)


def key(values):
    return f"{values[0] or ''}.{values[2] or ''}"


def replay(lines, changes):
    """Apply each distinct change_id once, in (change_ts, change_id) order."""
    current = [tuple(r) for r in lines]
    seen = {}
    for c in changes:
        seen.setdefault(c["change_id"], c)
    for c in sorted(seen.values(), key=lambda c: (c["change_ts"], c["change_id"])):
        values = tuple(c[k] for k in LINE_COLUMNS)
        if c["op"] == "insert":
            current.append(values)
        elif c["op"] == "update":
            current = [values if key(r) == c["OldSalesOrderKey"] else r for r in current]
        elif c["op"] == "delete":
            current = [r for r in current if key(r) != c["OldSalesOrderKey"]]
    return Counter(r + (key(r),) for r in current)


def line(order, product, qty="1"):
    return (order, "May 1, 2024", product, "100001", "270", "1", qty, "$1.00", "$1.00", "$0.50")


def change(cid, minute, op, old, values=None):
    values = values or (None,) * 10
    ts = datetime.datetime(2025, 7, 1, 0, 0) + datetime.timedelta(minutes=minute)
    return (cid, ts, op, old, None) + tuple(values)


def test_bucketed_rows_are_written_where_they_are(spark, tmp_path):
    from salesmart import store

    # Rows that no task may shuffle: each of the three tasks writes to every bucket.
    rows = spark.range(0, 3000, 1, 3).selectExpr("CAST(id AS string) k")
    store.write_buckets(rows, str(tmp_path), "k", 4)
    assert len(list(tmp_path.rglob("rows/**/*.parquet"))) == 3 * 4
    assert store.read_buckets(spark, str(tmp_path), rows.schema).distinct().count() == 3000
