"""Delivered files against a character-by-character reader, and hand-made rows."""

import datetime
from collections import Counter

import pytest

from salesmart.plans import deliveries
from salesmart.sources.tables import read_table


def read_records(text, sep):
    """Records of a text as lists of unquoted fields; empty lines are left out."""
    records, fields, field, i = [], [], "", 0
    text = text.replace("\r\n", "\n") if '"' not in text else text
    if text and not text.endswith("\n"):
        text += "\n"
    start = True
    while i < len(text):
        if start and text[i] == '"':
            i += 1
            while True:
                if text[i] == '"' and text[i + 1: i + 2] == '"':
                    field, i = field + '"', i + 2
                elif text[i] == '"':
                    i += 1
                    break
                else:
                    field, i = field + text[i], i + 1
            start = False
        elif text[i] == sep:
            fields, field, i, start = fields + [field], "", i + 1, True
        elif text[i] == "\n" or text[i: i + 2] == "\r\n":
            i += 1 if text[i] == "\n" else 2
            if fields or field or not start:
                records.append(fields + [field])
            fields, field, start = [], "", True
        else:
            field, i, start = field + text[i], i + 1, False
    return records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_defects_by_file(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    per_file = {}
    for r in read_table(spark, d, "delivered_files").collect():
        source, day, name = r["path"].split("/")
        if name.endswith(".csv"):
            records = read_records(r["content"], r["delimiter"])
            wide = sum(len(x) > len(records[0]) for x in records[1:])
            per_file[source, name, day] = (max(len(records) - 1, 0), wide)
    expected = set()
    for (source, name, day), (records, wide) in per_file.items():
        before = [k for k in per_file if k[:2] == (source, name) and k[2] < day]
        expected.add((source, name, datetime.date.fromisoformat(day), records, wide,
                      per_file[max(before)][1] if before else None))
    got = [tuple(r) for r in deliveries.defects_by_file(spark, d).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reseller_history(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    states = {}
    files = [r for r in read_table(spark, d, "delivered_files").collect() if r["path"].endswith("/Reseller.csv")]
    for r in sorted(files, key=lambda r: r["path"]):
        day = datetime.date.fromisoformat(r["path"].split("/")[1])
        header, *rows = read_records(r["content"], r["delimiter"]) or [[]]
        for row in rows:
            if len(row) <= len(header) and row[0]:
                row = [v or None for v in row] + [None] * (6 - len(row))
                states.setdefault(row[0], {})[day] = tuple(row)
    expected = Counter()
    for days in states.values():
        runs = []
        for day in sorted(days):
            if not runs or runs[-1][0] != days[day]:
                runs.append((days[day], day))
        for i, (state, day) in enumerate(runs):
            expected[state + (day, runs[i + 1][1] if i + 1 < len(runs) else None)] += 1
    assert Counter(tuple(r) for r in deliveries.reseller_history(spark, d).collect()) == expected


def test_records_of_odd_texts(spark):
    # Texts made up for the test.
    long_field = '"' + 'x""' * 20_000 + '"'
    rows = [("a/2025-01-01/A.csv", "|", 'h|i\n"x|\r\ny"|2|\r\n\r\n"q""r"|3\n4'),
            ("a/2025-01-01/B.csv", ",", ""),
            ("a/2025-01-01/C.csv", "^", "h\n" + long_field + "\n" + "^".join("1" * 5_000)),
            ("a/2025-01-01/D.csv", ",", "h,i\n")]
    files = spark.createDataFrame(rows, "path string, delimiter string, content string")
    got = {}
    for r in deliveries.delivered_records(files).collect():
        got.setdefault(r["table_name"], []).append((r["line_number"], r["fields"] and len(r["fields"]), r["rejected"]))
    assert sorted(got["A"]) == [(2, 3, True), (3, 2, False), (4, 1, False)]
    assert got["B"] == got["D"] == [(None, None, False)]
    assert sorted(got["C"]) == [(2, 1, False), (3, 5_000, True)]
