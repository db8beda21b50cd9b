"""Stored files with quoted line breaks, against Python's csv module."""

import csv
import io
import os

import pytest
from salesmart.plans import deliveries

# Made up: quotes in odd places, breaks of both kinds, and a field over many lines.
TEXTS = {
    "a/1/Sales.csv": ('h,i\r\n"x\r\ny, z",2\r\n\r\n5" pipe,"a ""b"""\n"one\n\n\ntwo",3\n"",\n"q"r"s,4', ","),
    "b+c/1 2/Sales.csv": ("h|i\n" + '"' + "long\n" * 400 + '"|1\n' + '1|"a|b"\n' * 50 + '"x""\n""y"|2\n', "|"),
    "d/1/Sales.csv": ("", ";"),
    "e/1/Sales.csv": ('h\ti\n1\t2\n"never closed\t\n3\t4\n', "\t"),
    "f/1/Other.csv": ("h\n1\n", ","),
}


def stored(root):
    for path, (text, _) in TEXTS.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"))
        with open(f"{root}/{path}", "w", newline="") as f:
            f.write(text)


def test_files_that_fail_are_reported(spark, tmp_path):
    header = ",".join(deliveries.SALES_FIELDS)
    files = {"a": f'{header}\nSO1,"Friday,\n August 25, 2017",1,2,3,4," 5\n",$1.50,-$2,x\nSO2,,,,,,,,,,\nSO4,"open\n', "b": "SalesOrderNumber\nSO3\n", "c": header}
    for name, text in files.items():
        os.makedirs(tmp_path / "in" / name)
        (tmp_path / "in" / name / "Sales.csv").write_text(text)
    delimiters = spark.createDataFrame([("a/Sales.csv", ","), ("b/Sales.csv", ",")], "path string, delimiter string")
    table, failed = deliveries.load_sales_files(spark, str(tmp_path / "in"), delimiters, str(tmp_path / "out"))
    assert [(r["SalesOrderNumber"], r["Quantity"], str(r["Sales"]), r["Cost"]) for r in table.collect()] == [("SO1", 5, "-2.0000", None)]
    assert {r["path"]: r["error"][:10] for r in failed.collect()} == {"b/Sales.csv": "the header", "c/Sales.csv": "no delimit"}
    defects = spark.read.parquet(str(tmp_path / "out" / "defects")).collect()
    assert {r["contents"] for r in defects} == {"SO2,,,,,,,,,,", 'SO4,"open'}
