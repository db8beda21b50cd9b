"""Edge cases of the column helpers and small operators, on made-up rows."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from salesmart.functions.text import (
    clean_currency,
    extract_numeric,
    integer_text,
    null_if_token,
    parse_verbose_date,
    sales_order_key,
)
from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.operators.facts import LINE_COLUMNS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_verbose_dates(spark):
    got = one_col(spark, ["Saturday, August 5, 2017", "August 5, 2017", "February 30, 2017",
                          "  july 4, 2019 ", "TBD", "31/12/2022", "Aug 5, 2017",
                          "August 5, 17", None, "Friday, March 03, 2023"], parse_verbose_date)
    d = datetime.date
    assert got == [d(2017, 8, 5), d(2017, 8, 5), None, d(2019, 7, 4), None, None, None, None,
                   None, d(2023, 3, 3)]


def test_money_and_cost(spark):
    texts = ["-$1,200.50", " $35 ", "$176.2", "$ 5", "1.2.3", "", None, "NaN"]
    assert one_col(spark, texts, clean_currency) == [
        Decimal("-1200.5000"), Decimal("35.0000"), Decimal("176.2000"), None, None, None,
        None, None]
    assert one_col(spark, texts, extract_numeric) == [
        Decimal("1200.5000"), Decimal("35.0000"), Decimal("176.2000"), Decimal("5.0000"),
        None, None, None, None]


def test_integers_and_tokens(spark):
    assert one_col(spark, [" 7 ", "-3", "007", "1.0", "x", "99999999999"], integer_text) == [
        7, -3, 7, None, None, None]
    tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
              "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    assert one_col(spark, tokens + ["na", " NA", "0"], null_if_token) == [None] * 19 + [
        "na", " NA", "0"]


def test_line_key(spark):
    df = spark.createDataFrame([("SO1", "7"), ("SO1", None), (None, None)], "o string, p string")
    assert [r[0] for r in df.select(sales_order_key("o", "p")).collect()] == ["SO1.7", "SO1.", "."]


def test_cost_band_edges(spark):
    texts = ["$25", "$25.01", "$1,000.00", "$1,000.01", "-$30", None, "$0.00", "$50.00", "$100",
             "$300.00", "$500.00", "$750.00", "$750.01"]
    got = one_col(spark, texts, lambda c: dims.cost_band(extract_numeric(c)))
    assert got == [1, 2, 7, 8, 2, None, 1, 2, 3, 4, 5, 6, 7]


def test_order_rules(spark):
    rows = [("SO1", "May 1, 2024", "1", None, "9", None, "2", "$3", "$10", "$4"),
            ("SO1", "April 30, 2024", "2", None, "10", None, "1", "$1", "$5", None)]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LINE_COLUMNS))
    o = facts.sales_orders(facts.retype_lines(lines)).first()
    assert o["EmployeeKey"] == 9 and o["OrderDate"] == datetime.date(2024, 4, 30)
    assert o["TotalMargin"] == Decimal("11") and o["TotalPrice"] == Decimal("4")
    margins = facts.with_line_margin(facts.retype_lines(lines)).select("Margin").collect()
    assert sum(m[0] for m in margins if m[0] is not None) == Decimal("6")


def test_attainment_rules(spark):
    targets = spark.createDataFrame(
        [("A", "$100", "May 1, 2024"), ("A", None, "June 1, 2024"),
         ("B", "-$5", "May 1, 2024"), ("A", "$1", "May 15, 2024")],
        "EmployeeID string, Target string, TargetMonth string")
    monthly = spark.createDataFrame(
        [("A", datetime.date(2024, 5, 1), Decimal("100"), Decimal("40")),
         ("A", datetime.date(2024, 6, 1), Decimal("7"), Decimal("1"))],
        "EmployeeID string, TargetMonth date, TotalSales decimal(29,4), "
        "TotalMargin decimal(30,4)")
    got = {(r["EmployeeID"], r["TargetMonth"].day, str(r["Target"])):
           (r["TotalSales"], r["ExceedsTarget"])
           for r in facts.target_attainment(targets, monthly).collect()}
    assert got[("A", 1, "100.0000")] == (Decimal("100"), False)
    assert got[("A", 1, "None")] == (Decimal("7"), False)
    assert got[("B", 1, "-5.0000")] == (Decimal("0"), False)
    assert got[("A", 15, "1.0000")] == (Decimal("0"), False)
