"""The sales fact and its roll-ups: typed lines, order summaries, monthly sales per
salesperson, and attainment of monthly targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import (
    clean_currency,
    integer_text,
    parse_verbose_date,
    sales_order_key,
)

LINE_COLUMNS = [
    "SalesOrderNumber", "OrderDate", "ProductKey", "ResellerKey", "EmployeeKey",
    "SalesTerritoryKey", "Quantity", "UnitPrice", "Sales", "Cost",
]
AMOUNTS = ["UnitPrice", "Sales", "Cost"]


def retype_lines(lines: DataFrame) -> DataFrame:
    """Typed order lines (lenient): OrderDate date, Quantity int, amounts decimal(19,4).

    Keys and SalesOrderNumber stay text as written; text that fails to parse is null.
    """
    return lines.withColumns({
        "OrderDate": parse_verbose_date("OrderDate"),
        "Quantity": integer_text("Quantity"),
        **{c: clean_currency(c) for c in AMOUNTS},
    })


def parse_failures(lines: DataFrame) -> DataFrame:
    """Lines whose non-null date, quantity or amount text does not parse.

    One row per line and failing column: SalesOrderNumber, ProductKey, column, text.
    """
    parsers = {"OrderDate": parse_verbose_date, "Quantity": integer_text,
               **{c: clean_currency for c in AMOUNTS}}
    checks = F.array(*[
        F.when(F.col(c).isNotNull() & fn(c).isNull(),
               F.struct(F.lit(c).alias("column"), F.col(c).alias("text")))
        for c, fn in parsers.items()
    ])
    return (lines.select("SalesOrderNumber", "ProductKey",
                         F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("f"))
            .select("SalesOrderNumber", "ProductKey", "f.column", "f.text"))


def with_sales_order_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("SalesOrderKey", sales_order_key())


def with_line_margin(typed: DataFrame) -> DataFrame:
    """Margin = Sales - Cost on each typed line; null if either is null."""
    return typed.withColumn("Margin", F.col("Sales") - F.col("Cost"))


def sales_orders(typed: DataFrame) -> DataFrame:
    """One row per SalesOrderNumber over all typed lines, repeats included.

    OrderDate is the earliest line date, EmployeeKey the numerically smallest line key,
    OrderedProducts counts lines with a product key, TotalPrice sums unit prices (not
    multiplied by quantity), and TotalMargin = TotalSales - TotalCost. Every aggregate
    combines map-side, so a very large order does not land whole in one task.
    """
    return (
        typed.groupBy("SalesOrderNumber")
        .agg(
            F.min("OrderDate").alias("OrderDate"),
            F.count("ProductKey").alias("OrderedProducts"),
            F.min(integer_text("EmployeeKey")).alias("EmployeeKey"),
            F.sum("Quantity").alias("OrderedQuantity"),
            F.sum("UnitPrice").alias("TotalPrice"),
            F.sum("Sales").alias("TotalSales"),
            F.sum("Cost").alias("TotalCost"),
        )
        .withColumn("TotalMargin", F.col("TotalSales") - F.col("TotalCost"))
    )


def orders_with_salesperson(orders: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Inner join of each order's integer EmployeeKey to the salesperson key read as
    an integer; orders with a null or unknown key drop out."""
    people = salespeople.select(integer_text("EmployeeKey").alias("__emp"), "EmployeeID")
    return (orders.join(people, orders.EmployeeKey == people["__emp"], "inner")
            .select("SalesOrderNumber", "OrderDate", "EmployeeKey", "EmployeeID",
                    "TotalSales", "TotalCost"))


def monthly_sales(orders_people: DataFrame) -> DataFrame:
    """Order sales and margin per EmployeeID and month (its first day).

    An order's margin term is null when its sales or cost is null; sums skip nulls.
    Orders without a date form the group with a null TargetMonth.
    """
    return (
        orders_people.groupBy("EmployeeID",
                              F.trunc("OrderDate", "month").alias("TargetMonth"))
        .agg(
            F.sum("TotalSales").cast("decimal(29,4)").alias("TotalSales"),
            F.sum(F.col("TotalSales") - F.col("TotalCost"))
            .cast("decimal(30,4)").alias("TotalMargin"),
        )
    )


def add_columns_if_missing(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each absent column as a typed null; columns already present are kept."""
    present = set(df.columns)
    return df.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()
                           if c not in present})


ATTAINMENT_COLUMNS = {
    "TotalSales": "decimal(29,4)",
    "TotalMargin": "decimal(29,4)",
    "ExceedsTarget": "boolean",
}


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Null values of the given columns become the default, cast to the column type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in defaults.items()})


def target_attainment(targets: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every target row (repeats kept) with its month's totals and the strict flag.

    Target is cleaned money and TargetMonth a verbose date; a target matches totals on
    equal EmployeeID and a TargetMonth equal to the month's first day. Unmatched rows
    get 0, 0 and false; a matched month with null totals gets 0. ExceedsTarget needs
    TotalSales > Target strictly, so a null Target is false.
    """
    t = targets.select(
        "EmployeeID",
        clean_currency("Target").alias("Target"),
        parse_verbose_date("TargetMonth").alias("TargetMonth"),
    )
    m = monthly.select(
        F.col("EmployeeID").alias("__id"), F.col("TargetMonth").alias("__month"),
        F.col("TotalSales").alias("__sales"), F.col("TotalMargin").alias("__margin"),
        F.lit(True).alias("__matched"))
    j = t.join(m, (t.EmployeeID == m["__id"]) & (t.TargetMonth == m["__month"]), "left")
    sales = F.coalesce(F.col("__sales"), F.lit(0).cast("decimal(29,4)"))
    return j.select(
        "EmployeeID", "Target", "TargetMonth",
        sales.alias("TotalSales"),
        F.coalesce(F.col("__margin"), F.lit(0).cast("decimal(30,4)")).alias("TotalMargin"),
        F.coalesce(F.col("__matched") & (sales > F.col("Target")),
                   F.lit(False)).alias("ExceedsTarget"),
    )
