"""Cleaning jobs over the landed tables: parsing, retyping and derived line columns.

Each job takes a Spark session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import clean_currency as money
from salesmart.functions.text import extract_numeric as numeric
from salesmart.functions.text import parse_verbose_date as verbose_date
from salesmart.operators import facts
from salesmart.sources.tables import read_table


def _distinct_texts(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("text").isNotNull()).distinct()


def parse_verbose_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order date and target month text with the date it names."""
    texts = _distinct_texts([
        read_table(spark, data_dir, "order_lines").select(F.col("OrderDate").alias("text")),
        read_table(spark, data_dir, "targets").select(F.col("TargetMonth").alias("text")),
    ])
    return texts.select("text", verbose_date("text").alias("date"))


def clean_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct money text of order lines and targets with its signed amount."""
    lines = read_table(spark, data_dir, "order_lines")
    texts = _distinct_texts(
        [lines.select(F.col(c).alias("text")) for c in facts.AMOUNTS]
        + [read_table(spark, data_dir, "targets").select(F.col("Target").alias("text"))])
    return texts.select("text", money("text").alias("amount"))


def extract_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct product cost text with its unsigned numeric value."""
    texts = _distinct_texts([read_table(spark, data_dir, "products")
                             .select(F.col("StandardCost").alias("text"))])
    return texts.select("text", numeric("text").alias("cost"))


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with typed date, quantity and amounts (lenient parsing)."""
    return facts.retype_lines(read_table(spark, data_dir, "order_lines"))


def sales_order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their SalesOrderKey ('order.product')."""
    return facts.with_sales_order_key(read_table(spark, data_dir, "order_lines"))


def line_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's Sales, Cost and Margin = Sales - Cost."""
    lines = read_table(spark, data_dir, "order_lines").select(
        "SalesOrderNumber", "ProductKey", money("Sales").alias("Sales"),
        money("Cost").alias("Cost"))
    return facts.with_line_margin(lines)


def add_columns_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets with the attainment columns added as typed nulls where absent."""
    return facts.add_columns_if_missing(read_table(spark, data_dir, "targets"),
                                        facts.ATTAINMENT_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets whose missing attainment values become 0, 0 and false."""
    t = facts.add_columns_if_missing(read_table(spark, data_dir, "targets"),
                                     facts.ATTAINMENT_COLUMNS)
    return facts.fill_defaults(t, {"TotalSales": 0, "TotalMargin": 0,
                                   "ExceedsTarget": False})
