"""Sales reports over the landed tables.

Order lines are first aggregated by the key they join on, so the join and any
later grouping see one row per key instead of every line; a key held by a large
share of the lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.text import clean_currency, integer_text, parse_verbose_date
from salesmart.operators import dimensions as dims
from salesmart.operators.geocode import PLACE, geocode_places
from salesmart.sources.tables import read_table


def _line_measures(lines: DataFrame) -> DataFrame:
    sales, cost = clean_currency("Sales"), clean_currency("Cost")
    return lines.withColumns({
        "__qty": integer_text("Quantity"),
        "__sales": sales,
        "__margin": F.when(sales.isNotNull() & cost.isNotNull(), sales - cost),
    })


def _partial(lines: DataFrame, keys: list) -> DataFrame:
    return _line_measures(lines).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("__qty").alias("quantity"),
        F.sum("__sales").alias("sales"), F.sum("__margin").alias("margin"))


def _final(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales").cast("decimal(29,4)").alias("sales"),
        F.sum("margin").cast("decimal(30,4)").alias("margin"))


def sales_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, quantity, sales and margin per product category and subcategory."""
    per_product = _partial(read_table(spark, data_dir, "order_lines"), ["ProductKey"])
    products = read_table(spark, data_dir, "products").select("ProductKey", "Category", "Subcategory")
    return _final(per_product.join(products, "ProductKey"), ["Category", "Subcategory"])


def sales_by_cost_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, quantity, sales and margin per product cost band."""
    per_product = _partial(read_table(spark, data_dir, "order_lines"), ["ProductKey"])
    products = dims.with_cost_band(read_table(spark, data_dir, "products")).select("ProductKey", "costbreakid")
    banded = _final(per_product.join(products, "ProductKey"), ["costbreakid"])
    names = F.broadcast(dims.cost_breaks(spark).select("costbreakid", "costbreak"))
    return banded.join(names, "costbreakid", "left").select(
        "costbreakid", "costbreak", "lines", "quantity", "sales", "margin")


def sales_by_month_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales and margin per month and territory, with the territory's names."""
    lines = read_table(spark, data_dir, "order_lines").withColumn(
        "month", F.trunc(parse_verbose_date("OrderDate"), "month")).where(
        F.col("month").isNotNull() & F.col("SalesTerritoryKey").isNotNull())
    per_key = _partial(lines, ["month", "SalesTerritoryKey"])
    territories = read_table(spark, data_dir, "territories")
    return per_key.join(territories, "SalesTerritoryKey").select(
        "month", "SalesTerritoryKey", "Region", "Country", "Group",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("sales").cast("decimal(29,4)").alias("sales"),
        F.col("margin").cast("decimal(30,4)").alias("margin"))


def sales_outside_assigned_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and orders per salesperson and territory the salesperson is not
    assigned to; a salesperson with no assignment is outside everywhere."""
    keys = ["EmployeeKey", "SalesTerritoryKey"]
    per_order = (read_table(spark, data_dir, "order_lines")
                 .where(F.col("EmployeeKey").isNotNull()
                        & F.col("SalesTerritoryKey").isNotNull())
                 .groupBy(*keys, "SalesOrderNumber").agg(F.count(F.lit(1)).alias("n")))
    assigned = read_table(spark, data_dir, "salesperson_territories").select(*keys).distinct()
    return (per_order.join(assigned, keys, "left_anti")
            .groupBy(*keys).agg(F.sum("n").alias("lines"),
                                F.count(F.lit(1)).alias("orders")))


def reseller_sales_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resellers, lines and sales per reseller place, with the place's geocode."""
    resellers = read_table(spark, data_dir, "resellers").select("ResellerKey", *PLACE)
    per_reseller = (read_table(spark, data_dir, "order_lines")
                    .select("ResellerKey", clean_currency("Sales").alias("s"))
                    .where(F.col("ResellerKey").isNotNull())
                    .groupBy("ResellerKey")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("s")))
    # Places group with null parts together, hence the null-safe joins back.
    sold = (per_reseller.join(resellers, "ResellerKey")
            .groupBy(*PLACE).agg(F.sum("n").alias("lines"), F.sum("s").alias("sales"))
            .select(*[F.col(c).alias(f"__s_{c}") for c in PLACE], "lines", "sales"))
    places = resellers.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("resellers"))
    # The geocode starts from the places alone, so the lines are aggregated once.
    geo = geocode_places(places.select(*PLACE), read_table(spark, data_dir, "gazetteer"))
    geo = geo.select(*[F.col(c).alias(f"__g_{c}") for c in PLACE], "Latitude", "Longitude")
    joined = places.join(sold, _same_place(places, sold, "__s_"), "left")
    return joined.join(geo, _same_place(places, geo, "__g_"), "left").select(
        *[places[c] for c in PLACE], "resellers",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("sales").cast("decimal(29,4)").alias("sales"), "Latitude", "Longitude")


def _same_place(left: DataFrame, right: DataFrame, prefix: str):
    """Null-safe equality of the place triple against prefixed columns."""
    cond = None
    for c in PLACE:
        term = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = term if cond is None else cond & term
    return cond


def order_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines disagree on date, reseller or employee.

    An order summary takes the earliest date and the smallest employee key, so an
    order whose lines disagree is credited by rule rather than by fact; this lists
    them with the number of distinct non-null values each attribute takes.
    """
    lines = read_table(spark, data_dir, "order_lines").select(
        "SalesOrderNumber", parse_verbose_date("OrderDate").alias("d"),
        "ResellerKey", integer_text("EmployeeKey").alias("e"))
    per_order = lines.groupBy("SalesOrderNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("d").alias("dates"),
        F.count_distinct("ResellerKey").alias("resellers"),
        F.count_distinct("e").alias("employees"))
    return per_order.where((F.col("dates") > 1) | (F.col("resellers") > 1)
                           | (F.col("employees") > 1))


def margin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose line margins do not add up to their order margin.

    A line's margin is Sales - Cost and is null when either is missing, while an
    order's margin is its summed sales minus its summed costs, which skip missing
    values on each side separately. The two disagree exactly on orders with a line
    that has one amount but not the other; this lists them with both figures.
    """
    lines = read_table(spark, data_dir, "order_lines").select(
        "SalesOrderNumber", clean_currency("Sales").alias("s"),
        clean_currency("Cost").alias("c"))
    per_order = lines.groupBy("SalesOrderNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("s") - F.col("c")).cast("decimal(30,4)").alias("line_margin"),
        (F.sum("s") - F.sum("c")).cast("decimal(30,4)").alias("order_margin"))
    return per_order.where(~F.col("line_margin").eqNullSafe(F.col("order_margin")))


def salesperson_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per salesperson and assigned territory, with each territory's share of
    the salesperson's sales across all territories, assigned or not.

    Lines are first summed per (EmployeeKey, SalesTerritoryKey), so the share's
    window runs over one row per pair, never over lines.
    """
    keys = ["EmployeeKey", "SalesTerritoryKey"]
    per_pair = (read_table(spark, data_dir, "order_lines")
                .where(F.col("EmployeeKey").isNotNull() & F.col("SalesTerritoryKey").isNotNull())
                .select(*keys, clean_currency("Sales").alias("s"))
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"),
                                    F.sum("s").cast("decimal(29,4)").alias("sales")))
    total = F.sum("sales").over(Window.partitionBy("EmployeeKey"))
    shares = per_pair.withColumn(
        "share", F.when(total != 0, (F.col("sales") / total).cast("double")))
    assigned = read_table(spark, data_dir, "salesperson_territories").select(*keys).distinct()
    return shares.join(assigned, keys, "left_semi").select(*keys, "lines", "sales", "share")


def reseller_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each reseller has been silent, measured by the median time between its order
    days: above 1 it is late, and a reseller far above 1 has probably left."""
    lines = read_table(spark, data_dir, "order_lines").select("ResellerKey", parse_verbose_date("OrderDate").alias("day"))
    # Lines shrink to order days before anything is compared, also those of a large reseller.
    days = lines.where(F.col("day").isNotNull()).distinct()
    before = F.lag("day").over(Window.partitionBy("ResellerKey").orderBy("day"))
    rhythm = (days.where(F.col("ResellerKey").isNotNull()).withColumn("gap", F.datediff("day", before)).groupBy("ResellerKey")
              .agg(F.count(F.lit(1)).alias("order_days"), F.max("day").alias("last_day"), F.percentile("gap", F.lit(0.5)).alias("typical_gap")))
    silent = F.datediff(F.lit(days.agg(F.max("day")).first()[0]).cast("date"), "last_day")
    return read_table(spark, data_dir, "resellers").select("ResellerKey").join(rhythm, "ResellerKey", "left").select(
        "ResellerKey", F.coalesce("order_days", F.lit(0)).alias("order_days"), "last_day", "typical_gap",
        silent.alias("silent_days"), (silent / F.col("typical_gap")).alias("lapse"))
