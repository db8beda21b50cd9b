"""Dimensions: the product cost bands and the master calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import (
    calendar_attributes,
    calendar_corresponding_periods,
    calendar_prior_periods,
)
from salesmart.functions.text import extract_numeric, parse_verbose_date

# The eight cost bands: (costbreakid, costbreak, pricefamily, itemclass, upper edge).
# Upper edges are inclusive; the last band has none.
COST_BANDS = [
    (1, "0 to 25", "Less than 100", "Regular", 25),
    (2, "25 to 50", "Less than 100", "Regular", 50),
    (3, "50 to 100", "Less than 100", "Regular", 100),
    (4, "100 to 300", "100 to 500", "Regular", 300),
    (5, "300 to 500", "100 to 500", "Regular", 500),
    (6, "500 to 750", "Over 500", "Premium", 750),
    (7, "750 to 1000", "Over 500", "Premium", 1000),
    (8, "over 1000", "Over 500", "Premium", None),
]


def cost_breaks(spark: SparkSession) -> DataFrame:
    """The CostBreaks dimension: costbreakid int, costbreak, pricefamily, itemclass."""
    return spark.createDataFrame(
        [b[:4] for b in COST_BANDS],
        "costbreakid int, costbreak string, pricefamily string, itemclass string")


def cost_band(cost):
    """Band 1..8 of a decimal cost with inclusive upper edges; null cost -> null."""
    expr = None
    for band_id, _, _, _, edge in COST_BANDS:
        cond = cost > 1000 if edge is None else cost <= edge
        expr = F.when(cond, F.lit(band_id)) if expr is None else expr.when(cond, band_id)
    return expr


def with_cost_band(products: DataFrame, cost_column: str = "StandardCost") -> DataFrame:
    """Products with `costbreakid` derived from the cleaned cost, replacing any value
    supplied earlier. The cost is cleaned once and banded from that projection."""
    cols = [c for c in products.columns if c != "costbreakid"]
    return (products.withColumn("__cost", extract_numeric(cost_column))
            .select(*cols, cost_band(F.col("__cost")).alias("costbreakid")))


def calendar_bounds(lines: DataFrame, date_column: str = "OrderDate") -> DataFrame:
    """One row: start_date = 1 January of the first parsed date's year, end_date =
    31 December of the last one's; both null when no date parses."""
    d = parse_verbose_date(date_column)
    return lines.agg(F.min(d).alias("__lo"), F.max(d).alias("__hi")).select(
        F.trunc("__lo", "year").alias("start_date"),
        F.date_add(F.add_months(F.trunc("__hi", "year"), 12), -1).alias("end_date"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every day from start_date to end_date, both included; no bounds -> no rows."""
    return bounds.select(F.explode(F.sequence("start_date", "end_date")).alias("Date"))


CALENDAR_COLUMNS = [
    "Date", "DayNumber", "DayOfWeek", "Weekend", "WeekNumber", "WeekName", "Month",
    "MonthName", "Quarter", "QuarterName", "PriorWeek", "PriorMonth", "PriorQuarter",
    "CorrespondingWeek", "CorrespondingMonth", "CorrespondingQuarter",
]


def master_calendar(days: DataFrame) -> DataFrame:
    """The sixteen-column calendar for a frame of `Date`s."""
    d = F.col("Date")
    return days.select(
        "Date",
        *[c.alias(n) for n, c in {**calendar_attributes(d), **calendar_prior_periods(d),
                                  **calendar_corresponding_periods(d)}.items()],
    )
