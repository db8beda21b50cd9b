"""A first look at landed text tables: what their columns hold, before they are modelled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import null_if_token, parse_verbose_date, strip_space
from salesmart.sources.tables import WAREHOUSE_NAMES, read_table

# Sketches of 2^SKETCH_BITS registers miss the number of distinct values by about 1 %.
SKETCH_BITS = 14
# A column is looked at exactly if it might be a key although its sketch is this far off.
DOUBT = 0.1
# The share of values that must follow a type.
TYPED = 0.99


def _types(value: Column) -> dict[str, Column]:
    """Whether a value follows each type, the strictest first."""
    text = strip_space(value)
    return {"integer": text.rlike(r"^-?[0-9]+$"), "amount": F.translate(text, "$,", "").rlike(r"^-?[0-9]+(\.[0-9]+)?$"),
            "date": parse_verbose_date(value).isNotNull()}


def profile_columns(table: DataFrame) -> DataFrame:
    """One row for each text column, from one pass whose partial results are small: column_name,
    rows, missing, distinct_values (estimated by a sketch) and proposed_type."""
    def column(name: str) -> Column:
        value = null_if_token(F.col(f"`{name}`"))
        held = F.count(value)
        kind = reduce(lambda found, t: found.when(F.count_if(t[1]) >= TYPED * held, t[0]), _types(value).items(), F.when(held == 0, "text"))
        return F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), (F.count(F.lit(1)) - held).alias("missing"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)), F.lit(0)).cast("double").alias("distinct_values"),
            kind.otherwise("text").alias("proposed_type"))

    names = [f.name for f in table.schema.fields if f.dataType.typeName() == "string"]
    # A struct for each column; they are turned into rows after the aggregation.
    found = table.agg(*[column(n).alias(f"c{i}") for i, n in enumerate(names)])
    return found.select(F.explode(F.array(*[f"c{i}" for i in range(len(names))])).alias("c")).select("c.*")


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of all text columns of the tables, with `is_key`: no value is missing or
    repeated. Only columns whose sketch leaves this open are counted exactly."""
    found = []
    for name, table in tables.items():
        for c in profile_columns(table).collect():
            is_key = c["rows"] > 0 and not c["missing"] and c["distinct_values"] >= (1 - DOUBT) * c["rows"]
            if is_key:
                value = F.col(f"`{c['column_name']}`").alias("value")
                is_key = table.select(value).groupBy("value").count().where("count > 1").isEmpty()
            found.append((name, *c, is_key))
    return spark.createDataFrame(found, "table_name string, column_name string, rows long, missing long, "
                                        "distinct_values double, proposed_type string, is_key boolean")


def profile_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of the landed tables."""
    return profile_tables(spark, {name: read_table(spark, data_dir, name) for name in WAREHOUSE_NAMES})
