"""The landed tables, one Parquet dataset each under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed table -> warehouse table name.
WAREHOUSE_NAMES = {
    "order_lines": "Sales",
    "products": "Product",
    "territories": "Region",
    "resellers": "Reseller",
    "salespeople": "Salesperson",
    "salesperson_territories": "SalespersonRegion",
    "targets": "Targets",
}


# Tables large enough that per-row parsing should use every core.
BALANCED = {"order_lines", "landing_lines"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table.

    The text tables that every job parses row by row are spread evenly first when
    they arrive in so few splits that most cores would sit idle (a file of a few
    large row groups cannot be split further). Inputs split at least half as wide
    as the cluster are read as they are; `salesmart.rebalance.enabled=false` turns
    the spreading off.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    enabled = spark.conf.get("salesmart.rebalance.enabled", "true").lower() == "true"
    if name in BALANCED and enabled:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() * 2 <= cores:
            df = df.repartition(cores)
    return df
