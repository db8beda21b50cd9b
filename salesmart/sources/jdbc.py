"""Relational databases as a source and a sink, through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batchsize: int = 10_000, text_columns: bool = True) -> None:
    """Append `df` to `table`, creating it if absent; rows go in batches of
    `batchsize` per statement, one connection per partition. With `text_columns`
    every string column is created as unbounded text rather than a sized type."""
    writer = df.write.mode("append").option("batchsize", batchsize)
    if text_columns:
        types = ", ".join(f'"{c}" CLOB' if t == "string" else f'"{c}" {t.upper()}'
                          for c, t in df.dtypes)
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, column: str | None = None,
               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a whole table; with `column` (an integer column) the read is split into
    `num_partitions` ranges between its minimum and maximum, one query each. The
    first and last ranges are open-ended, so no row is missed or read twice."""
    props = properties or {}
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}) b',
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=f'"{column}"', lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=props)
