"""Where jobs keep their tables, and how they write and read them.

Tables live under one warehouse root per source folder, taken from the session:
`salesmart.warehouse.dir` when set, else `spark.sql.warehouse.dir`. Checkpoints go to
the session's `spark.checkpoint.dir`, which on a cluster names shared storage.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Size of the files that a stream takes in at once.
BATCH_BYTES = 256 << 20


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    base = spark.conf.get("salesmart.warehouse.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir")
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{base.rstrip('/')}/salesmart/{name}-{tag}"


def table_path(spark: SparkSession, data_dir: str, namespace: str, name: str) -> str:
    return f"{warehouse_root(spark, data_dir)}/{namespace}/{name}"


def run_path(spark: SparkSession, data_dir: str, job: str) -> str:
    """A fresh folder for one run of a job whose result depends on starting empty."""
    return f"{warehouse_root(spark, data_dir)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new version of the table at `path` and return it read back.

    Each version has its own folder, so results that read an earlier one stay readable;
    `latest` finds the newest. Old versions are left to whoever knows that no reader
    needs them any more. Reading back cuts the lineage: later steps start from durable
    files, which also survives the loss of executors.
    """
    version = f"{path.rstrip('/')}/version={time.time_ns()}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a table written by `write_parquet`, null if there is none."""
    versions = read_if_exists(spark, path)
    if versions is None:
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; it must be set on a cluster."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(d)
    return d


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(key, F.lit(""))), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, key: str, buckets: int, replaced: list[int] | None = None) -> None:
    """Writes rows into the table at `path`, whose files are kept apart by a hash of `key`.

    The buckets `replaced`, or all if none are given, then hold just the rows of `df`. The files
    of other buckets stay as they are and remain part of the table.
    """
    spark, made = df.sparkSession, f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    # Each task writes its rows to a file for each bucket, all open at once, so that the rows are
    # neither shuffled nor sorted, and a key with very many rows is no single task's work.
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, buckets)
    try:
        df.withColumn("bucket", bucket_of(key, buckets)).write.partitionBy("bucket").parquet(f"{path}/rows/made={made}")
    finally:
        spark.conf.set(setting, before)
    written = read_if_exists(spark, f"{path}/rows/made={made}")
    held = [] if written is None else [(r["bucket"], made) for r in written.select("bucket").distinct().collect()]
    if replaced is not None:
        held += [tuple(r) for r in latest(spark, f"{path}/buckets").where(~F.col("bucket").isin(replaced)).collect()]
    write_parquet(spark.createDataFrame(held, "bucket int, made string").coalesce(1), f"{path}/buckets")


def read_buckets(spark: SparkSession, path: str, schema: StructType, only: list[int] | None = None) -> DataFrame:
    """The rows of a table written by `write_buckets`; of the buckets `only`, if given."""
    held = [f"{path}/rows/made={r['made']}/bucket={r['bucket']}" for r in latest(spark, f"{path}/buckets").collect()
            if only is None or r["bucket"] in only]
    return spark.read.schema(schema).parquet(*held) if held else spark.createDataFrame([], schema)
