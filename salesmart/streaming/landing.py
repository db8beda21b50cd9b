"""Continuous ingest of landing drops.

Each arriving Parquet file holds the lines (path, line_number, line) of one landing
folder. A micro-batch runs the batch load on the folders it received. Every output is
written under a `batch=<id>` folder that the batch replaces as a whole, so a batch
replayed after a failure rewrites its own output instead of adding to it, and the
stream's checkpoint guarantees each folder is taken by exactly one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.ingest import DEFECTS_SCHEMA
from salesmart.sources import landing
from salesmart.store import BATCH_BYTES, read_if_exists

LINES_SCHEMA = "path string, line_number bigint, line string"


def _max_id_before(spark: SparkSession, path: str, batch_id: int) -> int:
    existing = read_if_exists(spark, path)
    if existing is None:
        return 0
    return existing.where(F.col("batch") < batch_id).agg(F.max("id")).first()[0] or 0


def load_batch(lines: DataFrame, batch_id: int, root: str) -> None:
    """Load one micro-batch of landing lines into the tables under `root`."""
    spark = lines.sparkSession
    headers, records = landing.parse(landing.csv_files(lines))
    headers, records = headers.persist(), records.persist()
    start = _max_id_before(spark, f"{root}/defects", batch_id)
    (landing.defect_entries(records, start)
     .write.mode("overwrite").parquet(f"{root}/defects/batch={batch_id}"))
    for (table,) in headers.select("table_name").distinct().collect():
        h = headers.where(F.col("table_name") == table)
        r = records.where(F.col("table_name") == table)
        (landing.load_rows(h, r)
         .write.mode("overwrite").parquet(f"{root}/tables/{table}/batch={batch_id}"))
    (landing.file_counts(headers, records)
     .write.mode("overwrite").parquet(f"{root}/status/batch={batch_id}"))
    records.unpersist()
    headers.unpersist()


def start_landing_stream(spark: SparkSession, source_dir: str, root: str,
                         checkpoint: str, bytes_per_batch: int = BATCH_BYTES):
    """Start (or resume) the ingest of folder files arriving in `source_dir`.

    Returns the StreamingQuery, triggered to take what is available now and then stop; run
    it again to take later arrivals. Every micro-batch has a fixed cost, so waiting folders
    are taken together, up to `bytes_per_batch` and at least one.
    """
    stream = (spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxBytesPerTrigger", bytes_per_batch).parquet(source_dir))
    return (stream.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_folder_stream(spark: SparkSession, landing_root: str, root: str,
                        checkpoint: str, files_per_batch: int = 100):
    """Start (or resume) the ingest of raw landing folders arriving under
    `landing_root` as `<folder>/<file>`; takes what is available now, then stops.

    The file source hands each file whole to one micro-batch, and the checkpoint
    records which files were taken, so a restart neither repeats nor skips one.
    """
    stream = (spark.readStream.format("text").options(**landing.AS_WRITTEN).option("maxFilesPerTrigger", files_per_batch)
              .load(f"{landing_root.rstrip('/')}/*/*")
              .select(F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("block"),
                      F.col("value").alias("line")))

    def batch(df: DataFrame, batch_id: int) -> None:
        # File paths come URL-encoded, where a plus sign stands for itself.
        path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
        lines = landing.whole_records(landing.number_lines(df))
        load_batch(lines.withColumn("path", F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)), batch_id, root)

    return (stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, table_name, loaded, rejected) for every file taken so far."""
    status = read_if_exists(spark, f"{root}/status")
    if status is None:
        return spark.createDataFrame(
            [], "path string, table_name string, loaded bigint, rejected bigint")
    return status.select("path", "table_name", "loaded", "rejected")


def defects(spark: SparkSession, root: str) -> DataFrame:
    d = read_if_exists(spark, f"{root}/defects")
    return spark.createDataFrame([], DEFECTS_SCHEMA) if d is None else d.drop("batch")
