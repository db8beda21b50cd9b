"""Continuous application of the order-line change feed.

A change tells line keys of two things: an update or delete at the key that it names, and the
arrival of lines at the key that it writes. These messages are kept. A micro-batch looks at the
messages of the keys that it names, and records which change decides each group of lines there
next. Late changes take their place in time, and repeated deliveries find themselves known.

`write_sales` follows these decisions and writes the Sales table as it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import sales_order_key
from salesmart.operators.changes import rewrite_lines
from salesmart.operators.facts import LINE_COLUMNS
from salesmart.operators.numbering import next_value
from salesmart.store import BATCH_BYTES, checkpoint_dir, read_if_exists, write_parquet

TOKEN_SCHEMA = "kind string, id long, key string, next_id long, next_op string, line array<string>"


def _micros(changes: DataFrame) -> Column:
    """`change_ts` as microseconds, in the same order. Local times are not moved to a time zone,
    where some would change places when clocks are put forward."""
    if dict(changes.dtypes)["change_ts"] != "timestamp_ntz":
        return F.unix_micros("change_ts")
    return F.expr("""unix_date(cast(change_ts as date)) * 86400000000 + hour(change_ts) * 3600000000
        + minute(change_ts) * 60000000L + cast(extract(second from change_ts) * 1000000 as bigint)""")


def _messages(changes: DataFrame) -> DataFrame:
    """What each change says to line keys: an event at the key it names, and the arrival of
    lines at the key it writes."""
    line = F.array(*LINE_COLUMNS)
    event = F.when(F.col("op").isin("update", "delete") & F.col("OldSalesOrderKey").isNotNull(), F.struct(
        F.col("OldSalesOrderKey").alias("key"), F.lit(True).alias("event"), F.lit(None).cast("array<string>").alias("line")))
    arrival = F.when(F.col("op").isin("insert", "update"), F.struct(
        sales_order_key().alias("key"), F.lit(False).alias("event"), line.alias("line")))
    return (changes.select("change_id", _micros(changes).alias("ts"), "op", F.explode(F.array(event, arrival)).alias("m"))
            .where(F.col("m").isNotNull()).select("m.*", "change_id", "ts", "op"))


def _decisions(messages: DataFrame) -> DataFrame:
    """For each group of lines at a key, the first update or delete after it arrived. The lines
    that a key had before the feed are a group too."""
    base = messages.select("key").distinct().select(
        "key", F.lit(False).alias("event"), F.lit("base").alias("op"))
    rows = messages.unionByName(base, allowMissingColumns=True).withColumns({
        "late": F.col("op") != "base", "phase": ~F.col("event"),
        "ev": F.when(F.col("event"), F.struct("change_id", "op"))})
    rows = next_value(rows, "key", ["late", "ts", "change_id", "phase"], "ev", "next")
    return (rows.where(~F.col("event") & (F.col("late") | F.col("next").isNotNull()))
            .select(F.col("op").alias("kind"), F.col("change_id").alias("id"), "key",
                    F.col("next.change_id").alias("next_id"), F.col("next.op").alias("next_op"), "line"))


def take_in(changes: DataFrame, batch: int, root: str) -> None:
    """Keeps the messages of a micro-batch and decides again on the keys that it names. A
    replayed one finds its messages known."""
    new = _messages(changes)
    new.drop("line").write.mode("append").parquet(f"{root}/messages")
    known = changes.sparkSession.read.parquet(f"{root}/messages").join(new.select("key").distinct(), "key", "left_semi")
    messages = (known.unionByName(new, allowMissingColumns=True).groupBy("key", "event", "change_id", "ts", "op")
                .agg(F.first("line", True).alias("line")))
    add_decisions(_decisions(messages), batch, root)


def start_change_stream(spark: SparkSession, source_dir: str, schema, root: str, checkpoint: str,
                        bytes_per_batch: int = BATCH_BYTES):
    """Start (or resume) taking in change files that arrive in `source_dir`; takes what is
    available now, then stops. Decisions go to `root`/decisions.

    Every micro-batch has a fixed cost, so waiting files are taken together, up to
    `bytes_per_batch` and at least one."""
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxBytesPerTrigger", bytes_per_batch).parquet(source_dir))
    return (stream.writeStream.foreachBatch(lambda df, batch: take_in(df, batch, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def add_decisions(decisions: DataFrame, batch: int, root: str) -> None:
    """Keeps the decisions of a micro-batch. A replayed one adds the same rows again."""
    decisions.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{root}/decisions")


def write_sales(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """Writes the Sales lines as of the latest micro-batch, with SalesOrderKey, as a new version
    of the table `root`/Sales. `base` has the lines from before the feed."""
    decisions = read_if_exists(spark, f"{root}/decisions")
    if decisions is None:
        return write_parquet(base.select(*LINE_COLUMNS).withColumn("SalesOrderKey", sales_order_key()), f"{root}/Sales")
    checkpoint_dir(spark)
    # The latest decision counts. The values of a change come with its first one.
    latest = decisions.groupBy("kind", "id", "key").agg(
        F.max_by(F.struct("next_id", "next_op"), "batch").alias("next"), F.first("line", True).alias("line")).checkpoint()
    values = latest.where(F.col("line").isNotNull()).select(
        F.col("id").alias("change_id"), F.col("kind").alias("op"), *[F.get("line", F.lit(i)).alias(c) for i, c in enumerate(LINE_COLUMNS)])
    return write_parquet(rewrite_lines(base, latest.select("kind", "id", "key", "next.*"), values), f"{root}/Sales")
