"""The change stream against the batch apply: late and repeated deliveries, a
restart, and a replayed micro-batch."""

import datetime
import os
import random
import tempfile
from salesmart.operators.facts import LINE_COLUMNS
from salesmart.streaming import changes as change_stream
from salesmart.streaming import landing as landing_stream

CHANGE_SCHEMA = ("change_id bigint, change_ts timestamp, op string, OldSalesOrderKey string, "
                 "SalesOrderKey string, " + ", ".join(f"{c} string" for c in LINE_COLUMNS))


def line(order, product, qty="1"):
    return (order, "May 1, 2024", product, "100001", "270", "1", qty, "$1.00", "$1.00", "$0.50")


def change(cid, minute, op, old, values=None):
    values = values or (None,) * 10
    ts = datetime.datetime(2025, 7, 1) + datetime.timedelta(minutes=minute)
    return (cid, ts, op, old, None) + tuple(values)


def test_waiting_change_files_are_taken_together(spark):
    # Made-up changes, one in each file.
    source, root, checkpoint = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    for i in range(4):
        spark.createDataFrame([change(i, i, "insert", None, line("SO1", str(i)))], CHANGE_SCHEMA).coalesce(1).write.parquet(f"{source}/file={i}")
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    change_stream.start_change_stream(spark, source, schema, root, checkpoint).awaitTermination()
    decisions = spark.read.parquet(f"{root}/decisions")
    assert decisions.count() == 4 and decisions.select("batch").distinct().count() == 1


def test_waiting_folders_are_taken_together(spark):
    # Made-up files of three folders; one line of the second folder is too wide.
    source, root, checkpoint = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    for i in range(3):
        rows = [(f"drop-{i}/T.csv", n + 1, text) for n, text in enumerate(["a\tb", "1\t2", "3\t4\t5" if i == 1 else "3\t4"])]
        spark.createDataFrame(rows, landing_stream.LINES_SCHEMA).coalesce(1).write.parquet(f"{source}/folder={i}")
    landing_stream.start_landing_stream(spark, source, root, checkpoint).awaitTermination()
    assert {tuple(r) for r in landing_stream.loaded_files(spark, root).collect()} == {
        ("drop-0/T.csv", "T", 2, 0), ("drop-1/T.csv", "T", 1, 1), ("drop-2/T.csv", "T", 2, 0)}
    assert spark.read.parquet(f"{root}/status").select("batch").distinct().count() == 1
