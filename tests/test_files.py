"""Landing folders read from real files: line positions survive file splits."""

import os
import tempfile


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_stream_equals_batch_across_restart(spark):
    from salesmart.streaming import landing as landing_stream

    # Made-up landing drops for the test.
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    drops = {
        "drop-1": {"Sales.csv": "k\tv\n1\tone\n2\ttwo\textra\n", "R.csv": "a\n1\n"},
        "drop 2": {"Sales.csv": "k\tv\n3\t\"thr\r\nee\"\r\n\n4\n", "notes.txt": "skip me\n", "My+file 1.csv": "a\n"},
    }
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, (name, files) in enumerate(drops.items()):
        os.makedirs(os.path.join(base, name))
        for f, text in files.items():
            write(os.path.join(base, name, f), text)
        landing_stream.start_folder_stream(spark, base, root, checkpoint,
                                           files_per_batch=1).awaitTermination()
    streamed = {tuple(r) for r in landing_stream.loaded_files(spark, root).collect()}
    assert streamed == {("drop-1/Sales.csv", "Sales", 1, 1), ("drop-1/R.csv", "R", 1, 0),
                        ("drop 2/Sales.csv", "Sales", 2, 0), ("drop 2/My+file 1.csv", "My+file 1", 0, 0)}
    rows = spark.read.parquet(f"{root}/tables/Sales").drop("batch").collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted(
        [("1", "one"), ("3", "thr\r\nee"), ("4", None)], key=repr)


def test_written_versions_stay_readable(spark):
    from salesmart import store

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = store.write_parquet(spark.range(3), path)
    store.write_parquet(spark.range(5), path)
    assert first.count() == 3 and store.latest(spark, path).count() == 5
    assert store.latest(spark, path + "-none") is None
