"""Helpers shared by the text operators: bounded Arrow slices, characters, row keys."""

from __future__ import annotations

import os
import shutil
import sys
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.store import checkpoint_dir

SLICE_BYTES = 1 << 20
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, unless their Python finds it anyway."""
    import salesmart

    root = os.path.dirname(os.path.dirname(os.path.abspath(salesmart.__file__)))
    seen = [os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep)]
    if root in map(os.path.realpath, seen) or root in _shipped or not os.path.isdir(root):
        return
    _shipped.add(root)
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "salesmart"), "zip", root, "salesmart")
    spark.sparkContext.addPyFile(archive)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Writes `df` to the shared checkpoint folder, so that a lost executor costs only
    its own tasks and later steps see the same rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_key(text: Column) -> list[Column]:
    """96 bits that stand for a text: equal texts have equal keys."""
    return [F.xxhash64(text).alias("text_h1"), F.hash(text).alias("text_h2")]


def stored_row() -> Column:
    """A number (long) for each row of a table read from files, the same at every reading.
    Only for a frame whose rows are each a row of the files."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about `limit` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts as numbers, and where each text starts (one more
    entry than there are texts)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    order = "le" if sys.byteorder == "little" else "be"
    return np.frombuffer("".join(texts).encode(f"utf-32-{order}", "surrogatepass"),
                         np.uint32), starts
