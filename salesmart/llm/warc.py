"""Fixity audit of WARC archives kept in two replicas.

Records are hashed where they lie. The hashes of ordered offset ranges form a Merkle tree
for each archive. Only roots are compared at first; where two differ, the comparison goes
down the mismatching branches until it reaches the damaged records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import checkpoint, slices

# Powers of two: bytes that a range of each level covers. The last covers any archive.
LEVELS = (20, 26, 32, 38, 62)


def record(url: str | None, body: str | None, date: str) -> bytes:
    """One WARC resource record; a missing address or body is empty."""
    payload = (body or "").encode("utf-8", "surrogatepass")
    head = (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {url or ''}\r\nWARC-Date: {date}\r\n"
            f"Content-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n")
    return head.encode("utf-8", "surrogatepass") + payload + b"\r\n\r\n"


def pack(pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Web pages (url, html) as records of archives: archive, offset, record.

    Each task packs its input into one archive, in order, as a crawler's writers do.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, offset = f"part-{TaskContext.get().partitionId():05d}.warc", 0
        for part in slices(batches, "html"):
            records = [record(u, h, date) for u, h in zip(part.column("url").to_pylist(),
                                                          part.column("html").to_pylist(), strict=True)]
            offsets = []
            for r in records:
                offsets.append(offset)
                offset += len(r)
            yield pa.RecordBatch.from_arrays(
                [pa.array([archive] * len(records)), pa.array(offsets, pa.int64()), pa.array(records, pa.binary())],
                ["archive", "offset", "record"])

    return pages.select("url", "html").mapInArrow(write, "archive string, offset long, record binary")


def leaves(records: DataFrame) -> DataFrame:
    """The hash and length of every record: archive, offset, length, digest."""
    body = F.coalesce("record", F.lit(b""))
    return checkpoint(records.select("archive", "offset", F.length(body).cast("long").alias("length"),
                                     F.unhex(F.sha2(body, 256)).alias("digest")).distinct())


def tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the trees over `leaves`, lowest first: archive, range, digest.

    A node covers the part of an archive whose offsets share `range`, and hashes what is
    in it in order. It has few children: records in a megabyte, or 64 lower ranges.
    """
    levels, below, shift = [], records.select(
        "archive", F.col("offset").alias("at"), F.sha2(F.concat_ws(":", "offset", "length", F.hex("digest")), 256).alias("digest")), 0
    for level in LEVELS:
        below = checkpoint(
            below.groupBy("archive", F.shiftright("at", level - shift).alias("range"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("children"))
            .select("archive", "range", F.sha2(F.array_join(F.transform(
                "children", lambda c: F.concat_ws(":", c["at"], c["digest"])), ","), 256).alias("digest")))
        levels.append(below)
        below, shift = below.withColumnRenamed("range", "at"), level
    return levels


def _only_in(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.join(other, one.columns, "left_anti")


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas (archive, offset, record) differ: archive, offset, both lengths,
    and `damage`: altered, missing (from the second), extra (only in the second) or unplaced.

    Equal rows count once. A null record is an empty one. Records without an archive or
    offset are in no tree; they are returned as unplaced. Equal replicas give no row.
    """
    both = [leaves(first), leaves(second)]
    placed = [x.where("archive is not null and offset is not null") for x in both]
    trees = [tree(x) for x in placed]
    branches = None
    for depth in reversed(range(len(LEVELS))):
        nodes = [t[depth] for t in trees]
        if branches is not None:
            step = LEVELS[depth + 1] - LEVELS[depth]
            nodes = [_below(n, "range", step, branches) for n in nodes]
        branches = checkpoint(_only_in(*nodes).union(_only_in(*reversed(nodes))).select("archive", "range").distinct())
    records = [_below(x, "offset", LEVELS[0], branches) for x in placed]
    sides = [_only_in(*pair).select("archive", "offset", *[
        (F.col("length") if i == j else F.lit(None).cast("long")).alias(name)
        for j, name in enumerate(("first_length", "second_length"))])
        for i, pair in enumerate((records, records[::-1]))]
    damage = (F.when(F.col("second_length").isNull(), "missing").when(F.col("first_length").isNull(), "extra")
              .otherwise("altered"))
    found = sides[0].union(sides[1]).groupBy("archive", "offset").agg(
        F.max("first_length").alias("first_length"), F.max("second_length").alias("second_length"))
    stray = [x.where("archive is null or offset is null") for x in both]
    return found.withColumn("damage", damage).union(
        stray[0].select("archive", "offset", "length", F.lit(None), F.lit("unplaced"))).union(
        stray[1].select("archive", "offset", F.lit(None), "length", F.lit("unplaced")))


def _below(nodes: DataFrame, at: str, step: int, branches: DataFrame) -> DataFrame:
    """The nodes whose parent is one of `branches`."""
    parents = branches.withColumnRenamed("range", "parent")
    return (nodes.withColumn("parent", F.shiftright(at, step)).join(parents, ["archive", "parent"], "left_semi")
            .select(*nodes.columns))
