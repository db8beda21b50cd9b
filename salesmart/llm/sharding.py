"""Sharding by sampled splitters.

Key samples, drawn in proportion to record size, give quantile boundaries that cut the
records into many small ranges. Ranges that turn out overfull are cut again. The exact
sizes of the ranges then decide which shard each one goes to.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import checkpoint, read

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
# The low bits of a group key tell the members of a group apart.
MEMBER_BITS = 20


def group_key(group: Column, member: Column) -> Column:
    """One number by which equal groups lie side by side, and can still be cut."""
    low = (1 << MEMBER_BITS) - 1
    return group.bitwiseAND(F.lit(~low)).bitwiseOR(member.bitwiseAND(F.lit(low)))


def splitters(rows: DataFrame, key: str, size: str, ranges: int, seed: int = 3) -> np.ndarray:
    """At most `ranges` - 1 keys that cut `rows` into ranges of about equal size.

    The sample has about SAMPLES_PER_RANGE keys for each range, whatever the number of
    rows. Rows without a key are left out.
    """
    rows = rows.where(F.col(key).isNotNull())
    total = rows.agg(F.sum(size)).first()[0]
    if not total or ranges < 2:
        return np.array([], np.int64)
    chance = F.least(F.lit(1.0), F.col(size) * (ranges * SAMPLES_PER_RANGE / total))
    drawn = np.array(rows.where(F.rand(seed) < chance).select(key, F.col(size) / chance).collect(),
                     dtype=[("key", np.int64), ("weight", float)])
    drawn.sort(order="key")
    reached = np.cumsum(drawn["weight"])
    if not len(drawn):
        return np.array([], np.int64)
    at = np.searchsorted(reached, np.arange(1, ranges) * (reached[-1] / ranges))
    return np.unique(drawn["key"][np.minimum(at, len(drawn) - 1)])


def range_of(key: Column, bounds: np.ndarray) -> Column:
    """The number of boundaries at or below the key; -1 for a null key."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return F.when(key.isNull(), F.lit(-1)).otherwise(place(F.coalesce(key, F.lit(0).cast("long"))))


def group_edges(keys: np.ndarray) -> np.ndarray:
    """Where the groups of these keys start, and where they end."""
    start = keys >> MEMBER_BITS << MEMBER_BITS
    return np.union1d(start, start + (1 << MEMBER_BITS))


def assign(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Adds `shard` (0 to `shards` - 1) and `slot` (gapless from 0 within a shard).

    The sizes of the shards are near equal. `key` is a `group_key`; the rows of a group
    stay together unless the group is larger than two small ranges. Repeated rows count each
    time; null keys form a range of their own; an empty table stays empty. Input columns
    named `shard` or `slot` are replaced.
    """
    rows = checkpoint(rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col(key).alias("key"), F.col(size).alias("size")))
    wanted = shards * RANGES_PER_SHARD
    bounds = group_edges(splitters(rows, "key", "size", wanted))
    while True:
        ranged = rows.withColumn("range", range_of(F.col("key"), bounds))
        found = ranged.groupBy("range").agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"),
            (F.min("key") < F.max("key")).alias("divisible"),
            (F.shiftright(F.min("key"), MEMBER_BITS) < F.shiftright(F.max("key"), MEMBER_BITS)).alias("groups")).collect()
        most = 2 * sum(r["size"] for r in found) / wanted
        over = [r for r in found if r["size"] > most and r["divisible"]]
        more = bounds
        # A group is cut only once it has an overfull range to itself.
        for groups in (True, False):
            cut = [r["range"] for r in over if r["groups"] == groups]
            if cut:
                finer = splitters(ranged.where(F.col("range").isin(cut)), "key", "size", 4 * len(cut), len(bounds))
                more = np.union1d(more, group_edges(finer) if groups else finer)
        if len(more) == len(bounds):
            break
        bounds = more
    return _numbered(ranged, found, shards)


def _numbered(ranged: DataFrame, found: list, shards: int) -> DataFrame:
    """Deals the ranges to the shards, largest first to the emptiest, and numbers rows."""
    from pyspark.sql import Window

    heap = [(0, s) for s in range(shards)]
    first_slot = [0] * shards
    dealt = []
    for r in sorted(found, key=lambda r: (-r["size"], r["range"])):
        filled, shard = heapq.heappop(heap)
        dealt.append((r["range"], shard, first_slot[shard]))
        first_slot[shard] += r["rows"]
        heapq.heappush(heap, (filled + r["size"], shard))
    # One row per range: a few for each shard, so small enough to broadcast.
    places = ranged.sparkSession.createDataFrame(dealt, "range int, shard int, first long")
    order = Window.partitionBy("range").orderBy("key", "row")
    return (ranged.withColumn("nth", F.row_number().over(order) - 1)
            .join(F.broadcast(places), "range")
            .select("row.*", "shard", (F.col("first") + F.col("nth")).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Puts all documents into shards of near equal bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        group_key(F.xxhash64(text), F.xxhash64("doc_id")).alias("key"))
    return assign(rows, "key", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
