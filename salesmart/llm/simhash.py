"""Near-duplicate documents by SimHash.

Documents link when their 64-bit fingerprints differ in few bits. Candidate pairs come
from the generalised pigeonhole principle: correlated bits are grouped into partitions,
and each partition gets its own threshold, such that any two near fingerprints must be
within the threshold in at least one of them. The thresholds are those with the least
expected work; every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.graph import components
from salesmart.llm.text import checkpoint, read, slices, text_key

BITS = 64
SEED = 42
# A fingerprint is compared with the others of a bucket up to this size; the members of
# larger buckets are linked through the values one bit away from them instead.
BUCKET = 64
MAX_PARTITIONS = 6


def simhash(text: str, shingle: int = 3) -> int:
    """The majority bits of the XXH64 hashes of the text's word shingles, repeats included.

    A-Z count as a-z. A text with fewer words is one shingle; one without words gives 0.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 14):
        part = hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, column: str = "text") -> DataFrame:
    """The rows of `docs` with `simhash` (long, the 64 bits) in place of `column`."""
    rest = [c for c in docs.columns if c not in (column, "simhash")]
    kind = T.StructType([*docs.select(*rest).schema.fields, T.StructField("simhash", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            own = np.array([simhash(t or "", shingle) for t in part.column(column).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest), pa.array(own.view(np.int64))], [*rest, "simhash"])

    return docs.select(*rest, column).mapInArrow(hashed, kind)


def _together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have each two bits set; the last entry is their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            own = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(own, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        flat = np.append(total.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), pa.array(flat)], ["i", "n"])

    total = np.zeros(BITS * BITS + 1)
    for i, n in prints.select("simhash").mapInArrow(count, "i int, n long").groupBy("i").agg(F.sum("n")).collect():
        total[i] = n
    return total


def _group(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Partitions of equal width, each grown around a bit by what correlates with it."""
    left, groups = set(range(BITS)), []
    for p in range(parts):
        first = max(left, key=lambda b: (correlation[b, list(left)].sum(), -b))
        ranked = sorted(left, key=lambda b: (b != first, -correlation[first, b], b))
        groups.append(ranked[:len(left) // (parts - p)])
        left -= set(groups[-1])
    return groups


def plan(together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The partitions and thresholds (bits, threshold) with the least expected work.

    With thresholds t for the partitions used, two fingerprints that differ in more than
    t bits in each of them differ in at least the sum of all t + 1; that sum is set to
    `distance` + 1, and dynamic programming deals it out. Partitions that get no share
    are left out. Work is the number of probes and of expected candidates, by the share
    of ones in each bit.
    """
    rows = max(together[-1], 1)
    joint = together[:-1].reshape(BITS, BITS) / rows
    p = np.diag(joint)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs(joint - np.outer(p, p)) / np.outer(spread, spread)
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, MAX_PARTITIONS + 1):
        groups = _group(correlation, parts)
        reached = {0: (0.0, [])}
        for bits in groups:
            near = np.array([1.0])  # chance of differing in 0, 1, ... bits of the partition
            for b in bits:
                d = 2 * p[b] * (1 - p[b])
                near = np.append(near * (1 - d), 0) + np.append(0, near * d)
            options = {0: 0.0} | {
                t + 1: rows * sum(comb(len(bits), i) for i in range(t + 1)) + rows**2 / 2 * near[:t + 1].sum()
                for t in range(min(distance + 1, len(bits)))}
            further: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in reached.items():
                for share, more in options.items():
                    if used + share <= distance + 1 and cost + more < further.get(used + share, (np.inf,))[0]:
                        further[used + share] = (cost + more, [*chosen, (bits, share - 1)])
            reached = further
        best = min(best, reached.get(distance + 1, (np.inf, [])), key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _near_values(bits: list[int], radius: int) -> list[int]:
    """Masks that change up to `radius` of the bits."""
    return [_signed(sum(1 << b for b in chosen)) for r in range(radius + 1) for chosen in combinations(bits, r)]


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between the distinct values of `prints`.simhash that connect exactly
    those which a chain of values, each at most `distance` (0 to 2) bits from the last,
    connects. Not every near pair is listed where very many values lie close together.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    prints = checkpoint(prints.select("simhash").distinct())
    if distance == 0:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    chosen = plan(_together(prints), distance)

    def keyed(radius: bool, name: str) -> DataFrame:
        rows = [F.struct(F.lit(i).alias("part"),
                         F.col("simhash").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
                         .bitwiseXOR(F.lit(mask)).alias("key"))
                for i, (bits, t) in enumerate(chosen) for mask in _near_values(bits, t if radius else 0)]
        return prints.select(F.col("simhash").alias(name), F.explode(F.array(*rows)).alias("at")).select(name, "at.*")

    index, probes = keyed(False, "a"), keyed(True, "b")
    crowded = checkpoint(index.groupBy("part", "key").count().where(F.col("count") > BUCKET).drop("count"))
    near = (index.join(crowded, ["part", "key"], "left_anti").join(probes, ["part", "key"])
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b"))
    dense = probes.join(crowded, ["part", "key"], "left_semi").select(F.col("b").alias("simhash")).distinct()
    return near.union(_dense_links(dense, distance))


def _dense_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between values near each other, without comparing them in pairs.

    Two values differ in at most two bits exactly if some value is at most one bit from
    both. At most 65 values share such a middle, and each is linked to the smallest of
    them; for `distance` 1, to the middle itself.
    """
    around = prints.select("simhash", F.explode(F.array(*[
        F.col("simhash").bitwiseXOR(F.lit(m)) for m in _near_values(list(range(BITS)), 1)])).alias("middle"))
    found = around.groupBy("middle").agg(F.collect_set("simhash").alias("members"))
    hub = F.array_min("members") if distance == 2 else F.when(
        F.array_contains("members", F.col("middle")), F.col("middle"))
    return (found.where(F.size("members") > 1).select(hub.alias("a"), F.explode("members").alias("b"))
            .where("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """`doc_id`, `text_h1`, `text_h2` (keys of the text), `simhash` and `component_id` for
    every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id that links reach from the row, its own included;
    it is null only if no row reached has an id. A null text counts as empty. Rows with
    equal ids or texts are each returned.
    """
    rows = checkpoint(fingerprints(docs.select("doc_id", *text_key(F.coalesce("text", F.lit(""))), "text"), shingle))
    classes = rows.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    roots = components(links(classes, distance))
    placed = (classes.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left")
              .withColumn("root", F.coalesce("root", "simhash")))
    named = checkpoint(placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root")
                       .select("simhash", "component_id", "root"))
    return rows.join(named, "simhash")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group the row with the smallest
    id stays (rows without an id come last), and of equal rows one."""
    found = near_duplicates(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_h1", "text_h2")
    best = found.groupBy("root").agg(F.min(order).alias("kept"))
    copies = found.groupBy("doc_id", "text_h1", "text_h2").agg(F.count(F.lit(1)).alias("copies"))
    kept = best.select(F.col("kept.doc_id").alias("id"), F.col("kept.text_h1").alias("h1"), F.col("kept.text_h2").alias("h2"))
    kept = checkpoint(kept.join(copies, kept["id"].eqNullSafe(copies["doc_id"]) & (kept["h1"] == copies["text_h1"])
                                & (kept["h2"] == copies["text_h2"])).select("id", "h1", "h2", "copies"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), *text_key(F.coalesce("text", F.lit(""))))
    rows = packed.join(kept, packed["row.doc_id"].eqNullSafe(kept["id"]) & (packed["text_h1"] == kept["h1"])
                       & (packed["text_h2"] == kept["h2"]))
    first = Window.partitionBy("id", "h1", "h2").orderBy(F.lit(0))
    repeated = rows.where("copies > 1").withColumn("nth", F.row_number().over(first)).where("nth = 1")
    return rows.where("copies = 1").select("row.*").union(repeated.select("row.*"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in:
    three-word shingles, at most two bits apart."""
    found = near_duplicates(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
