"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

Leaves are paragraphs; long ones are cut at places that their own characters choose, so
that an edit moves no cut elsewhere. Sections are runs of leaves, and the root stands
for the whole text. Equal roots mean equal texts; unequal sections show where texts differ.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.sharding import range_of, splitters
from salesmart.llm.text import checkpoint, read, slices

# One place in so many bytes ends a leaf; one leaf in so many ends a section.
LEAF_BYTES = 32
SECTION_LEAVES = 16
LEAF_DIGITS = 6


def leaves(text: str) -> list[bytes]:
    """The text's bytes, cut after line breaks and where the last four bytes say so."""
    data = text.encode("utf-8", "surrogatepass")
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) < 2:
        return [data] if data else []
    mixed = b * np.uint32(0x9E3779B1)
    for back, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (3, 0x27D4EB2F)):
        mixed[back:] += b[:-back] * np.uint32(factor)
    mixed ^= mixed >> np.uint32(15)
    ends = np.flatnonzero((mixed % LEAF_BYTES == 0) | (b == 10)) + 1
    cuts = [0, *ends.tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return [data[i:j] for i, j in zip(cuts, cuts[1:])]


def fingerprint(text: str) -> str:
    """`root:section-section-...`; a section is the short digests of its leaves.

    An empty text has a root and no section.
    """
    sections: list[list[bytes]] = [[]]
    for leaf in leaves(text):
        digest = blake2b(leaf, digest_size=16).digest()
        sections[-1].append(digest)
        if digest[-1] < 256 // SECTION_LEAVES:
            sections.append([])
    if not sections[-1]:
        sections.pop()
    root = blake2b(b"".join(blake2b(b"".join(s), digest_size=16).digest() for s in sections),
                   digest_size=16).hexdigest()
    return root + ":" + "-".join("".join(d.hex()[:LEAF_DIGITS] for d in s) for s in sections)


def _leaf_digests(print_: str) -> list[str]:
    own = print_.partition(":")[2].replace("-", "")
    return [own[i:i + LEAF_DIGITS] for i in range(0, len(own), LEAF_DIGITS)]


def likeness(a: str, b: str) -> float:
    """The share of leaves that two fingerprints have in common, 1 for equal roots."""
    if a == b:
        return 1.0
    x, y = _leaf_digests(a), _leaf_digests(b)
    return 2 * (Counter(x) & Counter(y)).total() / max(len(x) + len(y), 1)


def edits(a: str, b: str) -> list[tuple[int, str]]:
    """Sections of `b` that `a` does not have, as (position, leaf digests)."""
    if a == b:
        return []
    known = set(a.partition(":")[2].split("-"))
    return [(i, s) for i, s in enumerate(b.partition(":")[2].split("-")) if s and s not in known]


def with_next(docs: DataFrame, process, schema: str) -> DataFrame:
    """Calls `process(id, text, text of the next row)` for every row of `docs` (doc_id
    long, text; null texts as empty) in descending doc_id, and returns its tuples.

    After the last row comes the first. Ids sampled by text size cut the table into
    ranges, each sorted in one task; the first row of a range is also sent to the end of
    the range before it. Rows with a null id come last; rows with equal ids follow one
    another in the order of their texts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    ids = checkpoint(rows.select("doc_id", (F.octet_length("text") + 16).alias("size")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = splitters(ids, "doc_id", "size", 4 * tasks)
    # One row per range, as many as there are tasks: small enough for the driver.
    heads = (ids.withColumn("range", range_of(F.col("doc_id"), bounds)).groupBy("range")
             .agg(F.max("doc_id").alias("doc_id")).orderBy(F.desc("range")).collect())
    before = [(h["doc_id"], heads[i - 1]["range"]) for i, h in enumerate(heads)]
    to = spark.createDataFrame(before, "doc_id long, range int")
    firsts = (rows.join(F.broadcast(to), rows["doc_id"].eqNullSafe(to["doc_id"]))
              .groupBy("range", rows["doc_id"]).agg(F.min("text").alias("text")))
    ranged = (rows.withColumn("range", range_of(F.col("doc_id"), bounds)).withColumn("guest", F.lit(False))
              .unionByName(firsts.withColumn("guest", F.lit(True)))
              .repartition(tasks, "range")
              .sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in slices(batches, "text"):
            found = []
            for doc_id, text, guest in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "guest")),
                                           strict=True):
                if held:
                    found.append(process(*held, text))
                held = None if guest else (doc_id, text)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    names = [field.split()[0] for field in schema.split(",")]
    return ranged.select("doc_id", "text", "guest").mapInArrow(follow, schema)


def _compared(doc_id: int | None, text: str, following: str) -> tuple:
    from hashlib import sha256

    third = len(text) // 3
    edited = text[:len(text) - third] + following[:third]
    own, changed, other = fingerprint(text), fingerprint(edited), fingerprint(following)
    return (doc_id, len(text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, other))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints every document and an edited copy, whose last third is taken from
    the start of the next document, and compares it with both."""
    return with_next(
        read(spark, sf_dir, "documents"), _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
