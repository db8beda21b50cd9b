"""Benchmark decontamination: finds documents that hold test items, edited ones too.

Word n-grams, with and without a gap, that documents share with the benchmark are counted over
all documents. The
rarest of each item are its seeds; a passage that has one is aligned with the item by the
Smith-Waterman method, which allows for changed, added and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.text import checkpoint, read, slices

SEED_WORDS = 4
# The words of an n-gram: in a row, or with a gap that leaves out a changed word.
SHAPES = ((0, 1, 2, 3), (0, 1, 2, 4))
MIN_SEEDS = 16
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.4
MIN_WORDS = 8
# Flags of the n-grams in the benchmark, by hash: 8 MB whatever its size.
FLAGS = 1 << 26


def word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text the hashes of its words: letters and digits, in lower case."""
    import xxhash

    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(column, "")), r"[^\p{L}\p{N}]+", " ")
    for text in plain:
        words = text.as_py().encode().split()
        yield np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the SHAPES, and where each starts, in order. Those with a gap
    are odd numbers, the others even."""
    hashes, places = [], []
    for gap, shape in enumerate(SHAPES):
        count = max(len(words) - shape[-1], 0)
        found = np.zeros(count, np.uint64)
        for i in shape:
            found = found * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
            found ^= found >> np.uint64(29)
        hashes.append(found & ~np.uint64(1) | np.uint64(gap))
        places.append(np.arange(count))
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    return np.concatenate(hashes)[order], place[order]


def _items(benchmark: DataFrame) -> DataFrame:
    """One row for each different item: its smallest item_id, words and n-grams."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = list(word_hashes(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), pa.array([w.tobytes() for w in words], pa.binary()),
                 pa.array([np.unique(grams(w)[0]).view(np.int64) for w in words], pa.list_(pa.int64()))],
                ["item_id", "item_words", "grams"])

    kind = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, item_words binary, grams array<long>"
    return (benchmark.select("item_id", "text").mapInArrow(parse, kind).where(F.size("grams") > 0)
            .groupBy("item_words", "grams").agg(F.min("item_id").alias("item_id")))


def _flags(items: DataFrame) -> np.ndarray:
    """A bit for every hash value (modulo FLAGS) that an n-gram of the items has."""
    words = (items.select(F.explode("grams").alias("gram")).select(F.pmod("gram", F.lit(FLAGS)).alias("bit"))
             .groupBy((F.col("bit") / 64).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))")).collect())
    flags = np.zeros(FLAGS // 64, np.int64)
    for at, value in words:
        flags[at] = value
    return flags


def _passages(docs: DataFrame, flags: np.ndarray, reach: int) -> DataFrame:
    """The parts of documents around n-grams that the benchmark may have: doc_id, passage
    (a hash of its words), its words, and those n-grams.

    A passage extends `reach` words to both sides, so a whole item fits; passages that
    touch are one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(flags)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        known = shared.value
        for part in slices(batches, "text"):
            found = []
            for doc_id, words in zip(part.column("doc_id").to_pylist(), word_hashes(part.column("text")), strict=True):
                own, place = grams(words)
                bit = (own % np.uint64(FLAGS)).astype(np.int64)
                at = np.flatnonzero(known[bit >> 6] >> (bit & 63) & 1)
                for run in np.split(at, np.flatnonzero(np.diff(place[at]) > 2 * reach) + 1) if len(at) else ():
                    text = words[max(place[run[0]] - reach, 0):place[run[-1]] + SEED_WORDS + reach].tobytes()
                    found.append((doc_id, xxhash.xxh3_128_digest(text), text, np.unique(own[run]).view(np.int64)))
            if found:
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (part.schema.field("doc_id").type, pa.binary(),
                                                              pa.binary(), pa.list_(pa.int64())), strict=True)],
                    ["doc_id", "passage", "words", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, passage binary, words binary, grams array<long>")


def align(item: np.ndarray, text: np.ndarray) -> int:
    """The best local alignment score of two word sequences."""
    places = np.arange(len(text) + 1)
    above, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(text == word, MATCH, MISMATCH), above[1:] + GAP)
        # A run of gaps along the row costs its length.
        above = np.maximum(np.maximum.accumulate(row - GAP * places) + GAP * places, 0)
        best = max(best, int(above.max()))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """`doc_id`, `item_id` and `score` for every document (doc_id, text) that holds an item
    of `benchmark` (item_id, text).

    `score` is the alignment score divided by that of a whole exact copy; a hit needs at
    least `min_score` and the score of MIN_WORDS matching words (of the whole item if it is
    shorter). Of equal items the smallest item_id stands for all. Items with fewer than
    SEED_WORDS words have no seed and are never found; null texts hold nothing. Rows with
    equal doc_ids are one document.
    """
    items = checkpoint(_items(benchmark))
    longest = items.agg(F.max(F.length("item_words") / 8)).first()[0] or 0
    found = checkpoint(_passages(docs, _flags(items), int(longest * 1.25) + SEED_WORDS))
    passages = checkpoint(found.select("passage", "words", "grams").distinct())
    places = found.groupBy("passage").agg(F.count("passage").alias("places"))
    shared = passages.join(places, "passage").select("passage", "places", F.explode("grams").alias("gram"))
    known = items.select("item_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    rarity = shared.groupBy("gram").agg(F.sum("places").alias("places"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("places", "gram"))
    seeds = known.join(rarity, "gram").select(
        "gram", "item_id", (rank <= F.greatest(F.lit(MIN_SEEDS), F.col("n") / 2)).alias("rare"))
    # Edits spare the n-grams that most copies have, so two common ones without a gap count as a seed too.
    pairs = (shared.select("passage", "gram").join(seeds, "gram").groupBy("passage", "item_id")
             .agg(F.bool_or("rare").alias("rare"), F.count_if(F.col("gram") % 2 == 0).alias("n")).where("rare or n > 1")
             .select("passage", "item_id")
             .join(passages.select("passage", "words"), "passage").join(items.select("item_id", "item_words"), "item_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for words, item in zip(batch.column("words").to_pylist(), batch.column("item_words").to_pylist(), strict=True):
                wanted = np.frombuffer(item, np.uint64)
                best, whole = align(wanted, np.frombuffer(words, np.uint64)), MATCH * len(wanted)
                scores.append(best / whole if best >= min(MATCH * MIN_WORDS, whole) else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("passage"), batch.column("item_id"), pa.array(scores, pa.float64())],
                ["passage", "item_id", "score"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    hits = checkpoint(pairs.select("passage", "item_id", "words", "item_words")
                      .mapInArrow(score, f"passage binary, item_id {kind}, score double")
                      .where(F.col("score") >= min_score))
    return (found.select("doc_id", "passage").join(hits, "passage").groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with each item and how much of it."""
    return contaminated(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
