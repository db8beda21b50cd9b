"""Phrases whose words keep company more often than chance has it, mined from all documents.

Phrases are counted one length after the other. A phrase of k words is the pair of its first and
its last k - 1 words; only pairs of frequent phrases are counted, as no others can be frequent.
Every shard of texts packs each pair into one number, permutes it invertibly and counts it in a
sorted quotient filter: the leading bits (quotient) say where a count is kept, the others
(remainder) are stored in full. The filters of all shards are merged quotient by quotient.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.text import checkpoint, read, slices

# A-Z are lower-cased. Line breaks and these marks end a piece of text, written as a full stop.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN_BYTES = bytes(46 if b in BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
# A shard holds about so many words and breaks, and a merged part of the filters so many counts.
SHARD_WORDS = 2_000_000
QUOTIENT_COUNTS = 2_000_000
QUOTIENT_BITS = 7
# Stands where no frequent phrase starts.
NONE = np.uint32(0xFFFFFFFF)


def _packed(ids: np.ndarray) -> bytes:
    return zstandard.compress(ids.astype(np.uint32).tobytes(), 1)


def _ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint32)


class Pairs:
    """Numbers of `bits` bits for pairs of ids, spread evenly, and the way back."""

    def __init__(self, largest: int, quotient_bits: int):
        half = max(int(largest).bit_length(), (quotient_bits + 1) // 2)
        if half > 32:
            raise ValueError("more frequent phrases than fit into 32 bits")
        self.half, self.bits, self.rest = np.uint64(half), 2 * half, np.uint64(2 * half - quotient_bits)
        self.mask = np.uint64((1 << self.bits) - 1)
        self.kind = np.uint32 if self.rest <= 32 else np.uint64
        odd = 0x9E3779B97F4A7C15
        self.times, self.back = np.uint64(odd), np.uint64(pow(odd, -1, 1 << 64))

    def pack(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        key = first.astype(np.uint64) << self.half | last.astype(np.uint64)
        for _ in range(2):
            key = key * self.times & self.mask
            key ^= key >> self.half
        return key

    def unpack(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(2):
            key = (key ^ key >> self.half) * self.back & self.mask
        return key >> self.half, key & np.uint64((1 << int(self.half)) - 1)

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where two frequent phrases start at neighbouring words, and the numbers of the pairs."""
        at = np.flatnonzero((ids[:-1] != NONE) & (ids[1:] != NONE))
        return at, self.pack(ids[at], ids[at + 1])


def _shards(docs: DataFrame) -> DataFrame:
    """The documents of each language in runs: `shard`, `lang`, the different `words`, how often
    each occurs, `n`, and the texts as numbers of words (from 1; 0 is a break), `ids`."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers() -> defaultdict:
            number = defaultdict()
            number.default_factory = number.__len__
            number[b"."]
            return number

        def full() -> pa.RecordBatch:
            rows = []
            for lang, parts in texts.items():
                ids = np.concatenate(parts)
                n = np.bincount(ids, minlength=len(known[lang]))
                rows.append((lang, [w.decode() for w in known[lang]][1:], n[1:].astype(np.int64), _packed(ids)))
            kinds = (pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], ["lang", "words", "n", "ids"])

        known, texts, held = defaultdict(numbers), defaultdict(list), 0
        for part in slices(batches, "text"):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                words = text.encode().translate(PLAIN_BYTES).replace(b".", b" . ").split()
                words.append(b".")
                texts[lang].append(np.fromiter(map(known[lang].__getitem__, words), np.uint32, len(words)))
                held += len(words)
            if held >= SHARD_WORDS:
                yield full()
                known.clear()
                texts.clear()
                held = 0
        if held:
            yield full()

    rows = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = rows.mapInArrow(coded, "lang string, words array<string>, n array<long>, ids binary")
    return checkpoint(found.withColumn("shard", F.monotonically_increasing_id()))


def _frequent_words(shards: DataFrame, quotients: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words of each language with an `id`, and the shards with these ids."""
    def merged(held: pa.Table) -> pa.Table:
        # All shards' counts of the words of one quotient. The first row has the frequent words,
        # the others have their places in the list of each shard, and their ids.
        name = pc.binary_join_element_wise(held["lang"], held["word"], " ").combine_chunks().dictionary_encode()
        group = name.indices.to_numpy()
        total = np.bincount(group, held["n"].to_numpy()).astype(np.int64)
        often = np.flatnonzero(total >= least)
        ids = np.full(len(total), -1)
        ids[often] = np.arange(len(often)) * quotients + held["quotient"][0].as_py()
        rows = [(None, name.dictionary.take(pa.array(often)).to_pylist(), total[often], ids[often])]
        known = np.flatnonzero(ids[group] >= 0)
        known = known[np.argsort(held["shard"].to_numpy()[known], kind="stable")]
        shard, cuts = np.unique(held["shard"].to_numpy()[known], return_index=True)
        rows += [(s, None, held["at"].to_numpy()[part], ids[group[part]])
                 for s, part in zip(shard, np.split(known, cuts[1:]), strict=False)]
        kinds = (pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.table([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["shard", "words", "n", "ids"])

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed, size, at, new in zip(*(batch.column(i) for i in range(5)), strict=True):
                table = np.full(size.as_py() + 1, NONE)
                table[at.values.to_numpy() + 1] = new.values.to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()]), pa.array([_packed(table[_ids(packed.as_py())])])],
                                                 ["shard", "ids"])

    held = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "n")).alias("at", "word"))
    held = held.select("shard", "lang", F.col("at").cast("long"), F.col("word.words").alias("word"), "word.n")
    found = checkpoint(held.withColumn("quotient", F.pmod(F.xxhash64("lang", "word"), F.lit(quotients))).groupBy("quotient")
                       .applyInArrow(merged, "shard long, words array<string>, n array<long>, ids array<long>"))
    words = (found.where(F.col("shard").isNull()).select(F.explode(F.arrays_zip("words", "n", "ids")).alias("word"))
             .select(F.col("word.ids").alias("id"), F.expr("substring_index(word.words, ' ', -1)").alias("word"),
                     F.expr("substr(word.words, 1, length(word.words) - length(substring_index(word.words, ' ', -1)) - 1)").alias("lang"),
                     F.col("word.n").alias("f")))
    named = (found.where(F.col("shard").isNotNull()).groupBy("shard")
             .agg(F.flatten(F.collect_list("n")).alias("at"), F.flatten(F.collect_list("ids")).alias("new")))
    texts = shards.join(named, "shard").select("shard", "ids", F.size("words"), "at", "new")
    return words, checkpoint(texts.mapInArrow(renamed, "shard long, ids binary"))


def _frequent_pairs(texts: DataFrame, pairs: Pairs, quotient_bits: int, least: int) -> DataFrame:
    """Counts neighbouring pairs of ids. For each quotient there is one row without a `shard`, which
    has the numbers, new ids and counts of the frequent pairs, and one per shard that holds any."""
    quotients = 1 << quotient_bits

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(batch.column("shard").to_pylist(), batch.column("ids"), strict=True):
                keys, n = np.unique(pairs.of(_ids(packed.as_py()))[1], return_counts=True)
                cuts = np.searchsorted(keys >> pairs.rest, np.arange(quotients + 1))
                rest, n = (keys & np.uint64((1 << int(pairs.rest)) - 1)).astype(pairs.kind), n.astype(np.uint32)
                held = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(held), shard)), pa.array(held.astype(np.int32)),
                     *(pa.array([x[cuts[q]:cuts[q + 1]].tobytes() for q in held], pa.binary()) for x in (rest, n))],
                    ["shard", "quotient", "rest", "n"])

    def merged(filters: pa.Table) -> pa.Table:
        shards, quotient = filters["shard"].to_pylist(), filters["quotient"][0].as_py()
        runs = [np.frombuffer(x, pairs.kind) for x in filters["rest"].to_pylist()]
        rest, n = np.concatenate(runs), np.frombuffer(b"".join(filters["n"].to_pylist()), np.uint32)
        order = np.argsort(rest, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], rest[order][1:] != rest[order][:-1]]))
        total = np.add.reduceat(n[order].astype(np.int64), starts)
        often = total >= least
        new = np.full(len(starts), -1)
        new[often] = np.arange(often.sum()) * quotients + quotient
        ids = np.empty(len(rest), np.int64)
        ids[order] = np.repeat(new, np.diff(starts, append=len(rest)))
        keys = np.uint64(quotient) << pairs.rest | rest.astype(np.uint64)
        rows = [(None, keys[order][starts][often], new[often], total[often])]
        ends = np.cumsum([0, *map(len, runs)])
        for shard, a, b in zip(shards, ends[:-1], ends[1:], strict=True):
            own = ids[a:b] >= 0
            rows.append((shard, keys[a:b][own], ids[a:b][own], total[:0]))
        rows = [(shard, *(x.astype(np.int64).tobytes() for x in parts)) for shard, *parts in rows if len(parts[0])]
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        return pa.table([pa.array(x, k) for x, k in zip(columns, (pa.int64(), *[pa.binary()] * 3), strict=True)],
                        names=["shard", "keys", "ids", "n"])

    filters = texts.mapInArrow(counted, "shard long, quotient int, rest binary, n binary")
    return checkpoint(filters.groupBy("quotient").applyInArrow(merged, "shard long, keys binary, ids binary, n binary"))


def _longer_texts(texts: DataFrame, found: DataFrame, pairs: Pairs) -> DataFrame:
    """The shards with the ids of the frequent pairs that start at each place."""
    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, new = (np.frombuffer(b"".join(row[c]), np.int64) for c in ("keys", "new"))
                order = np.argsort(keys)
                keys, new = keys[order].astype(np.uint64), new[order]
                ids = _ids(row["ids"])
                at, own = pairs.of(ids)
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                longer = np.full(len(ids), NONE)
                longer[at] = np.where(keys[place] == own, new[place], NONE)
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]]), pa.array([_packed(longer)])], ["shard", "ids"])

    named = (found.where(F.col("shard").isNotNull()).groupBy("shard")
             .agg(F.collect_list(F.struct("keys", F.col("ids").alias("new"))).alias("named")))
    return checkpoint(texts.join(named, "shard").select("shard", "ids", "named.keys", "named.new")
                      .mapInArrow(renamed, "shard long, ids binary"))


def _pair_rows(found: DataFrame, pairs: Pairs) -> DataFrame:
    """The frequent pairs: `id`, `first`, `last` and `f`."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, ids, n = (np.frombuffer(row[c], np.int64) for c in ("keys", "ids", "n"))
                parts = [x.astype(np.int64) for x in pairs.unpack(keys.astype(np.uint64))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, *parts, n)], ["id", "first", "last", "f"])

    return found.where(F.col("shard").isNull()).mapInArrow(rows, "id long, first long, last long, f long")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `longest` words that occur at least `least` times in the documents of a
    language, and the number of words `n` of each `lang`.

    The phrases have `lang`, `phrase` (words joined by spaces), `words` (their number), `f`
    (occurrences, overlaps included) and `inside`, the most occurrences of a frequent phrase that
    is one word longer and holds this one (null if there is none).
    """
    shards = _shards(docs)
    sizes = shards.groupBy("lang").agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    quotient_bits = max(QUOTIENT_BITS, (total // QUOTIENT_COUNTS).bit_length())
    words, texts = _frequent_words(shards, 1 << quotient_bits, least)
    level = words.select("id", "lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "f")
    levels = []
    for _ in range(1, longest):
        largest = level.agg(F.max("id")).first()[0]
        if largest is None:
            break
        pairs = Pairs(largest, quotient_bits)
        found = _frequent_pairs(texts, pairs, quotient_bits, least)
        rows = _pair_rows(found, pairs)
        holder = rows.select(F.explode(F.array("first", "last")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("inside"))
        levels.append(level.join(holder, "id", "left").drop("id"))
        first = level.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"), "words")
        last = level.select(F.col("id").alias("last"), F.substring_index("phrase", " ", -1).alias("end"))
        level = checkpoint(rows.join(first, "first").join(last, "last").select(
            "id", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), (F.col("words") + 1).alias("words"), "f"))
        texts = _longer_texts(texts, found, pairs)
    levels.append(level.drop("id").withColumn("inside", F.lit(None).cast("long")))
    return reduce(DataFrame.unionByName, levels), sizes


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2_000) -> DataFrame:
    """The `top` phrases of each `lang` by score, with `rank`, `phrase`, `a` (its occurrences), `l`
    and `r` (those of its two parts), `n` (all words of the language) and `score`.

    The score is how many thousand times more often the parts stand together than they would by
    chance; the cut with the lowest score counts. A phrase is left out if a longer one holds it
    wherever it occurs. Equal scores are ranked by `a`, then by phrase. Null texts count as empty
    and documents without a language as `und`. Repeated documents count one by one.
    """
    phrases, sizes = frequent_phrases(docs, least, longest)
    phrases = checkpoint(phrases)
    cut = (phrases.where((F.col("words") > 1) & (F.coalesce("inside", F.lit(0)) < F.col("f")))
           .select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
           .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("start"),
                   F.expr("substring_index(phrase, ' ', k - words)").alias("end")))
    part = phrases.select("lang", "phrase", "f")
    both = (cut.join(part.select("lang", F.col("phrase").alias("start"), F.col("f").alias("l")), ["lang", "start"])
            .join(part.select("lang", F.col("phrase").alias("end"), F.col("f").alias("r")), ["lang", "end"])
            .join(sizes, "lang"))
    score = F.expr("(1000 * cast(a as decimal(18)) * cast(n as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    best = (both.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read(spark, sf_dir, "documents").select("lang", "text"))
