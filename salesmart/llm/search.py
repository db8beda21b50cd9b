"""Ranked search of all documents for a stated set of queries.

Every worker indexes the documents it reads, chunk by chunk. The posting list of each term is
cut into blocks of similar documents, and each block has a summary: for every term, the most
that it adds to the score of one of them. A query passes over a block only if its score by the
summary is below that of the documents it keeps, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.text import checkpoint, read, slices

# ASCII letters and digits, and every byte of other characters, belong to a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
# Queries are searched in groups of about so many bytes. Each group is broadcast.
GROUP_BYTES = 1 << 18
# An index of a chunk of documents has so many cells: documents times terms of the group.
CHUNK_CELLS = 1 << 22
BLOCK = 32
# Random directions that documents are compared on.
DIRECTIONS = 12
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, with repeats. Only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each row of `docs` its `doc_id`, `n` (all its terms) and, for those of the
    vocabulary, their numbers `term` and occurrences `tf`."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for part in slices(batches, "text"):
            words = [terms(t) for t in part.column("text").to_pylist()]
            held = [np.unique(np.fromiter((i for i in map(number, w) if i is not None), np.int32), return_counts=True)
                    for w in words]
            ends = np.cumsum([0, *(len(ids) for ids, _ in held)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([[], *x]).astype(np.int32))
                     for x in ([ids for ids, _ in held], [tf for _, tf in held])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(list(map(len, words)), pa.int64()), *lists], ["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n long, term array<int>, tf array<int>")


class Chunk:
    """An index of some documents. `gain` holds what each term (column) adds to the score of
    each document (row)."""

    def __init__(self, gain: np.ndarray):
        self.gain, self.most = gain, gain.max(axis=0)
        # Documents that lie on the same side in most directions are similar.
        direction = np.random.default_rng(0).standard_normal((gain.shape[1], DIRECTIONS))
        typical = gain.mean(axis=0)
        side = (gain - typical) @ direction > 0
        self.order = np.argsort(side @ (1 << np.arange(DIRECTIONS)), kind="stable")
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with `term`, similar ones together, and the summaries of their blocks."""
        if term not in self.lists:
            posting = self.order[self.gain[self.order, term] > 0]
            self.lists[term] = posting, np.maximum.reduceat(self.gain[posting], np.arange(0, len(posting), BLOCK))
        return self.lists[term]

    def search(self, term: np.ndarray, times: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores for a query that has each `term` so many `times`: at least all
        those among the chunk's `k` best that score `least` or more."""
        most = self.most[term] * times
        by_most = np.argsort(-most)
        # What a document can reach that holds none of the terms before.
        reach = np.cumsum(most[by_most][::-1])[::-1]
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        seen = np.zeros(len(self.gain), bool)
        for i, most_left in zip(by_most, reach, strict=True):
            if most_left < least or not most[i]:
                break
            posting, summary = self.blocks(int(term[i]))
            hopeful = summary[:, term] @ times >= least
            new = posting[np.repeat(hopeful, BLOCK)[:len(posting)]]
            new = new[~seen[new]]
            seen[new] = True
            score = self.gain[np.ix_(new, term)] @ times
            docs, scores = np.append(docs, new[score >= least]), np.append(scores, score[score >= least])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        return docs[scores >= least], scores[scores >= least]


def _best(found: DataFrame, k: int) -> DataFrame:
    """The `k` best documents of each query."""
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _search_group(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The best documents for a group of queries, which is small enough to be broadcast."""
    spark = docs.sparkSession
    words = [Counter(terms(t)) for t in items["text"].to_pylist()]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    known = checkpoint(vectors(docs, vocabulary))
    total = known.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in known.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weight[term] = int(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1)))
    queries = [(np.array([vocabulary[w] for w in c], np.int64), np.array(list(c.values()), np.int64)) for c in words]
    shared = spark.sparkContext.broadcast((weight, queries, items["item_id"].combine_chunks()))
    rows = max(BLOCK, CHUNK_CELLS // max(1, len(vocabulary)))
    n_docs, n_terms = total["docs"], max(1, total["terms"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, queries, ids = shared.value
        if not queries:
            return
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                held = pc.list_value_length(part["term"]).to_numpy()
                doc = np.repeat(np.arange(part.num_rows), held)
                term, tf = (pc.list_flatten(part[c]).to_numpy().astype(np.int64) for c in ("term", "tf"))
                length = 75 + 25 * part["n"].to_numpy() * n_docs // n_terms
                gain = np.zeros((part.num_rows, len(weight)), np.int64)
                gain[doc, term] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
                chunk, doc_ids = Chunk(gain), pc.fill_null(part["doc_id"], NO_ID).to_numpy()
                for q, (wanted, times) in enumerate(queries):
                    old_ids, old = best[q]
                    found, scores = chunk.search(wanted, times, int(old[-1]) if len(old) == k else 1, k)
                    if len(found):
                        all_ids, all_scores = np.append(old_ids, doc_ids[found]), np.append(old, scores)
                        first = np.lexsort((all_ids, -all_scores))[:k]
                        best[q] = all_ids[first], all_scores[first]
        query = np.repeat(np.arange(len(best)), [len(i) for i, _ in best])
        doc_id, score = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), ids.take(pa.array(query)), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(score)],
            ["query", "item_id", "doc_id", "score"])

    kind = spark.createDataFrame(items.slice(0, 0).select(["item_id"])).schema["item_id"].dataType.simpleString()
    # A few long tasks find good documents early and pass over more blocks than many short ones.
    found = known.coalesce(4 * spark.sparkContext.defaultParallelism).mapInArrow(
        searched, f"query long, item_id {kind}, doc_id long, score long")
    return _best(found, k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each row of `queries` (`item_id`, `text`) its `k` best documents in `docs` (`doc_id`,
    an integer, and `text`): `item_id`, `rank`, `doc_id` and `score`.

    A term is worth more the fewer documents hold it, and the more often it occurs in a
    document for the length of it. Only documents with a score above 0 are returned, so a
    query without text has none. Documents of equal score are ranked by `doc_id`, and those
    without one come last. Repeated documents are ranked one by one, and so are repeated queries.
    """
    items = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    found = [_search_group(docs, items.where(group == i).toArrow(), k) for i in range(groups)]
    return reduce(DataFrame.unionAll, found).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
