import math
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import search
from tests.llm.common import ODD, documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def every_document_scored(docs, queries, k):
    """Scores every document for every query, in plain Python."""
    held = [(i, Counter(words(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(w for _, c in held for w in c)
    result = []
    for item, text in queries:
        scored = []
        for (doc, c), n in zip(held, sizes, strict=True):
            m = 75 + (25 * n * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in words(text) if c[w])
            if score > 0:
                scored.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


def found(df):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect())


def test_benchmark_matches_equal_scoring_everything(spark, sf):
    docs, items = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = every_document_scored(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 20)
    assert found(search.benchmark_matches(spark, sf)) == expected


# Made up: queries without text or matches, with repeats, and with words of every document.
QUERIES = [("a", "the RED fox's den, the den"), ("b", "word"), ("c", None), ("d", ""), ("e", "zzz"), ("f", "Ünïcödé 你好 same"), ("g", "x" * 70_000)]


@pytest.mark.parametrize("limits", [{}, {"GROUP_BYTES": 30_000, "CHUNK_CELLS": 1}])
def test_odd_texts_in_any_groups_and_chunks(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    texts = [*ODD, *[f"the fox {i % 7} den {'red ' * (i % 5)}" for i in range(200)]]
    result = search.search(documents(spark, texts), spark.createDataFrame(QUERIES, "item_id string, text string"), 9)
    assert found(result) == every_document_scored(list(enumerate(texts)), QUERIES, 9)


def test_blocks_are_passed_over():
    draw = np.random.default_rng(1)
    gain = np.where(draw.random((2_000, 40)) < 0.2, draw.integers(1, 1_000, (2_000, 40)), 0)
    gain[:1_000, 20:] = gain[1_000:, :20] = 0
    gain[0, :10] = 5_000
    chunk, term, times = search.Chunk(gain), np.arange(10), np.ones(10, np.int64)
    docs, scores = chunk.search(term, times, 1, 1)
    assert (docs.tolist(), scores.tolist()) == ([0], [50_000])
    assert len(chunk.lists) == 1


def test_empty_tables(spark):
    queries = spark.createDataFrame(QUERIES, "item_id string, text string")
    assert search.search(documents(spark, []), queries).collect() == []
    assert search.search(documents(spark, ODD), queries.limit(0)).collect() == []
