"""Prepares the documents table for training: from raw texts to token ids.

Each stage takes the documents that the one before kept. Its result is written as Parquet
and read again, so a failed run loses at most the stage it was in.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, contamination, language, lines, simhash
from salesmart.llm.text import read, stored_row
from salesmart.store import checkpoint_dir


def _packed(docs: DataFrame) -> DataFrame:
    """`text`, and the other columns as `row`, so that no operator replaces one of them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text" if c == "text" else f"row.{c}") for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that resemble none of the labelled languages.
    If no document has a label, no language is known, and every document with a letter stays."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(_packed(docs), model)
    return _unpacked(found.where("known"), docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that recur across documents; `n_chars` follows the text."""
    row_id = stored_row() if docs.inputFiles() else None
    return _unpacked(lines.drop_recurring_lines(_packed(docs), row_id), docs.columns).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items. Texts are told apart by their digests, so
    documents without an id, or with a repeated one, are judged by their own text."""
    digest = F.sha2("text", 256)
    found = contamination.contaminated(docs.select(digest.alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    gone = found.select("doc_id").distinct()
    return docs.join(gone, F.sha2(docs["text"], 256) == gone["doc_id"], "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts: every column but `text`, and `token_ids`."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("known_language", known_language),
    ("without_recurring_lines", without_recurring_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`. Their results stay in a new folder of the session's
    checkpoint folder, which must be shared on a cluster."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
