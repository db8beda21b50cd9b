"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks, which are pre-tokenised in parallel. Where
the boundaries of two neighbours agree inside their overlap the text is cut, and the
pieces between cuts are encoded in parallel. A text of one chunk is encoded directly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import checkpoint, read, slices

# The split pattern that the rank files are made for.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
# How far the pattern looks past the start of a match that it then makes shorter.
LOOKAHEAD = 3


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def boundaries(text: str, pattern: str = PATTERN, last: bool = False) -> list[int]:
    """Where a token may start in `text`, read from its first character.

    Only places after a visible character count: there the match before does not depend
    on what follows. Unless the text is the `last` chunk, the places so near its end
    that more text could change them are left out.
    """
    import regex

    limit = len(text) if last else len(text) - LOOKAHEAD
    return [m.end() for m in regex.finditer(pattern, text)
            if m.end() <= limit and not text[m.end() - 1].isspace()]


def encode(docs: DataFrame, ranks_path: str, column: str = "text", pattern: str = PATTERN,
           chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """The rows of `docs` with `token_ids` (array<int>) in place of `column`.

    The ids are those of the whole text without special tokens. A null or empty text has
    an empty array. Repeated rows stay repeated, and no key is needed. An input column
    named `token_ids` is replaced. `ranks_path` is a file on the driver; its contents
    (a vocabulary, bounded) are broadcast.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    rest = [c for c in docs.columns if c not in (column, "token_ids")]
    row = docs.select((F.struct(*rest) if rest else F.lit(0)).alias("row"), F.coalesce(column, F.lit("")).alias("piece"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for part in slices(batches, "piece"):
            ids = [encoding.encode_ordinary(t) for t in part.column("piece").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(ids, pa.list_(pa.int32()))], ["row", "token_ids"])

    def encode_pieces(pieces: DataFrame) -> DataFrame:
        kind = T.StructType([T.StructField("row", pieces.schema["row"].dataType),
                             T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
        return pieces.mapInArrow(encoded, kind)

    short = encode_pieces(row.where(F.length("piece") <= chunk))
    pieces = _pieces(row.where(F.length("piece") > chunk), pattern, chunk, overlap)
    long = (encode_pieces(pieces).groupBy("row.key").agg(
        F.first("row.row", True).alias("row"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("row.run", "token_ids"))),
                              lambda x: x["token_ids"])).alias("token_ids")))
    whole = short.unionByName(long.select("row", "token_ids"))
    return whole.select(*[F.col("row").getField(c).alias(c) for c in rest], "token_ids")


def _pieces(long: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """The long texts as pieces that can be encoded apart: row(key, run, row), piece.

    A chunk whose boundaries never meet those of the chunk before (one token may be
    longer than the overlap) is joined to it, as are the chunks after it, so the result
    is exact for every text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "chunk"):
            head, tail = [], []
            for text, last in zip(part.column("chunk").to_pylist(),
                                  part.column("last").to_pylist(), strict=True):
                at = boundaries(text, pattern, last)
                head.append([x for x in at if x < overlap])
                tail.append([x - chunk for x in at if x >= chunk])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(x, pa.list_(pa.int32())) for x in (head, tail))],
                [*part.schema.names, "head", "tail"])

    n = F.length("piece")
    chunks = (long.withColumn("key", F.monotonically_increasing_id())
              .select("key", "row", "piece", F.explode(F.sequence(
                  F.lit(0), F.greatest(F.ceil((n - overlap) / chunk) - 1, F.lit(0)).cast("int")
              )).alias("i"))
              .select("key", "i", F.when(F.col("i") == 0, F.col("row")).alias("row"),
                      F.expr(f"substring(piece, i * {chunk} + 1, {chunk + overlap})").alias("chunk"),
                      ((F.col("i") + 1) * chunk + overlap >= n).alias("last"))
              .repartition("key", "i"))
    kind = T.StructType([*chunks.schema.fields,
                         T.StructField("head", T.ArrayType(T.IntegerType())),
                         T.StructField("tail", T.ArrayType(T.IntegerType()))])
    known = checkpoint(chunks.mapInArrow(cut, kind))
    by_text = Window.partitionBy("key").orderBy("i")
    met = F.array_min(F.array_intersect("head", F.lag("tail").over(by_text)))
    cuts = (known.select("key", "i", "head", "tail").withColumn("met", met)
            # A boundary is proven only if all cuts before it are.
            .withColumn("proven", F.min(F.when(F.col("i") == 0, True)
                                        .otherwise(F.col("met").isNotNull())).over(by_text))
            .withColumn("start", F.when(F.col("proven"), F.coalesce("met", F.lit(0))))
            .withColumn("next", F.lead("start").over(by_text))
            .withColumn("run", F.sum(F.col("proven").cast("int")).over(by_text))
            .select("key", "i", "start", "next", "run"))
    start = F.coalesce("start", F.lit(0))
    stop = F.when(F.col("last"), F.length("chunk")).otherwise(
        F.lit(chunk) + F.coalesce("next", F.lit(0)))
    parts = known.join(cuts, ["key", "i"]).select(
        "key", "run", "i", "row", F.substring("chunk", start + 1, stop - start).alias("part"))
    return (parts.groupBy("key", "run").agg(
        F.first("row", True).alias("row"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "part"))),
                                 lambda x: x["part"]), "").alias("piece"))
        .select(F.struct("key", "run", "row").alias("row"), "piece"))


def decode(tokens: DataFrame, ranks_path: str, column: str = "token_ids",
           pattern: str = PATTERN) -> DataFrame:
    """Adds `decoded` (binary): the bytes of the tokens in `column`, joined.

    A null or empty array gives no bytes. An input column named `decoded` is replaced.
    """
    with open(ranks_path, "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())
    rest = tokens.drop("decoded")
    kind = T.StructType([*rest.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [encoding.decode_bytes(ids or []) for ids in part.column(column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return rest.mapInArrow(decoded, kind)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens, a digest of its ids, and a digest of the bytes
    that the ids decode to, which equals that of the text."""
    tokens = encode(docs.select("doc_id", "text"), ranks_path)
    return decode(tokens, ranks_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document with the multilingual vocabulary in
    TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(read(spark, sf_dir, "documents"), path)
