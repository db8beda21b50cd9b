"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of each
text. Their normal equations are summed by partition and solved as a ridge regression,
and an isotonic fit on rows kept aside turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import checkpoint, code_points, read, slices

FOURIER = 256
BINS = 2_000
RIDGE = 1e-3
LETTER, UPPER, DIGIT, BLANK, BREAK = 1, 2, 4, 8, 16


def _kinds() -> np.ndarray:
    """Character kinds of every code point, as bit flags."""
    if not hasattr(_kinds, "table"):
        table = np.zeros(0x110000, np.uint8)
        for c in range(0x110000):
            s = chr(c)
            table[c] = (LETTER * s.isalpha() | UPPER * s.isupper() | DIGIT * s.isdigit()
                        | BLANK * s.isspace() | BREAK * (s == "\n"))
        _kinds.table = table
    return _kinds.table


def statistics(texts: list[str]) -> np.ndarray:
    """One row of numbers per text; all zero for an empty one."""
    chars, starts = code_points(texts)
    kinds = _kinds()[chars]
    found = []
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        words = text.split()
        if not words:
            found.append([0.0] * 11)
            continue
        own, n, lines = kinds[a:b], b - a, text.count("\n") + 1
        share = [np.count_nonzero(own & flag) / n for flag in (LETTER, UPPER, DIGIT, BLANK)]
        distinct = len(set(words))
        same = sum(x == y for x, y in zip(words, words[1:])) / len(words)
        found.append([
            np.log1p(n), np.log1p(len(words)), *share, 1 - share[0] - share[2] - share[3],
            # Distinct words grow more slowly than words; their ratio of logs is steady.
            np.log1p(distinct) / np.log1p(len(words)), same,
            np.log1p(len(words) / lines), np.log1p((n - len(words)) / len(words))])
    return np.array(found, float).reshape(len(texts), 11)


def with_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """The rows of `docs` with `stats` (array<double>) in place of `column`; a null text
    counts as empty."""
    rest = [c for c in docs.columns if c not in (column, "stats")]
    kind = T.StructType([*docs.select(*rest).schema.fields,
                         T.StructField("stats", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            stats = statistics([t or "" for t in part.column(column).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest),
                 pa.array(list(stats), pa.list_(pa.float64()))], [*rest, "stats"])

    return docs.select(*rest, column).mapInArrow(measure, kind)


class Scorer:
    """A fitted regression: `raw` gives its output, `score` the calibrated probability."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.directions = draw.normal(size=(len(mean), FOURIER)) / np.sqrt(len(mean))
        self.phases = draw.uniform(0, 2 * np.pi, FOURIER)
        self.weights = np.zeros(FOURIER + 1)
        self.steps = np.array([[0.0, 0.5]])

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FOURIER)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps[:, 0], self.steps[:, 1])


def _arrays(batches: Iterator[pa.RecordBatch], column: str = "stats") -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            yield batch, np.array(batch.column(column).to_pylist(), float)


def isotonic(values: np.ndarray, right: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Steps (value, share of right rows) that never fall, by pooling neighbours."""
    pooled: list[list[float]] = []
    for value, r, n in zip(values, right, rows, strict=True):
        pooled.append([value, value, r, n])
        while len(pooled) > 1 and pooled[-2][2] * pooled[-1][3] >= pooled[-1][2] * pooled[-2][3]:
            _, last, r1, n1 = pooled.pop()
            pooled[-1][1:] = [last, pooled[-1][2] + r1, pooled[-1][3] + n1]
    return np.array([[v, r / n] for first, last, r, n in pooled for v in (first, last)])


def train(labelled: DataFrame, label: str = "label") -> Scorer:
    """Fits a scorer on `labelled`: `stats` as `with_statistics` makes them, and a label
    that is 0, 1 or null (left out). Without any row every score is 0.5.

    A fifth of the rows, chosen by a hash of their statistics, calibrates the output.
    Only sums of fixed size reach the driver, so no sample is needed.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        "stats", F.col(label).cast("double").alias("label"),
        (F.pmod(F.xxhash64("stats"), F.lit(5)) == 0).alias("aside"))
    width = len(statistics([""])[0])
    means = rows.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if means[0] is None:
        return Scorer(np.zeros(width), np.ones(width))
    scorer = Scorer(np.array(means[:width]), np.array(means[width:]))

    def normal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER + 1, FOURIER + 2))
        for batch, stats in _arrays(batches):
            x = scorer.features(stats)
            y = batch.column("label").to_numpy(zero_copy_only=False)
            total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
            ["i", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch, sums in _arrays(batches, "sums"):
            for i, row in zip(batch.column("i").to_pylist(), sums, strict=True):
                total[i] = total.get(i, 0) + row
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))],
            ["i", "sums"])

    sums = (rows.where(~F.col("aside")).mapInArrow(normal, "i int, sums array<double>")
            .repartition("i").mapInArrow(add, "i int, sums array<double>").collect())
    a = np.zeros((FOURIER + 1, FOURIER + 2))
    for i, row in sums:
        a[i] = row
    scorer.weights = np.linalg.solve(
        a[:, :-1] + RIDGE * max(a[-1, -2], 1) * np.eye(FOURIER + 1), a[:, -1])

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, stats in _arrays(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(np.clip(scorer.raw(stats), -1, 2) * BINS / 3).astype(int)),
                 batch.column("label")], ["bin", "label"])

    bins = (rows.where("aside").mapInArrow(outputs, "bin long, label double").groupBy("bin")
            .agg(F.sum("label"), F.count("label")).orderBy("bin").collect())
    if bins:
        value, right, n = np.array(bins, float).T
        scorer.steps = isotonic(value * 3 / BINS, right, n)
    else:
        scorer.steps = np.array([[0.0, 0.0], [1.0, 1.0]])
    return scorer


def predict(measured: DataFrame, scorer: Scorer) -> DataFrame:
    """The rows of `measured` with `score` (double, 0 to 1) in place of `stats`."""
    shared = measured.sparkSession.sparkContext.broadcast(scorer)
    rest = [c for c in measured.columns if c not in ("stats", "score")]
    kind = T.StructType([*measured.select(*rest).schema.fields, T.StructField("score", T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, stats in _arrays(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(shared.value.score(stats))], [*rest, "score"])

    return measured.select(*rest, "stats").mapInArrow(rate, kind)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score; learns from the labelled documents that are not
    held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    measured = checkpoint(with_statistics(docs))
    labels = read(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scorer = train(measured.join(labels, "doc_id").withColumnRenamed("quality", "label"))
    return predict(measured, scorer).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
