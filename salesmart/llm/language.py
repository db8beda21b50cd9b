"""Language identification of whole texts.

Texts become TF-IDF vectors of character n-grams (lengths 1 to 3, hashed into a fixed
number of features). A multinomial logistic regression is trained on them with
follow-the-regularised-leader updates, whose elastic-net penalty keeps it sparse, and a
temperature fitted on rows kept aside turns its outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import checkpoint, code_points, read, slices

FEATURES = 1 << 15
# Labelled rows that the weights are fitted on, per language; document frequencies are
# counted over all rows.
TRAIN_ROWS = 2_000
TRAINERS = 4
EPOCHS = 3
UNKNOWN = "und"
# An n-gram is familiar if a tenth as many documents have it as the rarest language has. About
# this share of others is usual in texts of the learned languages.
USUAL_SHARE = 0.1
SPACE = 32


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    familiar: np.ndarray | None = None
    usual: float = 1.0

    def knows(self, at: np.ndarray, counts: np.ndarray) -> bool:
        """Whether a text's n-grams are those of the learned languages, as far as its length tells."""
        if self.familiar is None:
            return True
        n = counts.sum()
        new = counts[~self.familiar[at]].sum() / n
        return bool(new - 2 * np.sqrt(new * (1 - new) / n) <= self.usual)


def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space."""
    if not hasattr(_letters, "table"):
        table = np.full(0x110000, SPACE, np.uint32)
        at = [c for c in range(0x110000) if chr(c).isalpha()]
        table[at] = at
        _letters.table = table
    return _letters.table


def gram_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Per text the features it has, how often, and whether it has any letter."""
    chars, starts = code_points([t.lower() for t in texts])
    chars = _letters()[chars]
    mixed = chars * np.uint32(0x9E3779B1)
    pairs = mixed[:-1] * np.uint32(31) + mixed[1:] if len(chars) > 1 else mixed[:0]
    triples = pairs[:-1] * np.uint32(31) + mixed[2:] if len(chars) > 2 else mixed[:0]
    shift = np.uint32(32 - (FEATURES.bit_length() - 1))
    grams = [((g ^ (g >> np.uint32(15))) * np.uint32(0x85EBCA6B) + np.uint32(n)) >> shift
             for n, g in enumerate((mixed, pairs, triples))]
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        own = np.concatenate([g[a:max(a, b - n)] for n, g in enumerate(grams)])
        counts = np.bincount(own, minlength=FEATURES)
        at = np.flatnonzero(counts)
        yield at, counts[at], bool((chars[a:b] != SPACE).any())


def _vector(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[at]
    return x / max(np.sqrt(x @ x), 1e-9)


def document_frequencies(docs: DataFrame, column: str = "text") -> np.ndarray:
    """In how many of all rows each feature occurs; the last entry is the row count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for part in slices(batches, column):
            texts = [t or "" for t in part.column(column).to_pylist()]
            for at, _, _ in gram_counts(texts):
                seen[at] += 1
            seen[-1] += len(texts)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["feature", "n"])

    total = np.zeros(FEATURES + 1, np.int64)
    sums = docs.select(column).mapInArrow(count, "feature long, n long").groupBy("feature")
    for feature, n in sums.agg(F.sum("n")).collect():
        total[feature] = n
    return total


def _ftrl(texts: pd.Series, classes: np.ndarray, n_classes: int, idf: np.ndarray,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights (feature, class) after EPOCHS passes of per-coordinate FTRL-proximal."""
    z, n = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    rows = [(at, _vector(at, counts, idf)) for at, counts, _ in gram_counts(list(texts))]
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            p = _softmax(x @ w)
            p[classes[i]] -= 1
            g = np.outer(x, p)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(FEATURES))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, text: str = "text", label: str = "lang",
          rows: int = TRAIN_ROWS) -> Model:
    """Learns from the rows of `labelled` that have a text and a label.

    About `rows` rows of each language, drawn at random, fit the weights;
    a fifth of them is kept aside for the temperature. Each of TRAINERS tasks trains on
    its share and the weights are averaged. Without any row the model knows no language
    and answers `und`.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    sizes = dict(known.groupBy("label").count().collect())
    languages = sorted(sizes)
    total = document_frequencies(known)
    idf = np.log((1 + total[-1]) / (1 + total[:-1])) + 1
    if not languages:
        return Model([], idf, np.zeros((FEATURES, 0)))
    number = {name: i for i, name in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, rows / n))])
    # Rows are drawn one by one, so that many copies of a text cannot all be drawn.
    sample = checkpoint(known.where(F.rand(5) < share[F.col("label")])
                        .withColumn("part", F.floor(F.rand(6) * 5 * TRAINERS)))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        w = _ftrl(group["text"], group["label"].map(number).to_numpy(), len(number), idf)
        return pd.DataFrame({"rows": [len(group)], "w": [w.astype(np.float32).tobytes()]})

    familiar = total[:-1] >= min(sizes.values()) / 10
    # The fewer texts are known, the more n-grams a further one adds: about the share found once.
    usual = USUAL_SHARE + (total[:-1] == 1).sum() / max(1, total[:-1].sum())

    fitted = (sample.where(F.col("part") % 5 != 0).groupBy((F.col("part") / 5).cast("int"))
              .applyInPandas(fit, "rows long, w binary").collect())
    if not fitted:
        return train_on_all(sample, languages, idf, fit)
    return _calibrated(Model(languages, idf, _average(fitted, len(languages)), 1.0, familiar, usual),
                       sample.where(F.col("part") % 5 == 0), number)


def train_on_all(sample: DataFrame, languages: list[str], idf: np.ndarray, fit) -> Model:
    """For a handful of rows that all fell into the part kept aside."""
    fitted = sample.groupBy(F.col("part") % 1).applyInPandas(fit, "rows long, w binary").collect()
    return Model(languages, idf, _average(fitted, len(languages)))


def _average(fitted: list, n_classes: int) -> np.ndarray:
    total = sum(r["rows"] for r in fitted)
    return sum(np.frombuffer(r["w"], np.float32).reshape(FEATURES, n_classes).astype(float)
               * (r["rows"] / total) for r in fitted)


def _calibrated(model: Model, aside: DataFrame, number: dict[str, int]) -> Model:
    """The temperature that makes the labels of the rows kept aside likeliest."""
    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores = [_vector(at, counts, model.idf) @ model.weights[at]
                      for at, counts, _ in gram_counts(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s.tolist() for s in scores], pa.list_(pa.float64())),
                 part.column("label")], ["scores", "label"])

    rows = aside.select("text", "label").mapInArrow(outputs, "scores array<double>, label string").collect()
    if rows:
        scores, right = np.array([r[0] for r in rows]), np.array([number[r[1]] for r in rows])
        tried = np.geomspace(0.02, 10, 120)
        loss = [-np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(loss))])
    return model


def predict(docs: DataFrame, model: Model, column: str = "text") -> DataFrame:
    """The rows of `docs` with `lang_pred` (string), `score` (double, the calibrated
    probability of that language) and `known` (boolean, whether the text resembles any learned
    language at all); input columns of these names are replaced.

    A text that is null or has no letter is `und` with score 0 and not known, as is every text
    for a model without languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score", "known")
    kind = T.StructType([*rest.schema.fields, T.StructField("lang_pred", T.StringType()),
                         T.StructField("score", T.DoubleType()), T.StructField("known", T.BooleanType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        weights = own.weights / own.temperature
        for part in slices(batches, column):
            names, scores, known = [], [], []
            for at, counts, letters in gram_counts([t or "" for t in part.column(column).to_pylist()]):
                if letters and own.languages:
                    p = _softmax(_vector(at, counts, own.idf) @ weights[at])
                    best = int(np.argmax(p))
                    names.append(own.languages[best])
                    scores.append(float(p[best]))
                    known.append(own.knows(at, counts))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    known.append(False)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.bool_())],
                [*part.schema.names, "lang_pred", "score", "known"])

    return rest.mapInArrow(label, kind)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's predicted language and score; learns from the labelled documents
    that are not held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
