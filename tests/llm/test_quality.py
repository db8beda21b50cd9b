import random

import numpy as np

from salesmart.llm import quality
from tests.llm.common import ODD, documents


def _rows(n, seed):
    """Made up: good texts vary their words, poor ones repeat them or are full of signs."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(draw.randint(20, 80))]
        good = draw.random() < 0.6
        if not good:
            words = [w + "###" for w in words] if draw.random() < 0.5 else [w for w in words[:5] for _ in range(12)]
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_scores_separate_unseen_texts(spark):
    schema = "doc_id long, text string, label int"
    scorer = quality.train(quality.with_statistics(spark.createDataFrame(_rows(400, 1), schema)))
    found = quality.predict(quality.with_statistics(spark.createDataFrame(_rows(200, 2), schema)), scorer).collect()
    assert sum((r["score"] >= 0.5) == bool(r["label"]) for r in found) >= 194
    odd = quality.predict(quality.with_statistics(documents(spark, ODD)), scorer).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 and r["key"] == "k" for r in odd)


def test_without_labels_every_score_is_even(spark):
    measured = quality.with_statistics(documents(spark, ["a text", None]))
    scorer = quality.train(measured.selectExpr("stats", "cast(null as int) label"))
    assert {r["score"] for r in quality.predict(measured, scorer).collect()} == {0.5}
    empty = quality.with_statistics(documents(spark, []))
    assert quality.predict(empty, scorer).count() == 0


def test_isotonic_steps_never_fall():
    steps = quality.isotonic(np.arange(6.0), np.array([0, 3, 1, 2, 5, 4.0]), np.full(6, 5.0))
    assert (np.diff(steps[:, 1]) >= 0).all() and (np.diff(steps[:, 0]) >= 0).all()
