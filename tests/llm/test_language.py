import random

from pyspark.sql import functions as F

from salesmart.llm import language
from tests.llm.common import ODD, documents

# Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["é", "oux", "tre", "lle"]}


def _labelled(spark, n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        lang = draw.choice(sorted(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randint(5, 40))]
        rows.append((i, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_are_told_apart_on_unseen_texts(spark):
    model = language.train(_labelled(spark, 300, 1))
    found = language.predict(_labelled(spark, 200, 2), model)
    assert found.where(F.col("lang") == F.col("lang_pred")).count() >= 198
    assert found.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0

    odd = language.predict(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD)
    for r in odd:
        unknown = not any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "und") == unknown
        assert r["score"] == 0 if unknown else r["score"] > 0


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, ["some text"])
    model = language.train(docs)
    assert [(r["lang_pred"], r["score"]) for r in language.predict(docs, model).collect()] == [("und", 0.0)]
    assert language.predict(documents(spark, []), model).count() == 0


def test_one_labelled_row(spark):
    one = spark.createDataFrame([("just one", "aa")], "text string, lang string")
    assert language.predict(one, language.train(one)).first()["lang_pred"] == "aa"
