from salesmart.llm import fingerprint as f
from tests.llm.common import ODD, documents

# Made up.
TEXT = "\n".join(" ".join(f"word{i * j % 97}" for j in range(12)) for i in range(1, 60))


def test_equal_texts_have_equal_roots_and_edits_are_located():
    edited = TEXT.replace("word30", "other", 1)
    a, b = f.fingerprint(TEXT), f.fingerprint(edited)
    assert a == f.fingerprint(str(TEXT)) and a != b
    assert f.likeness(a, a) == 1 and 0.9 < f.likeness(a, b) < 1
    assert 1 <= len(f.edits(a, b)) <= 2 and f.edits(a, a) == []
    assert f.likeness(a, f.fingerprint("nothing in common")) == 0
    assert b"".join(f.leaves(TEXT)) == TEXT.encode()
    assert len({f.fingerprint(t or "") for t in ODD}) == len({t or "" for t in ODD})


def test_every_row_meets_the_next_by_descending_id(spark):
    texts = ODD + [f"text {i}" for i in range(500)]
    docs = documents(spark, texts).repartition(7)
    found = {r[0]: (r[1], r[2]) for r in f.with_next(docs, lambda i, a, b: (i, a, b), "id long, own string, next string").collect()}
    n = len(texts)
    assert len(found) == n
    assert all(found[i] == (texts[i] or "", texts[i - 1] or "") for i in range(n))


def test_repeated_and_missing_ids(spark):
    rows = [(5, "b"), (5, "a"), (None, "c"), (9, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = f.with_next(docs, lambda i, a, b: (i, a, b), "id long, own string, next string").collect()
    assert sorted((r[1], r[2]) for r in found) == [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")]
    assert f.with_next(docs.limit(0), lambda i, a, b: (i, a, b), "id long, own string, next string").count() == 0
    one = f.with_next(docs.where("doc_id = 9"), lambda i, a, b: (i, a, b), "id long, own string, next string")
    assert [tuple(r) for r in one.collect()] == [(9, "d", "d")]
