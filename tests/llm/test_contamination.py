import random

from salesmart.llm import contamination as c
from tests.llm.common import ODD, documents


def _words(draw, n):
    return ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(n)]


def test_copies_and_edited_copies_are_found(spark):
    draw = random.Random(4)
    items = [_words(draw, n) for n in (12, 25, 60, 60)]
    edited = []
    for item in items:
        changed = [w if i % 6 else "other" for i, w in enumerate(item)]  # every sixth word
        edited.append(changed[:7] + ["inserted"] + changed[7:])
    clean = [" ".join(_words(draw, 200)) for _ in range(20)]
    texts = clean + [" ".join(_words(draw, 90) + part + _words(draw, 90)) for part in items + edited]
    texts += [" ".join(items[2]).upper().replace(" ", ", "), " ".join(_words(draw, 50) + items[1][:5])]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [
        (9, " ".join(items[0])), (10, None), (11, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in c.contaminated(documents(spark, texts + ODD), benchmark).collect()}
    assert set(found) == {(20 + i, i) for i in range(4)} | {(24 + i, i) for i in range(4)} | {(28, 2)}
    assert all(found[20 + i, i] == 1 for i in range(4)) and all(found[24 + i, i] < 1 for i in range(4))
    assert c.contaminated(documents(spark, []), benchmark).count() == 0
    assert c.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_copies_with_many_changed_words_equal_aligning_everything(spark):
    # Made-up items, and copies with every fourth or every fifth word changed, or some by chance.
    import numpy as np
    import xxhash

    draw = random.Random(6)
    items = [_words(draw, draw.randint(30, 60)) for _ in range(12)]
    texts = []
    for item in items:
        for change in (lambda i: i % 4 == 3, lambda i: i % 4 == 0, lambda i: i % 5 == 2, lambda i: draw.random() < 0.2):
            texts.append(_words(draw, 40) + [_words(draw, 1)[0] if change(i) else w for i, w in enumerate(item)] + _words(draw, 40))

    def hashed(words):
        return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)

    expected = {(d, i): c.align(hashed(item), hashed(text)) / (2 * len(item)) for i, item in enumerate(items) for d, text in enumerate(texts)}
    expected = {k: v for k, v in expected.items() if v >= c.MIN_SCORE}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = c.contaminated(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert len(expected) >= 40 and {(r["doc_id"], r["item_id"]): r["score"] for r in found} == expected


def test_alignment_equals_the_textbook_table():
    import numpy as np

    draw = random.Random(5)
    for _ in range(30):
        a, b = ([draw.randrange(4) for _ in range(draw.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (c.MATCH if x == y else c.MISMATCH),
                                  table[i - 1][j] + c.GAP, table[i][j - 1] + c.GAP)
        assert c.align(np.array(a), np.array(b)) == max(map(max, table))
