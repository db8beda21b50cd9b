import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import phrases
from tests.llm.common import ODD, documents


def counted_one_by_one(docs, least, longest, top):
    """Counts every phrase of every text, in plain Python."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, count in f.items():
        often = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_phrases_of_documents_equal_a_plain_count(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("lang", "text")
    found = sorted(map(tuple, phrases.document_phrases(spark, sf).collect()))
    assert found and found == counted_one_by_one(docs.collect(), 100, 5, 2_000)


@pytest.mark.parametrize("shard_words", [50, 2_000_000])
def test_odd_texts_in_shards_of_any_size(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    # Made up: overlaps, other white space, breaks, and phrases that stand only in longer ones.
    texts = [*ODD, "ha ha ha ha ha", "New York City. new YORK\x0bcity; a b a b", "to be or not to be, to be", *["one two three four five six"] * 4]
    docs = documents(spark, texts)
    for least, longest in ((1, 3), (3, 5)):
        found = sorted(map(tuple, phrases.collocations(docs, least, longest, 40).collect()))
        assert found == counted_one_by_one([(None, t) for t in texts], least, longest, 40)


def test_pairs_come_back():
    draw = np.random.default_rng(3)
    for largest, bits in ((0, 7), (5, 7), (70_000, 9), (2**32 - 2, 20)):
        pairs = phrases.Pairs(largest, bits)
        first, last = draw.integers(0, largest + 1, (2, 1_000), np.uint64)
        key = pairs.pack(first, last)
        assert int(key.max()) < 1 << pairs.bits
        back = pairs.unpack(key)
        assert (back[0] == first).all() and (back[1] == last).all()


def test_empty_table(spark):
    assert phrases.collocations(documents(spark, [])).collect() == []
    assert phrases.collocations(documents(spark, [None, ""])).collect() == []
