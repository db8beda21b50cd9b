import os

import pytest

from salesmart.llm import bpe
from tests.llm.common import ODD, documents


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


# Made up: runs without a boundary, contractions and white space at the cuts of chunks.
LONG = ["it's 12 o'clock,  we'll  go\n \n" * 40, "a" * 500 + " b's" * 100, " " * 400 + "end", "9" * 300 + "'re" * 90,
        "ab cd " * 60 + "z" * 300 + " ef gh" * 60]


def test_chunks_give_the_ids_of_the_whole_text(spark, ranks):
    texts = ODD + LONG
    with open(ranks, "rb") as f:
        whole = bpe._encoding(f.read(), bpe.PATTERN)
    for chunk, overlap in ((64, 16), (100, 40), (32_768, 1_024)):
        tokens = bpe.encode(documents(spark, texts), ranks, chunk=chunk, overlap=overlap)
        rows = bpe.decode(tokens, ranks).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = texts[r["doc_id"]] or ""
            assert r["token_ids"] == whole.encode_ordinary(text)
            assert bytes(r["decoded"]) == text.encode()
            assert (r["row"], r["key"], r["part"]) == (7, "k", 3)


def test_empty_table(spark, ranks):
    tokens = bpe.encode(documents(spark, []), ranks)
    assert bpe.decode(tokens, ranks).collect() == []
