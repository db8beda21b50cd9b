import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import word_bpe
from tests.llm.common import ODD, documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


# Made up: contractions, runs of one letter, final sigma, letters in parts, separators that
# are no white space, special tokens, and characters newer than Python's own tables.
TEXTS = [*ODD, "It's  THEY'RE we'll\t12,5%!!", "aaaaaaaaaaa haha hahaha lololol", "ΟΔΥΣΣΕΥΣ ΣΑΣ, İstanbul Straße", "été ñ ́x",
         "a\x1cb \x1d\x1e c\x85d e　f", "x<|endoftext|>y <|startoftext|>", "ꟋᲉ a\U000105c0b \U0001f469‍\U0001f52c \U0002b73a"]


def test_ids_and_text_equal_those_of_the_library(spark, path, library):
    rows = word_bpe.decode(word_bpe.encode(documents(spark, TEXTS), path), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert (r["row"], r["key"], r["part"]) == (7, "k", 3)


def test_random_words_equal_those_of_the_library(path, library):
    draw = random.Random(5)
    with open(path, "rb") as f:
        vocabulary = word_bpe.Vocabulary(f.read())
    words = ["".join(draw.choices(letters, k=draw.randint(1, 14))) for letters in ("ab", "theinr", "eéñsto", "a", "-=.!", "你好 в")
             for _ in range(3_000)]
    found = vocabulary.encode(words)
    expected = library.encode_batch(words, add_special_tokens=False)
    assert [f.tolist() for f in found] == [e.ids for e in expected]
    # Merging alone gives the same, whether a proposal holds or not.
    plain = sorted({w for w in words if w.isascii() and w.isalpha()})
    text = "".join(w[:-1] + chr(ord(w[-1]) + word_bpe.END) for w in plain)
    word = np.repeat(np.arange(len(plain)), list(map(len, plain)))
    merged, owner = vocabulary.merge(text, word)
    proposed, ends = vocabulary.propose(text)
    assert merged.tolist() == [i for ids in vocabulary.encode(plain) for i in ids]
    agree = sum(proposed[word[ends] == i].tolist() == merged[owner == i].tolist() for i in range(len(plain)))
    assert 0.1 < agree / len(plain) < 0.95


def test_digests_of_documents(spark, sf, library, path):
    from hashlib import sha256

    docs = spark.read.parquet(f"{sf}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    rows = word_bpe.document_tokens(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows[::5]:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark, path):
    assert word_bpe.decode(word_bpe.encode(documents(spark, []), path), path).collect() == []
