"""BPE encoding and decoding with a vocabulary whose tokens mark the end of a word.

Most words are settled without merging: a greedy longest match proposes their tokens, and one
vectorised check per slice of texts finds the pairs of neighbours that merging would have
joined otherwise. Only words with such a pair are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import read, slices

# Byte n of a word is character n, or character n + END if it is the last one.
END = 256
NEVER = np.iinfo(np.int64).max
# Runs of characters whose tokens a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
# Python splits at these characters, though they are no white space.
SEPARATORS = re.compile("[\x1c-\x1f]")


class Vocabulary:
    """A vocabulary file of the `tokenizers` library: BPE over the bytes of words, with a
    suffix for the end of a word and without a decoder."""

    def __init__(self, contents: bytes):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        file = json.loads(contents)
        model, suffix = file["model"], file["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or file["decoder"]:
            raise ValueError("the vocabulary must be BPE with an end-of-word suffix and no decoder")
        self.tokenizer = Tokenizer.from_str(contents.decode())
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

        # The file writes each byte as a visible character.
        plain = {shown: chr(byte) for byte, shown in enumerate(byte_characters())}

        def own(token: str) -> str:
            end = token.endswith(suffix)
            text = "".join(plain[c] for c in (token[:-len(suffix)] if end else token))
            return text[:-1] + chr(ord(text[-1]) + END) if end else text

        self.tokens, self.single = ahocorasick.Automaton(), np.full(2 * END, -1)
        for token, i in model["vocab"].items():
            text = own(token)
            self.tokens.add_word(text, i)
            if len(text) == 1:
                self.single[ord(text)] = i
        self.tokens.make_automaton()
        if (self.single < 0).any():
            raise ValueError("the vocabulary must hold every byte, within words and at their end")
        self.strings = [""] * (1 + max(*model["vocab"].values(), *self.special.values()))
        for token, i in chain(model["vocab"].items(), self.special.items()):
            self.strings[i] = token

        n = len(self.strings)
        self.left, self.right, self.rank = (np.full(n, -1) for _ in range(3))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.whole = whole = np.array([model["vocab"][a + b] for a, b in pairs])
        self.left[whole] = [model["vocab"][a] for a, _ in pairs]
        self.right[whole] = [model["vocab"][b] for _, b in pairs]
        self.rank[whole] = np.arange(len(pairs))
        if (len(np.unique(whole)) < len(whole) or (self.rank[self.left[whole]] >= self.rank[whole]).any()
                or (self.rank[self.right[whole]] >= self.rank[whole]).any()):
            raise ValueError("each merge must make a new token from earlier ones")
        keys = self.left[whole] * n + self.right[whole]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.known: dict[str, list[int]] = {}
        self.plain_characters: set[str] = set()

    def split(self, run: str) -> list[str]:
        """The words of a run of visible characters, as characters that stand for bytes."""
        if run.isascii():
            return self.words.findall(run.lower())
        if not self.plain_characters.issuperset(run):
            # The library may know characters that Python does not yet know as letters.
            if any(unicodedata.category(c) == "Cn" or ord(c) > 0xFFFF for c in run):
                text = self.tokenizer.normalizer.normalize_str(run)
                found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
                back = {shown: byte for byte, shown in enumerate(byte_characters())}
                return ["".join(chr(back[c]) for c in word) for word, _ in found]
            self.plain_characters.update(run)
        # The library lower-cases letter by letter, without a final form of sigma.
        text = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        return [w.encode().decode("latin-1") for w in self.words.findall(text)]

    def propose(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens of `text` from left to right, and where each ends."""
        found = np.fromiter(chain.from_iterable(self.tokens.iter_long(text)), np.int64).reshape(-1, 2)
        return found[:, 1], found[:, 0]

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When merging joins `a` and `b`, or NEVER."""
        key = a * len(self.strings) + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging keeps each token `a` apart from the token `b` after it.

        Both tokens grew by merges. Going back in time, the part of each that touches the
        other shrinks. The two are incompatible if at some time the touching parts could
        be joined before either of them grew; of equal merges, the leftmost is first.
        """
        fine = np.ones(len(a), bool)
        at, a_until, b_until = np.arange(len(a)), np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            joined = self.pair_rank(a, b)
            crossed = (joined < a_until) & (joined <= b_until) & (joined < NEVER)
            fine[at[crossed]] = False
            a_made, b_made = self.rank[a], self.rank[b]
            go = ~crossed & ((a_made >= 0) | (b_made >= 0))
            shrink_a = a_made > b_made
            a_until, b_until = np.where(shrink_a, a_made, a_until)[go], np.where(shrink_a, b_until, b_made)[go]
            a, b = np.where(shrink_a, self.right[a], a)[go], np.where(shrink_a, b, self.left[b])[go]
            at = at[go]
        return fine

    def merge(self, text: str, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of `text` by merging, and the word of each, given that of each character.

        Every round joins the earliest pair of each word, from left to right wherever it
        stands. A later round never joins an earlier pair, so there are at most as many
        rounds as merges in the vocabulary.
        """
        tokens = self.single[np.frombuffer(text.encode("utf-16-le"), np.uint16)]

        def rank(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(tokens) - 1)
            return np.where((word[at] == word[after]) & (after > at), self.pair_rank(tokens[at], tokens[after]), NEVER)

        joined = rank(np.arange(len(tokens)))
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            earliest = np.repeat(np.minimum.reduceat(joined, starts), np.diff(starts, append=len(word)))
            over = earliest == NEVER
            if over.any():
                done.append((tokens[over], word[over]))
                tokens, word, joined, earliest = (x[~over] for x in (tokens, word, joined, earliest))
            at = np.flatnonzero(joined == earliest)
            # Pairs of one run of equal tokens overlap: every second one is joined.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            tokens[at] = self.whole[joined[at]]
            stay = np.ones(len(tokens), bool)
            stay[at + 1] = False
            tokens, word, joined = tokens[stay], word[stay], joined[stay]
            at -= np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                joined[changed] = rank(changed)
        tokens, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return tokens[order], word[order]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word."""
        if not words:
            return []
        text = "".join([w[:-1] + chr(ord(w[-1]) + END) for w in words])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_at = np.repeat(np.arange(len(words)), sizes)
        tokens, ends = self.propose(text)
        word = word_at[ends]
        inside = np.flatnonzero(word[1:] == word[:-1])
        fails = np.zeros(len(words), bool)
        fails[word[inside[~self.compatible(tokens[inside], tokens[inside + 1])]]] = True
        if fails.any():
            merged, owner = self.merge("".join(compress(text, fails[word_at].tolist())), word_at[fails[word_at]])
            tokens, word = (np.concatenate(x) for x in ((tokens[~fails[word]], merged), (word[~fails[word]], owner)))
            order = np.argsort(word, kind="stable")
            tokens, word = tokens[order], word[order]
        ids, stops = tokens.tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def learn(self, runs: Iterable[str]) -> None:
        """Adds the tokens of runs of visible characters to `known`."""
        split = {run: self.split(run) for run in runs}
        words = list(set(chain.from_iterable(split.values())))
        ids = dict(zip(words, self.encode_words(words), strict=True))
        for run, parts in split.items():
            self.known[run] = ids[parts[0]] if len(parts) == 1 else [i for w in parts for i in ids[w]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of each text. Texts of special tokens give these tokens."""
        runs = []
        for text in texts:
            parts = [text] if not self.special_text.search(text) else re.split(f"({self.special_text.pattern})", text)
            runs.append([r for p in parts for r in (
                [p] if p in self.special else re.findall(r"(?:\S|[\x1c-\x1f])+", p) if SEPARATORS.search(p) else p.split())])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((text, [i]) for text, i in self.special.items())
        new = set(chain.from_iterable(runs)).difference(self.known)
        self.learn(new)
        ids = [np.fromiter(chain.from_iterable(map(self.known.__getitem__, r)), np.int32) for r in runs]
        for run in new:
            if len(run) > REMEMBERED_CHARS:
                del self.known[run]
        return ids


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: visible ones for
    themselves, and the others, in order, for the characters from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def _vocabulary(contents: bytes) -> Vocabulary:
    return Vocabulary(contents)


def _broadcast(spark: SparkSession, path: str):
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary_path: str, column: str = "text") -> DataFrame:
    """The rows of `docs` with `token_ids` (array<int>) in place of `column`.

    The ids are those of the whole text. A null or empty text, or one of white space only,
    has an empty array. Repeated rows stay repeated, and no key is needed. An input column
    named `token_ids` is replaced. `vocabulary_path` is a file on the driver; its contents
    (a vocabulary, bounded) are broadcast.
    """
    vocabulary = _broadcast(docs.sparkSession, vocabulary_path)
    rest = [c for c in docs.columns if c not in (column, "token_ids")]
    rows = docs.select((F.struct(*rest) if rest else F.lit(0)).alias("row"), F.col(column).alias("text"))
    kind = T.StructType([rows.schema["row"], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary.value)
        for part in slices(batches, "text"):
            ids = known.encode([t or "" for t in part.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.ListArray.from_arrays(ends, flat)], ["row", "token_ids"])

    return rows.mapInArrow(encoded, kind).select(*[F.col("row").getField(c).alias(c) for c in rest], "token_ids")


def decode(tokens: DataFrame, vocabulary_path: str, column: str = "token_ids") -> DataFrame:
    """Adds `decoded` (string): the tokens in `column` as the vocabulary writes them,
    separated by spaces.

    A null or empty array gives an empty string. An input column named `decoded` is replaced.
    """
    vocabulary = _broadcast(tokens.sparkSession, vocabulary_path)
    rest = tokens.drop("decoded")
    kind = T.StructType([*rest.schema.fields, T.StructField("decoded", T.StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(_vocabulary(vocabulary.value).strings)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column(column)
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                ends = np.cumsum([0, *sizes]).astype(np.int32)
                texts = pa.ListArray.from_arrays(ends, strings.take(pc.list_flatten(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(texts, " ")],
                                                 [*part.schema.names, "decoded"])

    return rest.mapInArrow(decoded, kind)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens, a digest of its ids, and a digest of the text that
    the ids decode to."""
    tokens = encode(docs.select("doc_id", "text"), vocabulary_path)
    return decode(tokens, vocabulary_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document with the lower-case vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read(spark, sf_dir, "documents"), path)
