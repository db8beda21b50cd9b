"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their own check (a check digit, a calendar, a range) are
replaced by others of the same format. The replacement is a keyed permutation (a Feistel
network), so equal values get equal pseudonyms in all documents and no two values share one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from hashlib import blake2b, shake_256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.llm.text import read, slices

ROUNDS = 8
# Longer texts are permuted as halves of text, shorter ones as a number.
LONG = 40
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = ("0123456789abcdef", "0123456789ABCDEF")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers 0 to `size` - 1.

    A Feistel network works on a square just larger than `size`; a value that leaves the
    range goes through it again.
    """
    side = isqrt(max(size - 1, 0)) + 1
    while True:
        left, right = divmod(value, side)
        for i in range(ROUNDS):
            mixed = blake2b(b"%d|%d|%d|%s" % (i, size, right, kind.encode()), key=key, digest_size=32)
            left, right = right, (left + int.from_bytes(mixed.digest(), "big")) % side
        value = left * side + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str,
                 alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Each character becomes one of its alphabet; those of no alphabet stay."""
    sets = [next((a for a in alphabets if c in a), None) for c in text]
    if len(text) > LONG:
        return _permute_long(text, key, kind, sets)
    value, size = 0, 1
    for c, letters in zip(text, sets, strict=True):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = permute(value, size, key, kind), []
    for c, letters in zip(reversed(text), reversed(sets), strict=True):
        if letters:
            value, at = divmod(value, len(letters))
            c = letters[at]
        out.append(c)
    return "".join(reversed(out))


def _permute_long(text: str, key: bytes, kind: str, sets: list[str | None]) -> str:
    """A Feistel network on the two halves of the text: in each round, a hash of one half says how
    far each character of the other one moves on in its alphabet. Takes time in proportion to
    the text, and every character depends on all others."""
    middle = len(text) // 2
    halves, letters = [text[:middle], text[middle:]], [sets[:middle], sets[middle:]]
    for i in range(ROUNDS):
        moved, other = i % 2, halves[1 - i % 2]
        seed = b"%d|%d|%s|" % (i, len(text), kind.encode()) + blake2b(other.encode(), key=key).digest()
        steps = memoryview(shake_256(seed + key).digest(4 * len(halves[moved]))).cast("I")
        halves[moved] = "".join(a[(a.index(c) + n) % len(a)] if a else c
                                for c, a, n in zip(halves[moved], letters[moved], steps, strict=True))
    return "".join(halves)


def _refill(shape: str, digits: str) -> str:
    """`shape` with its digits replaced, in order, by `digits`."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def luhn(digits: str) -> int:
    """The check digit that completes `digits`."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return -total % 10


def _card(m: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if not 13 <= len(digits) <= 19 or luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = permute_text(digits[:-1], key, "card")
    return _refill(m[0], body + str(luhn(body)))


def _card_runs(text: str) -> Iterator[re.Match]:
    """Runs of digits that may be card numbers, the longest first at each place. Other numbers
    may stand before or after a card, so parts of a run between separators follow it. A part
    that does not start the run starts with the digits of an issuer; years do not."""
    at = 0
    while run := CARD.search(text, at):
        yield run
        for cut in reversed([m.start() for m in re.finditer("[ -]", run[0])]):
            if part := CARD.fullmatch(text, run.start(), run.start() + cut):
                yield part
        inner = ISSUER.search(text, run.start(), run.end())
        at = inner.end() if inner else run.end()


def _phone(m: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", m["number"])
    if not 7 <= len(digits) <= 13:
        return None
    return m["country"] + _refill(m["number"], permute_text(digits, key, "phone"))


def _issued(social: str) -> bool:
    area, group, serial = (int(x) for x in social.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _social(m: re.Match, key: bytes) -> str | None:
    text = m[0]
    if not _issued(text):
        return None
    while True:  # until it is a number that can be issued
        text = permute_text(text, key, "social")
        if _issued(text):
            return text


def _address(m: re.Match, key: bytes) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    if any(p > 255 for p in parts) or len(m[0]) != len(".".join(map(str, parts))):
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account)) % 97


def _bank(m: re.Match, key: bytes) -> str | None:
    plain = m[0].replace(" ", "")
    if not 15 <= len(plain) <= 34 or _remainder(plain[4:] + plain[:4]) != 1:
        return None
    body = permute_text(plain[4:], key, "bank")
    out = iter(plain[:2] + f"{98 - _remainder(body + plain[:2] + '00'):02d}" + body)
    return "".join(c if c == " " else next(out) for c in m[0])


def _day(year: int, month: int, day: int, key: bytes) -> date | None:
    try:
        n = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    return FIRST_DAY + timedelta(permute(n, DAYS, key, "date")) if 0 <= n < DAYS else None


def _iso_date(m: re.Match, key: bytes) -> str | None:
    new = _day(int(m[1]), int(m[3]), int(m[4]), key)
    return new and f"{new.year}{m[2]}{new.month:02d}{m[2]}{new.day:02d}"


def _day_first(m: re.Match, key: bytes) -> str | None:
    """Day before month if that is a date, else month before day."""
    new, swap = _day(int(m[4]), int(m[3]), int(m[1]), key), False
    if not new:
        new, swap = _day(int(m[4]), int(m[1]), int(m[3]), key), True
    if not new:
        return None
    a, b = (new.month, new.day) if swap else (new.day, new.month)
    return f"{a:02d}{m[2]}{b:02d}{m[2]}{new.year}"


def _written(m: re.Match, key: bytes) -> str | None:
    new = _day(int(m[3]), MONTHS.index(m[1].title()) + 1, int(m[2]), key)
    return new and f"{MONTHS[new.month - 1]} {new.day}, {new.year}"


def _email(m: re.Match, key: bytes) -> str:
    return f"{permute_text(m[1], key, 'email')}@{m[2]}"


def _secret(m: re.Match, key: bytes) -> str:
    alphabets = next(((a,) for a in HEX if set(m[2]) <= set(a)), ALPHABETS)
    return m[1] + permute_text(m[2], key, "secret", alphabets)


CARD = re.compile(r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])")
ISSUER = re.compile(r" (?=[3-6]|2[2-7])")
# Kind, a character that every match has, its pattern or what finds it, its check and replacement.
KINDS: list[tuple[str, str, re.Pattern | Callable[[str], Iterable[re.Match]], Callable]] = [
    ("email", "@", re.compile(r"(?<![\w.+-])([\w.+-]+)@([\w-]+(?:\.[\w-]+)+)"), _email),
    ("secret", "", re.compile(r"""(?i)\b((?:token|secret|password|api_?key)\s*[=:]\s*["'])([\w/+=.-]{16,})"""), _secret),
    ("bank", "", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _bank),
    ("address", ".", re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"), _address),
    ("date", "", re.compile(r"(?<![\d-])(\d{4})([-/])(\d{2})\2(\d{2})(?![\d-])"), _iso_date),
    ("date", "", re.compile(r"(?<![\d./-])(\d{1,2})([./-])(\d{1,2})\2(\d{4})(?![\d/-])"), _day_first),
    ("date", ",", re.compile(rf"(?i)\b({'|'.join(MONTHS)}) (\d{{1,2}}), (\d{{4}})\b"), _written),
    ("social", "-", re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"), _social),
    ("phone", "", re.compile(r"(?<![\w+])(?P<country>\+\d{1,3}[ .-]?)(?P<number>\(?\d(?:[ ().-]{0,2}\d){6,12})(?!\d)"), _phone),
    ("phone", "", re.compile(r"(?<![\w+)-])(?P<country>)(?P<number>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?![\d-])"), _phone),
    ("card", "", _card_runs, _card),
]
DIGIT = re.compile(r"\d")
WITHOUT_DIGITS = ("email", "secret")


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and their (kind, start, end) in it, in order."""
    digits = DIGIT.search(text)
    found: list[tuple[int, int, str, str]] = []
    for kind, sign, pattern, replace in KINDS:
        if sign in text and (digits or kind in WITHOUT_DIGITS):
            for m in pattern.finditer(text) if isinstance(pattern, re.Pattern) else pattern(text):
                if not any(a < m.end() and m.start() < b for a, b, _, _ in found):
                    new = replace(m, key)
                    if new is not None:
                        found.append((m.start(), m.end(), kind, new))
    out, spans, at, length = [], [], 0, 0
    for a, b, kind, new in sorted(found):
        out += [text[at:a], new]
        length += a - at
        spans.append((kind, length, length + len(new)))
        length += len(new)
        at = b
    return "".join([*out, text[at:]]), spans


def replace_personal_data(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """The rows of `docs` with pseudonyms in `column`, and `pseudonyms`: their kind and
    place in the new text.

    A null text stays null and has no pseudonyms; an input column named `pseudonyms` is
    replaced. `key` (1 to 64 bytes) decides the pseudonyms: keep it secret, and the same
    for all texts that should stay linked.
    """
    rest = docs.drop("pseudonyms")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    kind = T.StructType([*rest.schema.fields, T.StructField("pseudonyms", T.ArrayType(span))])
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            texts, spans = [], []
            for text in part.column(column).to_pylist():
                new, found = pseudonymise(text or "", key)
                texts.append(None if text is None else new)
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
            at = part.schema.get_field_index(column)
            part = part.set_column(at, part.schema.field(column), pa.array(texts, part.column(column).type))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, spans_type)],
                                             [*part.schema.names, "pseudonyms"])

    return rest.mapInArrow(replace, kind)


def private_documents(spark: SparkSession, sf_dir: str, key: bytes = b"salesmart") -> DataFrame:
    """Every document with its personal data replaced. Pass a secret `key` for real use."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key)
