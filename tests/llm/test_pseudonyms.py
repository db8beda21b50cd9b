import random
import re

import pytest

from salesmart.llm import pseudonyms as p
from tests.llm.common import ODD, documents

KEY = b"test key"


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(p.permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


# Made-up personal data and secrets.
PRIVATE = {
    "card": ["4111 1111 1111 1111", "5500005555555559"], "phone": ["+1 (017) 555-7713", "555-123-4567"],
    "email": ["jo.doe34@mail.example.com"], "address": ["129.38.82.176"], "social": ["078-05-1120"],
    "date": ["1987-02-28", "28.02.1987", "March 3, 1990"], "bank": ["GB82 WEST 1234 5698 7654 32"],
    "secret": ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'],
}


def _shape(s):
    return re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "0", s)))


def test_values_keep_their_format_and_stay_linked():
    for kind, values in PRIVATE.items():
        for value in values:
            text, spans = p.pseudonymise(f"before {value} after {value}.", KEY)
            assert value not in text and [s[0] for s in spans] == [kind, kind], value
            new = [text[a:b] for _, a, b in spans]
            assert new[0] == new[1] and text.startswith("before ") and text.endswith(".")
            if kind not in ("address", "secret") and "," not in value:
                assert _shape(new[0]) == _shape(value[-len(new[0]):] if kind == "email" else value)
            assert p.pseudonymise(new[0], KEY)[1], f"{new[0]} is no valid {kind}"


def test_one_value_in_two_formats_stays_linked():
    a, b = (re.sub(r"\D", "", p.pseudonymise(t, KEY)[0]) for t in ("4111 1111 1111 1111", "4111-1111-1111-1111"))
    assert a == b


@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "4111-1111-1111-1111", "5500005555555559"])
@pytest.mark.parametrize("around", ["{} 123", "{} 12/26", "{} 12 26 123", "{}-123", "123 {}", "1234 {} 1234", "{0} 1 {0}"])
def test_cards_next_to_other_numbers(card, around):
    # Made-up security codes, expiry dates and order numbers.
    text, spans = p.pseudonymise(around.format(card), KEY)
    new = p.pseudonymise(card, KEY)[0]
    assert text == around.format(new) and new != card
    assert {text[a:b] for _, a, b in spans} == {new}


def test_secrets_of_letters_only():
    # A made-up password in a text without digits.
    text, spans = p.pseudonymise('password = "correcthorsebatterystaple"', KEY)
    assert "correcthorse" not in text and [s[0] for s in spans] == ["secret"]


@pytest.mark.parametrize("letters", ["0123456789abcdef", "0123456789", "abcXYZ019", "ab.c-d_E0"])
@pytest.mark.parametrize("length", [16, 40, 41, 400, 4_200, 100_000])
def test_no_part_of_a_secret_stays(letters, length):
    # Made-up secrets. Two that differ in their last character must differ all over.
    draw = random.Random(length)
    secret = "".join(draw.choices(letters, k=length - 1))
    new = [p.pseudonymise(f'token = "{secret}{end}"', KEY)[0][9:-1] for end in "01"]
    assert len({*new, secret}) == 3 and all(len(n) == length for n in new)
    for a, b in ((secret, new[0]), (secret, new[1]), new):
        for part in (slice(0, length // 2), slice(length // 2, length)):
            pairs = [(x, y) for x, y in zip(a[part], b[part], strict=False) if x.isalnum()]
            assert sum(x == y for x, y in pairs) < 0.25 * len(pairs) + 6


def test_long_texts_are_permuted_one_to_one():
    # Almost all characters belong to no alphabet, so that all texts of this form can be tried.
    texts = [f"{a}{'.' * 60}{b}" for a in "0123456789" for b in "0123456789"]
    assert sorted(p.permute_text(t, KEY, "x") for t in texts) == texts


def test_long_names_and_signed_tokens():
    # A made-up address and web token.
    text, spans = p.pseudonymise(f'{"name" * 1_000}@example.com secret: "{"eyJhbGciOi" * 3}.{"eyJzdWIi" * 4}.c2lnbmF0dXJl"', KEY)
    assert [s[0] for s in spans] == ["email", "secret"]
    assert not re.search("namename|eyJ|c2ln", text)


def test_other_numbers_stay():
    # Made up: a wrong check digit, an impossible date, versions, amounts, an order number.
    text = "4111111111111112, 1987-02-30, version 4.0, 1.2.3, 300.1.1.1, $1,234.56, SO43659, 2025"
    assert p.pseudonymise(text, KEY) == (text, [])


def test_odd_rows(spark):
    found = {r["doc_id"]: r for r in p.replace_personal_data(documents(spark, ODD), KEY).collect()}
    assert [found[i]["text"] for i in range(len(ODD))] == ODD
    assert all(r["pseudonyms"] == [] for r in found.values())
    assert p.replace_personal_data(documents(spark, []), KEY).count() == 0
