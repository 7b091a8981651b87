"""Test PII detection against reference regexes. All addresses, numbers and keys are fake."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tripfunnel.llm import pii
from tripfunnel.llm.pii import find_pii, redact_pii

FRAGMENTS = [
    *"@@...--+() aZ_%\n0159é٣🛫",
    *(
        "255",
        "256",
        "0001",
        "a@b.c",
        "1.2.3",
        "+1 555",
        "4111 1111",
        "1111-1111",
        "4111111111111111",
    ),
]
ANCHOR_AUTOMATON = pii._build_anchor_automaton()


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(text):
    doubled = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    [(_, spans)] = pii._scan(ANCHOR_AUTOMATON, pa.array([text]))
    return spans


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_parsers_match_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span for span in reference_spans(text) if span[0] in REFERENCE_PATTERNS
    ] == expected


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("masked_email", "write to ", "jo.doe [at] example (dot) org", " today"),
        ("ipv6", "from ", "2001:db8::8a2e:370:7334", "."),
        ("login", "ftp://", "jo:hunter2", "@localhost/x"),
        ("iban", "pay ", "DE89 3704 0044 0532 0130 00", ", please"),
        ("iban", "", "BE68 5390 0754 7034", " 2024"),
        ("local_phone", "Tel.: ", "(030) 555-0123", "."),
        ("ssn", "My social security number is ", "123-45-6789", ""),
        ("account", "Account no. ", "00123456", " is closed"),
        ("secret", 'ACCESS_TOKEN = "', "0123abcd0123abcd", '"'),
        ("secret", "id ", "AKIA" + "X" * 16, ""),
        ("street", "at ", "221B Example Park Road", ", Springfield"),
    ],
)
def test_detects_additional_pii_types_by_context_and_format(kind, before, value, after):
    assert reference_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "At 10:30:15 std::vector took 3.14 s; meet @noon, 5 miles down the road.",
        "The hotel 12345678 took account of 12 guests. The secret: patience.",
        "DE88 3704 0044 0532 0130 00 and 4111 1111 1111 1112 fail their checks, as does 1.2.3.256.",
        "9" * 100_000 + ".1.1.1 " + "@" * 100_000 + "a:" * 100_000,
    ],
    ids=["signs", "cue words", "check digits", "long runs"],
)
def test_no_false_positives_on_pii_like_text(text):
    assert reference_spans(text) == []


def test_redacts_long_texts_and_edge_cases(spark):
    long_text = "🛫 word " * 200_000
    expected_by_text = {
        f"{long_text}a@b.cd": (
            f"{long_text}<EMAIL>",
            [("email", len(long_text), len(long_text) + 6)],
        ),
        "+1.22.33.144 55!": ("<PHONE>!", [("ip", 1, 12), ("phone", 0, 15)]),
    }
    rows = [
        *enumerate([*expected_by_text, *EDGE_CASE_TEXTS]),
        (1, "+1.22.33.144 55!"),
        (None, "plain"),
    ]
    documents_df = with_conflicting_columns(table(spark, rows), "spans")
    actual = redact_pii(find_pii(documents_df)).collect()
    actual = [(row.doc_id, (row.text, list(map(tuple, row.spans)))) for row in actual]
    expected = [
        (doc_id, expected_by_text.get(text, (text, []))) for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert redact_pii(find_pii(table(spark, []))).collect() == []
