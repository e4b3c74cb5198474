"""Test that anchor-based PII scanning matches regular expressions run over the full text."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.pii import BASE_PII_TYPES, PiiScanner, detect_pii
from tallyloom.llm.spans import redact
from tests.llm.support import (
    make_documents_df,
    format_spans,
    sha256,
    generate_random_texts,
)
from tests.support import collect_sorted_rows

# All addresses and numbers in this module are synthetic or are published test values.
TEXT_FRAGMENTS = [
    *"@@..+- ()a_é😀\n0",
    "1",
    "25",
    "256",
    "007",
    "x.y",
    "1.2.3",
    "+49",
    "4111111111111111",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def by_patterns(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_scanner_matches_regex_on_near_misses():
    scanner = PiiScanner(BASE_PII_TYPES)
    texts = [
        *generate_random_texts(1, TEXT_FRAGMENTS, 30_000, 25),
        "1.1.1." + "0" * 4000 + "7",
    ]
    expected = [by_patterns(text) for text in texts]
    assert {pii_type for spans in expected for pii_type, *_ in spans} == set(PATTERNS)
    assert [scanner.spans(text) for text in texts] == expected


def test_query_returns_counts_and_digest_for_base_pii_types(
    spark, corpus, sample_texts
):
    texts = [
        *sample_texts,
        *generate_random_texts(2, TEXT_FRAGMENTS, 500, 25),
        "😀 Tel: 030 1234567 or a@b.c",
    ]
    actual = collect_sorted_rows(queries.personal_data_scan(spark, corpus(texts)))
    for row, spans in zip(actual, map(by_patterns, texts), strict=True):
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS]
        assert row[1:6] == (*counts, sha256(format_spans(spans)))
        assert row[6].startswith(format_spans(spans))
    assert actual[-1][6] == "email:22:27,local_phone:7:18"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("from 2001:db8::8a2e:7334.", [("ipv6", "2001:db8::8a2e:7334")]),
        ("std::vector, a::b and 12:30:45", []),
        ("ftp://ann:pw@files/x and https://host/a@b", [("login", "ann:pw")]),
        ("Phone: (030) 123-4567.", [("local_phone", "(030) 123-4567")]),
        ("hotel 12345678, tel 12", []),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 BIC X",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("IBAN DE88 3704 0044 0532 0130 00", []),
        ("SSN 078-05-1120, ssn 666-05-1120", [("ssn", "078-05-1120")]),
        ("Account no. 12-345678 and account number", [("account", "12-345678")]),
    ],
)
def test_detects_and_validates_extended_pii_types(text, expected):
    assert [
        (pii_type, text[start:end]) for pii_type, start, end in PiiScanner().spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "@", "a@", ":", "+1", "tel ", "iban A", "http://"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert len(PiiScanner().spans(unit * 100_000)) <= 25_000


def test_overlapping_spans_are_redacted_once(spark):
    pii_df = detect_pii(
        make_documents_df(spark, ["😀 a@1.2.3.4, 9.9.9.9", "clean", None])
    )
    redacted_df = pii_df.select(
        "doc_id", redact(F.col("text"), F.col("personal_data"), "#")
    )
    assert collect_sorted_rows(redacted_df) == [(0, "😀 #, #"), (1, "clean"), (2, None)]
