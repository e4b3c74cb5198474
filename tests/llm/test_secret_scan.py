"""Test that SecretLedger matches a regex reference and scans each (blob, rule) pair only once."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from tests.llm.support import (
    make_documents_df,
    format_spans,
    sha256,
    generate_random_texts,
)
from tests.support import make_df, collect_sorted_rows

# All credentials in this module are synthetic test data.
TEXT_FRAGMENTS = [
    *"=: \"'\n😀",
    "token",
    "SECRET",
    "api_Key",
    "paſſwd",
    "AKIA",
    "ABCDEFG",
    "0123abcd",
    "x",
]
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "X" * 16
HISTORY_SCHEMA = "path string, commit int, text string"

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_secrets_with_regex(text):
    spans = [
        (secret_type, *match.span())
        for secret_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def count_scanned_pairs(ledger):
    return ledger.table.read().select("blob", F.explode("rule_versions")).count()


def test_query_matches_regex(spark, corpus, sample_texts):
    overlapping_assignments = "token=secret = ghijklmnopqrstuv"
    texts = [
        *sample_texts,
        *generate_random_texts(1, TEXT_FRAGMENTS, 3000, 30),
        overlapping_assignments,
        f"{HEX} " * 20_000,
    ]
    expected = [find_secrets_with_regex(text) for text in texts]
    assert collect_sorted_rows(queries.secret_ledger_scan(spark, corpus(texts))) == [
        (
            doc_id,
            *(
                sum(span[0] == secret_type for span in spans)
                for secret_type in PATTERNS
            ),
            sha256(format_spans(spans)),
            format_spans(spans),
        )
        for doc_id, spans in enumerate(expected)
    ]


def test_only_new_blobs_and_changed_rules_are_scanned(spark, warehouse):
    key_columns = ["path", "commit"]
    rows = [
        ("a", 1, HEX),
        ("a", 1, HEX),
        ("a", 2, "removed"),
        ("copy", 2, HEX),
        (None, None, None),
    ]
    ledger = SecretLedger(warehouse, BASE_RULES)
    ledger.scan(make_df(spark, HISTORY_SCHEMA, rows), key_columns)
    assert count_scanned_pairs(ledger) == 3 * 3

    history_df = make_df(
        spark, HISTORY_SCHEMA, [*rows, ("a", 3, HEX), ("b", 3, f"{ACCESS} abcdef12")]
    )
    ledger.scan(history_df, key_columns)
    assert count_scanned_pairs(ledger) == 4 * 3
    paths_before_rescan = ledger.table.paths()
    ledger.scan(history_df, key_columns)
    assert ledger.table.paths() == paths_before_rescan

    ledger = SecretLedger(
        warehouse, [*BASE_RULES[:2], SecretRule("hex", "[a-f]{6}[0-9]*")]
    )
    ledger.scan(history_df, key_columns)
    assert count_scanned_pairs(ledger) == 4 * 3 + 4
    hex_letter_spans = [("hex", 10, 16)]
    assert collect_sorted_rows(ledger.annotate(history_df).drop("text")) == [
        ("a", 1, hex_letter_spans),
        ("a", 1, hex_letter_spans),
        ("a", 2, []),
        ("a", 3, hex_letter_spans),
        ("b", 3, [("access", 0, 20), ("hex", 21, 29)]),
        ("copy", 2, hex_letter_spans),
        (None, None, []),
    ]


def test_redacts_every_secret_type(spark, warehouse):
    private_key = (
        "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    )
    secrets = [
        f"token = {HEX}",
        ACCESS,
        private_key,
        "ghp_" + "Z" * 36,
        "xoxb-made-up-token",
    ]
    secrets += ["eyJMADEUPXYZ.eyJMADEUPXYZ.MADEUPXYZ", "://ann:pw@"]
    docs_df = make_documents_df(
        spark, [f"é😀 {secret} end" for secret in secrets] + ["clean"]
    )
    ledger = SecretLedger(warehouse)
    ledger.scan(docs_df)
    redacted_df = ledger.redact(docs_df, "#", "n_chars").select("text", "n_chars")
    assert collect_sorted_rows(redacted_df) == [("clean", None)] + [
        ("é😀 # end", 8)
    ] * len(secrets)


def test_rejects_empty_rule_list(warehouse):
    with pytest.raises(ValueError, match="at least one rule"):
        SecretLedger(warehouse, [])
