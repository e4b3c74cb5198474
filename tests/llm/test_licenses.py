"""Test MinHash LSH license detection against exact shingle containment."""

import random
import re

import pytest

from tallyloom.llm import queries
from tallyloom.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from tallyloom.llm.licenses import LshConfig, find_licenses
from tests.llm.support import make_documents_df, get_final_plan, generate_words
from tests.support import collect_sorted_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def containment(template, text):
    return len(shingles(template) & shingles(text)) / len(shingles(template))


def test_query_matches_brute_force(spark, corpus, sample_texts):
    actual = collect_sorted_rows(queries.license_scan(spark, corpus(sample_texts)))
    license_shingles = [
        (template.license, shingles(template.text)) for template in LICENSE_TEMPLATES
    ]
    expected = [
        sorted(
            {
                name
                for name, template_shingles in license_shingles
                if len(template_shingles & doc_shingles) >= 0.8 * len(template_shingles)
            }
        )
        for doc_shingles in map(shingles, sample_texts)
    ]
    # The notices of the two GPL versions differ by one word, so only the exact match is reported.
    expected = [[name for name in names if name != "GPL-2.0"] for names in expected]
    assert sum(map(bool, expected)) > 10
    assert [names for _, names, _ in actual] == expected


def test_detects_every_template_in_code_comment_with_correct_span(spark):
    texts = [
        " ".join(generate_words(offset, offset))
        + "\n/* "
        + template.text.upper().replace(" ", "\n * ")
        + " */ end"
        for offset, template in enumerate(LICENSE_TEMPLATES)
    ]
    assert [
        matches
        for *_, matches in collect_sorted_rows(
            find_licenses(make_documents_df(spark, texts))
        )
    ] == [
        [
            (
                offset,
                offset + len(re.findall(r"[^\W_]+", template.text)),
                template.license,
                1.0,
            )
        ]
        for offset, template in enumerate(LICENSE_TEMPLATES)
    ]


def test_false_negative_rate_on_edited_notices_is_within_max_miss(spark):
    rng = random.Random(1)
    sizes = (3, 4, 7, 12, 30, 200)
    templates = [
        LicenseTemplate(f"made-up-{size}", " ".join(generate_words(-size, size)))
        for size in sizes
    ]
    cases = []
    for case_index in range(3000):
        template = templates[case_index % len(sizes)]
        words = template.text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 10)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 2
            )
        prefix = generate_words(case_index + 1000, rng.randint(0, 30))
        text = " ".join(prefix + words + generate_words(case_index + 5000, 9))
        cases.append((text, template.license, containment(template.text, text)))
    rows = collect_sorted_rows(
        find_licenses(make_documents_df(spark, [text for text, *_ in cases]), templates)
    )
    actual = {(doc_id, *match[2:]) for doc_id, _, matches in rows for match in matches}
    expected = {
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases) if case[2] >= 0.8
    }
    assert 1500 < len(expected) < 2700
    assert actual <= expected
    assert len(expected - actual) <= LshConfig().max_miss * len(expected)


def test_rejects_lsh_config_that_cannot_meet_max_miss():
    assert LshConfig().layout(1)["rows"] == 1
    assert LshConfig().layout(100)["rows"] == 2
    with pytest.raises(ValueError, match="too few"):
        LshConfig(bands=10).layout(1)
    with pytest.raises(ValueError, match="at least 3 words"):
        LshConfig().layout(0)


def test_windows_bands_and_join_share_one_codegen_stage(spark):
    plan = get_final_plan(
        find_licenses(make_documents_df(spark, ["All rights reserved."]))
    )
    node_pattern = r"BroadcastHashJoin \[\(shiftleft|Generate explode\((?:sequence|\[0)"
    stage_ids = re.findall(rf"\*\((\d+)\) (?:{node_pattern})", plan)
    assert len(stage_ids) == 3 and len(set(stage_ids)) == 1
    assert "Python" not in plan
