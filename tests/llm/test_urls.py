"""Test URL list matching and rule mining against brute force, and mined rules on unseen URLs."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tallyloom.llm import queries
from tallyloom.llm.urls import classify_urls, mine_rules, create_url_list
from tests.llm.support import ascii_lower, generate_words, read_sample_column
from tests.support import make_df, collect_sorted_rows

EXAMPLES_SCHEMA = "url string, bad boolean"
# All hosts in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "HTTP://WWW.Example.COM/en/É?x=/es/",
    "http://www.example.com/EN/",
    "http://a.www.example.com/en/#top",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://É.net/es/\nx",
    "http://x.net?/fr/",
    "a?b=http://net/fr/://com/",
    "http://x.net./fr/",
]


def reference_blocklist_match(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matches = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_LIST
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda entry: len(entry[0]), default=(None, None)),
    )


def generate_labelled_urls(seed, count):
    """Yield (tokens, url, is_bad); bad URLs have a casino host or both "free" and "prize"."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki", "mail"])
        path = rng.sample(["free", "prize", "help", "casino", "blog"], 2)
        tokens = {f"host:{host}", "host:test", *(f"path:{word}" for word in path)}
        is_bad = host == "casino" or set(path) == {"free", "prize"}
        yield tokens, f"https://{host}.test/{'-'.join(path)}/{i}", is_bad


def test_url_filter_matches_reference(spark, corpus, sample_dir):
    urls = [
        *read_sample_column(sample_dir, "pages", "url"),
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(1000)]
    actual = collect_sorted_rows(
        queries.url_filter(spark, corpus(pages=enumerate(urls), labels=labels))
    )
    for (_, *row, mined), url in zip(actual, urls, strict=True):
        host, path, rule, verdict = reference_blocklist_match(url)
        assert row == [host, path, rule, verdict or ("block" if mined else "allow")]
    assert any(mined for *_, mined in actual)


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    examples = list(generate_labelled_urls(1, 600))
    total_counts, bad_counts = Counter(), Counter()
    for tokens, _, is_bad in examples:
        subsets = [
            subset
            for size in (1, 2, 3, 4)
            for subset in combinations(sorted(tokens), size)
        ]
        total_counts.update(subsets)
        bad_counts.update(subsets * is_bad)
    candidates = {
        subset
        for subset in bad_counts
        if bad_counts[subset] >= max(10, 0.9 * total_counts[subset])
    }
    expected = {
        subset
        for subset in candidates
        if candidates.isdisjoint(combinations(subset, len(subset) - 1))
    }
    assert expected == {("host:casino",), ("path:free", "path:prize")}

    rows = [example[1:] for example in examples]
    rules = mine_rules(
        make_df(
            spark, EXAMPLES_SCHEMA, [*rows, *rows[:50], (None, True), ("a://b", None)]
        )
    )
    assert collect_sorted_rows(rules) == [
        (list(subset), pytest.approx(bad_counts[subset] / 600), 1.0)
        for subset in sorted(expected)
    ]
    unseen = [example[1:] for example in generate_labelled_urls(2, 300)]
    unseen += [("https://casino.test/rules", False), ("https://news.test/tie", True)]
    list_entries = [("allow", "casino.test", "/rules")]
    list_entries += [("allow", "test", "/tie"), ("block", "TEST", "/tie")]
    classified_df = classify_urls(
        make_df(spark, EXAMPLES_SCHEMA, unseen),
        create_url_list(spark, list_entries),
        rules,
    )
    assert collect_sorted_rows(
        classified_df.select("url", classified_df.verdict == "block")
    ) == sorted(unseen)


def test_cooccurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(generate_words(1, 60))
    rows = [(f"http://spam.test/{path}/{i}", True) for i in range(20)]
    rows += [(f"http://fine.test/{i}", False) for i in range(20)]
    rules = collect_sorted_rows(mine_rules(make_df(spark, EXAMPLES_SCHEMA, rows)))
    assert [(len(tokens), confidence) for tokens, _, confidence in rules] == [
        (1, 1.0)
    ] * 61


def test_finds_rule_among_many_higher_confidence_tokens(spark):
    path = "/".join(generate_words(1, 30))
    rows = [(f"http://a/{path}/free/prize/{i}", True) for i in range(20)]
    for word in ("free", "prize"):
        rows += [(f"http://a/{path}/{word}/{i}", False) for i in range(5)]
        rows += [(f"http://a/{word}/{i}", False) for i in range(50)]
    rules = mine_rules(make_df(spark, EXAMPLES_SCHEMA, rows))
    assert collect_sorted_rows(rules["tokens", "confidence"]) == [
        (["path:free", "path:prize"], 1.0)
    ]


@pytest.mark.parametrize("basket_size", [4, 10])
def test_mined_rules_are_independent_of_basket_size(spark, basket_size):
    rng = random.Random(3)
    rows = []
    total_counts = Counter()
    bad_counts = Counter()
    for i in range(500):
        path = sorted(rng.sample("abcdefg", rng.randint(1, 6)))
        is_bad = rng.random() < (
            0.92 if {*"ab"} <= {*path} or {*"cde"} <= {*path} else 0.1
        )
        rows.append((f":///{'/'.join(path)}/{i}", is_bad))
        subsets = [
            subset for size in range(1, 7) for subset in combinations(path, size)
        ]
        total_counts.update(subsets)
        bad_counts.update(subsets * is_bad)
    candidates = [
        subset
        for subset in bad_counts
        if bad_counts[subset] >= 10 and bad_counts[subset] / total_counts[subset] >= 0.9
    ]
    expected = [
        (
            [f"path:{word}" for word in subset],
            bad_counts[subset] / 500,
            bad_counts[subset] / total_counts[subset],
        )
        for subset in sorted(candidates)
        if not any({*other} < {*subset} for other in candidates)
    ]
    assert len({len(tokens) for tokens, *_ in expected}) > 1
    assert (
        collect_sorted_rows(
            mine_rules(make_df(spark, EXAMPLES_SCHEMA, rows), basket_size=basket_size)
        )
        == expected
    )


def test_confidence_includes_examples_exceeding_basket_size(spark):
    rows = [(f"http://news/{i}", True) for i in range(20)]
    rows += [(f"http://news/sale/{i}", False) for i in range(20)]
    rows += [(f"http://spam/sale/{i}", True) for i in range(40)]
    rules = mine_rules(make_df(spark, EXAMPLES_SCHEMA, rows), basket_size=1)
    assert collect_sorted_rows(rules) == [(["host:spam"], 0.5, 1.0)]
