"""Test recompression window symbols, and compare substring deduplication with brute force."""

import random

import numpy as np
import pytest

from tallyloom.llm import substrings
from tallyloom.llm.recompression import select_window_symbols
from tallyloom.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_final_plan,
    generate_words,
    generate_random_texts,
    words_of,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_duplicate_substrings(texts, window):
    first_doc_id_by_window, results = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_id_by_window.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((len(words), len(removed_positions), remaining_words))
    return results


def test_equal_windows_get_equal_symbols_at_any_offset():
    rng = np.random.default_rng(1)
    for _ in range(1000):
        alphabet = rng.integers(0, 2**64, rng.integers(1, 6), np.uint64)
        window = int(rng.integers(1, 40))
        passage = np.resize(rng.choice(alphabet, rng.integers(1, 60)), window + 5)
        prefixes = [rng.choice(alphabet, rng.integers(9)) for _ in range(5)]
        words = np.concatenate(
            [part for prefix in prefixes for part in (prefix, passage)]
        )
        symbols = select_window_symbols(words, window, rounds=8)
        symbol_by_window = {}
        assert len(symbols) == len(words) - window + 1
        for i, symbol in enumerate(symbols):
            assert (
                symbol_by_window.setdefault(words[i : i + window].tobytes(), symbol)
                == symbol
            )


def test_symbols_are_sparse_and_rarely_collide():
    rng = np.random.default_rng(2)
    words = rng.choice(rng.integers(0, 2**64, 50, np.uint64), 100_000)
    symbols = select_window_symbols(words, substrings.WINDOW, substrings.ROUNDS)
    n_runs = 1 + np.count_nonzero(symbols[1:] != symbols[:-1])
    assert n_runs < len(words) / 12
    assert len(set(symbols)) > 0.9 * n_runs


@pytest.mark.parametrize("window", [9, 50])
def test_removal_matches_brute_force_across_chunks_and_shards(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substrings, "WORDS_AT_ONCE", 70)
    monkeypatch.setattr(substrings, "STRETCHES_PER_SHARD", 3)
    rng = random.Random(window)
    source_words = generate_words(1, 400)
    passages = [
        " ".join(source_words[start : start + rng.randint(1, 90)])
        for start in range(0, 400, 25)
    ]
    passages += [
        " ".join(generate_words(size, size))
        for size in (window - 1, window, window + 1)
    ]
    texts = generate_random_texts(
        1, [*passages, "x", "a " * 40, "a b " * 20], 120, 5, "\n"
    )
    texts += [
        *generate_random_texts(2, ["a ", "b "], 40, 80),
        *EDGE_CASE_TEXTS,
        *texts[:10],
    ]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(make_documents_df(spark, texts), window)
    )
    assert [
        (n_words, n_removed, words_of(text))
        for _, n_words, n_removed, _, text in actual
    ] == brute_force_duplicate_substrings(texts, window)


def test_removes_only_substrings_seen_in_lower_doc_id_and_preserves_whitespace(spark):
    rows = [
        (None, "p q r"),
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (1, "a b c"),
        (3, None),
    ]
    rows += [(2, "x\ty\na  b c\nz\n"), (2, " p q r"), (None, "a b c")]
    deduplicated_df = remove_duplicate_substrings(
        make_df(spark, "doc_id bigint, text string", rows), window=3
    )
    assert collect_sorted_rows(deduplicated_df.filter("n_removed > 0")) == [
        (2, 6, 3, [(2, 5)], "x\ty\nz\n")
    ]
    unchanged_rows = collect_sorted_rows(
        deduplicated_df.filter("n_removed = 0").select("doc_id", "text")
    )
    assert sorted(unchanged_rows, key=repr) == sorted(rows[:5] + rows[6:], key=repr)


def test_texts_are_shuffled_once(spark, corpus, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shared_text = " ".join(generate_words(1, 80))
    docs_df = spark.read.parquet(
        f"{corpus([f'a {shared_text}', f'b {shared_text}'])}/documents.parquet"
    )
    plan = get_final_plan(remove_duplicate_substrings(docs_df))
    assert plan.count("FileScan parquet [doc_id") == 1
