"""Test SimHash fingerprints, near-duplicate pairs and groups against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tallyloom.llm import queries
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    get_final_plan,
    generate_words,
    words_of,
)
from tests.support import make_df, collect_sorted_rows


def reference_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_brute_force(spark, corpus, sample_texts):
    words = generate_words(1, 600)
    sliding_window_texts = [
        " ".join(words[start : start + 500]) for start in range(0, 100, 2)
    ]
    texts = [
        *sample_texts[:300],
        *EDGE_CASE_TEXTS,
        *sliding_window_texts,
        "two words",
        "a b c d",
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if distance(fingerprints[left], fingerprints[right]) <= 2:
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
    assert any(
        distance(fingerprints[doc_id], fingerprints[root_id]) > 2
        for doc_id, root_id in enumerate(component_ids)
    )
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, corpus(texts))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(1, 999), (2, 2), (5, 40)])
def test_finds_all_pairs_even_in_oversized_buckets(spark, max_distance, bucket_size):
    rng = random.Random(max_distance)
    clusters = [(0, range(64)), (2**64 - 1, range(64)), (rng.getrandbits(64), range(9))]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))) - 2**63
        for centre, bits in clusters
        for _ in range(120)
    }
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_pairs(fingerprints_df, max_distance, bucket_size)
        )
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (None, "A  B C"),
        (9, "a b c"),
        (7, "same id, other text"),
    ]
    rows += [(None, "no id"), (None, "NO ID"), (3, None), (2, "")]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    deduplicated_rows = [
        (doc_id, text.lower())
        for doc_id, text in collect_sorted_rows(drop_near_duplicates(docs_df))
    ]
    assert deduplicated_rows == [
        (2, ""),
        (7, "a b c"),
        (7, "same id, other text"),
        (None, "no id"),
    ]
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs_df).drop("fingerprint")
    )
    assert groups == [
        (2, 2),
        (3, 2),
        *[(7, 7)] * 3,
        (9, 7),
        (None, 7),
        *[(None, None)] * 2,
    ]


def test_texts_are_shuffled_once(spark, corpus, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(f"{corpus(['a', 'a', 'b'])}/documents.parquet")
    plan_above_scan, _, _ = get_final_plan(drop_near_duplicates(docs_df)).partition(
        "FileScan"
    )
    assert plan_above_scan.count("Exchange") == 1
