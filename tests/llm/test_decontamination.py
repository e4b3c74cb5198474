"""Test that winnowing finds every contaminated word that a brute-force n-gram comparison finds."""

import re

import pytest

from tallyloom.llm import decontamination
from tallyloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    ascii_lower,
    make_documents_df,
    get_final_plan,
    generate_words,
    generate_random_texts,
)
from tests.support import make_df, collect_sorted_rows


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items):
    words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(split, items)):
        size = min(13, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_item_ids),
        contaminated,
    )


def make_benchmark_df(spark, items):
    return make_df(spark, SCHEMAS["benchmark"], enumerate(items))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_matches_brute_force_for_all_item_lengths(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rare_items = [" ".join(generate_words(size, size)) for size in range(1, 16)]
    items = [
        *rare_items,
        "a " * 30,
        *(
            f"{'a b b ' * 3}{text}"
            for text in generate_random_texts(1, ["a ", "B,"], 25, 30)
        ),
    ]
    items += EDGE_CASE_TEXTS
    texts = [
        *generate_random_texts(2, ["a ", "a ", "b-"], 150, 120),
        *generate_random_texts(3, [*rare_items, "x"], 60, 3, " "),
        *EDGE_CASE_TEXTS,
    ]
    texts += [item.partition(" ")[2] for item in rare_items]
    actual = collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert [
        (
            n_words,
            n_matched,
            [i for span in spans for i in range(*span)],
            matched_item_ids,
            contaminated,
        )
        for _, n_words, n_matched, spans, matched_item_ids, contaminated in actual
    ] == [brute_force_contamination(text, items) for text in texts]


def test_drops_documents_at_five_percent_threshold(spark):
    item = generate_words(1, 13)
    at_threshold, below_threshold = (
        " ".join(item + generate_words(2, size - 13)) for size in (260, 261)
    )
    rows = [
        (1, at_threshold),
        (1, below_threshold),
        (1, below_threshold),
        (None, at_threshold),
        (None, None),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    null_id_benchmark_df = make_df(
        spark, SCHEMAS["benchmark"], [(None, " ".join(item))]
    )
    assert collect_sorted_rows(drop_contaminated(docs_df, null_id_benchmark_df)) == [
        (1, below_threshold),
        (1, below_threshold),
        (None, None),
    ]
    assert drop_contaminated(docs_df, null_id_benchmark_df.limit(0)).count() == len(
        rows
    )


def test_winnowing_and_join_share_one_codegen_stage(spark):
    text = " ".join(generate_words(1, 20))
    plan = get_final_plan(
        find_contamination(
            make_documents_df(spark, [text]), make_benchmark_df(spark, [text])
        )
    )
    stage_ids = re.findall(r"\*\((\d+)\) (?:BroadcastHashJoin|Generate)", plan)
    assert len(stage_ids) == 2 and len(set(stage_ids)) == 1
    assert "Python" not in plan


def test_large_benchmark_join_is_prefiltered_before_shuffle(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = " ".join(generate_words(1, 20))
    plan = get_final_plan(
        find_contamination(
            make_documents_df(spark, [text]), make_benchmark_df(spark, [text])
        )
    )
    stage_ids = re.findall(r"\*\((\d+)\) (?:BroadcastHashJoin|Generate)", plan)
    assert len(stage_ids) == 2 and len(set(stage_ids)) == 1
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
