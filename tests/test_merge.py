"""Tests for key constraints, domain constraints and upserts."""

import pytest

from tallyloom.operators.constraints import (
    enforce_domain,
    enforce_key,
    find_key_violations,
)
from tallyloom.operators.merge import diff_rows, upsert
from tests.support import assert_constraint_violation, make_df, collect_sorted_rows

SCHEMA = "k int, label string, xs array<int>, note string"
TARGET_ROWS = [(1, "a", [1], "old"), (2, "b", None, "old"), (3, "d", [4], "old")]
SOURCE_ROWS = [(1, None, [2], "new"), (2, "c", [3], "new"), (4, "e", [5], "new")]


def test_upsert_replaces_appends_and_preserves_columns(spark):
    target_df = make_df(spark, SCHEMA, TARGET_ROWS)
    source_df = make_df(spark, SCHEMA, SOURCE_ROWS)
    assert collect_sorted_rows(
        upsert(target_df, source_df, ["k"], replace=["label"], append=["xs"])
    ) == [
        (1, None, [1, 2], "old", "updated"),
        (2, "c", [3], "old", "updated"),
        (3, "d", [4], "old", "kept"),
        (4, "e", [5], "new", "inserted"),
    ]


@pytest.mark.parametrize(
    ("distinct", "expected"), [(False, [2, 1, 2, 1]), (True, [2, 1])]
)
def test_upsert_deduplicates_appended_arrays_only_when_distinct(
    spark, distinct, expected
):
    df = make_df(spark, SCHEMA, [(1, "a", [2, 1])])
    assert (
        upsert(df, df, ["k"], append=["xs"], distinct=distinct).first().xs == expected
    )


def test_upsert_matches_target_row_with_all_null_values(spark):
    target_df = make_df(spark, SCHEMA, [(1,)])
    source_df = make_df(spark, SCHEMA, SOURCE_ROWS[:1])
    assert collect_sorted_rows(upsert(target_df, source_df, ["k"])) == [
        (1, None, None, None, "updated")
    ]


@pytest.mark.parametrize("extra", [(1, "again"), (None, "no key")])
def test_upsert_rejects_null_and_duplicate_source_keys(spark, extra):
    target_df = make_df(spark, SCHEMA, TARGET_ROWS)
    source_df = make_df(spark, SCHEMA, [*SOURCE_ROWS, extra])
    assert_constraint_violation(
        upsert(target_df, source_df, ["k"]), "null or repeated key"
    )


def test_upsert_rejects_unknown_columns(spark):
    df = make_df(spark, SCHEMA, TARGET_ROWS)
    with pytest.raises(ValueError, match="lable"):
        upsert(df, df, ["k"], replace=["lable"])


def test_enforce_key_reports_violating_key_and_survives_column_pruning(spark):
    df = make_df(spark, SCHEMA, [*TARGET_ROWS, (3, "again")])
    assert_constraint_violation(enforce_key(df, ["k"]).select("note"), '{"k":3}')


def test_enforce_domain_allows_null_and_rejects_unknown_values(spark):
    assert (
        enforce_domain(make_df(spark, SCHEMA, SOURCE_ROWS), "label", ["c", "e"]).count()
        == 3
    )
    assert_constraint_violation(
        enforce_domain(make_df(spark, SCHEMA, SOURCE_ROWS), "label", ["c"]), '"e"'
    )


def test_key_violations_distinguish_exact_duplicates_from_conflicts(spark):
    df = make_df(
        spark, SCHEMA, [*TARGET_ROWS, TARGET_ROWS[0], (2, "other"), (None, "x")]
    )
    assert collect_sorted_rows(find_key_violations(df, ["k"])) == [
        (1, "repeated", 2, 1),
        (2, "repeated", 2, 2),
        (None, "null_key", 1, 1),
    ]


def test_diff_rows_treats_nulls_as_equal(spark):
    old_df, new_df = (
        make_df(spark, "k int, v int", [(1, None), (2, v)]) for v in (None, 5)
    )
    assert collect_sorted_rows(diff_rows(old_df, new_df)) == [
        (2, 5, "added"),
        (2, None, "removed"),
    ]
