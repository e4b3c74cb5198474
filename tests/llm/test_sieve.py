"""Test that the join prefilter rejects most unmatched rows and has no false negatives."""

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import sieve
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("blocks", [1, sieve.BLOCKS])
def test_prefiltered_join_matches_plain_join(spark, monkeypatch, how, blocks):
    monkeypatch.setattr(sieve, "BLOCKS", blocks)
    keys = [*range(-300, 300), 0, 1, None]
    schema = "key bigint, block int, bits int, passes int"
    left_df = make_df(spark, schema, [(key, 1, None, 3) for key in keys])
    lookup_df = make_df(
        spark, "key bigint, note string", [(key, "x") for key in [*keys[::3], None]]
    )
    for right_df in (lookup_df, lookup_df.limit(0)):
        actual_df = sieve.join_with_prefilter(left_df, right_df, "key", how)
        expected_df = left_df.join(right_df, "key", how)
        assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
            expected_df.dtypes,
            collect_sorted_rows(expected_df),
        )


def test_false_positive_rate_is_low_at_five_keys_per_block(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BLOCKS", 2000)
    candidates_df = sieve.add_prefilter_flag(
        spark.range(110_000), spark.range(10_000), "id", "passes"
    ).filter("passes")
    true_positives, false_positives = candidates_df.agg(
        F.count_if(candidates_df.id < 10_000), F.count("*") - 10_000
    ).first()
    assert true_positives == 10_000 and false_positives < 1500
