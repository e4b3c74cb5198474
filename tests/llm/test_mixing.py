"""Test source mixing: Poisson copy counts, target source weights and deterministic shuffling."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean, variance

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.mixing import (
    fixed_weights,
    mix_sources,
    mix_with_temperature,
    compute_sampling_rates,
    compute_source_sizes,
)
from tests.support import make_df, collect_sorted_rows

RATES_SCHEMA = "source string, rate double"


def make_sources_df(spark, counts, text="some text"):
    names = [name for name, count in counts.items() for _ in range(count)]
    rows = [(doc_id, text, name) for doc_id, name in enumerate(names)]
    return make_df(spark, "doc_id bigint, text string, source string", rows)


def test_sampling_rates_match_source_weights(spark):
    docs_df = make_sources_df(
        spark, {"big": 60, "small": 10, None: 20, "unweighted": 5, "unwanted": 5}
    )
    weights_df = fixed_weights(
        spark, {"big": 1, "small": 2, None: 1, "unwanted": 0, "absent": 9}
    )
    rates_df = compute_sampling_rates(
        compute_source_sizes(docs_df, F.lit(1)), weights_df, epochs=1.2
    )
    assert dict(collect_sorted_rows(rates_df)) == pytest.approx(
        {"big": 0.5, "small": 6, None: 1.5}
    )


def test_copy_counts_are_poisson_at_small_and_large_rates(spark):
    docs_df = make_sources_df(
        spark, {"light": 20_000, None: 300, "never": 50, "unrated": 50}
    )
    rates_df = make_df(
        spark, RATES_SCHEMA, [("light", 1.5), (None, 900.0), ("never", 0.0)]
    )
    copies_by_doc = mix_sources(docs_df, rates_df).groupBy("source", "doc_id")
    copy_stats = collect_sorted_rows(
        copies_by_doc.agg(F.count("*"), F.count_distinct("copy"), F.max("copy") + 1)
    )
    assert all(
        count == distinct_count == max_copy_number
        for *_, count, distinct_count, max_copy_number in copy_stats
    )
    assert {source for source, *_ in copy_stats} == {"light", None}

    low_rate_histogram = Counter(
        count for source, _, count, *_ in copy_stats if source == "light"
    )
    low_rate_histogram[0] = 20_000 - low_rate_histogram.total()
    for count in range(8):
        expected = 20_000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(low_rate_histogram[count] - expected) < 4 * math.sqrt(expected)
    high_rate_counts = [count for source, _, count, *_ in copy_stats if source is None]
    assert fmean(high_rate_counts) == pytest.approx(900, rel=0.01)
    assert variance(high_rate_counts) == pytest.approx(900, rel=0.3)


def test_order_is_shuffled_and_depends_only_on_seed(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = make_sources_df(spark, {"a": 9000, "b": 1000})
    mixture = mix_with_temperature(docs_df).collect()
    assert mix_with_temperature(docs_df.repartition(7)).collect() == mixture
    assert mix_with_temperature(docs_df, seed=1).collect() != mixture
    assert len(mixture) == pytest.approx(10_000, rel=0.04)
    assert [row.shuffle_key for row in mixture] == sorted(
        row.shuffle_key for row in mixture
    )
    for sample in (mixture[:2000], mixture[-2000:]):
        assert fmean(row.source == "b" for row in sample) == pytest.approx(
            0.25, abs=0.04
        )
    assert (
        sum(
            previous.doc_id == current.doc_id for previous, current in pairwise(mixture)
        )
        < 10
    )
