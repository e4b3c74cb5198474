"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import arrays, bits, parsing
from tallyloom.functions.aggregates import regression_slope
from tallyloom.functions.periods import period_range, shift_period
from tallyloom.plans.actors.model import QUALITY_CLASSES
from tests.support import make_df, collect_sorted_rows

TODAY = date(2023, 1, 31)


@pytest.fixture
def check(spark):
    """Return a helper that checks a single-column expression against (input, expected) pairs."""

    def assert_expression(data_type, expression, cases):
        df = make_df(
            spark, f"n int, x {data_type}", enumerate(value for value, _ in cases)
        )
        results = [
            value
            for _, value in collect_sorted_rows(df.select("n", expression(F.col("x"))))
        ]
        assert results == [expected for _, expected in cases]

    return assert_expression


def test_period_range_supports_years_and_dates():
    assert period_range(1999, 2001) == [1999, 2000, 2001]
    assert period_range(TODAY, shift_period(TODAY, 1)) == [TODAY, date(2023, 2, 1)]
    assert period_range(2001, 2000) == period_range(None, 2000) == []


def test_concat_arrays_treats_null_as_empty(check):
    cases = [
        ([[1], [2]], [1, 2]),
        ([None, [2]], [2]),
        ([[1], None], [1]),
        ([None, None], None),
    ]
    check("array<array<int>>", lambda x: arrays.concat_arrays(x[0], x[1]), cases)


def test_array_total_skips_nulls_and_defaults_to_zero(check):
    check(
        "array<bigint>",
        arrays.array_total,
        [([2**40, None, 1], 2**40 + 1), ([], 0), (None, 0)],
    )


def test_resize_array_truncates_or_pads(check):
    cases = [([1, 2, 3], [1, 2]), ([1], [1, 0]), (None, [0, 0])]
    check("array<bigint>", lambda x: arrays.resize_array(x, F.lit(2)), cases)


def test_inclusive_range_is_null_when_start_exceeds_end(check):
    check(
        "int",
        lambda x: arrays.inclusive_range(x, F.lit(2)),
        [(1, [1, 2]), (2, [2]), (3, None)],
    )


def test_consecutive_runs_and_longest_run(check):
    cases = [([1, 2, 4, 6, 7], [(1, 2), (4, 1), (6, 2)]), ([5], [(5, 1)]), ([], [])]
    check("array<int>", arrays.consecutive_runs, cases)
    longest_run_cases = [([1, 3, 4, 6, 7], (3, 2)), ([], None)]
    check(
        "array<int>",
        lambda x: arrays.longest_run(arrays.consecutive_runs(x)),
        longest_run_cases,
    )


def test_quality_class_thresholds_are_exclusive_and_ignore_float_error(check):
    cases = [
        (8.000001, "star"),
        (8.0000004, "good"),
        (8 + 2e-15, "good"),
        (7.0, "average"),
    ]
    check("double", QUALITY_CLASSES.label, [*cases, (6.0, "bad"), (None, None)])


def test_activity_mask_covers_30_days_with_today_as_high_bit(check):
    offset_cases = [
        ([0], 2**31),
        ([0, 0, 2], 2**31 + 2**29),
        ([29], 4),
        ([30, 64, -1], 0),
        ([], 0),
    ]
    cases = [
        ([shift_period(TODAY, -days_ago) for days_ago in offsets], mask)
        for offsets, mask in offset_cases
    ]
    check("array<date>", lambda x: bits.build_activity_mask(x, F.lit(TODAY)), cases)


def test_activity_mask_rejects_oversized_window(spark):
    with pytest.raises(ValueError, match="33 days"):
        bits.build_activity_mask("dates", F.lit(TODAY), days=33)


def test_advance_mask_drops_oldest_day(check):
    cases = [(2**31 + 4, 2**31 + 2**30), (8, 2**31 + 4), (None, 2**31)]
    check("bigint", lambda x: bits.advance_mask(x, F.lit(True)), cases)


def test_bit_string_keeps_low_bits(check):
    check(
        "bigint",
        bits.bit_string,
        [(2**32 + 5, "0" * 29 + "101"), (2**31, "1" + "0" * 31)],
    )


def test_parse_bigint_is_strict(check):
    invalid = [
        (text, None) for text in ("+7", "7.0", "7\n", "٧", "-", str(2**63), None)
    ]
    check(
        "string",
        parsing.parse_bigint,
        [("-007", -7), (str(-(2**63)), -(2**63)), *invalid],
    )


def test_parse_timestamp_is_strict_and_timezone_naive(check):
    dst_gap_case = ("2023-03-12T02:30:00.5", datetime(2023, 3, 12, 2, 30, 0, 500_000))
    invalid = (
        "2023-01-05",
        "2023-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2023-01-05 08:30:00Z",
    )
    check(
        "string",
        parsing.parse_timestamp,
        [dst_gap_case, *((text, None) for text in invalid)],
    )


def test_parse_json_object_accepts_only_a_single_well_formed_object(check):
    valid = [
        (' {"a": "\\u00e9", "b": [1]}\n', ("é",)),
        ("{}", (None,)),
        ('{"A": "x"}', (None,)),
    ]
    # Synthetic, intentionally invalid payloads.
    invalid = [
        "",
        None,
        "null",
        "[{}]",
        "{} x",
        "{}}",
        "{}]",
        "{},{}",
        "{}{}",
        '{"a": "x",}',
    ]
    invalid += [
        '{"a": "x"',
        "{'a': 'x'}",
        '{"n": NaN}',
        '{"n": 01}',
        '{"n": "\\q"}',
        '{"n": "\t"}',
    ]
    invalid += [
        '{"a":"x"},null],"closed":true}<html>',
        '{"a":"x"},null],"seal":"0"}<html>',
    ]
    cases = [*valid, *((text, None) for text in invalid)]
    check("string", lambda x: parsing.parse_json_object(x, "a:string"), cases)


def test_regression_slope_is_null_for_single_year_across_partitions(spark):
    df = spark.range(0, 77, numPartitions=7).withColumn("year", F.lit(1999))
    assert df.agg(regression_slope("id", "year")).first()[0] is None
