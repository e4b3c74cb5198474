"""Test sketches and statistics against exact results."""

from datetime import datetime
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.statistics import exact_median
from tallyloom.plans.albums.reports import (
    compute_length_quantiles,
    fit_length_regression,
)
from tallyloom.plans.albums.sql import REGULAR_ALBUMS
from tallyloom.plans.events.reports import find_heavy_hitters
from tallyloom.plans.hosts import visitors
from tallyloom.plans.hosts.tables import VISITOR_SKETCHES
from tallyloom.registry import QUERIES
from tests.support import make_df, collect_sorted_rows, run_sql

HITS_CTE = """WITH hits AS (
    SELECT host, user_id, event_time::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL
)"""
EXACT_VISITORS_SQL = {
    "host_monthly_visitors_approx": f"""{HITS_CTE}
        SELECT month, host, count(*), count(DISTINCT user_id) FROM hits GROUP BY ALL""",
    "host_rolling_visitors_approx": f"""{HITS_CTE}, days AS (
            SELECT host, unnest(generate_series(
                min(day), (SELECT max(day) FROM hits), INTERVAL 1 DAY))::DATE AS date
            FROM hits GROUP BY host
        )
        SELECT days.host, date, count(day), count(DISTINCT user_id)
        FROM days LEFT JOIN hits ON hits.host = days.host AND day BETWEEN date - 29 AND date
        GROUP BY ALL""",
}
ALBUM_SCHEMA = "year int, tracks int, album_length bigint"


def generate_hits(spark, count, user_id):
    """Generate ``count`` hits on one host over ten January days, with users derived from ``id``."""
    event_time = F.lit(datetime(2023, 1, 10)).cast(
        "timestamp_ntz"
    ) + F.make_dt_interval(F.col("id") % 10)
    return spark.range(count, numPartitions=5).select(
        user_id.alias("user_id"),
        F.lit("a.test").alias("host"),
        event_time.alias("event_time"),
    )


@pytest.mark.parametrize("name", EXACT_VISITORS_SQL)
def test_visitor_estimates_are_within_tolerance_and_hit_counts_are_exact(
    spark, data_dir, name
):
    estimated = collect_sorted_rows(QUERIES[name](spark, data_dir))
    exact = collect_sorted_rows(run_sql(data_dir, EXACT_VISITORS_SQL[name]))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, count) in zip(estimated, exact, strict=True):
        assert abs(estimate - count) <= 0.05 * count


def test_sketches_have_bounded_size_and_count_distinct_visitors(spark, warehouse):
    visitors.store_sketches(
        warehouse, generate_hits(spark, 600_000, F.floor(F.col("id") / 3))
    )
    sketches_df = warehouse.open(VISITOR_SKETCHES).read()
    assert sketches_df.agg(F.max(F.length("visitors"))).first()[0] < 9000
    (row,) = visitors.monthly_visitors(sketches_df).collect()
    assert (row.hits, row.visitors_estimate) == (
        600_000,
        pytest.approx(200_000, rel=0.05),
    )


def test_finds_all_heavy_hitters(spark, data_dir):
    exact_sql = f"""{HITS_CTE}
        SELECT month, user_id, count(*) AS n, sum(n) OVER (PARTITION BY month)::BIGINT
        FROM hits WHERE user_id IS NOT NULL GROUP BY 1, 2"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            QUERIES["heavy_visitors_approx"](spark, data_dir)
        )
    }
    for month, user_id, hits, month_hits in collect_sorted_rows(
        run_sql(data_dir, exact_sql)
    ):
        if (month, user_id) in heavy_hitters:
            assert hits >= 0.001 * month_hits
            expected_hits = pytest.approx(hits, abs=0.001 * month_hits)
            assert heavy_hitters.pop((month, user_id)) == (month_hits, expected_hits)
        else:
            assert hits < 0.002 * month_hits
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 500 == 0, -1).when(row_id % 1001 == 1, -2).otherwise(row_id)
    )
    (row,) = find_heavy_hitters(generate_hits(spark, 500_000, user_id)).collect()
    assert (row.user_id, row.hits_estimate) == (-1, pytest.approx(1000, abs=500))


def assert_quantiles_within_error(result, lengths_by_year):
    expected_counts = sorted(
        (year, len(lengths)) for year, lengths in lengths_by_year.items()
    )
    assert [row[:2] for row in result] == expected_counts
    for year, _, *quantiles in result:
        lengths = np.array(lengths_by_year[year])
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in lengths
            assert (
                (lengths < value).mean() - 0.01
                <= probability
                <= (lengths <= value).mean() + 0.01
            )


def test_length_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    albums_pdf = run_sql(data_dir, REGULAR_ALBUMS).to_pandas()
    result = collect_sorted_rows(
        QUERIES["album_length_quantiles_approx"](spark, data_dir)
    )
    assert_quantiles_within_error(
        result, albums_pdf.groupby("year")["album_length"].agg(list).to_dict()
    )


def test_length_quantiles_stay_within_error_after_sketch_compression(spark):
    album_length = (F.col("id") * F.col("id")).alias("album_length")
    albums_df = spark.range(200_000, numPartitions=7).select(
        F.lit(1999).alias("year"), album_length
    )
    assert_quantiles_within_error(
        collect_sorted_rows(compute_length_quantiles(albums_df)),
        {1999: np.arange(200_000) ** 2},
    )


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = Random(3)
    groups = [
        [5],
        [1, 2],
        [7, 7, 7, 9],
        [65_535, 65_536],
        [-70_000, -1, 0, 10**12],
        [1, 1, 9, 9],
    ]
    groups += [
        [rng.randrange(upper_bound) for _ in range(n)]
        for n in (500, 501)
        for upper_bound in (9, 10**7)
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    medians_df = exact_median(
        make_df(spark, "k int, v bigint", rows), ["k"], "v", "median"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, median(values)) for key, values in enumerate(groups)
    ]


def test_length_regression_matches_numpy_least_squares(spark, data_dir):
    albums_pdf = run_sql(data_dir, REGULAR_ALBUMS).to_pandas()
    t = albums_pdf.year.to_numpy(float) - 2000
    lengths = albums_pdf.album_length.to_numpy(float)
    design_matrix = np.column_stack([np.ones_like(t), t, t * t, albums_pdf.n_tracks])
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(design_matrix, lengths)
    expected = (
        len(t),
        *coefficients,
        1 - residual_sum_squares / (lengths.var() * len(t)),
    )
    (actual,) = collect_sorted_rows(QUERIES["album_length_regression"](spark, data_dir))
    assert actual == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    ("albums", "expected"),
    [
        (
            [(1990 + n % 2, n, n * n) for n in range(9)],
            (9, None, None, None, None, None),
        ),
        (
            [(1990 + n, 3 * n, n % 4) for n in range(9)],
            (9, None, None, None, None, None),
        ),
        ([(1990 + n, n % 4, 7) for n in range(9)], (9, 7.0, 0.0, 0.0, 0.0, None)),
    ],
    ids=["two years", "tracks follow the year", "constant length"],
)
def test_degenerate_fits_return_nulls(spark, albums, expected):
    assert collect_sorted_rows(
        fit_length_regression(make_df(spark, ALBUM_SCHEMA, albums))
    ) == [expected]
