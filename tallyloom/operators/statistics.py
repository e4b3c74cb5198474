"""Exact medians and least-squares fits over groups too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyloom.operators.constraints import any_null

_RANGE_BITS = 16


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute an integer column's median per key, averaging the middle two for an even count.

    Spark's ``median`` collects all of a group's values in one task. This instead uses a histogram
    with a bucket width of 65,536 to locate the median, then ranks only that bucket's distinct values.
    """
    counts = (
        df.filter(~any_null([*keys, value_column]))
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_n"))
        .withColumn("_range", F.shiftright(value_column, _RANGE_BITS))
    )
    key_window = Window.partitionBy(*keys)
    n_before = F.col("_before")
    n = F.col("_n")
    total = F.col("_total")
    contains_median = (2 * n_before <= total) & (total <= 2 * (n_before + n))
    median_buckets = (
        counts.groupBy(*keys, "_range")
        .agg(F.sum(n).alias("_n"))
        .withColumn("_before", F.sum(n).over(key_window.orderBy("_range")) - n)
        .withColumn("_total", F.sum(n).over(key_window))
        .filter(contains_median)
        .drop("_n")
    )
    bucket_window = Window.partitionBy(*keys, "_range").orderBy(value_column)
    return (
        counts.join(median_buckets, [*keys, "_range"])
        .withColumn("_before", n_before + F.sum(n).over(bucket_window) - n)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(value_column).alias(output_column))
    )


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit. Without a unique solution only ``n_rows`` is set."""

    n_rows: int
    intercept: float | None = None
    slopes: dict[str, float] | None = None
    r_squared: float | None = None

    def predict(self) -> Column:
        """Return the prediction from the feature columns, or null without a unique solution."""
        terms = (F.col(name) * slope for name, slope in (self.slopes or {}).items())
        return sum(terms, F.lit(self.intercept).cast("double"))


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept, summing cross products in one pass.

    If all columns are integers, they are summed as decimals and the equations are solved with
    fractions, so a singular system is detected exactly rather than within a tolerance.
    """
    columns = [*features, target]
    is_exact = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in columns
    )
    terms = [
        t.cast("decimal(19,0)" if is_exact else "double")
        for t in (F.lit(1), *map(F.col, columns))
    ]
    n_terms = len(terms)
    index_pairs = list(combinations_with_replacement(range(n_terms), 2))
    sums = (
        df.filter(~any_null(columns))
        .agg(*(F.sum(terms[i] * terms[j]) for i, j in index_pairs))
        .first()
    )
    moments = [[Fraction(0)] * n_terms for _ in terms]
    for (i, j), value in zip(index_pairs, sums, strict=True):
        moments[i][j] = moments[j][i] = Fraction(value or 0)

    n_rows = int(moments[0][0])
    target_moments = moments[-1]
    coefficients = _solve_normal_equations(
        moments[:-1], tolerance=0 if is_exact else 1e-9
    )
    if coefficients is None:
        return LinearFit(n_rows)
    mean_correction = target_moments[0] ** 2 / n_rows
    ss_explained = (
        sum(b * moment for b, moment in zip(coefficients, target_moments, strict=False))
        - mean_correction
    )
    ss_total = target_moments[-1] - mean_correction
    return LinearFit(
        n_rows,
        intercept=float(coefficients[0]),
        slopes=dict(zip(features, map(float, coefficients[1:]), strict=True)),
        r_squared=float(ss_explained / ss_total) if ss_total > 0 else None,
    )


def _solve_normal_equations(
    equations: list[list[Fraction]], tolerance: float
) -> list[Fraction] | None:
    """Solve by Gauss-Jordan elimination, returning None if the features are collinear."""
    rows = [list(row) for row in equations]
    for i, original_row in enumerate(equations):
        if rows[i][i] <= tolerance * original_row[i]:
            return None
        pivot_row = [cell / rows[i][i] for cell in rows[i]]
        rows = [
            [cell - row[i] * p for cell, p in zip(row, pivot_row, strict=True)]
            for row in rows
        ]
        rows[i] = pivot_row
    return [row[-1] for row in rows]
