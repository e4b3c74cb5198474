"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum a group's values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_if(condition: Column, value_column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return total(F.when(condition, F.col(value_column)))


def regression_slope(y: str, x: str) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant.

    Merging partial aggregates can produce a tiny nonzero variance for a constant column, so the
    guard compares the minimum and maximum instead.
    """
    return F.when(F.min(x) < F.max(x), F.regr_slope(y, x))
