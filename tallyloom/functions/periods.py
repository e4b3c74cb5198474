"""Helpers for yearly periods (integers) and daily periods (dates)."""

from datetime import date, timedelta

Period = int | date


def shift_period(period: Period, offset: int) -> Period:
    """Shift ``period`` forward by ``offset`` periods, or backward if ``offset`` is negative."""
    return period + (timedelta(days=offset) if isinstance(period, date) else offset)


def period_range(start: Period | None, end: Period | None) -> list[Period]:
    """Return the periods from ``start`` to ``end`` inclusive, or ``[]`` if either is ``None``."""
    if start is None or end is None:
        return []
    max_offset = (end - start).days if isinstance(start, date) else end - start
    return [shift_period(start, offset) for offset in range(max_offset + 1)]
