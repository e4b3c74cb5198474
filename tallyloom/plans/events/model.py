"""Event date helpers. An event's date is the calendar date of its timezone-naive ``event_time``.

Spark does not push ``timestamp_ntz`` predicates down to Parquet row groups. Large event tables
should therefore be partitioned by ``event_date``, as the landed and typed tables are, so that the
filters here benefit from partition pruning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_DATE = "event_date"


def event_date() -> Column:
    """Return ``event_time`` cast to a date."""
    return F.col("event_time").cast("date")


def days_late() -> Column:
    """Return the number of calendar days from the event date to the received date."""
    return F.datediff(F.col("received_at").cast("date"), event_date())


def get_event_date_column(events: DataFrame) -> Column:
    """Return the date partition column if present, otherwise derive it from ``event_time``."""
    return F.col(EVENT_DATE) if EVENT_DATE in events.columns else event_date()


def filter_events_on(events: DataFrame, day: date) -> DataFrame:
    """Return the events that occurred on ``day``."""
    return events.filter(get_event_date_column(events) == day)


def filter_events_through(events: DataFrame, day: date | None) -> DataFrame:
    """Return the events on or before ``day``, or all events if ``day`` is None."""
    return (
        events if day is None else events.filter(get_event_date_column(events) <= day)
    )


def filter_events_after(events: DataFrame, day: date) -> DataFrame:
    """Return the events that occurred after ``day``."""
    return events.filter(get_event_date_column(events) > day)


def get_date_range(
    df: DataFrame, column: str = "event_time"
) -> tuple[date | None, date | None]:
    """Return the minimum and maximum date of a date or timestamp column."""
    return tuple(df.agg(F.min(column).cast("date"), F.max(column).cast("date")).first())
