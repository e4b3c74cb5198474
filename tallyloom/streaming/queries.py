"""Queries that run each streaming job end to end by replaying a raw table from ``data_dir``.

The raw table is split into several deliveries, and the stream is stopped and resumed between them.
The result is read from the job's output table in a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.history import IS_LATEST, VERSION_NUMBER
from tallyloom.sources.raw import read_raw
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming import actors, albums, events, hosts, users
from tallyloom.streaming.runner import StreamJob


def _replay_stream(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    job.replay(warehouse, read_raw(spark, data_dir, job.source))
    return warehouse.open(job.table).read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events, regardless of how far apart the duplicates arrive."""
    return _replay_stream(spark, data_dir, events.EVENT_LANDING_JOB).drop("event_date")


def stream_host_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits and distinct visitors per host and day, excluding events that arrive too late."""
    return _replay_stream(spark, data_dir, hosts.HOST_DAYS_JOB).drop("month_start")


def stream_host_monthly_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly arrays of hits and distinct visitors per host, including late events."""
    return _replay_stream(spark, data_dir, hosts.HOST_MONTHS_JOB)


def stream_user_datelists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active dates and last active date for each user and browser."""
    job = users.build_date_list_job(read_raw(spark, data_dir, "devices"))
    return _replay_stream(spark, data_dir, job)


def stream_actor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actor history built from credits that arrive out of year order."""
    return _replay_stream(spark, data_dir, actors.ACTOR_HISTORY_JOB).drop(
        VERSION_NUMBER, IS_LATEST
    )


def stream_album_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each album from its latest valid response."""
    return _replay_stream(spark, data_dir, albums.ALBUM_LENGTHS_JOB).drop("fetched_at")
