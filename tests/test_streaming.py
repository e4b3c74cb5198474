"""Test streaming jobs with out-of-order data and mid-batch crashes."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyloom.errors import LoadOrderError
from tallyloom.plans.hosts.model import HITS, HOST_MONTHLY_ARRAYS, VISITORS, host_days
from tallyloom.sources import warehouse as storage
from tallyloom.sources.raw import SCHEMAS, read_raw
from tallyloom.sources.warehouse import StoredTable
from tallyloom.streaming import (
    actors,
    albums,
    events,
    hosts,
    runner,
    sql,
    tables,
    users,
)
from tallyloom.streaming.runner import MicroBatch
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

# Job name -> (SQL for the expected final table, [(side table, SQL for its expected rows)]).
CASES = {
    "event_landing": (
        f"SELECT * EXCLUDE (received_at) FROM ({sql.STREAM_EVENT_DEDUP})",
        [(tables.UNDATED_EVENTS, "FROM web_events WHERE event_time IS NULL")],
    ),
    "host_days": (
        sql.STREAM_HOST_DAILY_METRICS,
        [
            (
                tables.TOO_LATE_EVENTS,
                "FROM web_events"
                " WHERE host IS NOT NULL AND received_at::DATE > event_time::DATE + 2",
            )
        ],
    ),
    "host_months": (sql.STREAM_HOST_MONTHLY_ARRAYS, []),
    "user_date_lists": (sql.STREAM_USER_DATELISTS, []),
    "actor_history": (sql.STREAM_ACTOR_HISTORY, []),
    "album_lengths": (
        sql.STREAM_ALBUM_LENGTHS,
        [
            (
                tables.LIVE_BAD_RESPONSES,
                f"{sql.FROM_RESPONSES} SELECT response_id, body FROM judged"
                " WHERE endpoint = 'album' AND NOT good",
            )
        ],
    ),
}


@pytest.fixture
def jobs(spark, odd_dir):
    all_jobs = (
        events.EVENT_LANDING_JOB,
        hosts.HOST_DAYS_JOB,
        hosts.HOST_MONTHS_JOB,
        users.build_date_list_job(read_raw(spark, odd_dir, "devices")),
        actors.ACTOR_HISTORY_JOB,
        albums.ALBUM_LENGTHS_JOB,
    )
    return {job.name: job for job in all_jobs}


@pytest.mark.parametrize("name", CASES)
def test_writes_are_exactly_once_when_crashing_after_every_commit(
    warehouse, jobs, odd_dir, tmp_path, monkeypatch, name
):
    job, (expected_sql, side_tables) = jobs[name], CASES[name]
    shuffled_rows = pq.read_table(Path(odd_dir) / f"{job.source}.parquet")
    midpoint = shuffled_rows.num_rows // 2
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(shuffled_rows[:midpoint], input_dir / "first.parquet")
    job.catch_up(warehouse, str(input_dir))

    original_commit = StoredTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise InterruptedError

    monkeypatch.setattr(StoredTable, "_commit", commit_and_crash)
    pq.write_table(shuffled_rows[midpoint:], input_dir / "second.parquet")
    n_crashes = 0
    while not try_run_job(job, warehouse, str(input_dir)):
        n_crashes += 1
        assert n_crashes <= 3, "a replayed batch was written again"
    assert n_crashes > 0

    for table, statement in [(job.table, expected_sql), *side_tables]:
        expected = run_sql(odd_dir, statement)
        assert_same_rows(
            warehouse.open(table).read().select(*expected.column_names), expected
        )


def try_run_job(job, warehouse, input_dir):
    try:
        job.catch_up(warehouse, input_dir)
    except StreamingQueryException as error:
        assert "InterruptedError" in str(error)
        return False
    return True


def test_running_stream_ingests_new_files(warehouse, odd_dir, tmp_path):
    responses = pq.read_table(Path(odd_dir) / "catalog_responses.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = albums.ALBUM_LENGTHS_JOB.start(
        warehouse, str(input_dir), "1 second", files_per_batch=1
    )
    try:
        for filename, chunk in (("first", responses[:50]), ("second", responses[50:])):
            pq.write_table(chunk, tmp_path / filename)
            (tmp_path / filename).rename(input_dir / filename)
        query.processAllAvailable()
    finally:
        query.stop()
    table = warehouse.open(tables.LIVE_ALBUM_LENGTHS)
    assert table.progress == 1
    assert_same_rows(
        table.read().drop("fetched_at"), run_sql(odd_dir, sql.STREAM_ALBUM_LENGTHS)
    )


def apply_batches(warehouse, job, *batches):
    for batch_id, rows in batches:
        job.apply(
            MicroBatch(warehouse, make_df(warehouse.spark, job.source, rows), batch_id)
        )


@pytest.mark.parametrize("name", CASES)
def test_empty_first_batch_produces_empty_table(warehouse, jobs, name):
    apply_batches(warehouse, jobs[name], (0, []))
    assert warehouse.open(jobs[name].table).read().count() == 0


@pytest.mark.parametrize("name", CASES)
def test_result_is_independent_of_batch_boundaries_and_order(
    spark, warehouse, jobs, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    job, rng = jobs[name], Random(name)
    source_rows = pq.read_table(Path(odd_dir) / f"{job.source}.parquet")

    def assign_split(row):
        if job.source != "web_events" or row["event_time"] is None:
            return rng.randrange(4)
        is_late = row["received_at"].date() > row["event_time"].date()
        return 0 if row["user_id"] is None else 1 if is_late else rng.randint(2, 3)

    row_splits = [assign_split(row) for row in source_rows.to_pylist()]
    for batch_id, selected_split in enumerate(rng.sample(range(4), 4)):
        batch_rows = source_rows.filter(
            [split == selected_split for split in row_splits]
        )
        job.apply(
            MicroBatch(
                warehouse,
                spark.createDataFrame(batch_rows, SCHEMAS[job.source]),
                batch_id,
            )
        )
    expected = run_sql(odd_dir, CASES[name][0])
    assert_same_rows(
        warehouse.open(job.table).read().select(*expected.column_names), expected
    )


@pytest.mark.parametrize("newest", [datetime(2023, 1, 5), datetime(2023, 2, 1)])
def test_late_batch_preserves_latest_day_with_only_anonymous_hits(
    spark, warehouse, newest
):
    visits = [(1, datetime(2023, 1, 3)), (None, newest), (2, datetime(2023, 1, 2))]
    rows = [
        (user_id, 1, "a.test", event_time, "/", newest)
        for user_id, event_time in visits
    ]
    apply_batches(warehouse, hosts.HOST_MONTHS_JOB, *enumerate([row] for row in rows))
    backfilled_df = HOST_MONTHLY_ARRAYS.backfill(
        host_days(make_df(spark, "web_events", rows), HITS, VISITORS)
    )
    assert_same_rows(warehouse.open(tables.LIVE_HOST_MONTHS).read(), backfilled_df)


def test_small_batch_into_large_table_writes_only_affected_keys(spark, warehouse):
    job = users.build_date_list_job(make_df(spark, "devices", [(1, "Owl")]))
    for batch_id, n_users in enumerate([100_000, 100]):
        event_time = F.lit(date(2023, 1, 1 + batch_id)).cast("timestamp_ntz")
        batch_df = spark.range(n_users).select("id", F.lit(1), event_time)
        job.apply(
            MicroBatch(
                warehouse, batch_df.toDF("user_id", "device_id", "event_time"), batch_id
            )
        )
    table = warehouse.open(job.table)
    assert spark.read.parquet(table.paths()[-1]).count() == 100
    length_counts_df = table.read().groupBy(F.size("device_activity_datelist")).count()
    assert collect_sorted_rows(length_counts_df) == [(1, 99_900), (2, 100)]


def test_late_credit_splits_scd_version_and_writes_only_affected_actor(
    spark, warehouse
):
    other_credits = [(f"Other {n}", "o", "Film", 2004, 1, 5.0) for n in range(20)]
    job = actors.ACTOR_HISTORY_JOB
    table = tables.LIVE_ACTOR_HISTORY
    apply_batches(
        warehouse, job, (0, [("Ann", "a1", "One", 2000, 1, 9.0)]), (1, other_credits)
    )
    apply_batches(warehouse, job, (2, [("Ann", "a1", "Two", 2002, 1, None)]))

    history = warehouse.open(table)
    versions_df = (
        history.read()
        .filter("actor = 'Ann'")
        .select("start_film_year", "end_film_year")
    )
    assert collect_sorted_rows(versions_df) == [
        (2000, 2000),
        (2001, 2001),
        (2002, 2002),
        (2003, 2004),
    ]
    assert spark.read.parquet(history.paths()[-1]).count() == 4


def test_new_month_zero_pads_earlier_month_to_month_end(warehouse):
    february_time = datetime(2023, 2, 2)
    april_time = datetime(2023, 4, 1)
    batches = [
        [(1, 1, "a.test", ts, "/", ts)]
        for ts in (february_time, april_time, february_time)
    ]
    apply_batches(warehouse, hosts.HOST_MONTHS_JOB, *enumerate(batches))
    assert collect_sorted_rows(warehouse.open(tables.LIVE_HOST_MONTHS).read()) == [
        (
            date(2023, 2, 1),
            "a.test",
            [0, 2] + [0] * 26,
            [0, 1] + [0] * 26,
            date(2023, 2, 28),
        ),
        (date(2023, 4, 1), "a.test", [1], [1], date(2023, 4, 1)),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicates_across_batches_with_and_without_broadcast(
    warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runner, "BROADCAST_ROWS", broadcast_rows)
    event_time = datetime(2023, 1, 1)
    resent_at = datetime(2024, 1, 1)
    event = (1, None, None, event_time, None)
    swapped_ids_event = (None, 1, None, event_time, None)
    batches = [
        [(*event, event_time)],
        [(*event, resent_at), (*swapped_ids_event, resent_at)],
    ]
    apply_batches(warehouse, events.EVENT_LANDING_JOB, *enumerate(batches))
    landed_df = (
        warehouse.open(tables.LANDED_EVENTS)
        .read([event_time.date()])
        .drop("event_date")
    )
    assert collect_sorted_rows(landed_df) == [
        (*event, event_time),
        (*swapped_ids_event, resent_at),
    ]


def test_checkpoint_reset_raises_instead_of_skipping_batches(warehouse):
    apply_batches(warehouse, events.EVENT_LANDING_JOB, (5, []))
    with pytest.raises(LoadOrderError, match="holds batch 5"):
        apply_batches(warehouse, events.EVENT_LANDING_JOB, (0, []))


def test_rejects_reprocessing_from_start_into_already_loaded_table(warehouse, tmp_path):
    job = events.EVENT_LANDING_JOB
    apply_batches(warehouse, job, (0, []))
    with pytest.raises(LoadOrderError, match="saved progress is missing"):
        job.catch_up(warehouse, str(tmp_path))
    with pytest.raises(LoadOrderError, match="count them again"):
        job.replay(warehouse, make_df(warehouse.spark, job.source, []))
