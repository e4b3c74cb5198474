"""Tests for actor snapshots, SCD Type 2 history and credit deliveries."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.errors import ConstraintError, LoadOrderError
from tallyloom.plans.actors import loads, model, queries
from tallyloom.plans.actors.deliveries import merge_deliveries
from tallyloom.plans.actors.model import HISTORY, SNAPSHOTS
from tallyloom.plans.actors.tables import (
    ACTOR_HISTORY,
    ACTORS,
    FILM_CREDITS,
    REJECTED_CREDITS,
)
from tests.support import (
    assert_constraint_violation,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
)

CREDITS = [
    ("Ann", "a1", "Two", 2000, 50, 8.0, "f2", 2000),
    ("Ann", "a1", "One", 2000, 100, 9.0, "f1", 2000),
    ("Ann", "a1", "Three", 2001, 70, 8.0, "f3", 2001),
    ("Ann", "a1", "Four", 2003, 10, 6.0, "f4", 2003),
    ("Bo", "a2", "Five", 2000, 20, 7.0, "f5", 2000),
    ("Cy", "a3", "Six", 2001, 30, None, "f6", 2001),
    ("Di", "a4", "Seven", 2003, 40, 7.5, "f7", 2003),
]
VERSIONS = [
    ("Ann", 2000, 2000, "star", True),
    ("Ann", 2001, 2001, "good", True),
    ("Ann", 2002, 2002, "good", False),
    ("Ann", 2003, 2003, "bad", True),
    ("Bo", 2000, 2000, "average", True),
    ("Bo", 2001, 2003, "average", False),
    ("Cy", 2001, 2001, None, True),
    ("Cy", 2002, 2003, None, False),
    ("Di", 2003, 2003, "good", True),
]
STATE_SCHEMA = "actor string, actorid string, quality_class string, is_active boolean"


@pytest.fixture
def credits(spark):
    return make_df(spark, "actor_films", CREDITS)


def collect_versions(history_df):
    return collect_sorted_rows(
        history_df.select("actor", HISTORY.start, HISTORY.end, *HISTORY.tracked)
    )


def test_snapshots_accumulate_films_and_forward_fill_quality_class(credits):
    snapshots_df = SNAPSHOTS.backfill(credits, first=2002)
    assert collect_sorted_rows(
        snapshots_df.select("current_year", "actor", "films.filmid", *HISTORY.tracked)
    ) == [
        (2002, "Ann", ["f1", "f2", "f3"], "good", False),
        (2002, "Bo", ["f5"], "average", False),
        (2002, "Cy", ["f6"], None, False),
        (2003, "Ann", ["f1", "f2", "f3", "f4"], "bad", True),
        (2003, "Bo", ["f5"], "average", False),
        (2003, "Cy", ["f6"], None, False),
        (2003, "Di", ["f7"], "good", True),
    ]


def test_history_from_snapshots_matches_history_from_credits(credits):
    assert (
        collect_versions(HISTORY.backfill(SNAPSHOTS.backfill(credits), "current_year"))
        == VERSIONS
    )
    assert (
        collect_versions(
            model.build_history_as_of(model.aggregate_actor_years(credits), 2003)
        )
        == VERSIONS
    )


def test_history_is_sorted_by_actor(spark, odd_dir):
    actors = [
        row.actor for row in queries.actor_history_backfill(spark, odd_dir).collect()
    ]
    assert actors == sorted(actors)


credit_strategy = st.tuples(
    st.sampled_from([None, "Ann", "Bo"]),
    st.sampled_from(["a1", "a2"]),
    st.sampled_from([None, "One", "Two"]),
    st.integers(2000, 2003),
    st.sampled_from([None, 1]),
    st.sampled_from([None, 6.0, 7.9, 8.1]),
    st.sampled_from([None, "f1", "f2"]),
)


@given(
    rows=st.lists(credit_strategy, min_size=8, max_size=25),
    year=st.integers(2000, 2004),
)
def test_incremental_snapshot_matches_backfill(spark, rows, year):
    credits = make_df(spark, "actor_films", rows)
    incremental_df = SNAPSHOTS.step(
        SNAPSHOTS.backfill(credits, year - 1, year - 1), credits, year
    )
    assert_same_rows(incremental_df, SNAPSHOTS.backfill(credits, year, year))


states_strategy = st.dictionaries(
    st.tuples(st.sampled_from("ABC"), st.integers(2000, 2005)),
    st.tuples(st.sampled_from([None, "star"]), st.sampled_from([None, True])),
    min_size=8,
)


@given(states=states_strategy)
def test_incremental_history_matches_backfill_with_missing_keys(spark, states):
    rows = [(name, name, *state, year) for (name, year), state in states.items()]
    snapshots_df = make_df(spark, f"{STATE_SCHEMA}, year int", rows)
    history_df = HISTORY.backfill(snapshots_df.filter("year < 2005"), "year")
    incremental_df = HISTORY.advance(
        history_df, snapshots_df.filter("year = 2005"), 2005
    )
    assert_same_rows(incremental_df, HISTORY.backfill(snapshots_df, "year"))


def test_advance_validates_keys_and_accepts_null_is_latest(spark):
    rows = [("Ann", "a1", "star", year % 2 == 0, year) for year in range(2000, 2004)]
    snapshots_df = make_df(spark, f"{STATE_SCHEMA}, year int", rows)
    history_df = HISTORY.backfill(snapshots_df.filter("year < 2003"), "year")
    latest_df = snapshots_df.filter("year = 2003")
    null_flag_df = history_df.selectExpr(
        "* EXCEPT (is_latest)", "CAST(NULL AS boolean) AS is_latest"
    )
    assert_same_rows(
        HISTORY.advance(null_flag_df, latest_df, 2003),
        HISTORY.backfill(snapshots_df, "year"),
    )
    assert_constraint_violation(
        HISTORY.advance(history_df, latest_df, 2001), "period already stored"
    )
    for invalid_df in (latest_df.union(latest_df), latest_df.replace("Ann", None)):
        assert_constraint_violation(
            HISTORY.advance(history_df, invalid_df, 2003), "null or repeated key"
        )


def test_interrupted_run_resumes_without_reloading(warehouse, credits, monkeypatch):
    original_advance = loads.advance_history

    def interrupt_in_2002(warehouse, year):
        if year == 2002:
            raise InterruptedError
        original_advance(warehouse, year)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "advance_history", interrupt_in_2002)
        loads.run_yearly(warehouse, credits, 2003)
    assert loads.get_loaded_years(warehouse) == [1999, 2000, 2001]
    written_paths = (
        warehouse.open(ACTORS).paths() + warehouse.open(ACTOR_HISTORY).paths()
    )

    loads.run_yearly(warehouse, credits, 2003)
    actors_table = warehouse.open(ACTORS)
    history_table = warehouse.open(ACTOR_HISTORY)
    assert len(written_paths) == 5 and set(written_paths) < {
        *actors_table.paths(),
        *history_table.paths(),
    }
    assert_same_rows(actors_table.read(), SNAPSHOTS.backfill(credits))
    assert collect_versions(history_table.snapshot(2003)) == VERSIONS


def test_run_yearly_respects_max_loads(warehouse, credits):
    loads.run_yearly(warehouse, credits, 2003, max_loads=3)
    assert warehouse.open(ACTORS).partitions() == [1999, 2000, 2001]
    assert {
        row.current_year for row in loads.stored_years_report(warehouse, 0).collect()
    } == {2000}


def test_yearly_load_is_idempotent(warehouse, credits):
    loads.backfill_snapshots(warehouse, credits, last_year=2002)
    loads.backfill_history(warehouse, credits, 2002)
    for _ in range(2):
        loads.load_snapshot(warehouse, credits.filter("year = 2003"), 2003)
        loads.advance_history(warehouse, 2003)
    assert_same_rows(warehouse.open(ACTORS).read(), SNAPSHOTS.backfill(credits))
    assert collect_versions(warehouse.open(ACTOR_HISTORY).snapshot(2003)) == VERSIONS


def test_advance_history_keeps_missing_actors_and_rejects_invalid_snapshots(
    spark, warehouse, credits
):
    loads.backfill_history(warehouse, credits.filter("actor = 'Bo'"), 2002)
    valid_row = ("Di", "a4", "good", True)
    for rows in (
        [valid_row, valid_row],
        [(None, *valid_row[1:])],
        [("Di", "a4", "superb", True)],
    ):
        with pytest.raises(ConstraintError):
            loads.advance_history(warehouse, 2003, make_df(spark, STATE_SCHEMA, rows))
    loads.advance_history(warehouse, 2003, make_df(spark, STATE_SCHEMA, [valid_row]))
    assert collect_versions(warehouse.open(ACTOR_HISTORY).snapshot(2003)) == [
        ("Bo", 2000, 2000, "average", True),
        ("Bo", 2001, 2002, "average", False),
        ("Di", 2003, 2003, "good", True),
    ]


def test_late_arriving_credit_merges_historical_versions(spark, warehouse, credits):
    loads.backfill_history(warehouse, credits, 2003)
    updated_credits_df = make_df(
        spark,
        "actor_films",
        [*CREDITS, ("Ann", "a1", "Late", 2002, 1, 7.5, "f9", 2004)],
    )
    assert collect_sorted_rows(
        loads.restate_history(warehouse, updated_credits_df, 2003, delivered_after=2003)
    ) == [
        ("Ann", "a1", "added", "good", True, 2001, 2002),
        ("Ann", "a1", "removed", "good", False, 2002, 2002),
        ("Ann", "a1", "removed", "good", True, 2001, 2001),
    ]
    expected_versions = [VERSIONS[0], ("Ann", 2001, 2002, "good", True), *VERSIONS[3:]]
    assert (
        collect_versions(warehouse.open(ACTOR_HISTORY).snapshot(2003))
        == expected_versions
    )


@pytest.mark.parametrize("spans", [[(0, 1), (1, 3)], [(0, 0), (2, 3)], [(0, 2)]])
def test_continuity_check_rejects_overlaps_gaps_and_early_ends(spark, spans):
    rows = [("Ann", "a1", None, True, *span) for span in spans]
    history_df = make_df(spark, ACTOR_HISTORY.columns, rows)
    assert_constraint_violation(
        HISTORY.enforce_continuity(history_df, 3), "overlap or leave a gap"
    )


def test_merge_deliveries_updates_only_votes_and_rating(spark, warehouse):
    redelivered_row = ("Renamed", "a1", "Retitled", 1999, None, 5.0, "f1", 2004)
    conflicting_rows = [
        ("Bo", "a2", "Five", 2000, votes, 7.0, "f5", 2004) for votes in (1, 1, None)
    ]
    null_key_row = ("Ed", None, "Eight", 2004, 1, 1.0, "f8", 2004)
    credits = make_df(
        spark,
        "actor_films",
        [*CREDITS, redelivered_row, redelivered_row, *conflicting_rows, null_key_row],
    )
    for delivery in (2003, 2004, 2004):
        merge_deliveries(warehouse, credits, delivery)

    stored_df = (
        warehouse.open(FILM_CREDITS).read().filter(F.col("filmid").isin("f1", "f5"))
    )
    assert collect_sorted_rows(stored_df) == [
        ("a1", "f1", "Ann", "One", 2000, None, 5.0, 2000, 2004),
        ("a2", "f5", "Bo", "Five", 2000, 20, 7.0, 2000, 2000),
    ]
    assert collect_sorted_rows(
        warehouse.open(REJECTED_CREDITS).read().select("actor", "votes", "reason")
    ) == [
        ("Bo", 1, "ambiguous_key"),
        ("Bo", None, "ambiguous_key"),
        ("Ed", 1, "null_key"),
    ]
    with pytest.raises(LoadOrderError):
        merge_deliveries(warehouse, credits, 2003)
