"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import datelists, graph
from tallyloom.operators.constraints import enforce_key
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.actors.model import HISTORY, SNAPSHOTS
from tallyloom.plans.actors.tables import ACTOR_HISTORY, ACTORS
from tallyloom.plans.events.model import EVENT_DATE, event_date, filter_events_on
from tallyloom.plans.users.model import BROWSER_DATE_LISTS, build_browser_date_lists
from tallyloom.plans.users.tables import DATE_LIST_SNAPSHOTS
from tallyloom.registry import QUERIES
from tallyloom.sources.raw import read_raw
from tallyloom.sources.scratch import cached, materialize
from tallyloom.sources.warehouse import Table
from tallyloom.streaming.runner import read_stored_candidates
from tests.support import make_df

DAY = date(2023, 1, 31)


def get_executed_plan(df):
    """Execute ``df`` and return its final adaptive plan as operator lines, including subqueries."""
    df.collect()
    lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        if operator == "== Initial Plan ==":
            initial_plan_depth = (
                depth if initial_plan_depth is None else min(depth, initial_plan_depth)
            )
        elif initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = None
            lines.append(re.sub(r"^\*\(\d+\) ", "", operator))
    return lines


def count(plan, operator):
    return sum(line.startswith(operator) for line in plan)


@pytest.fixture
def as_if_large(configure):
    """Configure Spark to plan small inputs as if they were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("active_users_rolling", 2),
        ("user_growth_accounting", 2),
        ("user_cohort_retention", 2),
        ("user_activity_streaks", 2),
        ("browser_audience_overlap", 2),
        ("network_daily_totals", 1),
        ("host_month_over_month", 1),
        ("top_hosts_per_day", 1),
        ("host_traffic_spikes", 1),
        ("actor_identity_conflicts", 1),
        ("album_duplicate_editions", 1),
    ],
)
def test_reports_scan_each_table_once_without_python_udfs_or_cross_joins(
    spark, odd_dir, name, tables
):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert count(plan, "FileScan") == tables
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", " ".join(plan))


def test_incremental_step_pushes_down_filter_and_shuffles_snapshot_once(
    spark, odd_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    previous_df = make_df(spark, ACTORS.columns, [("Ann", "a1", 1977)])
    snapshot_df = SNAPSHOTS.step(
        previous_df, read_raw(spark, odd_dir, "actor_films"), 1978
    )
    plan = get_executed_plan(enforce_key(snapshot_df, ACTORS.key))
    assert count(plan, "Exchange") == 2
    assert count(get_executed_plan(snapshot_df), "Sort ") == 1
    assert "EqualTo(year,1978)" in plan[-1] and "delivery_year" not in plan[-1]


def test_incremental_scd_update_shuffles_once_and_excludes_closed_versions(spark):
    rows = [
        ("Ann", "a1", year, None, "star", year % 2 == 0) for year in range(1951, 2001)
    ]
    snapshots_df = make_df(spark, ACTORS.columns, rows)
    history_df = materialize(HISTORY.backfill(snapshots_df, "current_year"))
    updated_df = HISTORY.advance(
        history_df, snapshots_df.where("current_year = 1999"), 2001
    )
    plan = get_executed_plan(updated_df)
    assert count(plan, "Exchange") == 1 and count(plan, "Sort ") == 1
    assert plan.index("Union") < next(
        i for i, line in enumerate(plan) if "Window" in line
    )
    assert re.search(r"DataFilters: \[[^]]*is_latest", plan[-1])
    assert sorted(row.streak_identifier for row in updated_df.collect()) == list(
        range(1, 52)
    )


def test_backfill_partition_count_scales_with_date_range(spark, monkeypatch):
    monkeypatch.setattr(datelists, "DATES_PER_TASK", 2)
    builder = datelists.DateListBuilder(keys=("key",))
    date_lists_df = make_df(
        spark, "key int, dates array<date>", [(1, [DAY]), (2, [DAY])]
    )
    repartitioned_dfs = (
        builder.spread(date_lists_df, last=date(year, 1, 30)) for year in (2024, 2025)
    )
    assert [df.rdd.getNumPartitions() for df in repartitioned_dfs] == [365, 731]


def test_snapshots_are_not_shuffled_after_explode(spark, odd_dir):
    input_dfs = (read_raw(spark, odd_dir, name) for name in ("web_events", "devices"))
    snapshots_df = BROWSER_DATE_LISTS.backfill(build_browser_date_lists(*input_dfs))
    plan = get_executed_plan(enforce_key(snapshots_df, DATE_LIST_SNAPSHOTS.key))
    last_shuffle_index = next(
        i for i, line in enumerate(plan) if line.startswith("Exchange")
    )
    assert count(plan[:last_shuffle_index], "Generate") == count(plan, "Generate") > 0
    assert count(plan, "FileScan") == 2


def test_single_actor_backfill_spans_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [("Ann", "a1", "Film", year) for year in range(1900, 1990)]
    credits_df = make_df(spark, "actor_films", rows)
    snapshots_df = SNAPSHOTS.backfill(credits_df).select(
        F.spark_partition_id(), F.size("films")
    )
    partition_ids, film_counts = zip(*snapshots_df.collect(), strict=True)
    assert len(set(partition_ids)) > 2 and sorted(film_counts) == list(range(1, 91))


def test_amendments_are_filtered_to_batch_keys_before_shuffle(spark, warehouse):
    table = warehouse.open(Table("amended", "id bigint", key=("id",), amend_by=("id",)))
    for n_rows in (1000, 10):
        table.amend(spark.range(n_rows))
    plan = get_executed_plan(read_stored_candidates(table, spark.range(3), ["id"]))
    shuffle_index = next(
        i for i, line in enumerate(plan) if line.startswith("Exchange")
    )
    assert count(plan[shuffle_index:], "BroadcastHashJoin") == 1


@pytest.mark.parametrize(
    "send",
    [
        graph._distribute_scores,
        lambda nodes_df, adjacency_df: graph._propagate_seeds(
            nodes_df, adjacency_df, graph._get_last_shards(adjacency_df)
        ),
    ],
    ids=["page_rank", "nearest_seeds"],
)
def test_graph_iteration_does_not_shuffle_adjacency_lists(spark, send):
    edges_df = materialize(
        spark.range(900, numPartitions=3).withColumn("to", F.col("id") % 7)
    )
    initial_columns = dict.fromkeys(["degree", "score", "seed"], F.lit(1))
    scores_df = spark.range(900).toDF("node").withColumns(initial_columns)
    with cached(graph._build_adjacency_lists(edges_df)) as adjacency_df:
        adjacency_df.count()
        plan = get_executed_plan(send(scores_df, adjacency_df))
    join_index, scan_index = (
        next(i for i, line in enumerate(plan) if line.startswith(operator))
        for operator in ("SortMergeJoin", "InMemoryTableScan")
    )
    assert (
        join_index < scan_index and count(plan[join_index:scan_index], "Exchange") == 0
    )


def test_daily_load_prunes_landed_event_partitions(spark, odd_dir):
    events_df = read_raw(spark, odd_dir, "web_events").withColumn(
        EVENT_DATE, event_date()
    )
    scan = get_executed_plan(filter_events_on(materialize(events_df, EVENT_DATE), DAY))[
        -1
    ]
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ = 2023-01-31", scan)


@pytest.mark.parametrize("name", ["top_actors_per_year", "artist_selected_listings"])
def test_window_group_limit_applies_before_shuffle(spark, odd_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert any(
        line.startswith("WindowGroupLimit") and line.endswith("Partial")
        for line in plan
    )


def test_lookup_between_aggregations_uses_skew_join_for_hot_key(spark, as_if_large):
    id_col = F.col("id")
    skewed_key = F.when(id_col % 3 > 0, id_col).otherwise(0)
    df = spark.range(60_000, numPartitions=8).withColumn("k", skewed_key)
    totals_df = df.groupBy("k").agg(F.sum(id_col).alias("total"))
    shares_df = (
        join_lookup(df, totals_df, ["k"])
        .groupBy("k")
        .agg(F.max(id_col / F.col("total")))
    )
    assert count(get_executed_plan(shares_df), "SortMergeJoin(skew=true)") == 1


def test_browser_date_lists_use_skew_join_for_hot_device(spark, as_if_large):
    id_col = F.col("id")
    events_df = spark.range(60_000, numPartitions=8).select(
        id_col.alias("user_id"),
        F.when(id_col % 3 > 0, id_col).otherwise(0).alias("device_id"),
        F.lit(DAY).cast("timestamp_ntz").alias("event_time"),
    )
    devices_df = spark.range(60_000).select(
        id_col.alias("device_id"), (id_col % 5).cast("string").alias("browser_type")
    )
    assert (
        count(
            get_executed_plan(build_browser_date_lists(events_df, devices_df)),
            "SortMergeJoin(skew=true)",
        )
        == 1
    )
