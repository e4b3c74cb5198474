"""Tests for warehouse tables: write validation, atomic commits and load progress tracking."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.errors import (
    ConcurrentWriteError,
    ConstraintError,
    LoadOrderError,
    TallyloomError,
)
from tallyloom.sources import scratch
from tallyloom.sources.files import Folder
from tallyloom.sources.raw import read_raw
from tallyloom.sources.warehouse import Table, Warehouse
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SCHEMA = "k int, grade string, year int"
GRADES_TABLE = Table(
    "grades", SCHEMA, ("k", "year"), {"grade": ("a", "b")}, partition_by="year"
)
ROWS = [(1, "a", 2000), (1, "b", 2001)]


@pytest.fixture
def grades(spark, warehouse):
    table = warehouse.open(GRADES_TABLE)
    table.overwrite(make_df(spark, SCHEMA, ROWS), progress=date(2001, 1, 1))
    return table


def read_parquet_bytes(table):
    return {
        path: path.read_bytes() for path in Path(table.folder.uri).rglob("*.parquet")
    }


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.open(GRADES_TABLE)
    assert table.read().dtypes == [("k", "int"), ("grade", "string"), ("year", "int")]
    assert (table.read().count(), table.partitions(), table.progress) == (0, [], None)


def test_partition_overwrite_leaves_existing_files_unchanged(spark, warehouse, grades):
    files_before = read_parquet_bytes(grades)
    grades.store_snapshot(grades.snapshot(2001).withColumn("grade", F.lit("a")), 2001)
    assert collect_sorted_rows(warehouse.open(GRADES_TABLE).read()) == [
        (1, "a", 2000),
        (1, "a", 2001),
    ]
    assert files_before.items() < read_parquet_bytes(grades).items()


def test_snapshot_read_prunes_other_partitions(grades):
    assert all("year=2001" in path for path in grades.snapshot(2001).inputFiles())


def test_empty_snapshot_overwrites_partition_and_is_readable(spark, grades):
    grades.store_snapshot(make_df(spark, SCHEMA, []), 2001)
    assert collect_sorted_rows(grades.read()) == ROWS[:1]
    assert grades.snapshot(2001).count() == 0


def test_warehouse_path_is_not_treated_as_glob_pattern(spark, tmp_path):
    table = Warehouse(spark, f"file://{tmp_path}/my tables [1]/").open(GRADES_TABLE)
    table.overwrite(make_df(spark, SCHEMA, ROWS))
    assert collect_sorted_rows(table.read()) == ROWS


@pytest.mark.parametrize("year", [1990, 2000, 2003])
def test_incremental_load_requires_previous_snapshot(grades, year):
    with pytest.raises(LoadOrderError, match=f"no snapshot of {year - 1}"):
        grades.advance(year, lambda previous_df: previous_df)


def test_initial_load_starts_from_empty_snapshot_and_is_idempotent(spark, warehouse):
    table = warehouse.open(GRADES_TABLE)
    new_df = make_df(spark, SCHEMA, ROWS[:1])
    for _ in range(2):
        table.advance(2000, new_df.union)
    assert collect_sorted_rows(table.read()) == ROWS[:1]


@pytest.mark.parametrize(
    ("columns", "rows", "problem"),
    [
        (SCHEMA, [(2, "a", 2001), (2, "b", 2001)], "null or repeated key"),
        (SCHEMA, [(None, "a", 2001)], "null or repeated key"),
        (SCHEMA, [(2, "z", 2001)], "value outside"),
        ("k bigint, grade string, year int", [(2, "a", 2001)], "lack k int"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(
    spark, warehouse, grades, columns, rows, problem
):
    with pytest.raises(ConstraintError, match=problem):
        grades.overwrite(make_df(spark, columns, rows), progress=date(2002, 1, 1))
    reopened_table = warehouse.open(GRADES_TABLE)
    assert (collect_sorted_rows(reopened_table.read()), reopened_table.progress) == (
        ROWS,
        date(2001, 1, 1),
    )


def test_second_concurrent_writer_fails(spark, warehouse, grades):
    concurrent_writer = warehouse.open(GRADES_TABLE)
    grades.store_snapshot(make_df(spark, SCHEMA, [(7, "a")]), 2002)
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.store_snapshot(make_df(spark, SCHEMA, [(8, "b")]), 2003)
    assert warehouse.open(GRADES_TABLE).partitions() == [2000, 2001, 2002]


def test_previous_versions_stay_readable_and_are_listed_for_retention(spark, grades):
    first_load_path = str(Path(grades.paths()[0]).parent)
    grades.overwrite(
        make_df(spark, SCHEMA, [(9, "a", 2002)]), progress=date(2002, 1, 1)
    )
    assert collect_sorted_rows(grades.read_as_of(date(2001, 1, 1))) == ROWS
    assert grades.superseded_paths() == [first_load_path]
    with pytest.raises(LoadOrderError):
        grades.read_as_of(date(1999, 1, 1))


def test_append_requires_table_without_primary_key(spark, warehouse):
    log_table = warehouse.open(replace(GRADES_TABLE, name="log", key=()))
    df = make_df(spark, SCHEMA, ROWS)
    log_table.append(df)
    log_table.append(df)
    assert collect_sorted_rows(log_table.read([2000])) == ROWS[:1] * 2
    with pytest.raises(ValueError, match="upsert"):
        warehouse.open(GRADES_TABLE).append(df)


@pytest.mark.parametrize(("partition_by", "folders"), [("year", 2), (None, 1)])
def test_compaction_preserves_rows_and_progress(
    spark, warehouse, partition_by, folders
):
    log_table = warehouse.open(Table("log", SCHEMA, partition_by=partition_by))
    for batch_id, rows in enumerate([ROWS, ROWS[:1]]):
        log_table.append(make_df(spark, SCHEMA, rows), progress=batch_id)
    log_table.compact()
    assert (len(log_table.paths()), log_table.progress) == (folders, 1)
    assert collect_sorted_rows(log_table.read()) == [ROWS[0], *ROWS]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_nested_raw_tables_round_trip_across_file_formats(
    spark, odd_dir, tmp_path, file_format
):
    albums_df = read_raw(spark, odd_dir, "albums")
    albums_df.write.format(file_format).save(str(tmp_path / f"albums.{file_format}"))
    assert_same_rows(read_raw(spark, str(tmp_path), "albums", file_format), albums_df)


def test_open_finds_latest_commit_without_directory_listing(warehouse, monkeypatch):
    table = warehouse.open(GRADES_TABLE)
    monkeypatch.delattr(Folder, "names")
    for batch_id in range(20):
        table._commit({}, batch_id)
        assert warehouse.open(GRADES_TABLE).progress == batch_id


def test_draft_is_not_visible_until_committed(spark, warehouse, grades):
    draft = grades.draft(make_df(spark, SCHEMA, [(2, "a", 2001)]), [2001])
    assert collect_sorted_rows(warehouse.open(GRADES_TABLE).read()) == ROWS
    draft.commit()
    assert (
        collect_sorted_rows(warehouse.open(GRADES_TABLE).read())
        == collect_sorted_rows(draft.read())
        != ROWS
    )


def test_workspace_deletes_files_on_replace_and_exit(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    with scratch.Workspace() as workspace:
        original_df = workspace.store(spark.range(3))
        replacement_df = workspace.replace(original_df, original_df.limit(2))
        assert not get_data_dir(original_df).exists() and replacement_df.count() == 2
    assert not get_data_dir(replacement_df).exists()


def test_materialize_writes_to_checkpoint_folder(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_path = scratch.get_checkpoint_folder(spark).uri.removeprefix("file:")
    assert files and all(checkpoint_path in path for path in files)


def test_cluster_requires_shared_folder_config(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(TallyloomError, match="all executors share"):
        scratch.create_scratch_folder(spark)
