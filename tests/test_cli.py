"""Tests for the command-line interface."""

import inspect
import json
import shutil
from datetime import date
from functools import wraps

import pytest

from tallyloom import cli
from tallyloom.plans.hosts.sql import HOST_HITS_DAILY_LOAD
from tallyloom.plans.hosts.tables import HOST_ARRAYS
from tallyloom.registry import QUERIES
from tests.support import SQL_STATEMENTS, assert_same_rows, run_sql


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(QUERIES)


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_receives_all_required_arguments(
    spark, odd_dir, tmp_path, monkeypatch, capsys, name
):
    job, calls = cli.JOBS[name], []

    @wraps(job)
    def record_call(**kwargs):
        calls.append(inspect.signature(job).bind(**kwargs))

    monkeypatch.setitem(cli.JOBS, name, record_call)
    with pytest.raises(SystemExit):
        cli.main([name])
    required_options = (
        capsys.readouterr().err.rpartition("required: ")[2].strip().split(", ")
    )
    option_values = {
        "--input": odd_dir,
        "--warehouse": str(tmp_path),
        "--destination": str(tmp_path),
    }
    option_values["--report"] = "top_hosts_per_day"
    args = [
        f"{option}={option_values.get(option, '2023-01-31' if 'day' in option else 1978)}"
        for option in required_options
    ]
    assert cli.main([name, *args]) == 0
    assert len(calls) == 1


def test_incremental_load_continues_from_backfill(warehouse, odd_dir, capsys):
    path_args = ["--input", odd_dir, "--warehouse", warehouse.folder.uri]
    assert cli.main(["hits-backfill", *path_args, "--last-day", "2023-01-02"]) == 0
    assert cli.main(["hits-load", *path_args, "--day", "2023-01-03"]) == 0
    assert cli.main(["hits-load", *path_args, "--day", "2023-01-09"]) == 1
    assert "loaded through 2023-01-03" in capsys.readouterr().err
    assert_same_rows(
        warehouse.open(HOST_ARRAYS).read(), run_sql(odd_dir, HOST_HITS_DAILY_LOAD)
    )

    assert cli.main(["table", "status", HOST_ARRAYS.name, *path_args[2:]]) == 0
    status = json.loads(capsys.readouterr().out)
    assert status["progress"] == "2023-01-03"
    assert len(status["current"]) == len(status["superseded"]) == 1


def test_daily_load_reads_events_landed_by_stream(warehouse, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{odd_dir}/web_events.parquet", inbox)
    path_args = ["--input", odd_dir, "--warehouse", warehouse.folder.uri]
    assert cli.main(["stream", "event_landing", "--inbox", str(inbox), *path_args]) == 0
    assert (
        cli.main(["hits-load", *path_args, "--landed-events", "--day", "2023-01-10"])
        == 0
    )
    (row,) = warehouse.open(HOST_ARRAYS).read().collect()
    assert tuple(row) == ("a.test", date(2023, 1, 10), "host_activity", [200])


def test_query_writes_result_to_output_path(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "album_summaries", "--input", odd_dir, "--output", output_path]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(odd_dir, SQL_STATEMENTS["album_summaries"]),
    )


def test_history_rebuild_and_reports_run_without_raw_input(
    spark, warehouse, odd_dir, tmp_path
):
    warehouse_args = ["--warehouse", warehouse.folder.uri]
    for command in ("actors-backfill", "datelists-backfill", "hits-backfill"):
        assert cli.main([command, "--input", odd_dir, *warehouse_args]) == 0
    assert cli.main(["history-rebuild", *warehouse_args]) == 0
    for report, query in [
        ("actor_class_tenures", "actor_warehouse_tenure_report"),
        ("user_growth_accounting", "user_growth_accounting"),
        ("browser_audience_overlap", "browser_audience_overlap"),
        ("top_hosts_per_day", "top_hosts_per_day"),
    ]:
        output_path = str(tmp_path / report)
        assert (
            cli.main(
                ["report", "--report", report, *warehouse_args, "--output", output_path]
            )
            == 0
        )
        assert_same_rows(
            spark.read.parquet(output_path), run_sql(odd_dir, SQL_STATEMENTS[query])
        )
