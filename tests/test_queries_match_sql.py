"""Test that every query with a SQL equivalent returns exactly the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.registry import QUERIES
from tests.support import SQL_STATEMENTS, assert_same_rows, run_sql

EMPTY_INPUT_ROW_COUNTS = {
    "album_length_regression": 1,
    "traffic_tables_resumable_run": 9,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, run concurrently since small jobs leave most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, data_fixture): pool.submit(
                run_query, name, request.getfixturevalue(data_fixture)
            )
            for name, data_fixture in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
