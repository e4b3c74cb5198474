"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.errors import ConstraintError
from tallyloom.operators.constraints import constraint_errors
from tallyloom.plans import quality
from tallyloom.plans.actors import sql as actors_sql
from tallyloom.plans.albums import sql as albums_sql
from tallyloom.plans.events import sql as events_sql
from tallyloom.plans.hosts import sql as hosts_sql
from tallyloom.plans.users import sql as users_sql
from tallyloom.registry import QUERIES
from tallyloom.sources.raw import SCHEMAS
from tallyloom.streaming import sql as streaming_sql

_SQL_MODULES = (
    actors_sql,
    users_sql,
    hosts_sql,
    events_sql,
    albums_sql,
    quality,
    streaming_sql,
)

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
}


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema. Missing trailing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples; ``schema`` is a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_raw_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all raw tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _nulls_last_sort_key(value):
    if isinstance(value, list | tuple):
        return (0, [_nulls_last_sort_key(element) for element in value])
    if isinstance(value, float):
        return (0, float(f"{value:.8g}"))
    return (1, 0) if value is None else (0, value)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples with nulls last; structs are also converted to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=_nulls_last_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def _get_schema_string(result: DataFrame | pa.Table) -> str:
    if isinstance(result, DataFrame):
        return result.schema.simpleString()
    return from_arrow_schema(result.schema, prefer_timestamp_ntz=True).simpleString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    assert _get_schema_string(actual) == _get_schema_string(
        expected
    ), f"{_get_schema_string(actual)} is not {_get_schema_string(expected)}"
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual_rows) == len(expected_rows), "one result has more rows"


def assert_constraint_violation(df: DataFrame, message_pattern: str) -> None:
    """Assert that collecting ``df`` raises a ConstraintError matching ``message_pattern``."""
    with pytest.raises(ConstraintError, match=message_pattern), constraint_errors(
        "rows"
    ):
        df.collect()
