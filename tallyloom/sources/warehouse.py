"""Warehouse tables with atomic writes.

Spark writes each load to a new directory. A small commit file then lists the directories that make
up the table::

    actors/load=000001-5f0c.../current_year=1977/part-....parquet
    actors/load=000002-91ab.../current_year=1978/part-....parquet
    actors/_commits/000002.json

Readers use the latest commit, so they never see a partial or rejected load, and a job can safely
read the rows it is replacing. Files are never overwritten in place or deleted.
"""

import json
import logging
import reprlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from dataclasses import replace as with_changes
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.errors import ConcurrentWriteError, ConstraintError, LoadOrderError
from tallyloom.functions.periods import Period, shift_period
from tallyloom.operators.constraints import (
    constraint_errors,
    enforce_domain,
    enforce_key,
)
from tallyloom.operators.merge import ACTION_COLUMN, upsert
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import create_scratch_folder

# Compact a partition once appends or amendments have spread it over more directories than this.
MAX_FOLDERS = 32

_WRITTEN_IN = "written_in"
_WHOLE_TABLE = ""
_PARSERS = {"int": int, "date": date.fromisoformat, "string": str}

Partition = Period | str

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table definition. Every write is validated against it.

    Attributes:
        name: The table's directory name within the warehouse.
        columns: The schema as a DDL string.
        key: The primary key columns, which must be non-null and unique in combination.
        domains: The allowed non-null values for each categorical column.
        partition_by: The partition column. Partitions can be read or replaced independently.
        amend_by: The key columns that :meth:`StoredTable.amend` uses to match rows to replace.
        file_format, options: The Spark data source format and options for reads and writes.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    partition_by: str | None = None
    amend_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _Commit:
    number: int
    progress: int | str | None = None
    folders: Mapping[str, list[str]] = field(default_factory=dict)


class Warehouse:
    """A root directory containing stored tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark).uri)

    def open(self, table: Table) -> "StoredTable":
        """Open a table at its latest commit. A table that has never been written is empty."""
        return StoredTable(table, self.folder / table.name)


@dataclass(frozen=True)
class StagedWrite:
    """A load that has been written and validated but is not yet visible to readers."""

    _table: "StoredTable"
    _folders: Mapping[str, list[str]]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table as it will be after this write is committed."""
        return self._table._current(self._folders, partitions)

    def commit(self, progress: Period | None = None) -> None:
        """Commit the staged write, making it visible to readers."""
        self._table._commit(self._folders, progress)


class StoredTable:
    """A table as of the time it was opened, plus any writes made through this instance.

    A write can record its ``progress``: the last day, year or batch loaded into the table. Data
    and progress are committed atomically, which makes jobs resumable.
    """

    def __init__(self, table: Table, folder: Folder) -> None:
        self.table = table
        self.folder = folder
        self._schema = StructType.fromDDL(table.columns)
        self._head = self._read_commit(self._count_commits())

    @property
    def progress(self) -> Period | None:
        """The last period or batch loaded, or None if no write has recorded one."""
        raw_progress = self._head.progress
        return (
            date.fromisoformat(raw_progress)
            if isinstance(raw_progress, str)
            else raw_progress
        )

    def partitions(self) -> list[Partition]:
        """Return the sorted partition values, including those of empty partitions."""
        column = self.table.partition_by
        parse = (
            _PARSERS[self._schema[column].dataType.simpleString()] if column else int
        )
        return sorted(
            parse(value) for value in self._head.folders if value != _WHOLE_TABLE
        )

    def paths(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [folder.uri for folder in self._folders(self._head.folders, partitions)]

    def superseded_paths(self) -> list[str]:
        """Return the load directories with no current rows, for use by a retention policy."""
        active_loads = {
            path.partition("/")[0]
            for paths in self._head.folders.values()
            for path in paths
        }
        next_load_prefix = f"load={self._head.number + 1:06d}"
        loads = [
            name for name in self.folder.names() if "load=" <= name < next_load_prefix
        ]
        return [(self.folder / name).uri for name in loads if name not in active_loads]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current rows, listing and scanning only the files of the given partitions."""
        return self._current(self._head.folders, partitions)

    def read_narrowed(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows that pass ``prefilter``, a filter on the ``amend_by`` columns.

        The filter is applied at the scan, so only matching rows are shuffled to find the latest
        version.
        """
        return self._current(self._head.folders, None, prefilter)

    def read_unresolved(self) -> DataFrame:
        """Read all rows in the current files, including those superseded by amendments."""
        return self._scan(self._folders(self._head.folders, None), self._schema)

    def read_as_of(self, progress: Period) -> DataFrame:
        """Read the table as of the latest commit with the given ``progress``."""
        for commit in map(self._read_commit, range(self._head.number, 0, -1)):
            if str(commit.progress) == str(progress):
                return self._current(commit.folders, None)
        raise LoadOrderError(f"{self.table.name} was never stored as of {progress}")

    def snapshot(self, period: Period) -> DataFrame:
        """Read one snapshot of a period-partitioned table. The partition must exist."""
        if str(period) not in self._head.folders:
            raise LoadOrderError(
                f"{self.table.name} has no snapshot of {period}; load that first"
            )
        return self.read([period])

    def latest_snapshot(self) -> DataFrame:
        """Read the latest snapshot of a period-partitioned table, or no rows if there is none."""
        return self.read(self.partitions()[-1:])

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        return rows.agg(F.collect_set(self.table.partition_by)).first()[0]

    def draft(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] | None = None,
        keys_checked: bool = False,
    ) -> StagedWrite:
        """Stage an overwrite of the whole table, or of ``partitions`` plus any present in ``rows``.

        Set ``keys_checked`` if the upstream operator already guarantees unique keys. This skips
        the extra sort needed to validate them.
        """
        new_folders = self._write(rows, self._schema, keys_checked)
        if partitions is None:
            return StagedWrite(self, new_folders)
        cleared_partitions = {str(value): [] for value in partitions}
        return StagedWrite(
            self, {**self._head.folders, **cleared_partitions, **new_folders}
        )

    def overwrite(self, rows: DataFrame, progress: Period | None = None) -> None:
        """Overwrite the whole table."""
        self.draft(rows).commit(progress)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        progress: Period | None = None,
    ) -> None:
        """Overwrite ``partitions``, even if that empties them, plus any present in ``rows``."""
        self.draft(rows, partitions).commit(progress)

    def store_snapshot(self, rows: DataFrame, period: Period) -> None:
        """Set the partition column to ``period`` and overwrite that partition with ``rows``."""
        self.replace_partitions(
            rows.withColumn(self.table.partition_by, F.lit(period)), [period]
        )

    def advance(
        self,
        period: Period,
        step: Callable[[DataFrame], DataFrame],
        keys_checked: bool = False,
    ) -> None:
        """Build and store the snapshot for ``period`` by applying ``step`` to the previous one.

        Only a table that has never been written starts from an empty snapshot. That snapshot is
        recorded too, so the initial load can be rerun, whereas the first snapshot of a backfill
        cannot be truncated by rebuilding it from empty input.
        """
        previous_period = shift_period(period, -1)
        seed_partitions = [] if self._head.folders else [previous_period]
        rows = step(
            self.read([]) if seed_partitions else self.snapshot(previous_period)
        )
        snapshot_df = rows.withColumn(self.table.partition_by, F.lit(period))
        self.draft(snapshot_df, [*seed_partitions, period], keys_checked).commit()

    def append(self, rows: DataFrame, progress: Period | None = None) -> None:
        """Append rows. Only supported for tables without a primary key."""
        if self.table.key:
            raise ValueError(
                f"appending could repeat a key of {self.table.name}; upsert instead"
            )
        self._add(rows, progress)

    def amend(self, rows: DataFrame, progress: Period | None = None) -> None:
        """Replace the stored rows that match ``rows`` on the table's ``amend_by`` columns.

        This is merge-on-read: only the new rows are written, and readers select the latest version
        until compaction removes the older ones.
        """
        if not self.table.amend_by:
            raise ValueError(
                f"{self.table.name} does not say by which columns it is amended"
            )
        self._add(rows, progress)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite the partitions that span more than ``max_folders`` directories."""
        folders = self._head.folders
        fragmented = [
            value for value, paths in folders.items() if len(paths) > max_folders
        ]
        if fragmented:
            self.replace_partitions(self.read(fragmented), fragmented)

    def upsert(self, rows: DataFrame, **on_conflict: Sequence[str] | bool) -> DataFrame:
        """Upsert rows by key, using the options of :func:`tallyloom.operators.merge.upsert`.

        Returns the stored result with the ``action`` taken on each row. The action is written to
        this load's files but is not part of the table schema.
        """
        merged_df = upsert(self.read(), rows, self.table.key, **on_conflict)
        audit_schema = StructType(list(self._schema)).add(ACTION_COLUMN, "string")
        self._commit(self._write(merged_df, audit_schema, keys_checked=True), None)
        return self._scan(self._folders(self._head.folders, None), audit_schema)

    def _add(self, rows: DataFrame, progress: Period | None) -> None:
        folders = dict(self._head.folders)
        for value, new_paths in self._write(rows, self._schema).items():
            folders[value] = folders.get(value, []) + new_paths
        self._commit(folders, progress)
        self.compact(MAX_FOLDERS)

    def _folders(
        self, manifest: Mapping[str, list[str]], partitions: Iterable[Partition] | None
    ) -> list[Folder]:
        values = manifest if partitions is None else sorted({*map(str, partitions)})
        return [
            self.folder / path for value in values for path in manifest.get(value, [])
        ]

    def _current(
        self,
        manifest: Mapping[str, list[str]],
        partitions: Iterable[Partition] | None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        folders = self._folders(manifest, partitions)
        if not self.table.amend_by or len(folders) < 2:
            return prefilter(self._scan(folders, self._schema))
        latest_commit = F.max(_WRITTEN_IN).over(
            Window.partitionBy(*self.table.amend_by)
        )
        rows = self._scan(
            folders, StructType(list(self._schema)).add(_WRITTEN_IN, "integer")
        )
        flagged_df = prefilter(rows).withColumn(
            _WRITTEN_IN, F.col(_WRITTEN_IN) == latest_commit
        )
        return flagged_df.filter(_WRITTEN_IN).drop(_WRITTEN_IN)

    def _scan(self, folders: list[Folder], schema: StructType) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return spark.range(1).select(*null_columns).limit(0)
        reader = spark.read.format(self.table.file_format).schema(schema)
        reader = reader.options(basePath=self.folder.uri, **self.table.options)
        return reader.load([folder.pattern for folder in folders]).select(*schema.names)

    def _checked(
        self, rows: DataFrame, schema: StructType, keys_checked: bool
    ) -> DataFrame:
        expected_dtypes = [
            (column.name, column.dataType.simpleString()) for column in schema
        ]
        if missing := [
            " ".join(column) for column in expected_dtypes if column not in rows.dtypes
        ]:
            raise ConstraintError(
                f"{self.table.name}: the rows lack {', '.join(missing)}"
            )
        rows = rows.select(*schema.names)
        if self.table.key and not keys_checked:
            # Put the partition column first so the writer can reuse the sort from the key check.
            key = sorted(
                self.table.key, key=lambda name: name != self.table.partition_by
            )
            rows = enforce_key(rows, key)
        for column, allowed_values in self.table.domains.items():
            rows = enforce_domain(rows, column, allowed_values)
        return rows

    def _write(
        self, rows: DataFrame, schema: StructType, keys_checked: bool = False
    ) -> dict[str, list[str]]:
        """Write a new load directory and return its subdirectories keyed by partition value."""
        rows = self._checked(rows, schema, keys_checked)
        partition_column = self.table.partition_by
        if self.table.amend_by:
            rows = rows.withColumn(_WRITTEN_IN, F.lit(self._head.number + 1))
        if partition_column and not self.table.key:
            # Coalesce small partitions into few files and split skewed ones across several tasks.
            rows = rows.hint("rebalance", partition_column)
        load_dir = f"load={self._head.number + 1:06d}-{uuid4().hex}"
        writer = rows.write.format(self.table.file_format).options(**self.table.options)
        with constraint_errors(self.table.name):
            writer.save((self.folder / load_dir).uri, partitionBy=partition_column)
        if partition_column is None:
            return {_WHOLE_TABLE: [load_dir]}
        partition_dirs = [
            name
            for name in (self.folder / load_dir).names()
            if name.startswith(f"{partition_column}=")
        ]
        return {
            unquote(name.partition("=")[2]): [f"{load_dir}/{name}"]
            for name in partition_dirs
        }

    def _commit(
        self, folders: Mapping[str, list[str]], progress: Period | None
    ) -> None:
        commit = with_changes(self._head, number=self._head.number + 1, folders=folders)
        if progress is not None:
            raw_progress = (
                progress.isoformat() if isinstance(progress, date) else progress
            )
            commit = with_changes(commit, progress=raw_progress)
        commit_json = json.dumps(asdict(commit), indent=1)
        if not (self.folder / "_commits").create_text(
            f"{commit.number:06d}.json", commit_json
        ):
            raise ConcurrentWriteError(
                f"{self.table.name} changed during this load; run it again"
            )
        changed = [
            value
            for value in folders
            if folders[value] != self._head.folders.get(value)
        ]
        logger.info(
            "%s: commit %d wrote %s, progress %s",
            self.table.name,
            commit.number,
            reprlib.repr(changed) if self.table.partition_by else "the table",
            commit.progress,
        )
        self._head = commit

    def _count_commits(self) -> int:
        """Find the last commit number by exponential search, relying on gapless numbering."""

        def is_missing(number: int) -> bool:
            return not (self.folder / "_commits" / f"{number:06d}.json").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _read_commit(self, number: int) -> _Commit:
        if number == 0:
            return _Commit(0)
        metadata = json.loads(
            (self.folder / "_commits").read_text(f"{number:06d}.json")
        )
        return _Commit(number, metadata["progress"], metadata["folders"])
