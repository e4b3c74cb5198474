"""CSV exports written to fixed paths, in a format that other tools can read back unchanged."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.joins import join_lookup
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import Workspace

# UTF-8 with a header, minimal quoting, embedded quotes doubled and surrounding whitespace kept.
# Lines end in LF: with CRLF, Spark's writer would also rewrite the line breaks inside values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

EXPORT = "export"
RECORDS_PER_FILE = 1_000_000


class CsvExports:
    """Exports of one schema in a folder, each at ``<folder>/<name>.csv/part-00000.csv`` onwards.

    Characters of a name that some file system might not take are percent-encoded, once. A name too
    long for one path segment goes on in the next, and all segments but its last end in ``+``.
    """

    def __init__(self, folder: Folder, schema_ddl: str) -> None:
        self.folder = folder
        self._schema = StructType.fromDDL(schema_ddl)

    def publish(self, names: DataFrame, records: DataFrame) -> None:
        """Overwrite each ``export`` in ``names`` with its ``records``, even if there are none.

        Executors write the part files and replace each one atomically. No files are deleted: stale
        parts are overwritten with header-only files. Other exports are left untouched, and an
        interrupted run is safe to retry.
        """
        csv_line = F.to_csv(F.struct(*self._schema.names), CSV_OPTIONS).alias("line")
        num_parts = F.greatest(
            F.ceil(F.count("line") / RECORDS_PER_FILE), F.lit(1)
        ).alias("parts")
        self.folder.create()
        with Workspace() as workspace:
            placeholders = names.select(EXPORT, F.lit(None))
            lines = workspace.store(
                records.select(EXPORT, csv_line).union(placeholders)
            )
            part_counts = lines.groupBy(EXPORT).agg(num_parts)
            lines_with_counts = join_lookup(lines.dropna(), part_counts, [EXPORT])
            all_parts = part_counts.withColumn(
                "part", F.explode(F.sequence(F.lit(0), part_counts.parts - 1))
            )
            (
                lines_with_counts.withColumn(
                    "part", F.pmod(F.xxhash64("line"), F.col("parts"))
                )
                .unionByName(all_parts, allowMissingColumns=True)
                .repartition(EXPORT, "part")
                .sortWithinPartitions(EXPORT, "part", "line")
                .select(EXPORT, "part", "parts", "line")
                .mapInArrow(
                    _make_partition_writer(
                        self.folder.qualified_uri, self._schema.names
                    ),
                    "unused int",
                )
                .write.save(format="noop", mode="append")
            )

    def read(self) -> DataFrame:
        """Read all published records with their ``export`` name. Empty strings are read as null."""
        reader = self.folder.spark.read.options(recursiveFileLookup=True, **CSV_OPTIONS)
        subpath_regex = (
            rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self.folder.depth}}}/(.*)/[^/]*$"
        )
        encoded_name = F.replace(
            F.regexp_extract("_metadata.file_path", subpath_regex, 1), F.lit("+/")
        )
        # Decode twice: the name is percent-encoded in the path, and the path again in the file URI.
        name = F.regexp_replace(
            F.url_decode(F.url_decode(encoded_name)), r"\.csv\z", ""
        )
        return (
            reader.schema(self._schema)
            .csv(self.folder.pattern)
            .select(name.alias(EXPORT), "*")
        )


def _make_partition_writer(uri: str, header: list[str]):
    """Return a ``mapInArrow`` function that writes a partition of sorted lines to part files.

    The function and its helpers are nested so that they are pickled by value for the executors.
    """

    def encode_export_path(name: str) -> str:
        segments = re.findall("(?:%..|[^%]){1,80}", quote(name, safe=" !&'(),"))
        path = f"{'+/'.join(segments)}.csv"
        # Escape a leading dot or underscore, since readers treat such folders as hidden.
        return re.sub("(?<![^/])[._]", lambda match: f"%{ord(match[0]):X}", path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def write_part_file(folder: str, part: int, lines: Iterable[str]) -> None:
            temp_path = f"{folder}/.{uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
                stream.write(f"{','.join(header)}\n".encode())
                stream.writelines(f"{line}\n".encode() for line in lines)
            filesystem.move(temp_path, f"{folder}/part-{part:05d}.csv")

        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (name, part, num_parts), part_rows in groupby(
            rows, key=lambda row: row[:3]
        ):
            folder = f"{root.rstrip('/')}/{encode_export_path(name)}"
            filesystem.create_dir(folder)
            write_part_file(
                folder, part, (line for *_, line in part_rows if line is not None)
            )
            while (
                part == 0
                and filesystem.get_file_info(
                    f"{folder}/part-{num_parts:05d}.csv"
                ).is_file
            ):
                write_part_file(folder, num_parts, [])
                num_parts += 1
        return iter(())

    return write_partition
