"""Run a corpus query on a directory of tables: ``python -m tallyloom.llm NAME TABLES [OUTPUT]``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyloom.llm import queries
from tallyloom.session import build_session

QUERIES = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write the result as Parquet, or preview it if no output path is given."""
    parser = ArgumentParser(prog="tallyloom.llm")
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "tables", help="folder with documents, labels, benchmark and pages"
    )
    parser.add_argument(
        "output", nargs="?", help="new folder for the result; else it is previewed"
    )
    options = parser.parse_args(argv)
    result = QUERIES[options.name](
        build_session(f"tallyloom {options.name}"), options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
