"""Synthetic texts and table helpers for the corpus operator tests."""

import hashlib
import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
# Null and blank texts, plus separators, casing and Unicode code points that are easy to mishandle.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "Two WORDS"]
EDGE_CASE_TEXTS += ["É\u00a0é İ\x1cx 😀 a\x00b \u2028 ß\x85k"]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words from a vocabulary large enough to make duplicates unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(n_words)]


def generate_random_texts(
    seed: int, tokens: list[str], n_texts: int, max_tokens: int, separator: str = ""
) -> list[str]:
    """Generate random texts from a small set of tokens, so near matches and ties are common."""
    rng = random.Random(seed)
    return [
        separator.join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(n_texts)
    ]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[tuple]) -> str:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return ",".join(":".join(map(str, span)) for span in spans)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame from texts, with IDs starting at 0."""
    return make_df(spark, SCHEMAS["documents"], enumerate(texts)).repartition(3)


def write_corpus_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_sample_column(sample_dir: str, table: str, column: str) -> list:
    """Read one column of a sample table as a list."""
    return pq.read_table(f"{sample_dir}/{table}.parquet")[column].to_pylist()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
