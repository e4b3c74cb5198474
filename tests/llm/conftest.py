"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_sample_column, write_corpus_tables


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return read_sample_column(sample_dir, "documents", "text") + EDGE_CASE_TEXTS


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes a test corpus and returns its directory.

    Texts become documents with IDs starting at 0. Other tables are passed as keyword arguments.
    """

    def write_corpus(texts=(), **tables):
        return write_corpus_tables(tmp_path, {"documents": enumerate(texts), **tables})

    return write_corpus
