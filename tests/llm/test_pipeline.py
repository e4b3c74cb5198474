"""Test the pipeline end to end, and every operator and stage on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm import queries, sql
from tallyloom.llm.__main__ import main
from tallyloom.llm.tables import read_table
from tallyloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_words,
    write_corpus_tables,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
# Every name that an operator uses for an output or intermediate column.
CONFLICTING_COLUMN_NAMES = """
    at band blob block bucket copy count digest doc domain end fields fingerprint found hash
    held_out holder host id items kept key law match matched_url n_words path personal_data position
    rate removed rule score secrets shuffle_key size spans start symbol token verdict weight words
    _DOC
""".split()

LONG_TEXT = " ".join(f"the {word}" for word in generate_words(1, 100_000))
EDGE_CASE_DOCUMENTS = [
    *((doc_id, text, None, "a", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (10, LONG_TEXT, "en", "a", -1),
    (11, f"Before {LONG_TEXT}", "en", "b", 0),
    (12, "a repeated row", "en", None, 14),
    (12, "a repeated row", "en", None, 14),
    (None, "a row without an id"),
    (None, None),
]
DOCUMENT_COUNT = len(EDGE_CASE_DOCUMENTS)
# Reports keyed by id, or by id and text, deduplicate rows. Mixtures have a random row count (None).
EXPECTED_ROW_COUNTS = {
    queries.license_scan: DOCUMENT_COUNT - 2,
    queries.simhash_near_dedup: DOCUMENT_COUNT,
    queries.url_filter: 4,
    queries.toxicity_scores: DOCUMENT_COUNT,
    queries.secret_ledger_scan: DOCUMENT_COUNT,
    queries.personal_data_scan: DOCUMENT_COUNT,
    queries.source_mixture: None,
    queries.quality_rules: DOCUMENT_COUNT,
    queries.benchmark_contamination: DOCUMENT_COUNT - 1,
    queries.substring_dedup: DOCUMENT_COUNT,
    corpus_pipeline.drop_toxic: DOCUMENT_COUNT,
    corpus_pipeline.drop_near_duplicates: DOCUMENT_COUNT - 5,
    corpus_pipeline.drop_contaminated: DOCUMENT_COUNT - 2,
    corpus_pipeline.redact_secrets: DOCUMENT_COUNT,
    corpus_pipeline.mix_sources: None,
}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = {
        "documents": EDGE_CASE_DOCUMENTS,
        "labels": [
            (3, 1, 1),
            (4, 1, 0),
            (4, 1, 0),
            (10, None, 0),
            (12, 0, None),
            (None, 1, 1),
        ],
        "pages": [
            (1, None),
            (2, "http://a.b/3"),
            (2, "http://a.b/3"),
            (None, f"x://{LONG_TEXT}"),
        ],
        "benchmark": [
            (1, None),
            (2, "A repeated row."),
            (2, "A repeated row."),
            (None, ""),
        ],
    }
    for name, rows in tables.items():
        df = make_df(spark, SCHEMAS[name], rows).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x"))
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("no_rows"), {})


@pytest.fixture(scope="module")
def results(spark, awkward_dir, no_rows_dir):
    """Yield a future per job and dataset. Jobs run concurrently because small ones leave cores idle."""

    def run_job(job, data_dir):
        input_dfs = (
            [read_table(spark, data_dir, "documents")] if job in STAGES.values() else []
        )
        return job(spark, *input_dfs, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (job, data_dir): pool.submit(run_job, job, data_dir)
            for data_dir in (awkward_dir, no_rows_dir)
            for job in EXPECTED_ROW_COUNTS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    results, awkward_dir, job
):
    result = results[job, awkward_dir].result()
    assert (
        result.num_rows == EXPECTED_ROW_COUNTS[job]
        or EXPECTED_ROW_COUNTS[job] is None
        and result.num_rows
    )
    assert len(set(result.column_names)) == result.num_columns
    if job in list(STAGES.values())[:-1]:
        assert result.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMN_NAMES,
        ]
        assert {
            value
            for name in CONFLICTING_COLUMN_NAMES
            for value in result[name].to_pylist()
        } == {"x"}


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_empty_input_returns_no_rows(results, no_rows_dir, job):
    assert results[job, no_rows_dir].result().num_rows == 0


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
    ],
    ids=["benchmark_contamination", "substring_dedup"],
)
def test_query_matches_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )


def test_each_stage_drops_expected_rows_and_run_chains_stages(spark, corpus):
    clean_texts = [" ".join(generate_words(seed, 200)) for seed in range(40)]
    benchmark_item = " ".join(generate_words(99, 30))
    # The insult and the credential are synthetic test data.
    texts = [
        *clean_texts,
        "you stupid 1diot",
        clean_texts[0].upper(),
        f"{benchmark_item} x",
        "a token=abcdefghijkl b",
    ]
    data_dir = corpus(texts, benchmark=[(1, benchmark_item)])
    docs_df, dropped_ids_by_stage = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage[name] = [
            row.doc_id
            for row in docs_df.join(output_df, "doc_id", "left_anti").collect()
        ]
        docs_df = output_df
    assert list(dropped_ids_by_stage.values()) == [[40], [41], [42], []]
    assert collect_sorted_rows(docs_df["doc_id", "text"]) == [
        *enumerate(clean_texts),
        (43, "a [SECRET] b"),
    ]
    mixture = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        mixture == corpus_pipeline.mix_sources(spark, docs_df, data_dir).collect() != []
    )


def test_cli_runs_query(spark, corpus, tmp_path):
    # The email address is synthetic test data.
    main(["personal_data_scan", corpus(["ann@mail.test"]), str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first().spans == "email:0:13"
