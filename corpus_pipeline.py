"""Build a shuffled training mixture from raw documents in five stages.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, whatever the schema and even if they contain
nulls. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import decontamination, mixing, secret_scan, simhash, toxicity
from tallyloom.llm.tables import read_table, read_training_labels
from tallyloom.session import build_session
from tallyloom.sources.scratch import Workspace
from tallyloom.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train_lexicon(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Duplicate rows form a single cluster, as do null and empty texts.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for the redacted rows.

    No rows are dropped.
    """
    ledger = secret_scan.SecretLedger(Warehouse.scratch(spark))
    ledger.scan(docs)
    return ledger.redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null is treated as a source of its own.
    """
    return mixing.mix_with_temperature(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Intermediate results are written as Parquet to the shared checkpoint directory and read back by
    the next stage, so losing an executor only recomputes part of one stage. Each checkpoint is
    released once the next one has been written.
    """
    workspace, checkpoints = Workspace(), []
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.free(*checkpoints)
        checkpoints = [docs]
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the mixture, as Parquet files in order"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
