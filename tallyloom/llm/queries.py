"""Queries that run each operator on a full table, given a Spark session and a data directory.

Texts and lists are also reported as digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    decontamination,
    licenses,
    mixing,
    pii,
    quality,
    secret_scan,
    simhash,
    substrings,
    toxicity,
    urls,
)
from tallyloom.llm.columns import phrase, text_or_empty, split_words
from tallyloom.llm.spans import filter_spans_by_kind, format_spans
from tallyloom.llm.tables import is_held_out, read_table, read_training_labels
from tallyloom.sources.warehouse import Warehouse

URL_LIST = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license notices in each document."""
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from labeled pages.

    Pages are joined to labels on the document id at the end of the URL path. A page is a bad example
    if its document is toxic or low quality, or if the list blocks it.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality", "toxic")
    url_list = urls.create_url_list(spark, URL_LIST)
    path_doc_id = F.regexp_extract("path", r"/([0-9]+)(/|\.html)?$", 1).try_cast(
        "bigint"
    )
    is_bad = (
        (F.col("toxic") == 1)
        | (F.col("quality") == 0)
        | (F.col("verdict") == urls.BLOCK)
    )
    examples = urls.classify_urls(pages, url_list).join(
        labels, path_doc_id == F.col("doc_id")
    )
    rules = urls.mine_rules(examples.select("url", is_bad.alias("bad")))
    classified = urls.classify_urls(pages, url_list, rules)
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified.select("page_id", "host", "path", "rule", "verdict", mined_rule)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = toxicity.train_lexicon(docs, read_training_labels(spark, sf_dir))
    scored = docs.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        toxicity.toxicity_score("text", lexicon).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def secret_ledger_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect secrets in each document, using a new ledger that scans each distinct text once."""
    docs = read_table(spark, sf_dir, "documents")
    ledger = secret_scan.SecretLedger(Warehouse.scratch(spark))
    ledger.scan(docs)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return ledger.annotate(docs).select("doc_id", *_span_summary("secrets", base_kinds))


def personal_data_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document, such as email and IP addresses and phone and account numbers."""
    annotated = pii.detect_pii(read_table(spark, sf_dir, "documents"))
    base_kinds = [pii_type.name for pii_type in pii.BASE_PII_TYPES]
    return annotated.select("doc_id", *_span_summary("personal_data", base_kinds))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its character count."""
    return mixing.mix_with_temperature(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main quality metrics and the rules it fails."""
    evaluated = quality.apply_quality_rules(read_table(spark, sf_dir, "documents"))
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents and summarize the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    )
    normalized_text = phrase(split_words(text_or_empty("text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _span_summary(spans_column: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a digest of those kinds' spans, and all spans as a string."""
    return [
        *(
            F.size(filter_spans_by_kind(spans_column, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            format_spans(filter_spans_by_kind(spans_column, *base_kinds)), 256
        ).alias("base_sha256"),
        format_spans(spans_column).alias("spans"),
    ]
