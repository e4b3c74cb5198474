"""URL filtering with a host and path allow/block list, plus association rules for unlisted URLs.

FP-growth finds the URL token itemsets that are frequent among bad examples. Those with enough
support and confidence become rules (Liu, Hsu and Ma, "Integrating classification and association
rule mining", 1998). The list and rules are DataFrames, so neither has to fit on one machine.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    ascii_lower,
    bind_once,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

# Class label item for bad examples. Every token contains a colon, so none can collide with it.
_BAD_LABEL = "bad"


def create_url_list(
    spark: SparkSession, entries: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create an allow/block list from ``(verdict, host, path)`` tuples."""
    return spark.createDataFrame(
        list(entries), "verdict string, host string, path string"
    )


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Both are empty without ``://``."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct words of a URL's host, path and query, prefixed with the part name."""
    query = F.regexp_extract(text_or_empty(url), r"://[^?#]*+\??([^#]*)", 1)

    def tokenize_part(name: str, part: Column) -> Column:
        words = split_words(F.lower(part), r"\P{L}")
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    parts = {"host": extract_host(url), "path": extract_path(url), "query": query}
    return F.array_distinct(
        F.concat(*(tokenize_part(name, part) for name, part in parts.items()))
    )


def mine_rules(
    examples_df: DataFrame,
    min_confidence: float = 0.9,
    min_support: float = 0.0005,
    min_examples: int = 10,
    basket_size: int = 10,
) -> DataFrame:
    """Mine blocking rules from labelled examples with ``url`` and ``bad`` columns.

    A rule is a sorted array of ``tokens``. Its ``support`` is the fraction of examples that contain
    those tokens and are bad; there must also be at least ``min_examples`` of them. Its
    ``confidence`` is the fraction of matching examples that are bad. Rules that are supersets of
    another rule are pruned.

    FP-growth enumerates every frequent itemset, and n co-occurring tokens produce 2^n of them. It
    therefore runs only on examples with up to ``basket_size`` frequent tokens, and longer examples
    are mined level by level. Candidates from both are counted over all examples, so ``basket_size``
    affects only performance. Examples are deduplicated, and those with a null URL or label are
    dropped. Empty input produces no rules.
    """
    is_confident = F.col("n_bad") / F.col("n") >= min_confidence
    with Workspace() as workspace:
        labelled_df = workspace.store(
            examples_df.select("url", "bad").dropna().distinct()
        )
        n_examples = max(labelled_df.count(), 1)
        min_count = math.ceil(max(min_support * n_examples, min_examples, 1))
        baskets_df = workspace.store(_build_baskets(labelled_df, min_count))
        # A rule matching no long bad basket is at least as frequent and confident among short ones.
        is_long = F.size("items") > basket_size
        candidates_df = workspace.store(
            _run_fp_growth(baskets_df.filter(~is_long), min_count, min_confidence)
        )
        long_bad_df = baskets_df.filter(is_long & F.col("bad")).select("items")
        levels = _iter_frequent_itemsets(
            baskets_df, long_bad_df, min_count, is_confident, workspace
        )
        counts_df = reduce(
            DataFrame.unionByName, levels, _count_support(baskets_df, candidates_df)
        )
        rules_df = workspace.store(counts_df.filter(is_confident).distinct())
        subsets_df = _match_mined_rules(
            rules_df.select("tokens"), F.col("tokens"), rules_df.select("tokens")
        )
        redundant_df = subsets_df.filter(F.col("mined.tokens") != F.col("tokens"))
        return materialize(
            rules_df.join(redundant_df, "tokens", "left_anti").select(
                "tokens",
                (F.col("n_bad") / n_examples).alias("support"),
                (F.col("n_bad") / F.col("n")).alias("confidence"),
            )
        )


def classify_urls(
    pages_df: DataFrame,
    url_list_df: DataFrame,
    rules_df: DataFrame | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns to each page.

    An entry from :func:`create_url_list` matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match wins; ties prefer the longer host, then a block.
    ``rule`` is that entry's host and path. A URL with no matching entry is blocked if it contains
    all tokens of a rule in ``rules_df``, and allowed otherwise. ``mined_rule`` holds the tokens of
    the matching rule with the highest confidence.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows
    are preserved. Other columns pass through unchanged, including nulls, unless an output column
    has the same name.
    """
    urls_df = materialize(
        pages_df.select(text_or_empty(url_column).alias("url")).distinct()
    )
    matches_df = _match_url_list(urls_df, url_list_df)
    if rules_df is not None:
        ranked_rules_df = rules_df.select("confidence", "support", "tokens")
        rule_matches_df = _match_mined_rules(
            urls_df, tokenize_url("url"), ranked_rules_df
        )
        matches_df = matches_df.unionByName(rule_matches_df, allowMissingColumns=True)
    mined_rule = (
        F.lit(None).cast("array<string>")
        if rules_df is None
        else F.max("mined")["tokens"]
    )
    join_key = unique_column_name(pages_df, "matched_url")
    match_column = unique_column_name(pages_df, "match")
    best_match_df = matches_df.groupBy(F.col("url").alias(join_key)).agg(
        F.struct(F.max("entry").alias("entry"), mined_rule.alias("mined")).alias(
            match_column
        )
    )
    entry = F.col(match_column)["entry"]
    mined_rule = F.col(match_column)["mined"]
    verdict = F.coalesce(
        entry["verdict"], F.when(mined_rule.isNull(), ALLOW).otherwise(BLOCK)
    )
    classification = F.struct(
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
        entry["rule"].alias("rule"),
        mined_rule.alias("mined_rule"),
        verdict.alias("verdict"),
    )
    joined_df = pages_df.join(
        materialize(best_match_df), text_or_empty(url_column) == F.col(join_key), "left"
    )
    return with_struct_fields(joined_df, classification).drop(join_key, match_column)


def _build_baskets(labelled_df: DataFrame, min_count: int) -> DataFrame:
    """Return each example's ``bad`` label and ``items``, its tokens frequent in bad examples."""
    tokens_df = labelled_df.select(
        "url", "bad", F.explode(tokenize_url("url")).alias("token")
    )
    frequent_df = (
        tokens_df.filter("bad")
        .groupBy("token")
        .count()
        .filter(F.col("count") >= min_count)
    )
    return (
        join_lookup(tokens_df, frequent_df, ["token"])
        .groupBy("url", "bad")
        .agg(F.sort_array(F.collect_list("token")).alias("items"))
        .drop("url")
    )


def _run_fp_growth(
    baskets_df: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Return the ``tokens`` of all rules that meet the thresholds within the given baskets."""
    labelled_items = F.when(
        F.col("bad"), F.array_append("items", _BAD_LABEL)
    ).otherwise(F.col("items"))
    fp_growth = FPGrowth(
        # Subtract 0.5 so that rounding cannot raise the required count.
        minSupport=(min_count - 0.5) / max(baskets_df.count(), min_count),
        minConfidence=min_confidence,
        numPartitions=int(
            baskets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    return (
        fp_growth.fit(baskets_df.select(labelled_items.alias("items")))
        .associationRules.filter(F.col("consequent") == F.array(F.lit(_BAD_LABEL)))
        .select(F.sort_array("antecedent").alias("tokens"))
    )


def _iter_frequent_itemsets(
    baskets_df: DataFrame,
    long_bad_df: DataFrame,
    min_count: int,
    is_confident: Column,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of the long bad baskets, one DataFrame per itemset size.

    An itemset is not extended if it is already a rule, or if it matches the same examples with one
    token removed: any rule derived from it would be pruned. The search therefore stops at pairs
    for tokens that always co-occur.
    """
    if long_bad_df.isEmpty():
        return
    long_bad_df = workspace.store(long_bad_df.distinct())
    tokens_df = long_bad_df.select(F.explode("items").alias("token")).distinct()
    counts_df = _count_support(
        baskets_df, tokens_df.select(F.array("token").alias("tokens"))
    )
    while not (
        level_df := workspace.store(counts_df.filter(F.col("n_bad") >= min_count))
    ).isEmpty():
        yield level_df
        candidates_df = workspace.store(
            _match_mined_rules(
                long_bad_df, F.col("items"), level_df.filter(~is_confident)
            )
            .select(
                "mined",
                F.explode(F.array_except("items", "mined.tokens")).alias("token"),
            )
            .distinct()
            .groupBy(
                F.sort_array(F.array_append("mined.tokens", F.col("token"))).alias(
                    "tokens"
                )
            )
            .agg(F.count("*").alias("parents"), F.min("mined.n").alias("fewest"))
            .filter(F.col("parents") == F.size("tokens"))
        )
        counts_df = (
            _count_support(baskets_df, candidates_df)
            .filter("n < fewest")
            .select(*level_df.columns)
        )


def _count_support(baskets_df: DataFrame, itemsets_df: DataFrame) -> DataFrame:
    """Count the baskets (``n``) and bad baskets (``n_bad``) that contain each itemset."""
    basket_counts_df = baskets_df.groupBy("items").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad")
    )
    return (
        _match_mined_rules(basket_counts_df, F.col("items"), itemsets_df)
        .groupBy("mined")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("n_bad"))
        .select("mined.*", "n", "n_bad")
    )


def _match_url_list(urls_df: DataFrame, url_list_df: DataFrame) -> DataFrame:
    """Join each ``url`` to every matching ``entry``. The maximum entry takes precedence."""
    domain = ascii_lower(F.col("host"))
    prefix = text_or_empty("path")
    rule = F.concat(domain, prefix)
    entries_df = materialize(
        url_list_df.dropna(subset=["host", "verdict"]).select(
            domain.alias("domain"),
            prefix.alias("prefix"),
            F.struct(
                F.length(rule).alias("length"),
                F.length(domain).alias("host_length"),
                "verdict",
                rule.alias("rule"),
            ).alias("entry"),
        )
    )
    max_labels = entries_df.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = bind_once(
        extract_host("url"),
        lambda host: F.array(
            *(F.substring_index(host, ".", -1 - n) for n in range(max_labels))
        ),
    )
    return (
        urls_df.withColumn("domain", F.explode(F.array_distinct(host_suffixes)))
        .join(entries_df, "domain")
        .filter(extract_path("url").startswith(F.col("prefix")))
        .select("url", "entry")
    )


def _match_mined_rules(
    df: DataFrame, row_tokens: Column, rules_df: DataFrame
) -> DataFrame:
    """Join each row to every ``mined`` rule whose ``tokens`` it contains, via an inverted index.

    Each rule is indexed by its token that appears in the fewest rules. Its remaining tokens are
    checked after the join.
    """
    postings_df = rules_df.select(
        F.explode("tokens").alias("token"), F.struct(*rules_df.columns).alias("mined")
    )
    index_df = (
        join_lookup(postings_df, postings_df.groupBy("token").count(), ["token"])
        .groupBy("mined")
        .agg(F.min(F.struct("count", "token"))["token"].alias("token"))
    )
    return (
        df.withColumn("own", row_tokens)
        .withColumn("token", F.explode_outer("own"))
        .join(materialize(index_df), "token")
        .filter(F.size(F.array_except("mined.tokens", "own")) == 0)
        .select(*df.columns, "mined")
    )
