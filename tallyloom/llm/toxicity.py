"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import inclusive_range
from tallyloom.llm.columns import document_key, text_or_empty
from tallyloom.llm.lexicon import (
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    normalize_and_tokenize,
)
from tallyloom.sources.scratch import Workspace

TOXICITY_THRESHOLD = 0.5

# A candidate term must be overrepresented in toxic texts by at least this many standard deviations.
_MIN_Z_SCORE = 3
# Stem length bounds, and the minimum number of distinct words in toxic texts a stem must prefix.
_SHORTEST_STEM = 4
_LONGEST_STEM = 12
_STEM_FORMS = 3
# Regularization strengths: L1 towards zero, and L2 towards the initial weights.
_SPARSITY, _LOYALTY = 0.02, 0.01
_STEPS, _STEP_SIZE = 300, 2.0


def toxicity_score(text: Column | str, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Return the probability that a text is toxic. Null and empty texts use only the bias."""
    matcher = LexiconMatcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias

    def compute_log_odds(content: str) -> float:
        hits = matcher.strengths(content).items()
        return bias + sum(
            weights[term_index] * strength for term_index, strength in hits
        )

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                np.array([compute_log_odds(value.as_py()) for value in texts], float)
            )
        )

    return toxicity(text_or_empty(text))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged.

    Each row is scored independently on its text alone, so duplicate rows are all kept or all
    dropped, and other columns may contain anything. No shuffle is needed.
    """
    return docs.filter(toxicity_score(text_column, lexicon) < threshold)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = DEFAULT_LEXICON,
    max_examples: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Extend ``base_lexicon`` with terms that predict the ``toxic`` label, and refit its weights.

    A term is a word, or a stem shared by several words. A stem pools the counts of word forms that
    are individually too rare to be significant, and also matches forms not seen in training.

    Training uses at most ``max_examples`` distinct labelled texts, sampled by hash. Spark counts
    their words and matches the candidate terms. Only those hits are collected to the driver, to fit
    a class-balanced logistic regression with non-negative weights. The fit shrinks the weights of
    terms that merely co-occur with toxic ones.

    Duplicate texts count once per label. Rows with a null id or label are ignored, as are other
    columns. If either class has no examples, ``base_lexicon`` is returned unchanged.
    """
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        text_or_empty(text_column).alias("text"),
    )
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col("toxic").cast("boolean")
    ).dropna()
    with Workspace() as workspace:
        sample = workspace.store(
            texts.groupBy("doc")
            .count()
            .join(valid_labels, F.col("doc.id") == F.col("id"))
            .groupBy("doc.hash", "toxic")
            .agg(
                F.min("doc").alias("doc"),
                (F.min_by("count", "id") > 1).alias("is_repeated"),
            )
            .orderBy("hash", "toxic")
            .limit(max_examples)
        )
        n_examples, n_toxic = sample.agg(F.count("*"), F.count_if("toxic")).first()
        if not 0 < n_toxic < n_examples:
            return base_lexicon
        # Deduplicate separately so that only the texts of duplicate rows are shuffled.
        unique_examples, duplicate_examples = (
            texts.join(F.broadcast(sample.filter(condition)), "doc").select(
                "text", "toxic"
            )
            for condition in ("not is_repeated", "is_repeated")
        )
        examples = unique_examples.union(duplicate_examples.distinct())
        initial_weights = _select_candidate_terms(examples, n_toxic / n_examples)
        base_matcher = LexiconMatcher(list(base_lexicon.weights))
        initial_weights = {
            term: weight
            for term, weight in initial_weights.items()
            if not base_matcher.strengths(term)
        }
        initial_weights = {**base_lexicon.weights, **initial_weights}
        hit_counts = _count_term_hits(
            examples, list(initial_weights), base_lexicon.exceptions
        )
    weights, bias = _fit_logistic_regression(
        hit_counts, np.array(list(initial_weights.values()), float)
    )
    learned_weights = {
        term: weight
        for term, weight in zip(initial_weights, weights, strict=True)
        if weight > 0
    }
    return Lexicon(learned_weights, base_lexicon.exceptions, bias)


def _select_candidate_terms(examples: DataFrame, base_rate: float) -> dict[str, float]:
    """Map terms significantly overrepresented in toxic texts to their smoothed log odds ratio."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freq, toxic_doc_freq = Counter(), Counter()
            for text, is_toxic in zip(
                batch["text"], batch["toxic"].to_pylist(), strict=True
            ):
                distinct_words = set(normalize_and_tokenize(text.as_py()))
                doc_freq.update(distinct_words)
                if is_toxic:
                    toxic_doc_freq.update(distinct_words)
            yield pa.record_batch(
                {
                    "word": pa.array(list(doc_freq), pa.string()),
                    "n": pa.array(doc_freq.values(), pa.int32()),
                    "n_toxic": pa.array(
                        (toxic_doc_freq.get(word, 0) for word in doc_freq), pa.int32()
                    ),
                }
            )

    n = F.col("n")
    n_toxic = F.col("n_toxic")
    clean_rate = 1 - base_rate
    z_score = (n_toxic - n * base_rate) / F.sqrt(n * base_rate * clean_rate)
    odds = (n_toxic + base_rate) / (n - n_toxic + clean_rate)
    word_counts = (
        examples.mapInArrow(count_words, "word string, n int, n_toxic int")
        .groupBy("word")
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic"))
    )
    candidates = (
        _terms(word_counts)
        .filter(
            (n_toxic > 1)
            & (2 * n_toxic >= n * (1 + base_rate))
            & (z_score >= _MIN_Z_SCORE)
        )
        # Among stems that prefix the same words, keep the longest to minimize false positives.
        .groupBy("first_word", n, n_toxic)
        .agg(F.max_by("term", F.length("term")).alias("term"))
        .select(-z_score, "term", F.log(odds * clean_rate / base_rate))
        .collect()
    )
    # Sort so that term indices do not depend on partitioning.
    return {term: log_odds_ratio for _, term, log_odds_ratio in sorted(candidates)}


def _terms(word_counts: DataFrame) -> DataFrame:
    """Aggregate counts per ``term`` (word or stem), with its alphabetically first matching word."""
    word = F.col("word")
    stem_lengths = inclusive_range(
        F.lit(_SHORTEST_STEM), F.least(F.length(word), F.lit(_LONGEST_STEM))
    )
    stems = F.transform(
        stem_lengths, lambda length: F.concat(F.left(word, length), F.lit("*"))
    )
    return (
        word_counts.withColumn(
            "term", F.explode(F.array_append(F.coalesce(stems, F.array()), word))
        )
        .groupBy("term")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_toxic").alias("n_toxic"),
            F.count_if(F.col("n_toxic") > 0).alias("toxic_forms"),
            F.min(word).alias("first_word"),
        )
        .filter(~F.col("term").endswith("*") | (F.col("toxic_forms") >= _STEM_FORMS))
    )


def _count_term_hits(
    examples: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Count the examples for each distinct combination of ``toxic`` and ``hits``."""
    matcher = LexiconMatcher(terms, exceptions)
    hits_type = pa.list_(pa.struct({"term": pa.int32(), "strength": pa.float64()}))

    @F.arrow_udf("array<struct<term:int,strength:double>>")
    def match_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(matcher.strengths(value.as_py()).items()) for value in texts],
            hits_type,
        )

    hit_counts = (
        examples.select("toxic", match_terms("text").alias("hits"))
        .groupBy("toxic", "hits")
        .count()
    )
    # Sort so that the floating-point sums, and thus the fitted model, do not depend on partitioning.
    return (
        hit_counts.withColumn("order", F.xxhash64("toxic", "hits"))
        .toArrow()
        .sort_by("order")
    )


def _fit_logistic_regression(
    examples: pa.Table, initial_weights: np.ndarray
) -> tuple[list[float], float]:
    """Fit the weights and bias by projected gradient descent with AdaGrad step sizes."""
    is_toxic = examples["toxic"].to_numpy()
    counts = examples["count"].to_numpy()
    sample_weights = counts * np.where(
        is_toxic, counts[~is_toxic].sum() / counts[is_toxic].sum(), 1
    )
    hits = examples["hits"].combine_chunks()
    example_indices = hits.value_parent_indices().to_numpy()
    term_indices, strengths = (field.to_numpy() for field in hits.flatten().flatten())

    parameters = np.append(initial_weights, -3.0)
    weights = parameters[:-1]
    squared_gradient_sum = np.full(len(parameters), 1e-9)
    for _ in range(_STEPS):
        log_odds = parameters[-1] + np.bincount(
            example_indices, strengths * weights[term_indices], len(is_toxic)
        )
        error = (_sigmoid(log_odds) - is_toxic) * sample_weights
        penalty_gradient = _SPARSITY + _LOYALTY * (weights - initial_weights)
        weight_gradient = (
            np.bincount(term_indices, strengths * error[example_indices], len(weights))
            + penalty_gradient
        )
        gradient = np.append(weight_gradient, error.sum())
        squared_gradient_sum += gradient**2
        parameters -= _STEP_SIZE * gradient / np.sqrt(squared_gradient_sum)
        np.maximum(weights, 0, out=weights)
        # Cap the bias so that a text with no hits is non-toxic, even if the terms predict poorly.
        parameters[-1] = min(parameters[-1], -1.0)
    return weights.tolist(), parameters[-1].item()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
