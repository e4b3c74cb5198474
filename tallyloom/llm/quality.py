"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training
Gopher", 2021. They run entirely in the JVM and need no shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    bind_once,
    phrase,
    map_sliding_windows,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from tallyloom.llm.spans import total_span_length, merge_spans, span

REPEAT_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with on as by be this are at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par pas au sur avec ne
    el y los se las del por con no una su para es al lo como más pero
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric from :func:`apply_quality_rules`, or on its ratio to ``per``.

    The rule is skipped if the text has fewer than ``min_words`` words or the ``per`` metric is zero.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")
    min_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a text with these metrics violates the rule."""
        value = metrics[self.measure]
        if self.per is not None:
            value = F.try_divide(value, metrics[self.per])
        is_applicable = (metrics["n_words"] >= self.min_words) & value.isNotNull()
        return is_applicable & ~value.between(self.at_least, self.at_most)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("shouting", "n_upper_words", per="n_words", at_most=0.5),
    QualityRule("digits", "n_digits", per="word_chars", at_most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.04, min_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add text metrics, the names of any ``failed_rules``, and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are:

    - ``n_words`` and ``word_chars`` (total code points in those words);
    - ``n_stop_words`` (case-insensitive) and ``n_upper_words`` (all-uppercase words);
    - ``n_digits`` and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_repeat_words`` (words covered by a 5-gram that occurs more than once);
    - ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
      ``n_ellipsis_lines``.

    Rows are evaluated independently, so duplicates are preserved. Null or empty text has all-zero
    metrics and fails ``too_short``. Other columns pass through unchanged, including nulls, unless
    an output column has the same name.
    """

    def evaluate_rules(metrics: Column) -> Column:
        violations = [F.when(rule.is_broken(metrics), rule.name) for rule in rules]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return metrics.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    text = text_or_empty(text_column)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    words_and_lines = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    metrics = bind_once(
        words_and_lines,
        lambda parts: _compute_text_metrics(
            text, parts["words"], parts["lines"], stop_words
        ),
    )
    return with_struct_fields(docs, bind_once(metrics, evaluate_rules))


def _compute_text_metrics(
    text: Column, tokens: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def is_stop_word(word: Column) -> Column:
        return F.lower(word).isin(sorted(stop_words))

    def is_upper(word: Column) -> Column:
        return (word != F.lower(word)) & (word == F.upper(word))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_stop_words": F.size(F.filter(tokens, is_stop_word)),
        "n_upper_words": F.size(F.filter(tokens, is_upper)),
        "n_digits": F.regexp_count(text, F.lit(r"\d")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_repeat_words": _count_repeated_ngram_words(tokens),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. The sort is skipped if all n-gram hashes are distinct.
    """

    def find_repeated_spans(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return F.transform(starts, lambda start: span(start, start + REPEAT_NGRAM_SIZE))

    ngrams = map_sliding_windows(tokens, REPEAT_NGRAM_SIZE, phrase)
    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, index: F.struct(ngram.alias("phrase"), index.alias("start")),
    )
    all_distinct = bind_once(
        map_sliding_windows(tokens, REPEAT_NGRAM_SIZE, F.xxhash64),
        lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes),
    )
    num_repeated_words = total_span_length(
        merge_spans(bind_once(F.sort_array(indexed_ngrams), find_repeated_spans))
    )
    return F.when(all_distinct, 0).otherwise(num_repeated_words)
