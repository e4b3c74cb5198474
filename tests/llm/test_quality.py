"""Test quality metrics against a reference implementation, and check what each rule rejects."""

from collections import Counter

from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.quality import QualityRule, apply_quality_rules
from tallyloom.llm.tables import read_table
from tests.llm.support import (
    make_documents_df,
    get_final_plan,
    generate_words,
    generate_random_texts,
    words_of,
)
from tests.support import collect_sorted_rows


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference(spark, corpus, sample_texts):
    at_repetition_threshold = " ".join(generate_words(1, 5) * 2 + generate_words(2, 40))
    texts = [
        *sample_texts,
        *generate_random_texts(1, ["a ", "b ", "\n", "#\r\n", " "], 300, 40),
        at_repetition_threshold,
    ]
    actual = collect_sorted_rows(queries.quality_rules(spark, corpus(texts)))
    assert [row[1:7] for row in actual] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_each_rule_rejects_only_its_target_case(spark):
    clean_phrases = [f"the {word}" for word in generate_words(3, 40)]
    cases = {
        " ".join(clean_phrases): [],
        "the short one": ["too_short"],
        " ".join(clean_phrases[:10] * 3): ["repeated_phrases"],
        " ".join(f"the {word * 4}" for word in generate_words(4, 20)): ["word_length"],
        "# ".join(clean_phrases): ["symbols"],
        " ".join(clean_phrases).upper(): ["shouting"],
        " ".join(f"the {number}" for number in range(10_000, 10_020)): ["digits"],
        " ".join(generate_words(5, 50)): ["few_stop_words"],
        " ".join(generate_words(5, 49)): [],
        " ".join(clean_phrases) + "\nmenu" * 4: ["repeated_lines"],
        "\n".join(f"- {line}" for line in clean_phrases): ["bullet_lines"],
        "\n".join(f"{line}... " for line in clean_phrases): ["ellipsis_lines"],
    }
    result_df = apply_quality_rules(make_documents_df(spark, cases)).select(
        "doc_id", "failed_rules", "kept"
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_thresholds_and_stop_words_are_configurable(spark):
    docs_df = make_documents_df(spark, ["og det", "the end", None])
    rules = [QualityRule("foreign", "n_stop_words", per="n_words", at_least=0.5)]
    result_df = apply_quality_rules(docs_df, rules, stop_words={"og"}).select(
        "doc_id", "kept"
    )
    assert collect_sorted_rows(result_df) == [(0, True), (1, False), (2, True)]
    assert apply_quality_rules(docs_df, rules=[]).filter("kept").count() == 3


def test_rule_results_agree_with_quality_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    result_df = queries.quality_rules(spark, sample_dir).join(labels_df, "doc_id")
    result_df = result_df.filter("not base_failed")
    pass_rate_by_label = dict(
        result_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98
    assert pass_rate_by_label[0] < 0.2


def test_plan_is_projection_without_python_udfs(spark, corpus):
    plan = get_final_plan(queries.quality_rules(spark, corpus(["a b"])))
    assert not any(node in plan for node in ("Exchange", "Generate", "Python", "Arrow"))
