"""Test obfuscation normalization, lexicon exceptions and trained lexicons on held-out labels."""

import random
import zlib

import pytest

from tallyloom.llm import queries
from tallyloom.llm.lexicon import (
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    normalize_and_tokenize,
)
from tallyloom.llm.tables import read_table
from tallyloom.llm.toxicity import drop_toxic, train_lexicon, toxicity_score
from tests.llm.support import SCHEMAS, make_documents_df, generate_words
from tests.support import make_df, collect_sorted_rows

# All insults in this module, plain or obfuscated, are synthetic test data.
SLURS = ["grux", "vlemp", "skarn", "drobb"]


def generate_labelled_texts(count):
    rng = random.Random(1)
    vocabulary = generate_words(1, 300)
    for doc_id in range(count):
        words = rng.choices(vocabulary, k=rng.randint(20, 300))
        toxic = doc_id % 4 == 0
        yield " ".join(
            words + rng.choices(SLURS, k=toxic * (2 + len(words) // 50))
        ), int(toxic)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1D10T!!", "idiot"),
        ("ѕtuрid ｍｏｒｏｎ", "stupid moron"),
        ("$cum, tr@sh and id!ot", "scum trash and idiot"),
        ("worthle$$ lo\u200bser", "worthless loser"),
        ("trash$$$ $$$trash", "trash trash"),
        ("455 costs $5 in 2013", "costs in"),
        ("Straße e\u0301té", "straße été"),
    ],
)
def test_normalize_and_tokenize(text, expected):
    assert normalize_and_tokenize(text) == expected.split()


def test_terms_match_whole_words_outside_exceptions():
    terms = ["trash", "idiot*", "shut up"]
    matcher = LexiconMatcher(terms, ["trash can", "idiot proof"])

    def match_terms(text):
        return [terms[term_index] for term_index in matcher.strengths(text)]

    assert match_terms("Trashy, an antiidiot, shut upstairs") == []
    assert match_terms("SHUT\nUP, 1diots") == ["idiot*", "shut up"]
    assert match_terms("an idiot-proof trash can") == []
    assert match_terms("trash in a trash can") == ["trash"]
    assert LexiconMatcher([]).strengths("any text") == {}


def test_scores_are_normalized_by_document_length(spark):
    filler = " ".join(generate_words(1, 5000))
    texts = [None, "", "you stupid l0ser", f"{filler} you stupid l0ser"]
    docs_df = make_documents_df(spark, [*texts, filler + " stupid scum" * 40])
    scores = [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", toxicity_score("text"))
        )
    ]
    assert 0 < scores[0] == scores[1] < scores[3] < 0.5 < min(scores[2], scores[4]) <= 1
    assert collect_sorted_rows(drop_toxic(docs_df).select("doc_id")) == [
        (0,),
        (1,),
        (3,),
    ]


def test_training_learns_toxic_terms_from_labels(spark):
    texts, toxic_flags = zip(*generate_labelled_texts(400), strict=True)
    docs_df = make_documents_df(spark, texts)
    labels_df = make_df(
        spark,
        SCHEMAS["labels"],
        [(doc_id, 1, toxic) for doc_id, toxic in enumerate(toxic_flags)],
    )
    lexicon = train_lexicon(docs_df, labels_df, Lexicon({}), max_examples=300)
    assert set(lexicon.weights) == set(SLURS)
    assert (
        train_lexicon(docs_df.union(docs_df), labels_df, Lexicon({}), max_examples=300)
        == lexicon
    )
    assert train_lexicon(docs_df, labels_df.filter("toxic = 0")) is DEFAULT_LEXICON


def test_stem_learned_from_rare_forms_matches_unseen_forms(spark):
    filler = " ".join(generate_words(1, 30))
    suffixes = generate_words(2, 20)
    texts = [f"{filler} skarn{suffix}" for suffix in suffixes]
    texts += [f"{filler} {word}" for word in generate_words(3, 60)]
    labels_df = make_df(
        spark,
        SCHEMAS["labels"],
        [(doc_id, 1, int(doc_id < 20)) for doc_id in range(len(texts))],
    )
    lexicon = train_lexicon(make_documents_df(spark, texts), labels_df, Lexicon({}))
    assert max(lexicon.weights, key=lexicon.weights.get) == "skarn*"
    assert all(term.startswith("skarn") for term in lexicon.weights)
    unseen_df = make_documents_df(
        spark, [f"{filler} {word}" for word in ("5karnish", "skarp", "unskarn")]
    )
    assert collect_sorted_rows(drop_toxic(unseen_df, lexicon).select("doc_id")) == [
        (1,),
        (2,),
    ]


def test_training_learns_weakest_of_many_significant_terms(spark):
    filler = " ".join(generate_words(1, 30))
    texts = [
        " ".join(generate_words(2, 25_000)) + f" {word}"
        for word in generate_words(3, 3)
    ]
    texts += [f"{filler} grux {word}" for word in generate_words(4, 2)]
    texts += [f"{filler} {word}" for word in generate_words(5, 45)]
    labels_df = make_df(
        spark,
        SCHEMAS["labels"],
        [(doc_id, 1, int(doc_id < 5)) for doc_id in range(len(texts))],
    )
    docs_df = make_documents_df(spark, texts)
    lexicon = train_lexicon(docs_df, labels_df, Lexicon({}))
    assert lexicon.weights.get("grux", 0) > 0
    assert collect_sorted_rows(drop_toxic(docs_df, lexicon).select("doc_id")) == [
        (doc_id,) for doc_id in range(5, 50)
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, corpus):
    texts, toxic_flags = zip(*generate_labelled_texts(300), strict=True)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(300)]

    def compute_scores(flip_held_out):
        labels = [
            (doc_id, 1, toxic ^ (flip_held_out and held_out[doc_id]))
            for doc_id, toxic in enumerate(toxic_flags)
        ]
        return collect_sorted_rows(
            queries.toxicity_scores(spark, corpus(texts, labels=labels))
        )

    baseline = compute_scores(flip_held_out=False)
    assert [(row[1], row[3]) for row in baseline] == list(
        zip(held_out, toxic_flags, strict=True)
    )
    assert compute_scores(flip_held_out=True) == baseline


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = read_table(spark, data_dir, "labels")
    label_prediction_pairs = collect_sorted_rows(
        scored_df.join(labels_df, "doc_id")["toxic", "predicted"]
    )
    true_positives = label_prediction_pairs.count((1, 1))
    assert true_positives >= 0.85 * (
        true_positives + label_prediction_pairs.count((1, 0))
    )
    assert true_positives >= 0.95 * (
        true_positives + label_prediction_pairs.count((0, 1))
    )
