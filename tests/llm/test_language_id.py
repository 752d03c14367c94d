import zlib
from dataclasses import replace
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from leadmill.llm.batches import split_words
from leadmill.llm.corpus import read_corpus_table
from leadmill.llm.jobs import document_languages
from leadmill.llm.language_id import (
    document_language,
    forward_backward,
    train_language_model,
    predict_word_languages,
)
from leadmill.runtime import create_metadata_df
from tests.llm.support import make_corpus
from tests.support import apply_column_function


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return train_language_model(read_corpus_table(spark, small_tables, "documents"))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 9])
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for start, end in pairwise(bounds):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        rows = np.arange(start, end)
        path_weights = np.exp(
            [scores[rows, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        log_partition += np.log(path_weights.sum())
        for path, probability in zip(
            paths, path_weights / path_weights.sum(), strict=True
        ):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(scores, bounds, transitions)
    for actual, expected in zip(
        result, (marginals, transition_counts, log_partition), strict=True
    ):
        np.testing.assert_allclose(actual, expected)


def test_predicts_language_of_held_out_documents(spark, tables, sample_documents):
    expected_langs = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = document_languages(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_labels_code_switched_words(spark, model, sample_documents):
    segments = [
        (doc["text"].split()[30:42], doc["lang"]) for doc in sample_documents[500:700]
    ]
    ground_truth = [
        (word, lang) for words, lang in segments for word in words if word != "|"
    ]
    text = " ".join(word for word, _ in ground_truth)
    in_context, *isolated = apply_column_function(
        spark, lambda t: predict_word_languages(t, model), [text, *text.split()]
    )

    def accuracy(labels):
        return np.mean(
            [
                label[:2] == expected
                for label, expected in zip(labels, ground_truth, strict=True)
            ]
        )

    assert accuracy(in_context) > max(0.95, accuracy(word for word, in isolated))


def test_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 + 3 = 15 ½", "und der die " * 40_000, "字"]
    predictions = apply_column_function(
        spark, lambda text: document_language(text, model), texts
    )
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang == "de" and predictions[3].score > 0.9
    assert predictions[4].lang in model.languages
    assert apply_column_function(
        spark, lambda text: predict_word_languages(text, model), [None, "7"]
    ) == [
        [],
        [("7", "und", 0.0)],
    ]


def test_training_skips_invalid_rows_and_deduplicates(spark):
    rows = [
        (1, "aaa aab", "x"),
        (1, "aaa aab", "x"),
        (None, "zzz zzy", "y"),
        (3, None, "n"),
    ]
    rows += [(4, "123", "n"), (5, "mmm", None)]
    model = train_language_model(
        create_metadata_df(spark, rows, "doc_id long, text string, lang string")
    )
    assert model.languages == ["x", "y"]
    predictions = apply_column_function(
        spark, lambda text: document_language(text, model)["lang"], ["aab", "zzy zz"]
    )
    assert predictions == ["x", "y"]


def test_supports_more_than_256_languages(spark):
    # Synthetic languages, each with a single unique character.
    docs = make_corpus(spark, {i: f"{chr(0x4E00 + i) * 2} " * 4 for i in range(257)})
    model = train_language_model(docs.withColumn("lang", col("text").substr(1, 1)))
    words = split_words(pa.array([f"{lang * 2} " * 4 for lang in model.languages]))
    assert model.word_probabilities(words)[0].argmax(axis=1)[::4].tolist() == list(
        range(257)
    )


def test_document_language_has_highest_marginal_probability(spark, model):
    text = "the und der le of"
    words = split_words(pa.array([text]))
    n_languages = len(model.languages)
    emissions = replace(
        model, transitions=np.zeros((n_languages, n_languages))
    ).word_probabilities(words)[0]
    lang_weights = np.zeros(n_languages)
    for labels in product(range(n_languages), repeat=len(emissions)):
        transition_weight = np.exp(
            sum(model.transitions[transition] for transition in pairwise(labels))
        )
        np.add.at(
            lang_weights,
            list(labels),
            transition_weight
            * emissions[range(len(emissions)), labels].prod(dtype=float),
        )
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    (prediction,), (tied_prediction,) = (
        apply_column_function(spark, partial(document_language, model=m), [text])
        for m in (model, uniform_model)
    )
    assert prediction.lang == model.languages[
        lang_weights.argmax()
    ] and tied_prediction.lang == min(model.languages)
    assert prediction.score == pytest.approx(
        lang_weights.max() / lang_weights.sum(), abs=1e-4
    )


def test_handles_empty_corpus(spark):
    model = train_language_model(make_corpus(spark, []).withColumn("lang", lit("x")))
    assert apply_column_function(
        spark, lambda text: document_language(text, model), ["word"]
    ) == [("und", 0.0)]
    assert (
        apply_column_function(spark, lambda text: document_language(text, model), [])
        == []
    )
