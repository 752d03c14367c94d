from collections import Counter
from math import exp, log2, sqrt
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh32_intdigest

from leadmill.llm.fitting import minimize_lbfgs
from leadmill.llm.jobs import document_grades
from leadmill.llm.quality import (
    QualityModel,
    ordinal_loss,
    predict_quality,
    filter_by_quality,
    train_quality_model,
)
from leadmill.runtime import create_metadata_df
from tests.llm.support import make_corpus, make_unique_text, check_and_collect_texts
from tests.support import apply_column_function


def make_graded_text(seed: int, grade: int) -> str:
    """Generate a text in which the frequency of "spam" decreases as the grade (0 to 4) increases."""
    words = make_unique_text(seed, 60).split() + ["spam"] * [40, 20, 8, 2, 0][grade]
    return " ".join(Random(seed).sample(words, len(words)))


def make_ratings_df(spark, rows):
    return create_metadata_df(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus(
        spark,
        [
            *((i, make_graded_text(i, i % 5)) for i in range(300)),
            (300, None),
            (None, "x"),
        ],
    )
    edge_case_ratings = [(0, 0), (1, None), (2, 9), (None, 1), (300, 4), (999, 4)]
    return train_quality_model(
        docs,
        make_ratings_df(spark, [(i, i % 5) for i in range(300)] + edge_case_ratings),
        4,
    )


def test_ordinal_loss_and_gradient_match_cumulative_link_model():
    params = np.random.default_rng(0).normal(size=11)
    grades = np.arange(8) % 4

    def reference_loss(params):
        thresholds = np.cumsum([params[8], *np.log1p(np.exp(params[9:]))])
        tail_probs = 1 / (
            1 + np.exp(np.array([-np.inf, *thresholds, np.inf]) - params[:8, None])
        )
        return -np.log(
            tail_probs[range(8), grades] - tail_probs[range(8), grades + 1]
        ).sum()

    loss, *gradient = ordinal_loss(params[:8], params[8:], grades)
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-5
        for step in np.eye(11) * 1e-5
    ]
    assert loss == pytest.approx(reference_loss(params), rel=1e-5)
    np.testing.assert_allclose(np.concatenate(gradient), numerical_gradient, atol=1e-4)


def reference_score(text: str, weights: np.ndarray) -> float:
    """Score a text word by word. Weight layout: words and stems, word shapes, then text lengths."""
    n_buckets = 1 << 20
    n_shapes = 1 << 12
    counts = Counter()
    words = [word.decode() for word in text.encode().split()]
    for prev_word, word in zip([None, *words], words, strict=False):
        shape = ord(word[-1]) if word[-1].isascii() and not word[-1].isalnum() else 0
        for flag in (word.isupper(), word.islower(), word.isalpha(), word.isalnum()):
            shape = 2 * shape + flag
        counts[xxh32_intdigest(word.lower().encode()) % n_buckets] += 1
        counts[~xxh32_intdigest(word.lower()[:4].encode()) % n_buckets] += 1
        counts[n_buckets + 2 * shape + (word == prev_word)] += 1
    length_weight = weights[n_buckets + n_shapes + int(log2(len(words) + 1))]
    return length_weight + sum(
        weights[index] * sqrt(n / len(words)) for index, n in counts.items()
    )


def test_prediction_and_filtering_match_reference_implementation(spark):
    weights = np.random.default_rng(0).normal(size=1 << 21)
    thresholds = [-1.0, 0.0, 2.0]
    model = QualityModel(weights, np.array(thresholds))
    words = "the The THE end. end end Привет, 12 a1 ?! naïveté internal international 🙂".split()
    texts = [" \n".join(Random(n).choices(words, k=1 + n * n)) for n in range(30)] + [
        "a",
        "a",
    ]
    tail_probs = [
        [1 / (1 + exp(t - reference_score(text, weights))) for t in thresholds]
        for text in texts
    ]

    predictions = apply_column_function(
        spark, lambda text: predict_quality(text, model), texts
    )
    np.testing.assert_allclose([row.at_least[1:] for row in predictions], tail_probs)
    np.testing.assert_allclose(
        [row.expected_grade for row in predictions], np.sum(tail_probs, axis=1)
    )
    retained = check_and_collect_texts(
        filter_by_quality(make_corpus(spark, list(enumerate(texts))), model, 2, 0.5)
    )
    assert retained == [
        (n, text) for n, text in enumerate(texts) if tail_probs[n][1] >= 0.5
    ]
    assert 0 < len(retained) < len(texts)


def test_lbfgs_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 10)
    target = np.arange(10.0)
    solution = minimize_lbfgs(
        lambda x: (scales @ (x - target) ** 2 / 2, scales * (x - target)), 10, 200
    )
    np.testing.assert_allclose(solution, target, atol=1e-3)


def test_predicts_held_out_labels(spark, large_tables, tmp_path):
    labels = pq.read_table(f"{large_tables}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id % 4 == 0
    labels[~is_held_out].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")
    graded = labels[is_held_out].merge(document_grades(spark, str(tmp_path)).toPandas())
    is_clean = (graded.quality == 1) & (graded.toxic == 0)
    assert graded.keep[is_clean].mean() > 0.98
    assert graded.keep[graded.quality == 0].mean() < 0.05
    assert graded.keep[graded.toxic == 1].mean() < 0.05


def test_predicts_five_grades_in_order(spark, model):
    texts = [make_graded_text(1000 + grade, grade) for grade in range(5)]
    predictions = apply_column_function(
        spark, lambda text: predict_quality(text, model), texts
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert [round(row.expected_grade) for row in predictions] == [0, 1, 2, 3, 4]
    for row in predictions:
        assert row.at_least[0] == 1 and row.at_least == sorted(
            row.at_least, reverse=True
        )
        assert row.expected_grade == pytest.approx(sum(row.at_least[1:]))


def test_handles_edge_case_rows(spark, model):
    high_quality_rows = [
        (4, make_graded_text(1, 4)),
        (4, make_graded_text(1, 4)),
        (5, make_unique_text(0, 200_000)),
        (None, make_graded_text(2, 4)),
    ]
    docs = make_corpus(
        spark, [(1, None), (2, " "), (3, make_graded_text(1, 0)), *high_quality_rows]
    )
    assert (
        check_and_collect_texts(filter_by_quality(docs, model, 3)) == high_quality_rows
    )


def test_handles_empty_tables(spark, model):
    assert (
        check_and_collect_texts(filter_by_quality(make_corpus(spark, []), model, 3))
        == []
    )
    docs = make_corpus(spark, {1: "text", 2: None})
    untrained_model = train_quality_model(docs, make_ratings_df(spark, []), 2)
    grades_df = docs.orderBy("doc_id").select(
        predict_quality(col("text"), untrained_model)["expected_grade"]
    )
    assert [row[0] for row in grades_df.collect()] == [2, 0]
