"""Document quality scoring using ordinal regression on graded ratings.

In the cumulative-link model, P(grade >= k) = sigmoid(score - threshold[k]). All grades share one
score, a linear function of hashed text features, and the thresholds are ordered. Each document
gets an expected grade for ranking and a tail probability for filtering.

The features are lowercased words, word stems, word shapes combined with a flag for repeating the
previous word, and the text's length bucket. All but the length bucket use the square root of their
relative frequency, so short and long texts are on the same scale.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from leadmill.llm.batches import (
    apply_text_udf,
    build_list_array,
    offsets,
    group_indices_from_sizes,
    split_words,
    strings_to_bytes,
    hash_strings,
)
from leadmill.llm.corpus import DOC_KEY_COLUMNS, store, select_keyed_texts
from leadmill.llm.fitting import fit_by_parameter_averaging, minimize_lbfgs

MAX_TRAINING_DOCS = 12_000
# Assumes that keeping a bad document costs four times as much as dropping a good one.
MIN_PROBABILITY = 0.8

_NUM_WORD_BUCKETS = 1 << 20
_STEM_CHARS = 4
_NUM_SHAPE_BUCKETS = 1 << 12
_NUM_LENGTH_BUCKETS = 32
_NUM_FEATURES = _NUM_WORD_BUCKETS + _NUM_SHAPE_BUCKETS + _NUM_LENGTH_BUCKETS
_DOCS_PER_SHARD = 4_000
_MAX_ITERATIONS = 100
_L2_PENALTY = 1e-3
# G statistic above which a feature's association with the grade is unlikely to be due to chance.
_INFORMATIVE_FEATURE_THRESHOLD = 20.0


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model. `thresholds[k - 1]` is the score at which P(grade >= k) is 0.5."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= k) for each text and each grade k, starting at 0."""
        text_idx, feature_idx, values = _extract_features(texts)
        scores = np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    top_grade: int,
    max_docs: int = MAX_TRAINING_DOCS,
) -> QualityModel:
    """Fit a model on at most `max_docs` of the `ratings` (`doc_id`, `grade` from 0 to `top_grade`).

    The ratings with the smallest `doc_id` hashes are sampled. Null or out-of-range grades and null
    texts are ignored. Duplicate rows count once, but each distinct grade of a document is kept.
    With no training data, the model assigns the top grade to every text that contains words.
    """
    sampled_ratings_df = (
        ratings.select("doc_id", col("grade").cast("int"))
        .where(col("doc_id").isNotNull() & col("grade").between(0, top_grade))
        .orderBy(xxhash64("doc_id"), "grade")
        .limit(max_docs)
    )
    rated_df = (
        select_keyed_texts(docs)
        .where(col("text").isNotNull())
        .join(broadcast(sampled_ratings_df), "doc_id")
    )
    features = apply_text_udf(
        col("text"), _extract_feature_lists, "array<struct<at: int, value: float>>"
    )
    train_df = store(
        rated_df.select(*DOC_KEY_COLUMNS, "grade", features.alias("features"))
    )
    num_shards = ceil(train_df.count() / _DOCS_PER_SHARD)
    if not num_shards:
        return QualityModel(
            np.zeros(_NUM_FEATURES, np.float32), np.full(top_grade, -np.inf)
        )
    train_df = train_df.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    train_df = train_df.repartition("shard").dropDuplicates(
        ["shard", *DOC_KEY_COLUMNS, "grade"]
    )
    params = fit_by_parameter_averaging(
        train_df, lambda shard: _fit_shard(shard, top_grade), _NUM_FEATURES + top_grade
    )
    return QualityModel(
        params[:_NUM_FEATURES], _spacing_to_thresholds(params[_NUM_FEATURES:])
    )


def predict_quality(text: Column, model: QualityModel) -> Column:
    """Return a struct of `expected_grade` and the array `at_least`, whose item k is P(grade >= k).

    Null or blank text gets grade 0 with probability 1.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        tail_probs = model.tail_probabilities(texts)
        is_blank = pc.equal(pc.ascii_trim_whitespace(texts), "").fill_null(True)
        tail_probs[is_blank.to_numpy(zero_copy_only=False), 1:] = 0
        at_least = build_list_array(
            tail_probs.ravel(), np.arange(len(tail_probs) + 1) * tail_probs.shape[1]
        )
        columns = [pa.array(tail_probs[:, 1:].sum(axis=1)), at_least]
        return pa.StructArray.from_arrays(columns, ["expected_grade", "at_least"])

    return apply_text_udf(
        text, predict_batch, "struct<expected_grade: double, at_least: array<double>>"
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the documents with P(grade >= `min_grade`) of at least `min_probability`, unchanged.

    Each row is scored on its text alone, so duplicate rows are all kept or all dropped.
    """
    return docs.where(
        predict_quality(col("text"), model)["at_least"][min_grade] >= min_probability
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix as (text index, feature index, value) arrays, sorted by text."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    lowercased = pc.utf8_lower(words.distinct)
    word_buckets = hash_strings(lowercased) % _NUM_WORD_BUCKETS
    stem_buckets = (
        ~hash_strings(pc.utf8_slice_codeunits(lowercased, 0, _STEM_CHARS))
        % _NUM_WORD_BUCKETS
    )
    is_repeat = words.codes == np.roll(words.codes, 1)
    is_repeat[words.bounds[:-1][word_counts > 0]] = False

    row_offsets = words.text_numbers * _NUM_FEATURES
    length_buckets = (
        _NUM_WORD_BUCKETS
        + _NUM_SHAPE_BUCKETS
        + np.log2(word_counts + 1).astype(np.int64)
    )
    flat_indices = [
        row_offsets + word_buckets[words.codes],
        row_offsets + stem_buckets[words.codes],
        row_offsets
        + _NUM_WORD_BUCKETS
        + 2 * _encode_word_shapes(words.distinct)[words.codes]
        + is_repeat,
        np.arange(len(texts)) * _NUM_FEATURES + length_buckets,
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_idx, feature_idx = np.divmod(flat_indices, _NUM_FEATURES)
    totals = np.where(
        feature_idx < _NUM_WORD_BUCKETS + _NUM_SHAPE_BUCKETS, word_counts[text_idx], 1
    )
    return text_idx, feature_idx, np.sqrt(counts / totals)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's trailing ASCII symbol, if any, and its character classes in 11 bits."""
    data, bounds = strings_to_bytes(words)
    symbols = np.array(
        [0 if code > 127 or chr(code).isalnum() else code for code in range(256)]
    )
    shapes = symbols[data[bounds[1:] - 1]]
    for predicate in (
        pc.utf8_is_upper,
        pc.utf8_is_lower,
        pc.utf8_is_alpha,
        pc.utf8_is_alnum,
    ):
        shapes = 2 * shapes + predicate(words).to_numpy(zero_copy_only=False)
    return shapes


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, feature_idx, values = _extract_features(texts)
    columns = [feature_idx.astype(np.int32), values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(columns, ["at", "value"])
    return build_list_array(
        entries, offsets(np.bincount(text_idx, minlength=len(texts)))
    )


def _fit_shard(shard: pa.Table, top_grade: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit one shard by L2-regularised maximum likelihood; return parameter indices and values."""
    feature_lists = shard["features"].combine_chunks()
    grades = shard["grade"].to_numpy()
    text_idx = group_indices_from_sizes(feature_lists.value_lengths().to_numpy())
    feature_idx, values = (
        field.to_numpy() for field in feature_lists.flatten().flatten()
    )
    active_features, feature_idx = np.unique(feature_idx, return_inverse=True)
    scales = _compute_feature_scales(feature_idx, grades[text_idx], top_grade)
    values = values * scales[feature_idx]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[: len(active_features)]
        spacing = params[len(active_features) :]
        scores = np.bincount(text_idx, weights[feature_idx] * values, len(grades))
        loss, score_grad, spacing_grad = ordinal_loss(scores, spacing, grades)
        gradient = np.append(
            np.bincount(feature_idx, score_grad[text_idx] * values), spacing_grad
        )
        return (
            loss + _L2_PENALTY * (params @ params) / 2,
            gradient + _L2_PENALTY * params,
        )

    indices = np.append(active_features, _NUM_FEATURES + np.arange(top_grade))
    fitted_params = minimize_lbfgs(objective, len(indices), _MAX_ITERATIONS)
    return indices, fitted_params * np.append(scales, np.ones(top_grade))


def _compute_feature_scales(
    features: np.ndarray, grades: np.ndarray, top_grade: int
) -> np.ndarray:
    """Return a scale from 0 to 1 for each feature, based on its G statistic against the grades.

    With a uniform ridge penalty, the model overfits to each document's many rare words instead of
    learning the few informative ones. Scaling down uninformative features penalises them more.
    """
    counts = np.zeros((features.max() + 1, top_grade + 1))
    np.add.at(counts, (features, grades), 1)
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    ratios = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    g_statistic = 2 * (counts * np.log(ratios)).sum(axis=1)
    return (g_statistic / (g_statistic + _INFORMATIVE_FEATURE_THRESHOLD)) ** 2


def ordinal_loss(
    scores: np.ndarray, spacing: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to `scores` and `spacing`.

    A grade between thresholds a and b has probability
    sigmoid(score - a) * sigmoid(b - score) * (1 - exp(a - b)). This form avoids catastrophic
    cancellation.
    """
    cutpoints = np.concatenate([[-np.inf], _spacing_to_thresholds(spacing), [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    gap_factor = -np.expm1(lower - upper)
    loss = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_factor)
    )

    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_grad = 1 / gap_factor - 1
    cutpoint_grad = np.bincount(grades, prob_below + gap_grad, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, prob_above + gap_grad, len(cutpoints))
    spacing_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
        1, _sigmoid(spacing[1:])
    )
    return float(loss.sum()), prob_above - prob_below, spacing_grad


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Build increasing thresholds: the first is unconstrained and softplus keeps gaps positive."""
    return np.cumsum(np.append(spacing[:1], np.logaddexp(0, spacing[1:]) + 1e-6))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
