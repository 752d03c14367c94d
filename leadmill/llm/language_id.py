"""Language identification for code-switched text with a linear-chain conditional random field.

Each word's emission scores come from its affixes, character n-grams and lexicon membership.
Learned transition weights link adjacent words, and forward-backward computes each word's marginal
probabilities. A document's language is the one with the largest expected share of its words.

Training needs only document-level labels: runs of words from documents in different languages are
spliced into synthetic code-switched sequences with known word labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from leadmill.llm.batches import (
    TokenizedTexts,
    apply_text_udf,
    to_code_points,
    build_list_array,
    offsets,
    group_indices_from_sizes,
    places,
    split_words,
)
from leadmill.llm.corpus import store
from leadmill.llm.fitting import fit_by_parameter_averaging, minimize_lbfgs
from leadmill.runtime import broadcast_if_small

UNDETERMINED_LANGUAGE = "und"
DOCS_PER_LANGUAGE = 250

_NUM_BUCKETS = 1 << 17
_MAX_NGRAM = 3
_MAX_AFFIX = 4
_SHARD_BYTES = 512 << 10
_SLICE_BYTES = 3 << 20
_MEAN_RUN_WORDS = 20
_SEQUENCE_WORDS = 64
_MAX_ITERATIONS = 30
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters for language identification.

    `weights` has one column per language, and one row per hash bucket followed by one per lexicon.
    """

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word language probabilities and a mask of the words that contain a letter."""
        scores = np.zeros((len(self.languages), len(words.distinct)))
        for word_ids, feature_ids in _extract_features(words.distinct, self.lexicons):
            scores += _sum_by_group(
                word_ids, self.weights.T, feature_ids, len(words.distinct)
            )
        scores = scores.T.astype(np.float32).take(words.codes, axis=0)
        probabilities = forward_backward(scores, words.bounds, self.transitions)[0]
        return probabilities, _has_letter(words.distinct)[words.codes]


def train_language_model(
    labelled_df: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on at most `docs_per_language` full documents for each value of `lang`.

    Texts are hashed into that many buckets and one is sampled from each, independent of row order.
    Rows with a null `lang` or no letters are ignored, and duplicate texts count once.
    With no usable rows, the model always predicts `und`. Each language adds about 0.5 MB to it.
    """
    sample_df = _sample_training_docs(labelled_df, docs_per_language)
    lang_stats = sample_df.groupBy("lang").agg(F.sum(octet_length("text")), count("*"))
    lang_stats = sorted(lang_stats.collect())
    if not lang_stats:
        return LanguageModel(
            [UNDETERMINED_LANGUAGE], [], np.zeros((_NUM_BUCKETS, 1)), np.zeros((1, 1))
        )
    languages, n_bytes, n_docs = map(list, zip(*lang_stats, strict=True))
    lexicons = _build_lexicons(sample_df, languages)

    # If a language has fewer documents than there are shards, replicate them across shards.
    n_shards = min(ceil(sum(n_bytes) / _SHARD_BYTES), max(n_docs))
    rank = col("rank") - 1
    shard = explode(
        sequence(rank % n_shards, lit(n_shards - 1), col("n_docs").cast("int"))
    )
    n_langs = len(languages)
    n_rows = _NUM_BUCKETS + 2 * len(languages)
    params = fit_by_parameter_averaging(
        sample_df.withColumn("shard", shard),
        lambda docs: _fit_shard(docs, languages, lexicons),
        n_rows * n_langs,
    ).reshape(n_rows, n_langs)
    return LanguageModel(
        languages, lexicons, np.asfortranarray(params[:-n_langs]), params[-n_langs:]
    )


def document_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the dominant `lang` and its `score`, the expected share of words in it.

    Only words containing a letter count. Null text, or text with no letters, is `und` with score 0.
    Ties go to the language that sorts first. Time and memory are linear in the number of words.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        probabilities, has_letter = model.word_probabilities(words)
        valid_idx = np.flatnonzero(has_letter)
        expected_counts = _sum_by_group(
            words.text_numbers[valid_idx], probabilities.T, valid_idx, len(texts)
        ).T
        return pa.StructArray.from_arrays(
            _most_likely_language(expected_counts, model), ["lang", "score"]
        )

    return apply_text_udf(
        text, predict_batch, "struct<lang: string, score: double>", _SLICE_BYTES
    )


def predict_word_languages(text: Column, model: LanguageModel) -> Column:
    """Return an array of structs: each `word`, its most likely `lang` and the probability `score`.

    A word with no letters is `und` with score 0. Null text has no words.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        probabilities, has_letter = model.word_probabilities(words)
        labels = _most_likely_language(probabilities * has_letter[:, None], model)
        columns = [words.distinct.take(words.codes), *labels]
        predictions = pa.StructArray.from_arrays(columns, ["word", "lang", "score"])
        return build_list_array(predictions, words.bounds)

    result_type = "array<struct<word: string, lang: string, score: double>>"
    return apply_text_udf(text, predict_batch, result_type, _SLICE_BYTES)


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-word label marginals, expected transition counts and the total log partition.

    Sequence i occupies rows `bounds[i]:bounds[i + 1]` of `scores`. All sequences run as one batch:
    words are packed by position, longest sequence first, so each time step is a contiguous slice.
    """
    lengths = np.diff(bounds)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    packed_idx = bounds[np.argsort(-lengths, kind="stable")][
        places(batch_sizes)
    ] + group_indices_from_sizes(batch_sizes)
    starts = offsets(batch_sizes).tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(starts, starts[1:], starts[2:], strict=False)
    ]

    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores - max_scores).take(packed_idx, axis=0)
    exp_transitions = np.exp(transitions).astype(scores.dtype)
    ones = np.ones((len(exp_transitions), 1), scores.dtype)
    scales = emissions @ ones
    forward = emissions / scales
    for prev, curr in steps:
        unnormalized = forward[prev].dot(exp_transitions) * emissions[curr]
        scales[curr] = scale = unnormalized.dot(ones)
        forward[curr] = unnormalized / scale

    emissions /= scales
    backward = np.ones_like(forward)
    for prev, curr in reversed(steps):
        backward[prev] = (emissions[curr] * backward[curr]).dot(exp_transitions.T)

    to_rows = slice(batch_sizes[:1].sum(), None)
    from_rows = np.arange(len(packed_idx))[to_rows] - np.repeat(
        batch_sizes[:-1], batch_sizes[1:]
    )
    expected_counts = exp_transitions * (
        forward.take(from_rows, axis=0).T @ (emissions[to_rows] * backward[to_rows])
    )
    probabilities = np.empty_like(forward)
    probabilities[packed_idx] = forward * backward
    return (
        probabilities,
        expected_counts,
        float(np.log(scales).sum() + max_scores.sum()),
    )


def _sample_training_docs(labelled_df: DataFrame, docs_per_language: int) -> DataFrame:
    """Sample training documents, each with its `rank` among the `n_docs` of its language."""
    digest = xxhash64("text").alias("digest")
    valid_df = labelled_df.select("doc_id", digest, "text", col("lang").cast("string"))
    valid_df = valid_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    by_language = Window.partitionBy("lang")
    sample_keys_df = (
        valid_df.groupBy("lang", pmod("digest", lit(docs_per_language)))
        .agg(F.min(struct("digest", col("doc_id").alias("first_id"))).alias("least"))
        .select("lang", "least.*")
        .withColumn("rank", row_number().over(by_language.orderBy("digest")))
        .withColumn("n_docs", count("*").over(by_language))
    )
    matched_df = valid_df.join(
        broadcast_if_small(store(sample_keys_df)), ["lang", "digest"]
    )
    return store(matched_df.where(col("doc_id").eqNullSafe(col("first_id"))).distinct())


def _build_lexicons(sample_df: DataFrame, languages: list[str]) -> list[pa.Array]:
    """Return, for each language, the words that occur in more than one of its sampled documents."""

    def tokenize_and_normalize(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return build_list_array(
            _normalize_words(words.distinct).take(words.codes), words.bounds
        )

    words = array_distinct(
        apply_text_udf(col("text"), tokenize_and_normalize, "array<string>")
    )
    entries = (
        sample_df.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .where((col("word") != "") & (col("count") > 1))
        .toArrow()
    )
    return [
        entries.filter(pc.field("lang") == lang)["word"].combine_chunks()
        for lang in languages
    ]


def _fit_shard(
    docs: pa.Table, languages: list[str], lexicons: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the conditional likelihood of sequences spliced from one shard's documents."""
    n_langs = len(languages)
    words = split_words(docs["text"].combine_chunks())
    order = _shuffle_word_runs(len(words.codes))
    codes = words.codes[order]
    labels = pc.index_in(docs["lang"], pa.array(languages)).to_numpy()[
        words.text_numbers[order]
    ]
    one_hot = np.eye(n_langs)[labels]
    bounds = np.append(np.arange(0, len(codes), _SEQUENCE_WORDS), len(codes))
    non_initial_idx = np.flatnonzero(np.arange(len(codes)) % _SEQUENCE_WORDS)
    observed_counts = one_hot[non_initial_idx - 1].T @ one_hot[non_initial_idx]

    word_ids, feature_ids = map(
        np.concatenate, zip(*_extract_features(words.distinct, lexicons), strict=True)
    )
    active_features, feature_ids = np.unique(feature_ids, return_inverse=True)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(
            params.reshape(-1, n_langs), [len(active_features)]
        )
        scores = _sum_by_group(
            word_ids, weights.T, feature_ids, len(words.distinct)
        ).T.take(codes, axis=0)
        probabilities, expected_counts, log_partition = forward_backward(
            scores, bounds, transitions
        )
        loss = (
            log_partition
            - np.vdot(scores, one_hot)
            - np.vdot(transitions, observed_counts)
        )
        errors = _sum_by_group(
            codes, (probabilities - one_hot).T, slice(None), len(words.distinct)
        )
        gradient = np.vstack(
            [
                _sum_by_group(feature_ids, errors, word_ids, len(active_features)).T,
                expected_counts - observed_counts,
            ]
        )
        return (
            loss + _L2_PENALTY * (params @ params) / 2,
            gradient.ravel() + _L2_PENALTY * params,
        )

    rows = np.append(active_features, _NUM_BUCKETS + n_langs + np.arange(n_langs))
    indices = (rows[:, None] * n_langs + np.arange(n_langs)).ravel()
    return indices, minimize_lbfgs(objective, len(indices), _MAX_ITERATIONS)


def _shuffle_word_runs(n_words: int) -> np.ndarray:
    """Return a permutation that splits the words into random-length runs and shuffles the runs."""
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
    return np.argsort(rng.permutation(n_words + 1)[run_ids], kind="stable")


def _extract_features(
    words: pa.Array, lexicons: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word indices and feature indices, one feature type at a time."""
    normalized = _normalize_words(words)
    characters, lengths = to_code_points(normalized)
    word_ids = group_indices_from_sizes(lengths)
    positions = places(lengths)
    remaining = lengths[word_ids] - positions
    ngram_hashes = np.zeros(len(characters), np.uint32)
    for size in range(1, _MAX_AFFIX + 1):
        ngram_hashes = (
            ngram_hashes ^ np.roll(characters, 1 - size).view(np.uint32)
        ) * np.uint32(0x9E3779B1)
        masks = [(positions == 0) & (remaining >= size), remaining == size]
        masks += [remaining >= size] if size <= _MAX_NGRAM else []
        for feature_type, mask in enumerate(masks):
            buckets = ngram_hashes[mask] // ((1 << 32) // _NUM_BUCKETS)
            yield word_ids[mask], buckets.astype(np.int64) ^ feature_type
    for lexicon_id, lexicon in enumerate(lexicons):
        matched_ids = np.flatnonzero(
            pc.is_in(normalized, lexicon).to_numpy(zero_copy_only=False)
        )
        yield matched_ids, np.full(len(matched_ids), _NUM_BUCKETS + lexicon_id)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)


def _sum_by_group(
    group_ids: np.ndarray,
    values: np.ndarray,
    indices: np.ndarray | slice,
    n_groups: int,
) -> np.ndarray:
    """For each row of `values`, sum the entries at `indices` by group."""
    return np.stack([np.bincount(group_ids, row[indices], n_groups) for row in values])


def _most_likely_language(weights: np.ndarray, model: LanguageModel) -> list[pa.Array]:
    """Return each row's top language and its normalized weight, or `und` and 0 for a zero row."""
    totals = weights.sum(axis=1, dtype=np.float64)
    best_idx = np.where(totals > 0, weights.argmax(axis=1), len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(best_idx)
    scores = weights.max(axis=1) / np.where(totals > 0, totals, 1)
    return [
        labels,
        pc.if_else(pc.equal(labels, UNDETERMINED_LANGUAGE), 0.0, pa.array(scores)),
    ]
