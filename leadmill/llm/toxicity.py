"""Detect toxic passages and score documents by how unlikely those passages are in clean text.

1. Each word is scored by its `log_odds` of coming from a toxic document, or by those of its best
   stem if higher, minus a small penalty, so ordinary text has a negative score drift. Stems
   generalise to unseen inflections and compounds, and are counted separately from identical words.
2. A single linear scan finds all maximal-scoring `segments`.
3. In clean text of n words, about K n exp(-lambda s) segments reach a score s, so the maximum
   follows an extreme-value distribution (Karlin and Altschul, 1990). That expected count is the
   passage's E-value. It lets a short insult count in a long document without letting length alone
   raise the score.
4. The passages' surprisals, log(1 + 1 / E), are summed and calibrated to a probability.

K, lambda and the calibration are fitted on leave-one-out scores of the labelled documents. Words
are lowercased runs of letters, marks and digits in any script.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    avg,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadmill.llm.batches import (
    apply_text_udf,
    to_code_points,
    offsets,
    group_indices_from_sizes,
    slice_by_bytes,
)
from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    store,
    select_keyed_texts,
    drop_flagged_documents,
)
from leadmill.llm.fitting import minimize_lbfgs
from leadmill.llm.log_odds import DirichletMixture, sigmoid
from leadmill.llm.segments import find_maximal_segments
from leadmill.llm.spans import bind_once, apply_span_edits

MAX_LABELS = 50_000
MAX_E_VALUE = 0.01
TOXICITY_THRESHOLD = 0.5
# Prefix lengths used as stems. Only prefixes shorter than the word itself count.
STEM_LENGTHS = range(3, 9)
# Per-word penalty, in nats. A word scoring 4 bridges a gap of 200 neutral words.
WORD_PENALTY = 0.02
# The extreme-value distribution is fitted and applied only to segments above this score, in nats.
TAIL_THRESHOLD = 0.1

_UNITS_PER_NAT = 1000
_HASH_BASE = 0x9E3779B97F4A7C15
# A token's hash modulo this value encodes its kind: 0 for words, 1 and up for stems by length.
_NUM_KINDS = 8
_EVIDENCE_DIGITS = 2
_SCAN_SCHEMA = "struct<n_words: long, segments: array<struct<start: int, end: int, score: double>>>"


class Lexicon(NamedTuple):
    """Sorted token hashes and their positive log-odds in millinats. Unlisted tokens score 0."""

    tokens: np.ndarray
    log_odds: np.ndarray

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        indices = pc.index_in(tokens, pa.array(self.tokens)).fill_null(-1).to_numpy()
        return np.append(self.log_odds, 0)[indices]


class ExtremeValueLaw(NamedTuple):
    """Null model for clean text: `rate` tail segments per word, with exponential score `decay`."""

    rate: float
    decay: float

    def log_e_value(self, score: Column, n_words: Column) -> Column:
        return log(self.rate * n_words) - self.decay * (score - TAIL_THRESHOLD)

    def evidence(self, scan: Column) -> Column:
        """Return the total surprisal of a text's segments, on a log scale."""

        def add_surprisal(acc: Column, segment: Column) -> Column:
            log_e = self.log_e_value(segment["score"], scan["n_words"])
            return acc + greatest(-log_e, lit(0.0)) + log1p(exp(-F.abs(log_e)))

        return log1p(aggregate(scan["segments"], lit(0.0), add_surprisal))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float


class _TokenizedBatch(NamedTuple):
    """A tokenized batch: word `codes`, character offsets within each text, and per-text `bounds`.

    `hashes` has one row per token kind and one column per code. If a word is too short for a stem,
    the hash of the whole word is used instead.
    """

    hashes: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> ToxicityModel:
    """Train on at most `max_labels` rows of `labels` (doc_id, toxic), sampled by a hash of the id.

    Null texts and labels other than 0 and 1 are ignored. Identical texts are deduplicated and count
    as toxic if at least half of their labels are. Without toxic examples, no text scores as toxic.
    """
    examples = _sample_training_examples(docs, labels, max_labels)
    token_counts = store(_count_tokens_by_label(examples))
    lexicon, *leave_one_out_lexicons = _build_lexicons(token_counts)
    clean_scans, toxic_scans = (
        examples.where(col("toxic") == label).select(
            "toxic", _scan(col("text"), label_lexicon)
        )
        for label, label_lexicon in enumerate(leave_one_out_lexicons)
    )
    scans = store(clean_scans.union(toxic_scans).toDF("toxic", "scan"))
    law = _fit_extreme_value_law(scans.where(col("toxic") == 0))
    return ToxicityModel(lexicon, law, *_calibrate(scans, law))


def score_toxicity(
    text: Column, model: ToxicityModel, max_e_value: float = MAX_E_VALUE
) -> Column:
    """Return a struct with the text's `score`, from 0 to 1, and its significant `passages`.

    Each passage has a 0-based `start` and exclusive `end` in characters, a `score` in nats and an
    `e_value`. If a segment ties with one of its subsegments, the subsegment is used. Null and empty
    texts score the same as any text without evidence. Time and memory are linear in text length.
    """

    def score_scan(scan: Column) -> Column:
        def with_e_value(segment: Column) -> Column:
            log_e = model.law.log_e_value(segment["score"], scan["n_words"])
            return segment.withField("e_value", exp(log_e))

        passages = transform(scan["segments"], with_e_value)
        log_odds = model.intercept + model.slope * model.law.evidence(scan)
        return struct(
            (1 / (1 + exp(-log_odds))).alias("score"),
            F.filter(passages, lambda passage: passage["e_value"] <= max_e_value).alias(
                "passages"
            ),
        )

    return bind_once(_scan(text, model.lexicon), score_scan)


def build_toxicity_report(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `digest` and the `score_toxicity` fields for each row of `docs`.

    Duplicate rows get identical results, other columns are not read, and empty input gives no rows.
    """
    toxicity = score_toxicity(col("text"), model).alias("found")
    return (
        select_keyed_texts(docs)
        .select(*DOC_KEY_COLUMNS, toxicity)
        .select(*DOC_KEY_COLUMNS, "found.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, keeping all columns."""
    return drop_flagged_documents(
        docs, build_toxicity_report(docs, model).where(col("score") >= threshold)
    )


def mask_toxic_passages(
    docs: DataFrame,
    model: ToxicityModel,
    mask: str = "[removed]",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return all documents, replacing each significant passage of the toxic ones with `mask`.

    This retains long texts that `drop_toxic` would discard over a single insult. Texts scoring
    below `threshold`, null and empty texts, and all other columns are unchanged. Rows are scored
    independently, without a shuffle, in time and memory linear in text length.
    """
    text = col("text")

    def apply_mask(toxicity: Column) -> Column:
        edits = transform(
            toxicity["passages"], lambda passage: passage.withField("text", lit(mask))
        )
        is_toxic = (toxicity["score"] >= threshold) & (size(toxicity["passages"]) > 0)
        return when(
            is_toxic, apply_span_edits(split(make_valid_utf8(text), ""), edits)
        ).otherwise(text)

    return docs.withColumn("text", bind_once(score_toxicity(text, model), apply_mask))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    valid_labels = labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
    valid_labels = valid_labels.where(
        col("doc_id").isNotNull() & col("toxic").isin(0, 1)
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_labels)
    unique_examples = (
        select_keyed_texts(docs.where(col("text").isNotNull()))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("digest")
        .agg(
            any_value("text").alias("text"),
            F.round(avg("toxic")).cast("int").alias("toxic"),
        )
    )
    return store(unique_examples)


def _count_tokens_by_label(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each `token`."""

    def deduplicate(**columns: np.ndarray) -> pa.Table:
        return (
            pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
        )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            tokenized = _tokenize(chunk["text"])
            doc_words = deduplicate(
                code=tokenized.codes,
                holder=group_indices_from_sizes(np.diff(tokenized.bounds)),
            )
            tokens = tokenized.hashes[:, doc_words["code"].to_numpy()]
            doc_tokens = deduplicate(
                token=tokens.ravel(), holder=np.tile(doc_words["holder"], len(tokens))
            )
            labels = chunk["toxic"].take(doc_tokens["holder"])
            labelled_tokens = pa.table({"token": doc_tokens["token"], "toxic": labels})
            aggregations = [("toxic", "sum"), ("toxic", "count")]
            counts = labelled_tokens.group_by("token", use_threads=False).aggregate(
                aggregations
            )
            yield from counts.select(["token", "toxic_sum", "toxic_count"]).to_batches()

    texts = examples.select(make_valid_utf8("text").alias("text"), "toxic")
    partial_counts = texts.mapInArrow(
        count_tokens, "token long, toxic_sum long, toxic_count long"
    )
    toxic_total = F.sum("toxic_sum")
    return partial_counts.groupBy("token").agg(
        toxic_total.alias("toxic"), (F.sum("toxic_count") - toxic_total).alias("clean")
    )


def _build_lexicons(token_counts: DataFrame) -> list[Lexicon]:
    """Return the full lexicon, then its leave-one-out variants for clean and for toxic examples."""
    kind = pmod("token", lit(_NUM_KINDS)).cast("int")
    kinds, *histogram = _collect_sorted_columns(
        token_counts.groupBy(kind.alias("kind"), "toxic", "clean").count()
    )
    mixtures = [
        DirichletMixture.fit(*(column[kinds == kind_id] for column in histogram))
        for kind_id in range(1 + len(STEM_LENGTHS))
    ]
    base_rate = lit([float(mixture.base) for mixture in mixtures])[kind]
    candidates = _collect_sorted_columns(
        token_counts.where(col("toxic") > base_rate * (col("toxic") + col("clean") - 1))
    )

    lexicon_entries = [[], [], []]
    for kind_id, mixture in enumerate(mixtures):
        tokens, toxic, clean = (
            column[candidates[0] % _NUM_KINDS == kind_id] for column in candidates
        )
        count_variants = [
            (toxic, clean),
            (toxic, np.maximum(clean - 1, 0)),
            (toxic - 1, clean),
        ]
        for entries, counts in zip(lexicon_entries, count_variants):
            millinats = np.rint(_UNITS_PER_NAT * mixture.log_odds(*counts)).astype(
                np.int64
            )
            entries.append(
                np.stack([tokens, millinats])[
                    :, millinats > _UNITS_PER_NAT * TAIL_THRESHOLD
                ]
            )
    return [Lexicon(*np.concatenate(entries, axis=1)) for entries in lexicon_entries]


def _fit_extreme_value_law(clean_scans: DataFrame) -> ExtremeValueLaw:
    """Estimate the rate and decay from the tail segment count and mean excess over the threshold.

    One pseudo-segment is added for smoothing, with the excess of 1 expected of true log-odds.
    """
    scores = col("scan.segments.score")
    excess = aggregate(
        scores, lit(0.0), lambda acc, score: acc + score - TAIL_THRESHOLD
    )
    totals = clean_scans.agg(
        F.sum("scan.n_words"), F.sum(size(scores)), F.round(F.sum(excess), 3)
    )
    n_words, n_segments, excess = totals.fillna(0).first()
    return ExtremeValueLaw(
        (n_segments + 1) / (n_words + 1), (n_segments + 1) / (excess + 1)
    )


def _calibrate(scans: DataFrame, law: ExtremeValueLaw) -> list[float]:
    """Fit a logistic regression of the label on the evidence and return its intercept and slope."""
    rounded_evidence = F.round(law.evidence(col("scan")), _EVIDENCE_DIGITS)
    evidence, labels, counts = _collect_sorted_columns(
        scans.groupBy(rounded_evidence, "toxic").count()
    )
    # A clean pseudo-example with zero evidence and light L2 regularisation keep the weights finite.
    design_matrix = np.stack([np.ones(len(labels) + 1), np.append(evidence, 0)], axis=1)
    labels, counts = np.append(labels, 0), np.append(counts, 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ weights
        loss = (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + 0.01 * weights @ weights
        )
        return (
            loss,
            (counts * (sigmoid(log_odds) - labels)) @ design_matrix + 0.02 * weights,
        )

    intercept, slope = minimize_lbfgs(objective, 2, iterations=100).tolist()
    return [intercept, max(slope, 0.0)]


def _scan(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct with the text's `n_words` and its maximal `segments` above the tail threshold."""
    segment_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        tokenized = _tokenize(texts)
        log_odds = (
            lexicon.look_up(tokenized.hashes.ravel())
            .reshape(tokenized.hashes.shape)
            .max(axis=0)
        )
        segments = [[] for _ in range(len(texts))]
        scores = log_odds[tokenized.codes] - round(_UNITS_PER_NAT * WORD_PENALTY)
        for text_index, segment in find_maximal_segments(scores, tokenized.bounds):
            if (nats := segment.score / _UNITS_PER_NAT) > TAIL_THRESHOLD:
                span = tokenized.starts[segment.start], tokenized.ends[segment.end - 1]
                segments[text_index].append((*span, nats))
        columns = [
            np.diff(tokenized.bounds),
            pa.array(segments, pa.list_(segment_type)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "segments"])

    return apply_text_udf(text, scan_batch, _SCAN_SCHEMA)


def _tokenize(texts: pa.Array) -> _TokenizedBatch:
    """Split texts into words, computing each span's polynomial hash from two prefix sums."""
    padded_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts).fill_null(""), "", " "
    )
    chars, lengths = to_code_points(padded_texts)
    unique_chars = np.flatnonzero(np.bincount(chars))
    is_word_char = np.zeros(chars.max(initial=0) + 1, bool)
    symbols = pa.array(map(chr, unique_chars), pa.string())
    is_word_char[unique_chars] = pc.match_substring_regex(
        symbols, r"[\pL\pM\pN]"
    ).to_pylist()
    starts, ends = (
        np.flatnonzero(np.diff(is_word_char[chars], prepend=False)).reshape(-1, 2).T
    )

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(chars), base, np.uint64))

    terms = chars.astype(np.uint64) * compute_powers(_HASH_BASE)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    inverse_powers = compute_powers(pow(_HASH_BASE, -1, 1 << 64))[starts]

    def hash_spans(
        word_indices: np.ndarray | slice, span_ends: np.ndarray
    ) -> np.ndarray:
        return (
            (prefix_sums[span_ends] - prefix_sums[starts[word_indices]])
            * inverse_powers[word_indices]
        ).view(np.int64) * _NUM_KINDS

    codes, unique_hashes = pd.factorize(hash_spans(slice(None), ends))
    word_index_by_code = np.empty(len(unique_hashes), np.int64)
    word_index_by_code[codes] = np.arange(len(codes))
    hashes = np.tile(unique_hashes, (1 + len(STEM_LENGTHS), 1))
    word_lengths = (ends - starts)[word_index_by_code]
    for kind, stem_length in enumerate(STEM_LENGTHS, 1):
        longer_words = word_index_by_code[word_lengths > stem_length]
        hashes[kind, word_lengths > stem_length] = (
            hash_spans(longer_words, starts[longer_words] + stem_length) + kind
        )

    text_starts = offsets(lengths)
    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return _TokenizedBatch(
        hashes, codes, starts - base_offsets, ends - base_offsets, bounds
    )


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect an aggregate of the bounded training sample, sorted to be independent of partitioning."""
    table = df.toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [column.to_numpy() for column in sorted_table.columns]
