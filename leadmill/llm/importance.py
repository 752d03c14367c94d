"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Separators
are collapsed to single spaces, so each n-gram is a substring of the text. An overlapping regex
search finds all n-grams of each order, and CRC-32 hashes them into buckets.

Texts are scanned once and never shuffled. Their bucket ids are materialized, two bytes each, and
reused for both the corpus counts and the document weights. All weights and scores are integer
thousandths of a nat, so results do not depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    explode,
    floor,
    lit,
    log,
    sequence,
    sha2,
    substring,
    when,
)

from leadmill.llm.batches import (
    apply_text_udf,
    offsets,
    slice_by_bytes,
    strings_to_bytes,
)
from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    store,
    select_keyed_texts,
    join_findings,
)
from leadmill.operators.ordered import OrderedGroups

NGRAM_ORDERS = (1, 2)
NUM_BUCKETS = 10_000
SAMPLE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024
UNITS_PER_NAT = 1000

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """A featurizer that hashes a text's word n-grams of the given `orders` into `n_buckets`."""

    orders: tuple[int, ...] = NGRAM_ORDERS
    n_buckets: int = NUM_BUCKETS

    def __post_init__(self):
        if min(self.orders, default=0) < 1 or not 0 < self.n_buckets <= 1 << 24:
            raise ValueError(
                "orders must be positive, and the buckets from 1 to 2 ** 24"
            )

    def of(self, text: Column) -> Column:
        """Return a struct of the text's `n_words` and packed `buckets`. A null text has no words."""
        return apply_text_udf(
            text, self._scan, "struct<n_words: long, buckets: binary>"
        )

    def count(self, features_df: DataFrame) -> np.ndarray:
        """Count each bucket's occurrences in the `buckets` column. Each task emits one histogram."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for packed in (
                batch[0][chunk]
                for batch in batches
                for chunk in slice_by_bytes(batch[0])
            ):
                counts += np.bincount(self._unpack(packed)[0], minlength=self.n_buckets)
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
            )

        partial_counts = features_df.select("buckets").mapInArrow(
            count_partition, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts

    def weigh(self, buckets: Column, log_ratios: np.ndarray) -> Column:
        """Return a struct of `n_features` and `weight`, their floored mean log ratio (0 if empty)."""

        def compute_weights(packed: pa.Array) -> pa.Array:
            bucket_ids, bounds = self._unpack(packed)
            n_features = np.diff(bounds)
            sums = np.diff(offsets(log_ratios[bucket_ids])[bounds])
            columns = [n_features, sums // np.maximum(n_features, 1)]
            return pa.StructArray.from_arrays(columns, ["n_features", "weight"])

        def compute_weights_in_chunks(packed: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [compute_weights(packed[chunk]) for chunk in slice_by_bytes(packed)]
            )

        return arrow_udf(
            compute_weights_in_chunks, "struct<n_features: long, weight: long>"
        )(buckets)

    @property
    def _item(self) -> np.dtype:
        return np.dtype("<u2" if self.n_buckets <= 1 << 16 else "<u4")

    def _scan(self, texts: pa.Array) -> pa.Array:
        # A match must be bounded on each side by a space or by the start or end of the text.
        patterns = (b" ".join([b"[^ ]++"] * order) for order in self.orders)
        scanners = [
            regex.compile(b"(?<![^ ])%b(?![^ ])" % pattern).finditer
            for pattern in patterns
        ]
        n_words, packed = [], []
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            normalized = b" ".join(text.translate(_BYTE_NORMALIZATION_TABLE).split())
            matches = (
                scan(normalized, overlapped=True, concurrent=False) for scan in scanners
            )
            ngrams = map(itemgetter(0), chain.from_iterable(matches))
            buckets = np.fromiter(map(crc32, ngrams), np.uint32) % self.n_buckets
            n_words.append(normalized.count(b" ") + bool(normalized))
            packed.append(buckets.astype(self._item).tobytes())
        columns = [pa.array(n_words, pa.int64()), pa.array(packed, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_words", "buckets"])

    def _unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = strings_to_bytes(packed)
        return data.view(self._item), bounds // self._item.itemsize


def bucket_log_ratios(
    target_counts: np.ndarray, source_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's floored target-to-source log probability ratio, with add-one smoothing."""
    numerator = (target_counts + 1.0) * float(source_counts.sum() + len(source_counts))
    denominator = (source_counts + 1.0) * float(
        target_counts.sum() + len(target_counts)
    )
    return np.floor(UNITS_PER_NAT * np.log(numerator / denominator)).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and id, so task retries are deterministic."""
    digest = sha2(concat(lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def importance_report(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return `doc_id`, `digest`, `n_features`, `weight`, `score` and `rank` per row of `docs`.

    The score is the weight plus Gumbel noise, so taking the top scores samples without
    replacement. Of the documents with at least `min_words` words, `percent` percent (rounded down)
    are sampled and ranked from 1, with ties broken by the smaller id. All others have a null rank.

    Null and empty texts have no features and weight 0. Rows with a null id count toward the
    statistics but get no score and are never sampled. Duplicate rows are each counted and get
    consecutive ranks. An empty `target` favours rare features, and empty `docs` returns no rows.
    Time and memory are linear in the length of a text. Only `doc_id` and `text` are read.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    features_col = features.of(col("text")).alias("found")
    features_df = store(
        select_keyed_texts(docs)
        .select(*DOC_KEY_COLUMNS, features_col)
        .select(*DOC_KEY_COLUMNS, "found.*")
    )
    target_counts = features.count(target.select(features_col).select("found.*"))
    log_ratios = bucket_log_ratios(target_counts, features.count(features_df))

    weighted = features_df.withColumn(
        "mean", features.weigh(col("buckets"), log_ratios)
    )
    scored = weighted.select(
        *DOC_KEY_COLUMNS,
        "mean.*",
        (col("mean.weight") + gumbel_noise(col("doc_id"), seed)).alias("score"),
        ((col("n_words") >= min_words) & col("doc_id").isNotNull()).alias("eligible"),
    )
    return _rank_by_score(scored, percent).select(
        *DOC_KEY_COLUMNS, "n_features", "weight", "score", "rank"
    )


def resample_by_importance(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `importance_report` samples with `options`, with all columns.

    If any copy of a duplicate row is sampled, all copies are kept.
    """
    sampled = importance_report(docs, target, **options).where(col("rank").isNotNull())
    joined, findings_col = join_findings(
        docs, sampled.select(*DOC_KEY_COLUMNS).distinct()
    )
    return joined.where(findings_col.isNotNull()).drop(findings_col)


def kl_divergence_from_target(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> float:
    """Return KL(target || docs) in nats between the add-one smoothed bucket distributions.

    The reduction relative to a random sample of the same size measures the benefit of resampling
    before any model is trained. Null and empty texts contribute nothing, and duplicate rows are
    each counted. A table without features has a uniform distribution.
    """

    def compute_distribution(texts: DataFrame) -> np.ndarray:
        buckets = features.of(col("text"))["buckets"]
        counts = features.count(texts.select(buckets.alias("buckets")))
        return (counts + 1) / (counts.sum() + len(counts))

    target_probs = compute_distribution(target)
    return float(
        target_probs
        @ np.log(target_probs / compute_distribution(select_keyed_texts(docs)))
    )


def _rank_by_score(scored: DataFrame, percent: int) -> DataFrame:
    """Rank the eligible rows block by block to avoid a single-partition sort."""
    deduped = scored.groupBy(*scored.columns).agg(F.count("*").alias("copies"))
    deduped = store(deduped.withColumn("order", -col("score")))
    eligible = deduped.where("eligible")
    copies = col("copies")
    sample_size = percent * (eligible.agg(F.sum(copies)).first()[0] or 0) // 100

    cumulative = OrderedGroups.of(
        eligible, ["eligible"], ["order", *DOC_KEY_COLUMNS]
    ).running_sum(last=copies)
    combined = cumulative.rows.unionByName(
        deduped.where("not eligible"), allowMissingColumns=True
    )
    rank = col("last") - copies + col("copy")
    exploded = combined.withColumn("copy", explode(sequence(lit(1), copies)))
    return exploded.withColumn("rank", when(rank <= sample_size, rank))
