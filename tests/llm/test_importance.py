import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from leadmill.llm.importance import (
    HashedNgrams,
    kl_divergence_from_target,
    importance_report,
    resample_by_importance,
)
from leadmill.llm.jobs import benchmark_importance
from tests.llm.support import (
    make_corpus,
    get_executed_plan,
    make_unique_text,
    check_and_collect_texts,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def brute_force_importance(
    rows, targets, orders, n_buckets, percent=10, min_words=20
) -> list[tuple]:
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = (tokens[i : i + n] for n in orders for i in range(len(tokens) - n + 1))
        return [crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    def gumbel_noise(doc_id):
        id_hash = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        return floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    totals = source_counts.total() + n_buckets, target_counts.total() + n_buckets
    scored, eligible = [], []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * totals[0] / ((source_counts[b] + 1) * totals[1])
            for b in hash_ngrams(text)
        ]
        weight = sum(floor(1000 * log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        score = None if doc_id is None else weight + gumbel_noise(doc_id)
        scored.append([doc_id, len(ratios), weight, score, None])
        if score is not None and len(tokenize(text)) >= min_words:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


def test_benchmark_importance_matches_reference_sql(spark, tables):
    assert_matches_sql(
        benchmark_importance(spark, tables), "benchmark_importance", tables
    )


@pytest.mark.parametrize("orders, n_buckets", [((1, 2), 10_000), ((3,), 70_000)])
def test_overlapping_ngrams_and_blockwise_ranking_match_brute_force(
    spark, sample_documents, small_keys_are_hot, orders, n_buckets
):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents[:300]]
    targets = [doc["text"] for doc in sample_documents[-20:]]
    target_df = make_corpus(spark, dict(enumerate(targets)))
    report_df = importance_report(
        make_corpus(spark, rows), target_df, HashedNgrams(orders, n_buckets), 90
    )
    expected = brute_force_importance(rows, targets, orders, n_buckets, 90)
    assert_same_rows(collect_sorted_rows(report_df, *RESULT_COLUMNS), expected)
    assert len({row[3] for row in expected if row[4]}) < sum(
        bool(row[4]) for row in expected
    )
    assert "_block" in get_executed_plan(report_df)


def test_resampling_selects_documents_similar_to_target(spark):
    target_words = make_unique_text(0, 300).split()
    other_words = make_unique_text(1, 300).split()
    texts = {
        i: " ".join((other_words if i % 20 else target_words)[i : i + 40])
        for i in range(200)
    }
    target_df = make_corpus(spark, {i: " ".join(target_words) for i in range(500)})
    sampled = dict(
        check_and_collect_texts(
            resample_by_importance(make_corpus(spark, texts), target_df, percent=4)
        )
    )
    assert len(sampled) == 8 and all(
        i % 20 == 0 and texts[i] == text for i, text in sampled.items()
    )


@pytest.mark.parametrize("targets", [[], [None, "a b É"]])
def test_handles_edge_case_rows(spark, targets):
    rows = [
        (1, None),
        (2, ""),
        (3, " _-\0 "),
        (4, "A_b\tÉé x"),
        (5, make_unique_text(0, 200_000)),
    ]
    rows += [(6, "a b c"), (6, "a b c"), (None, "a b c"), (-7, "b, a!")]
    target_df = make_corpus(spark, dict(enumerate(targets)))
    report_df = importance_report(
        make_corpus(spark, rows), target_df, percent=100, min_words=2
    )
    expected = brute_force_importance(rows, targets, (1, 2), 10_000, 100, 2)
    assert_same_rows(collect_sorted_rows(report_df, *RESULT_COLUMNS), expected)


def test_kl_divergence_uses_add_one_smoothing(spark):
    assert [crc32(word) % 2 for word in (b"a", b"d")] == [1, 0]
    features = HashedNgrams((1,), 2)
    target_df = make_corpus(spark, {1: "a A"})

    def compute_divergence(rows: list[tuple]) -> float:
        return kl_divergence_from_target(make_corpus(spark, rows), target_df, features)

    assert compute_divergence([(1, "a, a"), (2, None), (3, "")]) == 0
    assert compute_divergence([(1, "d"), (1, "d")]) == pytest.approx(
        0.75 * log(3) + 0.25 * log(1 / 3)
    )
    assert compute_divergence([]) == pytest.approx(0.75 * log(1.5) + 0.25 * log(0.5))


def test_handles_empty_corpus(spark):
    assert (
        importance_report(
            make_corpus(spark, []), make_corpus(spark, {1: "a"})
        ).collect()
        == []
    )
