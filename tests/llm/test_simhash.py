import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from leadmill.llm.jobs import simhash_groups
from leadmill.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from leadmill.runtime import create_metadata_df
from tests.llm.support import make_corpus, make_unique_text, check_and_collect_texts
from tests.support import brute_force_components, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = (
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    )
    return int("".join(bits) or "0", 2)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def links(fingerprints: set[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def assert_finds_all_pairs(
    spark, fingerprints: set[int], max_distance: int, n_segments: int
) -> None:
    df = create_metadata_df(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    actual = sorted(
        sorted(pair)
        for pair in find_hamming_pairs(df, max_distance, n_segments).collect()
    )
    assert actual == sorted(
        sorted(map(signed, pair)) for pair in links(fingerprints, max_distance)
    )


def test_groups_match_brute_force(spark, sample_documents, tmp_path):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    # Extending a text one word at a time produces a chain of near-duplicates.
    texts |= {-i: make_unique_text(0, 300 + i) for i in range(1, 200)}
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = brute_force_components(links(set(fingerprints.values()), 2))
    expected = [
        (
            i,
            f"{fingerprint:016x}",
            min(
                j
                for j, bits in fingerprints.items()
                if bits in groups.get(fingerprint, {fingerprint})
            ),
        )
        for i, fingerprint in fingerprints.items()
    ]
    assert max(map(len, groups.values())) > 5
    assert collect_sorted_rows(simhash_groups(spark, str(tmp_path))) == sorted(expected)


@pytest.mark.parametrize(
    "distance, segments", [(0, 32), (1, 16), (2, 32), (2, 4), (3, 8)]
)
def test_grid_join_finds_all_pairs(spark, distance, segments):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, 0x123456789ABCDEF0]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.randrange(64) ^ rng.getrandbits(2)
        )
    assert_finds_all_pairs(spark, set(fingerprints), distance, segments)


def test_splits_skewed_grid_point_and_verifies_candidates(spark, small_keys_are_hot):
    colliding_fingerprints = {
        sum((1 + (n >> i & 1)) << 2 * i for i in range(8)) for n in range(256)
    }
    assert_finds_all_pairs(spark, colliding_fingerprints | {0x5554, 0x5557}, 2, 32)


def test_handles_edge_case_rows(spark):
    long_text = make_unique_text(1, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "ONE\n"),
        (6, "Ä b  C"),
        (7, long_text),
    ]
    rows += [(8, long_text + " tail"), (4, "One"), (None, "one"), (None, "alone here")]
    groups_df = find_near_duplicate_groups(make_corpus(spark, rows))
    component_ids = [1, 1, 1, 4, 4, 6, 7, 7, 4, 4, None]
    expected = [
        (i, signed(reference_simhash(text)), c)
        for (i, text), c in zip(rows, component_ids, strict=True)
    ]
    actual = collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated = check_and_collect_texts(
        drop_near_duplicates(make_corpus(spark, rows))
    )
    assert [doc_id for doc_id, _ in deduplicated] == [1, 4, 4, 6, 7, None]


def test_handles_empty_corpus(spark):
    assert check_and_collect_texts(drop_near_duplicates(make_corpus(spark, []))) == []
