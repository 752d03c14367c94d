from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from leadmill.llm.frequency_trie import FrequencyTrie, EncodedWords
from leadmill.llm.jobs import spelling_groups
from leadmill.llm.spelling_variants import (
    find_single_edit_pairs,
    normalize_spelling,
    find_spelling_variants,
    extract_word_occurrences,
)
from leadmill.runtime import create_metadata_df
from tests.llm.support import make_corpus, check_and_collect_texts
from tests.support import assert_matches_sql, collect_sorted_rows


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    return [pair for pair in combinations(sorted(words), 2) if one_edit_apart(*pair)]


def random_words(seed: int, alphabet: str, count: int) -> list[str]:
    rng = Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)}
    )


def collect_spelling_variants(
    spark, counts: dict[str, int], **options
) -> dict[str, tuple]:
    counts_df = create_metadata_df(spark, list(counts.items()), "word string, n int")
    occurrences_df = counts_df.selectExpr(
        "explode(array_repeat(word, n)) as word", "'clash' as n"
    )
    return {
        word: tuple(rest)
        for word, *rest in collect_sorted_rows(
            find_spelling_variants(occurrences_df, **options)
        )
    }


@pytest.mark.parametrize(
    "groups", [["a", "b", "c", "é"], ["ab", "c"], [""], ["", "𝔞é", "b", "z"]]
)
def test_trie_finds_each_pair_once_for_any_letter_grouping(groups):
    words = random_words(len(groups), "abcé𝔞", 900)
    encoded_words = EncodedWords(pa.array(words), groups)
    match_batches = FrequencyTrie(encoded_words).near(
        encoded_words, np.zeros(len(words), int)
    )
    pairs = [
        tuple(sorted((words[i], words[j])))
        for batch in match_batches
        for i, j in zip(*batch)
    ]
    assert sorted(pairs) == brute_force_one_edit_pairs(words)


@pytest.mark.parametrize("subtree_words", [100_000, 60])
def test_pairs_match_brute_force_with_skewed_trie_leaf(spark, subtree_words):
    words = sorted(
        {*random_words(0, "abcd\n", 1100), *map("".join, permutations("aabcd\n"))}
    )
    counts_df = create_metadata_df(
        spark, [(word, 1) for word in words], "word string, n long"
    )
    pairs = find_single_edit_pairs(counts_df, subtree_words).collect()
    assert sorted(
        tuple(sorted((row.word, row.near))) for row in pairs
    ) == brute_force_one_edit_pairs(words)


def test_spelling_groups_match_reference_sql(spark, tables):
    assert_matches_sql(spelling_groups(spark, tables), "spelling_groups", tables)


def test_resolves_variant_chains_and_breaks_ties(spark, lookups_are_large):
    # Synthetic misspellings, each one edit further from the correct spelling.
    chain = {
        "separate": 20_000,
        "seperate": 2000,
        "seperete": 200,
        "seperet": 20,
        "ceperet": 2,
    }
    ties = {
        "balance": 30,
        "balancé": 30,
        "balancy": 3,
        "valance": 4,
        "balanc": 99,
        "balanced": 1,
    }
    assert collect_spelling_variants(spark, chain | ties) == {
        "separate": (None, "separate", 20_000, 1, None),
        "seperate": ("separate", "separate", 2000, 2, 20_000),
        "seperete": ("seperate", "separate", 200, 2, 2000),
        "seperet": ("seperete", "separate", 20, 2, 200),
        "ceperet": ("seperet", "separate", 2, 1, 20),
        "balance": (None, "balance", 30, 3, None),
        "balancé": (None, "balancé", 30, 2, None),
        "balancy": ("balance", "balance", 3, 2, 30),
        "valance": (None, "valance", 4, 1, None),
    }


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "ÉCLAIRS,Éclairs4éclairs"),
        (3, "éclairs"),
        (None, long_word),
    ]
    rows += [(4, f"{long_word[1:]} {long_word}")] * 2
    variants_df = find_spelling_variants(
        extract_word_occurrences(make_corpus(spark, rows))
    )
    expected = [
        (long_word, 3, 1),
        (long_word[1:], 2, 1),
        ("Éclairs", 2, 1),
        ("éclairs", 2, 1),
    ]
    assert collect_sorted_rows(variants_df, "word", "n", "n_near") == expected
    assert collect_spelling_variants(
        spark, {None: 3, "": 3, "a": 2}, min_length=0
    ).keys() == {"a"}


def test_handles_empty_corpus(spark):
    assert (
        find_spelling_variants(
            extract_word_occurrences(make_corpus(spark, []))
        ).collect()
        == []
    )


def test_normalize_spelling_preserves_case(spark):
    # The misspellings are synthetic.
    unchanged_rows = [(1, "treatment " * 60), (2, None), (3, ""), (4, "pretreatmnt")]
    misspelled_rows = [
        (5, "Treatmnt,\n🙂TREATMNT 2treatmnt"),
        *[(None, "a treatmnt.")] * 2,
    ]
    corrected_rows = [
        (5, "Treatment,\n🙂TREATMENT 2treatment"),
        *[(None, "a treatment.")] * 2,
    ]
    docs = make_corpus(spark, unchanged_rows + misspelled_rows)
    variants_df = find_spelling_variants(extract_word_occurrences(docs))
    assert (
        check_and_collect_texts(normalize_spelling(docs, variants_df))
        == unchanged_rows + corrected_rows
    )
    assert (
        check_and_collect_texts(normalize_spelling(docs, variants_df.limit(0)))
        == unchanged_rows + misspelled_rows
    )
    assert normalize_spelling(make_corpus(spark, []), variants_df).collect() == []


def test_normalize_spelling_handles_hot_key_and_long_text(spark, lookups_are_large):
    variants_df = create_metadata_df(
        spark, [("colour", "color")], "word string, root string"
    )
    texts = {i: "the colour " * (1 if i else 50_000) for i in range(100)}
    expected = [(i, text.replace("colour", "color")) for i, text in texts.items()]
    assert (
        check_and_collect_texts(
            normalize_spelling(make_corpus(spark, texts), variants_df)
        )
        == expected
    )
