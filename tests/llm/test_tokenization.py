from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from leadmill.llm.jobs import document_token_counts, encoded_documents
from leadmill.llm.lattice import build_trie
from leadmill.llm.piece_encoding import Transfer, find_best_state_path, decode, encode
from leadmill.llm.token_counts import count_tokens, aggregate_token_counts
from leadmill.llm.vocabulary import load_vocabulary
from tests.llm.support import make_corpus, get_executed_plan, make_unique_text
from tests.support import apply_column_function, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  Two  spaces\r\n\tand a tab ",
    "internationalization" * 9,
    " " * 70 + "x",
    "=" * 67 + "a" * 41,
    "Привет, 世界! 🦩 ﬁn\x00\U0010ffff <s> <unk> <0x41>",
    *("".join(Random(i).choices("aeinrst -=.é▁\n", k=90)) for i in range(20)),
]


def build_unigram_model(vocabulary, model_dir, costs: range):
    """Convert the BPE model to a unigram model with the same pieces and synthetic scores."""
    model = ModelProto.FromString(vocabulary.serialized_model)
    rng = Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.choice(costs) / 256
    (model_dir / "unigram.model").write_bytes(model.SerializeToString())
    return load_vocabulary(str(model_dir / "unigram.model"))


@pytest.fixture(scope="module")
def unigram(vocabulary, tmp_path_factory):
    return build_unigram_model(
        vocabulary, tmp_path_factory.mktemp("model"), range(2 << 8, 14 << 8)
    )


@pytest.fixture(scope="module")
def tied_unigram(vocabulary, tmp_path_factory):
    """Unigram model with only two distinct scores, so most words have tied best segmentations."""
    return build_unigram_model(
        vocabulary, tmp_path_factory.mktemp("model"), range(256, 513, 256)
    )


def make_encoder(vocabulary) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=vocabulary.serialized_model)


def encode_texts(spark, texts, vocabulary, chunk_chars) -> list[list[int]]:
    rows = encode(
        make_corpus(spark, list(enumerate(texts))), vocabulary, chunk_chars
    ).collect()
    return [row.ids for row in sorted(rows)]


def test_sample_token_ids_match_sentencepiece(
    spark, tables, sample_documents, vocabulary
):
    token_ids = make_encoder(vocabulary).encode(
        [doc["text"] for doc in sample_documents]
    )
    expected = sorted(
        (doc["doc_id"], ids, len(ids), True)
        for doc, ids in zip(sample_documents, token_ids, strict=True)
    )
    assert collect_sorted_rows(encoded_documents(spark, tables)) == expected
    assert collect_sorted_rows(document_token_counts(spark, tables)) == [
        (row[0], row[2]) for row in expected
    ]


@pytest.mark.parametrize("chunk_chars", [1, 7, 50, 10_000])
def test_bpe_ids_are_independent_of_chunk_size(spark, vocabulary, chunk_chars):
    assert encode_texts(
        spark, EDGE_CASE_TEXTS, vocabulary, chunk_chars
    ) == make_encoder(vocabulary).encode(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("chunk_chars", [3, 50, 10_000])
def test_unigram_path_scores_match_sequential_encoder(spark, unigram, chunk_chars):
    encoder = make_encoder(unigram)
    for text, ids in zip(
        EDGE_CASE_TEXTS,
        encode_texts(spark, EDGE_CASE_TEXTS, unigram, chunk_chars),
        strict=True,
    ):
        assert unigram.scores[ids].sum() == unigram.scores[encoder.encode(text)].sum()
        assert encoder.decode(ids) == text.replace("▁", " ")


@pytest.mark.parametrize("chunk_chars", [1, 3, 17, 50, 10_000])
def test_unigram_tie_breaking_matches_sentencepiece(spark, tied_unigram, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        make_unique_text(1, 100),
        make_unique_text(2, 60).replace(" ", ""),
        "ab" * 151,
        "a" * 203,
    ]
    expected = make_encoder(tied_unigram).encode(texts)
    assert encode_texts(spark, texts, tied_unigram, chunk_chars) == expected


@pytest.mark.parametrize("n_matrices", range(1, 8))
def test_best_state_path_matches_brute_force(n_matrices):
    rng = np.random.default_rng(n_matrices)
    sizes = [1, *rng.integers(1, 4, n_matrices)]
    matrices = [rng.normal(size=sizes[i : i + 2]) for i in range(n_matrices)]
    paths = product(*map(range, sizes))
    best_path = max(
        paths, key=lambda path: sum(m[path[i : i + 2]] for i, m in enumerate(matrices))
    )
    assert find_best_state_path(
        [Transfer(m, np.zeros(m.shape, int)) for m in matrices]
    ) == list(best_path[1:])


def test_long_texts_duplicates_and_nulls_round_trip(spark, vocabulary):
    long_text = make_unique_text(0, 60_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text[:40_000].replace(" ", "")),
        (3, None),
        (None, "x"),
    ]
    encoded_df = encode(make_corpus(spark, rows), vocabulary)
    actual = collect_sorted_rows(
        encoded_df.select("doc_id", decode(col("ids"), vocabulary), "ids")
    )
    encoder = make_encoder(vocabulary)
    assert actual == [
        (i, text, text and encoder.encode(text)) for i, text in [rows[-1], *rows[:-1]]
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    hello_ids = make_encoder(vocabulary).encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0],
        [*hello_ids, None, -5, 10**6],
        [*hello_ids, 3 + 0xFF],
    ]
    texts = apply_column_function(
        spark, lambda ids: decode(ids, vocabulary), id_lists, "array<int>"
    )
    assert texts == [None, "", "Hello", "Hello ⁇ ", "Hello" + " ⁇ " * 3, "Hello�"]


@pytest.mark.parametrize("model", ["vocabulary", "unigram"])
def test_token_counts_match_encoded_lengths(spark, request, model):
    vocabulary = request.getfixturevalue(model)
    encoder = make_encoder(vocabulary)
    texts = [*EDGE_CASE_TEXTS, "ab" * 3000]
    long_text = make_unique_text(0, 60_000)
    counts = apply_column_function(
        spark, lambda text: count_tokens(text, vocabulary), [*texts, long_text, None]
    )
    # SentencePiece sums scores in single precision, so encode word by word to keep the sums exact.
    long_text_count = sum(map(len, encoder.encode(long_text.split())))
    assert counts == [*map(len, encoder.encode(texts)), long_text_count, 0]


def test_trie_shares_nodes_for_common_prefixes():
    nodes, levels = build_trie(
        np.array(list(b"teatente")), np.array([3, 3, 2]), np.zeros(3, int)
    )
    assert nodes.tolist() == [1, 2, 3, 1, 2, 4, 1, 2] and levels == [1, 2, 3, 5]


def test_aggregates_token_counts_by_group(spark, vocabulary):
    docs_df = make_corpus(spark, [(1, "a b"), (1, "a b"), (2, None), (None, "c")])
    assert collect_sorted_rows(
        aggregate_token_counts(docs_df, vocabulary), "n_docs", "n_tokens"
    ) == [(4, 5)]
    counts_by_id_df = aggregate_token_counts(docs_df, vocabulary, ["doc_id"])
    assert collect_sorted_rows(
        counts_by_id_df, "group.doc_id", "n_docs", "n_tokens"
    ) == [(None, 1, 1), (1, 2, 4), (2, 1, 0)]


def test_count_tokens_does_not_shuffle(spark, tables, vocabulary):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    assert "Exchange" not in get_executed_plan(
        docs_df.select(count_tokens(col("text"), vocabulary))
    )


def test_empty_corpus(spark, vocabulary):
    assert encode_texts(spark, [], vocabulary, 10) == []
    assert aggregate_token_counts(make_corpus(spark, []), vocabulary).count() == 0
