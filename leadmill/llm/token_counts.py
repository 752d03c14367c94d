"""Count tokens without materializing them, using dynamic programming over a trie.

Each task inserts the distinct pre-tokens of its texts into a trie. The best segmentation of a
prefix does not depend on what follows, so the unigram forward score is computed once per node, and
the token count of its best path is stored with it. A text's count is the sum of the counts at the
nodes where its pre-tokens end. Nothing is shuffled, so no word or source can be a hot key.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from leadmill.llm.batches import apply_text_udf, offsets
from leadmill.llm.lattice import (
    TEXT_SLICE_BYTES,
    Lattice,
    count_ids_per_piece,
    map_pretokens,
    split_pretokens,
)
from leadmill.llm.vocabulary import Vocabulary


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of token ids the text encodes to, or 0 for a null or empty text.

    Ties between segmentations go to the one with the longest last piece. A very long pre-token is
    processed one character at a time, about forty times slower than the same amount of prose.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        pretokens = split_pretokens(vocabulary.normalize(texts), vocabulary)
        counts = map_pretokens(pretokens, vocabulary, terminal_counts).to_numpy()
        return pa.array(np.diff(offsets(counts)[pretokens.bounds]))

    return apply_text_udf(text, count_batch, "long", TEXT_SLICE_BYTES)


def aggregate_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_docs` and `n_tokens` per `group`, a struct of the `by` columns, counting duplicates."""
    group = struct(*by).alias("group")
    token_count = count_tokens(col("text"), vocabulary)
    grouped = docs.select(group, token_count.alias("tokens")).groupBy("group")
    return grouped.agg(count("*").alias("n_docs"), F.sum("tokens").alias("n_tokens"))


def terminal_counts(trie: Lattice) -> pa.Array:
    """Return each non-empty pre-token's token count, accumulated along the trie's best paths."""
    counts = np.zeros(trie.levels[-1], np.int64)
    for level in map(slice, trie.levels, trie.levels[1:]):
        pieces = trie.last[level]
        last_chars = trie.characters[trie.node_ends[level]]
        prefix_counts = counts[trie.node_at_start_of(pieces, level)]
        counts[level] = prefix_counts + count_ids_per_piece(
            trie.vocabulary, pieces, last_chars
        )
    return pa.array(counts[trie.node_after[trie.bounds[1:] - 1]])
