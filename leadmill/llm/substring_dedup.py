"""Find and remove exact and near-duplicate passages across documents using seed-chain-align.

1. `seeds`: extract all word k-mers of a text. Those shared with earlier documents are exact matches.
2. `anchors`: chain the matches between two documents in order, with a gap penalty.
3. `chaining`: align the words along each chain to verify it and find its boundaries.

Each seed occurrence is matched against the first document containing it and the most recent earlier
one. This links all documents containing a phrase, however many, with two anchors each, and covers
both a passage's original and its latest revision. If those documents contain only fragments, a
passage appears as a run of shared seeds with no single source. Such runs go through the same steps
again with passage-length seeds, which finds every exact duplicate. Finally, in `holders`, seeds not
covered by any passage are matched against all other documents containing them, which finds the
near-duplicates masked by fragments.

Words are split on ASCII whitespace, lowercased and compared by 32-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.folders import Folder, get_shared_folder
from leadmill.llm.anchors import PassageRule, excerpts_of, seed_marks
from leadmill.llm.batches import (
    apply_text_udf,
    flat_map_rows,
    split_words,
    hash_strings,
    strings_from_bytes,
)
from leadmill.llm.chaining import Match, passages_along
from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    rewrite_texts,
    store,
    select_keyed_texts,
    join_findings,
)
from leadmill.llm.holders import remaining_passages
from leadmill.llm.seeds import WORD_BYTES, Seeds, shared_seeds
from leadmill.llm.spans import remove_word_spans, total_span_length
from leadmill.operators.ranges import build_range_id
from leadmill.operators.skew import skew_join
from leadmill.operators.union import union_all
from leadmill.runtime import broadcast_if_small, default_settings, get_task_count

MIN_WORDS = 50
MIN_SIMILARITY = 0.8
# Ten edits split a passage's other 40 words into at most 11 runs, so one has at least 4 words.
SEED_WORDS = 4
# A task processes about this many words at a time, or a single document if it is longer.
CHUNK_WORDS = 1 << 18
# Short seeds are three times the size of the corpus, so they are shuffled in this many rounds.
SEED_ROUNDS = 2

# Regular expressions match listed characters faster than ranges.
_WHITESPACE = r"\x20\x09\x0A\x0B\x0C\x0D"
_DOCS_PER_RANGE_BOUNDS = 500, 100_000
_PARQUET_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_PIECE_COLUMNS = ["chunk", *DOC_KEY_COLUMNS, "origin", "words"]
_EXCERPTS_SCHEMA = """chunk long, doc_id long, digest long, origin int, words binary, source_id long,
    matches array<struct<start: int, source_start: int, length: int>>, marks binary"""
_PASSAGE_FIELDS = ["start", "end", "source_id", "source_start", "source_end", "edits"]


def find_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    seed_words: int = SEED_WORDS,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Return the documents that duplicate part of a document with a smaller id.

    The result has `doc_id`, `digest`, the `passages` and their merged `spans`. Each passage has its
    `start` and exclusive `end` as word offsets, the corresponding offsets in its source, the
    `source_id` and the number of word `edits` between the two. It has at least `min_words` words
    and at most 1 - `min_similarity` edits per word. Passages contained in another are omitted, and
    among equal ones the one with the smallest source is kept.

    Rows with the same id are not compared with each other. Rows with a null id or text are ignored,
    and empty input gives empty output. A document needs about 300 bytes of memory per word. Runtime
    is quadratic in the number of documents that share a phrase shorter than a passage.
    """
    if min_words < 3 * seed_words - 2 or not 0 < min_similarity < 1:
        raise ValueError(
            "passages must be three seeds long, and the similarity between 0 and 1"
        )
    spark = docs.sparkSession
    rule = PassageRule(min_words, 1 - min_similarity, seed_words)
    with get_shared_folder(spark).workspace("passages") as work_dir, default_settings(
        spark, _PARQUET_COMPRESSION_CONF
    ):
        pieces = store(_assign_chunks(docs, chunk_words), work_dir)
        short_seed_excerpts = _extract_candidate_excerpts(
            pieces, seed_words, SEED_ROUNDS, rule, work_dir
        )
        unresolved = short_seed_excerpts.where(
            "source_id is null and words is not null"
        ).select(*_PIECE_COLUMNS)
        long_seed_excerpts = _extract_candidate_excerpts(
            unresolved, min_words, 1, rule, work_dir
        )
        chains = short_seed_excerpts.union(long_seed_excerpts).where(
            col("source_id").isNotNull()
        )
        aligned = store(
            _align_seed_chains(chains.drop("marks"), pieces, min_words, rule.edit_rate),
            work_dir,
        )
        marked_pieces = short_seed_excerpts.where(col("marks").isNotNull())
        remaining = remaining_passages(marked_pieces, aligned, pieces, rule, work_dir)
        return _aggregate_passages_by_document(aligned.union(remaining))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all documents with their duplicate `passages` and the whitespace after them removed."""
    return rewrite_texts(docs, passages, _remove_passage_words)


def passage_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return `doc_id`, the remaining `text`, the `n_removed` word count and `passages` per input row.

    `shares_passage` is also true for the documents that passages were copied from.
    """
    joined, findings = join_findings(docs.select("doc_id", "text"), passages)
    sources = passages.select(explode("passages.source_id").alias("doc_id")).distinct()
    source_flags = broadcast_if_small(store(sources)).withColumn("is_source", lit(True))
    return joined.join(source_flags, "doc_id", "left").select(
        "doc_id",
        when(findings.isNull(), col("text"))
        .otherwise(_remove_passage_words(findings))
        .alias("text"),
        total_span_length(findings["spans"]).alias("n_removed"),
        (findings.isNotNull() | col("is_source").isNotNull()).alias("shares_passage"),
        coalesce(findings["passages"], array()).alias("passages"),
    )


def _remove_passage_words(found: Column) -> Column:
    return remove_word_spans(col("text"), found["spans"], _WHITESPACE)


def _assign_chunks(docs: DataFrame, chunk_words: int) -> DataFrame:
    """Return one piece per distinct document, splitting id ranges into chunks by word count."""
    ids = docs.select(col("doc_id").cast("long")).dropna()
    num_docs, (min_docs, max_docs) = ids.count(), _DOCS_PER_RANGE_BOUNDS
    docs_per_range = min(
        max(num_docs / get_task_count(docs.sparkSession) / 4, min_docs), max_docs
    )
    id_range, _ = build_range_id(ids, col("doc_id"), num_docs, docs_per_range)

    words = apply_text_udf(col("text"), _pack_word_hashes, "binary").alias("words")
    window = Window.partitionBy("range").orderBy(*DOC_KEY_COLUMNS)
    byte_offset = F.sum(F.length("words")).over(window) - F.length("words")
    chunk = col("range").cast("long") * 2**32 + floor(
        byte_offset / WORD_BYTES / chunk_words
    )
    return (
        select_keyed_texts(
            docs.where(col("doc_id").isNotNull() & col("text").isNotNull())
        )
        .select(*DOC_KEY_COLUMNS, words, id_range.alias("range"))
        .withColumn(
            "is_copy",
            lag(struct(*DOC_KEY_COLUMNS))
            .over(window)
            .eqNullSafe(struct(*DOC_KEY_COLUMNS)),
        )
        .where(~col("is_copy"))
        .withColumns({"chunk": chunk, "origin": lit(0)})
        .select(*_PIECE_COLUMNS)
    )


def _extract_candidate_excerpts(
    pieces: DataFrame,
    seed_words: int,
    num_rounds: int,
    rule: PassageRule,
    work_dir: Folder,
) -> DataFrame:
    """Return the excerpt around each seed chain, plus the excerpts that need longer seeds.

    In a chain's `matches`, `start` is relative to the excerpt and `source_start` to the whole source.
    With short seeds, extra rows with null `words` carry each piece's `seed_marks` in `marks`.
    """
    row_type = pa.struct(list(to_arrow_schema(StructType.fromDDL(_EXCERPTS_SCHEMA))))

    def process_chunk(chunk: pa.Table, seed_hits: pa.Table) -> pa.Table:
        sorted_chunk = chunk.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "origin")]
        )
        (batch,) = sorted_chunk.combine_chunks().to_batches()
        seeds, rows = Seeds(batch, seed_words), []
        piece_metadata = list(
            zip(
                *(batch[name].to_pylist() for name in _PIECE_COLUMNS[:-1]),
                seeds.bounds.tolist(),
            )
        )
        shared = seeds.shared(seed_hits)
        for piece, start, end, source_id, chain in excerpts_of(
            seeds, shared, seed_words, rule
        ):
            *key, origin, first_word = piece_metadata[piece]
            matches = chain and [
                (pos - start, source_pos, length) for pos, source_pos, length in chain
            ]
            words = seeds.words[start:end].tobytes()
            rows.append(
                (*key, origin + start - first_word, words, source_id, matches, None)
            )
        if seed_words < rule.min_words:
            piece_marks = seed_marks(seeds, shared, rule)
            rows += [
                (*piece_metadata[piece][:-1], None, None, None, marks)
                for piece, marks in piece_marks
            ]
        return pa.table(pa.RecordBatch.from_struct_array(pa.array(rows, row_type)))

    def process_round(seed_hits: DataFrame, round_index: int) -> DataFrame:
        grouped_pieces, grouped_hits = (
            df.where(pmod(xxhash64(key), lit(num_rounds)) == round_index).groupBy(key)
            for df, key in ((pieces, "chunk"), (seed_hits, "key"))
        )
        return store(
            grouped_pieces.cogroup(grouped_hits).applyInArrow(
                process_chunk, _EXCERPTS_SCHEMA
            ),
            work_dir,
        )

    with work_dir.workspace("seeds") as seeds_dir:
        seed_hits = shared_seeds(pieces, seed_words, num_rounds, seeds_dir)
        return union_all(
            [process_round(seed_hits, round_index) for round_index in range(num_rounds)]
        )


def _align_seed_chains(
    chains: DataFrame, pieces: DataFrame, min_words: int, edit_rate: float
) -> DataFrame:
    """Align each chain with its source to find passages. Only a source excerpt is kept after the join."""

    def align(
        doc_id, digest, origin, words, source_id, matches, source_origin, source
    ) -> Iterator:
        chain = [
            Match(m["start"], m["source_start"] - source_origin, m["length"])
            for m in matches
        ]
        doc_hashes, source_hashes = (
            np.frombuffer(packed, np.uint32).tolist() for packed in (words, source)
        )
        for passage in passages_along(
            chain, doc_hashes, source_hashes, edit_rate, min_words
        ):
            doc_span = origin + passage.start, origin + passage.end
            source_span = (
                source_origin + passage.source_start,
                source_origin + passage.source_end,
            )
            yield doc_id, digest, source_id, *doc_span, *source_span, passage.edits

    first_match = col("matches")[0]
    last_match = element_at("matches", -1)
    start = greatest(first_match["source_start"] - min_words, lit(0))
    size = last_match["source_start"] + last_match["length"] + min_words - start
    excerpt = substring("source", start * WORD_BYTES + 1, size * WORD_BYTES)
    sources = pieces.selectExpr("doc_id as source_id", "words as source").hint("merge")
    joined = skew_join(
        chains.drop("chunk"), sources, ["source_id"], spread_by=["doc_id"]
    )
    alignment_schema = "start int, end int, source_start int, source_end int, edits int"
    return flat_map_rows(
        joined.withColumns({"source_origin": start, "source": excerpt}),
        align,
        f"doc_id long, digest long, source_id long, {alignment_schema}",
    )


def _aggregate_passages_by_document(aligned: DataFrame) -> DataFrame:
    """Return each document's outermost `passages` and their merged `spans`."""

    def merge_passages(doc_id: int, digest: int, found: list[dict]) -> Iterator[tuple]:
        passages, spans = [], []
        for passage in sorted(
            found, key=lambda p: (p["start"], -p["end"], *p.values())
        ):
            if not passages or passage["end"] > passages[-1]["end"]:
                passages.append(passage)
                overlaps = spans and passage["start"] <= spans[-1][1]
                spans.append(
                    (spans.pop()[0] if overlaps else passage["start"], passage["end"])
                )
        yield doc_id, digest, passages, spans

    grouped = aligned.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct(*_PASSAGE_FIELDS)).alias("found")
    )
    passages_schema = f"passages {dict(grouped.dtypes)['found']}, spans array<struct<start: int, end: int>>"
    return store(
        flat_map_rows(
            grouped, merge_passages, f"doc_id long, digest long, {passages_schema}"
        )
    )


def _pack_word_hashes(texts: pa.Array) -> pa.Array:
    words = split_words(pc.utf8_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    return strings_from_bytes(hashes, words.bounds * WORD_BYTES, pa.binary())
