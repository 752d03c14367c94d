"""Finding and removing benchmark text in training documents, with built-in functions only.

The hashes of the benchmark's word windows are broadcast as a bit set of fixed size. Every window of
every document probes it during the scan. Only the few that pass are spelled out and verified word
for word, so a false positive costs time but never changes a result.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. A null
text has no words. An item shorter than a window is one window, and one without words is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    rewrite_texts,
    store,
    select_keyed_texts,
    drop_flagged_documents,
)
from leadmill.llm.spans import remove_word_spans, merge_spans, span, total_span_length
from leadmill.runtime import broadcast_if_small, with_costly_column

WINDOW_WORDS = 13
MIN_CONTAMINATION_PERCENT = 5
# The bit set has at most 2**20 rows of 64 bits. A million windows let 1.5% of the probes through.
FILTER_HASH_BITS = 26

# Regular expressions test listed characters several times faster than ranges.
_WORD_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_CONTAMINATION_PERCENT,
) -> DataFrame:
    """One row per input row: `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans`, `contaminated`.

    A document is contaminated if it has hit words and they are at least `min_percent` of its words.
    An empty table gives no rows. A text is read once, with one probe per word and window length.
    """
    key = struct(*DOC_KEY_COLUMNS).alias("key")
    scanned = store(_scan(docs, benchmark, window_words, FILTER_HASH_BITS))
    sized = scanned.where(~col("is_hit")).select(key, col("n_words").cast("long"))
    hits = _aggregate_matches(scanned).select(key, "item_ids", "spans")
    return sized.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        _is_contaminated(min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_CONTAMINATION_PERCENT,
) -> DataFrame:
    """The documents that are not contaminated, unchanged. Null and empty texts stay."""
    hits = find_benchmark_matches(docs, benchmark, window_words)
    return drop_flagged_documents(docs, hits.where(_is_contaminated(min_percent)))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All documents, each without its hit words and the separators that follow those."""
    hits = find_benchmark_matches(docs, benchmark, window_words)
    return rewrite_texts(
        docs,
        hits,
        lambda found: remove_word_spans(col("text"), found["spans"], _WORD_SEPARATORS),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hash_bits: int = FILTER_HASH_BITS,
) -> DataFrame:
    """The documents in which a window of the benchmark (`item_id`, `text`) occurs.

    Gives `doc_id`, `digest`, `n_words`, the merged `spans` of hit words, and the distinct
    `item_ids` as sorted strings. An item without an id hits words but is not listed.
    """
    return _aggregate_matches(_scan(docs, benchmark, window_words, hash_bits))


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each distinct `window` with its `length` in words, its `hash` and its `item_ids`."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize(col("text")).alias("words")
    )
    items = items.where(size("words") > 0)
    length = least(size("words"), lit(window_words))
    windows = _explode_windows(items.withColumn("length", length))
    return windows.groupBy(
        array_join(_slice_window(), " ").alias("window"), "length", "hash"
    ).agg(collect_set("item_id").alias("item_ids"))


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, hash_bits: int
) -> DataFrame:
    """The `span` and `item_ids` of each window that `is_hit`, and one more row per input row.

    All have their document's `n_words`, so no text is split a second time to count them.
    """
    windows = store(build_benchmark_windows(benchmark, window_words))
    lengths = [
        0,
        *(row.length for row in windows.select("length").distinct().collect()),
    ]
    block, bit = _bitset_position(col("hash"), hash_bits)
    hash_set = windows.groupBy(block.alias("block")).agg(bit_or(bit).alias("bits"))

    # A document's words pass through the probe by reference, and are dropped right after it.
    words = with_costly_column(
        select_keyed_texts(docs), "words", _tokenize(col("text"))
    ).drop("text")
    probes = _explode_windows(
        words.withColumn("length", explode(lit(lengths).cast("array<int>")))
    )
    in_set = (block == col("block")) & (col("bits").bitwiseAND(bit) != 0)
    is_window = col("length") > 0
    probed = probes.join(broadcast(hash_set), in_set, "left")
    # No window begins with a space, and the id spreads these rows if the next join is shuffled.
    no_window = concat_ws(" ", lit(""), *DOC_KEY_COLUMNS)
    passed = probed.where(~is_window | col("bits").isNotNull()).select(
        *DOC_KEY_COLUMNS,
        coalesce(array_size("words"), lit(0)).alias("n_words"),
        is_window.alias("is_hit"),
        span(col("start"), col("start") + col("length")).alias("span"),
        when(is_window, array_join(_slice_window(), " "))
        .otherwise(no_window)
        .alias("window"),
    )
    known = passed.join(
        broadcast_if_small(windows.select("window", "item_ids")), "window", "left"
    )
    return known.where(~col("is_hit") | col("item_ids").isNotNull()).drop("window")


def _aggregate_matches(scanned: DataFrame) -> DataFrame:
    verified = scanned.where("is_hit")
    hits = verified.groupBy(*DOC_KEY_COLUMNS, "n_words").agg(
        merge_spans(collect_set("span")).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return store(hits)


def _tokenize(text: Column) -> Column:
    lowered = translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return regexp_extract_all(lowered, lit(f"[^{_WORD_SEPARATORS}]++"), 0)


def _explode_windows(rows: DataFrame) -> DataFrame:
    """A row with `start` and `hash` for each run of `length` of the `words`; one for length 0."""
    last_start = when(col("length") > 0, size("words") - col("length")).otherwise(0)
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    return rows.withColumn("start", explode(starts)).withColumn(
        "hash", xxhash64(_slice_window())
    )


def _slice_window() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _bitset_position(window_hash: Column, hash_bits: int) -> tuple[Column, Column]:
    """The number of the 64-bit block that stands for a hash, and the mask of its bit there."""
    block = shiftright(window_hash.bitwiseAND((1 << hash_bits) - 1), 6)
    shift = window_hash.bitwiseAND(63).cast("int")
    return block, call_function("shiftleft", lit(1).cast("long"), shift)


def _is_contaminated(min_percent: int) -> Column:
    n_hit = total_span_length(col("spans"))
    return (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words").cast("long"))
