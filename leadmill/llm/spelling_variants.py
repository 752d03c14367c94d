"""Map rare spellings to a much more frequent word at edit distance 1.

The distinct words form a single `frequency_trie`. Its top levels are handled in Spark: a word's
first letter-group counts are its shuffle key, and each probe is expanded to one row per branch
within its edit budget. Each subtree below those levels is searched by one task. The depth of the
top levels is chosen to keep the subtrees small. A subtree that is still too large is salted, with
its probes replicated to every salt bucket, so a task holds about `subtree_words` words regardless
of the vocabulary size.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, groupby
from math import ceil, log, log2
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    translate,
    when,
    zip_with,
)

from leadmill.functions.literals import nested_literal
from leadmill.llm.batches import group_sorted_batches, slice_by_bytes
from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    rewrite_texts,
    store,
    select_keyed_texts,
)
from leadmill.llm.frequency_trie import FrequencyTrie, EncodedWords
from leadmill.llm.spans import span, apply_span_edits
from leadmill.operators.skew import lookup_join
from leadmill.runtime import broadcast_if_small, get_task_count

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_WORD_LENGTH = 7
MIN_WORD_COUNT = 2
CANONICAL_COUNT_RATIO = 10
NUM_LETTER_GROUPS = 16
WORDS_PER_SUBTREE = 100_000

# Approximate fraction of a node's words that fall under its largest branch.
_MAX_BRANCH_FRACTION = 0.4
_PAIRS_SCHEMA = "word string, n long, near string, near_n long"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_WORD_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `letters`.

    `letters` is the body of a regex character class. A-Z are lowercased. Null texts yield no rows.
    """
    letter_runs = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    occurrences = select_keyed_texts(docs).select(
        "doc_id", explode(letter_runs).alias("run")
    )
    return occurrences.select("doc_id", ascii_lower(col("run")).alias("word"))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
    ratio: float = CANONICAL_COUNT_RATIO,
    subtree_words: int = WORDS_PER_SUBTREE,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and `min_count` occurrences.

    `n` is the word's count and `n_near` its number of neighbours at edit distance 1. Its canonical
    `form` is the most frequent neighbour, with ties broken by lowest code-point order, provided
    that neighbour's count `form_n` is at least `ratio` times `n`; otherwise both are null. `root`
    is the word reached by following `form` transitively.

    Every row of `occurrences` is counted, including duplicates, and only the `word` column is read.
    Null and empty words are dropped, and empty input gives empty output. The time per word is
    linear in its length, even for very long words.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    long_words = occurrences.select("word").where(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    words = store(word_counts.where(col("n") >= min_count))

    # The pairs are unioned with the words below, so words without neighbours need no join.
    directed_pairs = find_single_edit_pairs(words, subtree_words).selectExpr(
        "stack(2, word, n, near, near_n, near, near_n, word, n) as (word, n, near, near_n)"
    )
    is_form = col("near_n") >= ratio * col("n")
    candidate = when(is_form, struct((-col("near_n")).alias("rarity"), "near"))
    word_forms = store(
        directed_pairs.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("near").alias("n_near"), F.min(candidate).alias("best"))
        .selectExpr(
            "word", "best.near as form", "n", "n_near", "-best.rarity as form_n"
        )
    )
    # Words without a form use themselves as the join key, which matches nothing and avoids skew.
    initial_roots = word_forms.withColumn("root", coalesce("form", "word"))
    resolved = _advance_root_pointers(
        initial_roots, _resolve_root_forms(word_forms, ratio)
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return all documents with each variant replaced by its `root` from `find_spelling_variants`.

    If a variant is uppercase or capitalized, that casing is applied to the root's letters a-z. All
    other characters and columns are unchanged, as are null and empty texts. Duplicate rows get the
    same result, and empty input gives empty output. The time per text is linear in its length.
    Variants that are hot keys are salted unless the variants table is small enough to broadcast.
    """
    roots = store(variants.where(col("word") != col("root")).select("word", "root"))
    min_variant_length = roots.agg(F.min(F.length("word"))).first()[0]
    tokens = regexp_extract_all("text", lit(f"[{letters}]++|[^{letters}]++"), 0)
    position, token = col("place"), col("run")
    words = (
        select_keyed_texts(docs)
        .select(*DOC_KEY_COLUMNS, posexplode(tokens).alias("place", "run"))
        .where(F.length(token) >= lit(min_variant_length))
        .withColumn("word", ascii_lower(token))
    )
    edit = span(position, position + 1).withField(
        "text", _match_case(token, col("root"))
    )
    edits = (
        lookup_join(words, roots, ["word"], spread_by=[*DOC_KEY_COLUMNS, "place"])
        .where(col("root").isNotNull())
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set(edit)).alias("edits"))
    )
    return rewrite_texts(
        docs, edits, lambda findings: apply_span_edits(tokens, findings["edits"])
    )


def find_single_edit_pairs(
    words: DataFrame, subtree_words: int = WORDS_PER_SUBTREE
) -> DataFrame:
    """Return the unique pairs of `words` that differ by one inserted, deleted or replaced code point.

    `words` must have distinct, non-empty `word` values with their counts `n`, and is scanned several
    times. Each output row has a `word` with its count `n` and a neighbour `near` with its `near_n`.
    """
    groups = build_letter_groups(words)
    num_words = words.count()
    num_tasks = max(get_task_count(words.sparkSession), ceil(num_words / subtree_words))
    depth = min(ceil(log(num_tasks + 1, 1 / _MAX_BRANCH_FRACTION)), len(groups) - 1)
    keyed_words = words.select(
        "word", "n", _top_level_counts(groups[:depth]).alias("branch")
    )
    skewed_branches = store(
        keyed_words.groupBy("branch")
        .agg(F.ceil(F.count("*") / subtree_words).cast("int").alias("pieces"))
        .where("pieces > 1")
    )

    # Route each word to its own branch as a build row, and to every reachable branch as a probe.
    paths = [{"shift": [0] * depth, "spent": None}, *_enumerate_top_level_paths(depth)]
    paths_schema = "array<struct<shift: array<int>, spent: tinyint>>"
    is_probe = col("spent").isNotNull()
    num_salts = coalesce("pieces", lit(1))
    build_salt = array(pmod(F.hash("word"), num_salts))
    salts = when(is_probe, sequence(lit(0), num_salts - 1)).otherwise(build_salt)
    routed = (
        keyed_words.select("*", inline(nested_literal(paths, paths_schema)))
        .withColumn(
            "branch", zip_with("branch", "shift", lambda count, shift: count + shift)
        )
        .where(~array_contains("branch", -1))
        .join(broadcast_if_small(skewed_branches), "branch", "left")
        .withColumn("piece", explode(salts))
        .select(
            concat_ws(" ", "piece", col("branch").cast("string")), "spent", "word", "n"
        )
        .toDF("subtree", "spent", "word", "n")
    )
    partitioned = routed.repartition(num_tasks, "subtree").withColumn(
        "is_probe", is_probe
    )
    return partitioned.sortWithinPartitions("subtree", "is_probe").mapInArrow(
        lambda batches: _search_subtrees(batches, groups, depth), _PAIRS_SCHEMA
    )


def build_letter_groups(
    words: DataFrame, n_groups: int = NUM_LETTER_GROUPS
) -> list[str]:
    """Split the letters of `words` into groups of similar total frequency, most frequent first."""
    letters = words.select(
        explode(regexp_extract_all("word", lit("(?s)."), 0)).alias("is")
    )
    # Safe to collect: the row count is bounded by the number of Unicode code points.
    letter_counts = letters.groupBy("is").count().collect()
    groups = [""] * n_groups
    group_totals = [0] * n_groups
    for letter, count in sorted(letter_counts, key=lambda row: (-row[1], row[0])):
        smallest_group = group_totals.index(min(group_totals))
        groups[smallest_group] += letter
        group_totals[smallest_group] += count
    return groups


def _match_case(model: Column, word: Column) -> Column:
    def ascii_upper(text: Column) -> Column:
        return translate(text, ascii_lowercase, ascii_uppercase)

    capitalized = overlay(word, ascii_upper(substring(word, 1, 1)), 1)
    is_uppercase = model.rlike("[A-Z]") & ~model.rlike("[a-z]")
    return (
        when(is_uppercase, ascii_upper(word))
        .when(model.rlike("^[A-Z]"), capitalized)
        .otherwise(word)
    )


def _top_level_counts(groups: Sequence[str]) -> Column:
    length = F.length("word")
    counts = (length - F.length(translate("word", group, "")) for group in groups)
    return array(*counts).cast("array<int>")


def _enumerate_top_level_paths(depth: int) -> Iterator[dict]:
    """Yield the paths through the top levels: exact, +1 at one level, or +1 and a later -1."""
    for budget_used in range(3):
        for levels in combinations(range(depth), budget_used):
            shifts = dict(zip(levels, (1, -1)))
            yield {
                "shift": [shifts.get(level, 0) for level in range(depth)],
                "spent": budget_used,
            }


def _search_subtrees(
    batches: Iterator[pa.RecordBatch], groups: Sequence[str], depth: int
) -> Iterator[pa.RecordBatch]:
    """Build each subtree from its build rows, which sort first, then stream its probes through it."""
    current_subtree = None
    grouped_batches = groupby(
        group_sorted_batches(batches, "subtree", "is_probe"), itemgetter(0)
    )
    for (subtree, is_probe), parts in grouped_batches:
        if not is_probe:
            current_subtree = subtree
            build_rows = pa.concat_batches([part for _, part in parts])
            trie = FrequencyTrie(EncodedWords(build_rows["word"], groups), depth)
        elif subtree == current_subtree:
            for probes in (
                part[row_slice]
                for _, part in parts
                for row_slice in slice_by_bytes(part["word"])
            ):
                encoded_probes = EncodedWords(probes["word"], groups)
                for probe_indices, build_indices in trie.near(
                    encoded_probes, probes["spent"].to_numpy()
                ):
                    left = probes.take(probe_indices)
                    right = build_rows.take(build_indices)
                    columns = [left["word"], left["n"], right["word"], right["n"]]
                    yield pa.record_batch(columns, ["word", "n", "near", "near_n"])


def _resolve_root_forms(word_forms: DataFrame, ratio: float) -> DataFrame:
    """Resolve the `root` of each `word` that both is a form and has one, using pointer jumping.

    Counts grow by a factor of at least `ratio` per step, which bounds the length of every chain.
    """
    edges = word_forms.where(col("form").isNotNull())
    forms = edges.select(col("form").alias("word")).distinct()
    inner_edges = store(
        edges.join(forms, "word", "left_semi").withColumnRenamed("form", "root")
    )
    min_count, max_count = inner_edges.agg(F.min("n"), F.max("form_n")).first()
    roots = inner_edges.select("word", "root")
    for _ in range(ceil(log2(log(max_count / min_count, ratio))) if min_count else 0):
        roots = store(_advance_root_pointers(roots, roots))
    return roots


def _advance_root_pointers(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each `root` with its own root from `roots`, if it has one."""
    joined = lookup_join(
        df, roots.toDF("root", "further"), ["root"], spread_by=["word"]
    )
    return joined.withColumn("root", coalesce("further", "root")).select(*df.columns)
