from functools import partial
from itertools import combinations, pairwise, product
from os.path import commonprefix
from random import Random

from leadmill.llm import line_dedup
from leadmill.llm.batches import flat_map_rows
from leadmill.llm.jobs import documents_without_repeated_lines
from leadmill.llm.line_dedup import aligned_blocks, deduplicate_lines, patience_diff
from tests.llm.support import make_corpus, make_unique_text, check_and_collect_texts

A, B, C, D, E = (make_unique_text(seed, 5) for seed in range(5))


def run_line_dedup(spark, docs: dict[int, list[str]]) -> dict[int, list[str]]:
    texts = {doc_id: "\n".join(lines) for doc_id, lines in docs.items()}
    return {
        i: text.split("\n")
        for i, text in check_and_collect_texts(
            deduplicate_lines(make_corpus(spark, texts))
        )
    }


def test_patience_diff_anchors_on_unique_lines():
    assert patience_diff("xAyyyB", "yyyABz") == [(1, 3), (5, 4)]
    assert list(aligned_blocks("ab-cd", "abcd")) == [slice(0, 2), slice(3, 5)]


def test_aligns_moved_and_repeated_blocks():
    assert list(aligned_blocks("cdeab-ab", "abcde")) == [
        slice(0, 3),
        slice(3, 5),
        slice(6, 8),
    ]


def test_patience_diff_is_valid_alignment_and_optimal_on_distinct_lines():
    rng = Random(0)
    for _ in range(200):
        a, b = (rng.choices(range(5), k=rng.randrange(12)) for _ in range(2))
        matches = patience_diff(a, b)
        assert all(a[i] == b[j] for i, j in matches) and bool(matches) == bool(
            {*a} & {*b}
        )
        assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))

        shuffled, lis_lengths = rng.sample(range(9), 9), {}
        for item in shuffled:
            lis_lengths[item] = 1 + max(
                (n for other, n in lis_lengths.items() if other < item), default=0
            )
        assert len(patience_diff(shuffled, range(9))) == max(lis_lengths.values())


def brute_force_common_lines(lines: list[str], other_lines: list[str]) -> set[int]:
    """Return the indices of lines in sufficiently long blocks that also occur in `other_lines`.

    Checks every pair of start positions.
    """

    def block_size(block: list[str]) -> int:
        word_counts = (
            sum(any(map(str.isalpha, word)) for word in line.split()) for line in block
        )
        return sum(
            max(len(line), 10 * count) for line, count in zip(block, word_counts)
        )

    common_indices = set()
    for i, j in product(range(len(lines)), range(len(other_lines))):
        block = (
            commonprefix([lines[i:], other_lines[j:]])
            if lines[i] == other_lines[j]
            else []
        )
        if block and (
            block_size(block) >= 20 or block_size(block) == block_size(lines)
        ):
            common_indices.update(range(i, i + len(block)))
    return common_indices


def test_sample_documents_match_brute_force(spark, tables, sample_documents):
    docs = {doc["doc_id"]: doc["text"].split("\n") for doc in sample_documents}
    line_sets = {doc_id: set(lines) for doc_id, lines in docs.items()}
    rows = documents_without_repeated_lines(spark, tables).collect()
    assert len(rows) == len(docs) and sum(row.n_deleted for row in rows) > 500
    for row in rows:
        lines, deleted = docs[row.doc_id], set()
        for earlier_id in (
            i for i in docs if i < row.doc_id and line_sets[i] & line_sets[row.doc_id]
        ):
            deleted |= brute_force_common_lines(lines, docs[earlier_id])
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        assert (row.n_lines, row.n_deleted) == (len(lines), len(deleted))


def test_removes_nothing_without_aligned_blocks(spark, monkeypatch):
    # Stub with a built-in that yields no blocks, so that executors can deserialize it.
    monkeypatch.setattr(line_dedup, "aligned_blocks", partial(zip, ()))
    docs = {1: [A, B], 2: [A, B], 3: [C, A]}
    assert run_line_dedup(spark, docs) == docs


def test_alignment_input_excludes_lines_between_shared_header_and_footer(
    spark, monkeypatch
):
    def spy_flat_map_rows(pairs_df, *args):
        input_sizes.extend(
            size for (size,) in pairs_df.selectExpr("size(earlier)").collect()
        )
        return flat_map_rows(pairs_df, *args)

    input_sizes = []
    source_lines = [A, *(make_unique_text(1000 + i, 3) for i in range(10_000)), B]
    monkeypatch.setattr(line_dedup, "flat_map_rows", spy_flat_map_rows)
    docs = {i: [A, make_unique_text(100 + i, 5), B] for i in range(1, 401)}
    expected = {i: lines[1:2] for i, lines in docs.items()}
    assert (
        run_line_dedup(spark, {0: source_lines} | docs) == {0: source_lines} | expected
    )
    assert input_sizes == [1] * 800


def test_removes_duplicate_blocks_from_later_document(spark):
    docs = {
        1: [A, "}", "", B, "Yes."],
        2: [C, f"  {A}\r", "}", "", B, D, "Yes."],
        3: [E, "}"],
    }
    assert run_line_dedup(spark, docs) == {**docs, 2: [C, D, "Yes."]}


def test_rare_line_is_matched_to_previous_document_containing_it(spark):
    first = "first-part"
    second = "second-part"
    third = "third-part"
    docs = {
        1: [first, A],
        2: [second, B],
        3: [third, C],
        4: [D, first, second, third],
        5: [first, second, third, E],
    }
    assert run_line_dedup(spark, docs) == {**docs, 5: [E]}


def test_finds_block_far_from_first_occurrences_of_its_lines(spark):
    first, second, third = block = ["first-part", "second-part", "third-part"]
    filler = [make_unique_text(100 + i, 4) for i in range(1000)]
    docs = {1: [first, A, second, B, third, *filler, *block], 2: [E, *block]}
    assert run_line_dedup(spark, docs) == {**docs, 2: [E]}


def test_removes_block_of_short_lines_regardless_of_document_frequency(spark):
    menu = ["+---------+", "| < 1 2 > |", "+=========+"]
    docs = {i: [line, make_unique_text(100 + i, 5)] for i, line in enumerate(menu)}
    docs |= {i: [make_unique_text(100 + i, 5), *menu] for i in range(3, 40)}
    assert run_line_dedup(spark, docs) == {
        i: lines[:1] if i > 3 else lines for i, lines in docs.items()
    }


def test_blocks_of_frequent_short_lines_match_brute_force(spark):
    rng, short_lines = Random(0), ["", "}", "=" * 4, "-" * 9, "*" * 12, "#" * 19]
    docs = {
        i: [make_unique_text(100 + i, 5), *rng.choices(short_lines, k=12)]
        for i in range(80)
    }
    seen, expected = set(), {}
    for doc_id, lines in docs.items():
        blocks = {
            range(i, j): tuple(lines[i:j])
            for i, j in combinations(range(len(lines) + 1), 2)
        }
        deleted = {
            i
            for span, block in blocks.items()
            if block in seen and len("".join(block)) > 19
            for i in span
        }
        expected[doc_id] = [line for i, line in enumerate(lines) if i not in deleted]
        seen.update(blocks.values())
    assert run_line_dedup(spark, docs) == expected


def test_short_line_handling_is_independent_of_document_frequency(spark):
    retained = {
        i: ["}", make_unique_text(100 + i, 5), "Yes." if i < 16 else "No.", f"{i}"]
        for i in range(40)
    }
    docs = {
        i: [*lines, "Read more." if i > 1 else "See also"]
        for i, lines in retained.items()
    }
    assert run_line_dedup(spark, docs) == {**retained, 0: docs[0], 2: docs[2]}


def test_keeps_only_first_occurrence_of_line_shared_by_all_documents(spark):
    docs = {i: [make_unique_text(100 + i, 5), A] for i in range(300)}
    assert run_line_dedup(spark, docs) == {
        i: lines[: 1 if i else 2] for i, lines in docs.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(make_unique_text(100 + i, 4) for i in range(30_000))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "Hi"),
        (4, "Hi"),
        (5, long_text),
        (6, f"{A}\n{A}"),
    ]
    rows = [
        *unchanged_rows,
        (7, "Hi"),
        (7, "Hi"),
        (7, "Ho"),
        (8, f"{B}\n{long_text}\n"),
        (9, ""),
        (None, "Hi"),
    ]
    expected = [*unchanged_rows, (7, "Ho"), (8, f"{B}\n"), (9, ""), (None, "Hi")]
    assert (
        check_and_collect_texts(deduplicate_lines(make_corpus(spark, rows))) == expected
    )


def test_handles_empty_corpus(spark):
    assert run_line_dedup(spark, {}) == {}
