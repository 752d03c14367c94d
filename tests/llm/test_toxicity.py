from itertools import combinations
from random import Random

import numpy as np
import pytest

from leadmill.llm.batches import offsets
from leadmill.llm.corpus import read_corpus_table
from leadmill.llm.jobs import document_toxicity
from leadmill.llm.log_odds import DirichletMixture
from leadmill.llm.segments import find_maximal_segments
from leadmill.llm.toxicity import (
    drop_toxic,
    mask_toxic_passages,
    build_toxicity_report,
    train_toxicity_model,
)
from leadmill.runtime import create_metadata_df
from tests.llm.support import make_corpus, make_unique_text, check_and_collect_texts

# Both word lists are synthetic.
TOXIC_WORDS = ["grobnak", "хрюндель", "zzyrt", "flörp"]
NON_TOXIC_WORDS = make_unique_text(0, 400).split()


def make_non_toxic_text(seed: int, n_words: int) -> str:
    return " ".join(Random(seed).choices(NON_TOXIC_WORDS, k=n_words))


def make_labels_df(spark, rows):
    return create_metadata_df(spark, list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    def make_text(i: int) -> str:
        toxic_words = " ".join(Random(i).sample(TOXIC_WORDS, 2)) if i % 5 == 0 else ""
        return (
            f"{make_non_toxic_text(i, 40)} {toxic_words} {make_non_toxic_text(-i, 40)}"
        )

    docs_df = make_corpus(spark, {i: make_text(i) for i in range(300)})
    return train_toxicity_model(
        docs_df, make_labels_df(spark, ((i, int(i % 5 == 0)) for i in range(300)))
    )


def brute_force_maximal_spans(scores: list[int]) -> list[tuple[int, int]]:
    def get_subspans(start, end):
        return {*combinations(range(start, end + 1), 2)} - {(start, end)}

    spans = combinations(range(len(scores) + 1), 2)
    candidates = [
        (start, end)
        for start, end in spans
        if sum(scores[start:end])
        > max([0, *(sum(scores[a:b]) for a, b in get_subspans(start, end))])
    ]
    return [
        span
        for span in candidates
        if not any(span in get_subspans(*other) for other in candidates)
    ]


def test_maximal_segments_match_brute_force():
    rng = Random(0)
    sequences = [rng.choices(range(-4, 5), k=rng.randrange(14)) for _ in range(400)]
    flat_scores = np.array([score for scores in sequences for score in scores])
    bounds = offsets([len(scores) for scores in sequences])
    actual = [
        (i, segment.start - bounds[i], segment.end - bounds[i], segment.score)
        for i, segment in find_maximal_segments(flat_scores, bounds)
    ]
    assert actual == [
        (i, start, end, sum(scores[start:end]))
        for i, scores in enumerate(sequences)
        for start, end in brute_force_maximal_spans(scores)
    ]


def test_segment_scan_is_not_quadratic_on_descending_sawtooth():
    scores = np.tile([1, -2], 200_000)
    assert (
        len(list(find_maximal_segments(scores, np.array([0, len(scores)])))) == 200_000
    )


def test_priors_shrink_single_occurrences_but_not_repeated_evidence():
    toxic_counts = np.array([1, 0, 10, 8, 0])
    clean_counts = np.array([0, 1, 90, 0, 0])
    mixture = DirichletMixture.fit(
        toxic_counts, clean_counts, np.array([1000, 9000, 5000, 10, 0])
    )
    toxic_once, clean_once, neutral, always_toxic, unseen = mixture.log_odds(
        toxic_counts, clean_counts
    )
    assert (
        always_toxic > 4
        and 0.2 > toxic_once > unseen > clean_once
        and abs(neutral) < 1e-3
    )


def test_classifies_held_out_documents(spark, large_tables):
    labels_df = read_corpus_table(spark, large_tables, "labels")
    rows = (
        document_toxicity(spark, large_tables)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == 10_000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    clean_preds, toxic_preds = (
        [r.predicted for r in rows if r.held_out and r.toxic == t] for t in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.9 and np.mean(clean_preds) < 0.01


def test_reports_offsets_of_all_passages_in_long_text(spark, model):
    first = "GROBNAK, you «Хрюндель»—zzyrt"
    second = f"flörps {make_non_toxic_text(3, 9)} grobnak"
    text = f"İ𝔞 {make_non_toxic_text(1, 60_000)} {first}! {make_non_toxic_text(2, 60_000)} ({second})"
    docs_df = make_corpus(spark, {1: text, 2: make_non_toxic_text(4, 120_000)})
    toxic_row, clean_row = sorted(build_toxicity_report(docs_df, model).collect())
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        second,
    ]
    assert toxic_row.score > 0.5 > clean_row.score and clean_row.passages == []


def test_flags_unseen_compounds_with_non_toxic_prefix(spark):
    def make_text(i: int) -> str:
        compounds = [
            f"swine{make_unique_text(3 * i + n, 1)}" for n in range(3) if i % 5 == 0
        ]
        return " ".join(
            [
                make_non_toxic_text(i, 40),
                "swine",
                *compounds,
                make_non_toxic_text(-i, 40),
            ]
        )

    docs_df = make_corpus(spark, {i: make_text(i) for i in range(220)})
    labels_df = make_labels_df(spark, ((i, int(i % 5 == 0)) for i in range(200)))
    trained_model = train_toxicity_model(docs_df, labels_df)
    held_out_rows = sorted(
        build_toxicity_report(docs_df.where("doc_id >= 200"), trained_model).collect()
    )
    assert [row.doc_id for row in held_out_rows if row.score >= 0.5] == [
        200,
        205,
        210,
        215,
    ]


def test_passage_e_value_scales_with_text_length(spark, model):
    docs_df = make_corpus(
        spark, {n: f"zzyrt flörp {make_non_toxic_text(n, n - 2)}" for n in (10, 1000)}
    )
    short_doc, long_doc = sorted(build_toxicity_report(docs_df, model).collect())
    assert long_doc.passages[0].e_value / short_doc.passages[
        0
    ].e_value == pytest.approx(100)
    assert long_doc.score < short_doc.score


def test_masking_replaces_only_toxic_passages(spark, model):
    template = f"İ𝔞 {make_non_toxic_text(1, 30_000)} {{}}! {make_non_toxic_text(2, 30_000)} ({{}})"
    clean_rows = [(1, None), (2, ""), (3, make_non_toxic_text(3, 50))]
    long_text = template.format("GROBNAK, you «Хрюндель»—zzyrt", "flörp grobnak")
    toxic_rows = [
        (4, long_text),
        (5, "zzyrt flörp"),
        (5, "zzyrt flörp"),
        (None, "zzyrt flörp."),
    ]
    masked_rows = [(4, template.format("#", "#")), (5, "#"), (5, "#"), (None, "#.")]
    assert (
        check_and_collect_texts(
            mask_toxic_passages(make_corpus(spark, clean_rows + toxic_rows), model, "#")
        )
        == clean_rows + masked_rows
    )
    assert mask_toxic_passages(make_corpus(spark, []), model).collect() == []


def test_handles_edge_case_texts_and_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, "fine"),
        (4, "fine"),
        (5, "x" * 300_000),
    ]
    toxic_rows = [
        (4, "grobnak zzyrt"),
        (6, "zzyrt flörp"),
        (6, "zzyrt flörp"),
        (None, "zzyrt flörp"),
    ]
    assert (
        check_and_collect_texts(
            drop_toxic(make_corpus(spark, [*clean_rows, *toxic_rows]), model)
        )
        == clean_rows
    )
    assert build_toxicity_report(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (3, 1), (None, 1), (9, 1), (2, 7)]]
)
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs_df = make_corpus(spark, {1: "some words", 2: "grobnak", 3: None})
    baseline_model = train_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert all(
        0 < row.score < 0.5
        for row in build_toxicity_report(docs_df, baseline_model).collect()
    )
