import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import PIPELINE_STAGES, run_pipeline
from leadmill.llm.corpus import store
from leadmill.runtime import create_metadata_df
from tests.llm.support import make_corpus, make_unique_text

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_rows_by_stage(spark, rows: list[tuple], tables: str) -> list[list]:
    """Run the pipeline stages in order and return the sorted output rows of each."""
    rows = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in rows
    ]
    docs = create_metadata_df(spark, rows, DOCS_SCHEMA).withColumn(
        "found", lit("extra")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, tables))
        results.append(sorted(docs.collect()))
    return results


def test_each_stage_removes_expected_documents(
    spark, tables, sample_documents, vocabulary
):
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    texts = (doc["text"] for doc in sample_documents if doc["doc_id"] in clean_ids)
    # Reverse the word order so the texts share vocabulary with clean documents, but no passages.
    text_a, text_b, text_c = [
        " ".join(t.split()[::-1]) for t in texts if 1500 < len(t) < 3000
    ][:3]
    benchmark_text = max(
        pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist(), key=len
    )
    rows = [
        (1, text_a),
        (2, text_a.upper().replace(" ", "!! ")),
        (3, None),
        (4, text_a),
    ]
    rows += [
        (5, f"{text_a}\n{text_b}"),
        (6, text_a.replace(" ", "  ")),
        (7, f"{text_c} {benchmark_text}"),
    ]

    *rows_by_stage, encoded_rows = collect_rows_by_stage(spark, rows, tables)
    ids_by_stage = [[row.doc_id for row in stage_rows] for stage_rows in rows_by_stage]
    assert ids_by_stage == [[1, 4, 5, 6, 7], [1, 5, 6, 7], [1, 5, 7], [1, 5]]
    assert [(row.text, row.n_chars) for row in rows_by_stage[-1]] == [
        (text_a, len(text_a)),
        (text_b, len(text_b)),
    ]
    expected = SentencePieceProcessor(model_proto=vocabulary.serialized_model).encode(
        [text_a, text_b]
    )
    assert [(row.ids, row.n_tokens) for row in encoded_rows] == [
        (ids, len(ids)) for ids in expected
    ]


@pytest.mark.parametrize(
    "place, kept",
    [(0, []), (2, [1, 3, 3, 4]), *[(place, [1, 2, 3, 3, 4]) for place in (1, 3, 4)]],
)
def test_each_stage_handles_edge_case_rows_with_minimal_schema(
    spark, small_tables, place, kept
):
    # Synthetic low-quality text that only the first stage should filter out.
    junk, long_junk = "###$$$ " * 30, make_unique_text(0, 40_000).upper().replace(
        " ", "%%% "
    )
    docs = make_corpus(
        spark, [(1, None), (2, ""), (3, junk), (3, junk), (4, long_junk)]
    )
    result_df = PIPELINE_STAGES[place][1](spark, docs, small_tables)
    assert sorted(row.doc_id for row in result_df.collect()) == kept
    assert result_df.columns == docs.columns or place == len(PIPELINE_STAGES) - 1


def test_handles_empty_corpus(spark, small_tables):
    assert collect_rows_by_stage(spark, [], small_tables) == [[]] * len(PIPELINE_STAGES)


def test_full_pipeline_keeps_most_documents_without_duplicate_ids(spark, small_tables):
    ids = [row.doc_id for row in run_pipeline(spark, small_tables).collect()]
    assert 100 < len(ids) == len(set(ids)) < 200
