"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema, including any extra columns. No stage reads `lang` or
`source`, so those columns may be null. Duplicate rows are treated identically, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from leadmill.llm.corpus import read_corpus_table, store
from leadmill.llm.decontamination import drop_contaminated
from leadmill.llm.jobs import CLEAN, train_quality_model_from_labels
from leadmill.llm.line_dedup import deduplicate_lines
from leadmill.llm.piece_encoding import encode
from leadmill.llm.quality import filter_by_quality
from leadmill.llm.simhash import drop_near_duplicates
from leadmill.llm.vocabulary import load_vocabulary


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents with a model trained on the labels in `sf_dir`.

    Null and blank texts are dropped. If there are no usable labels, all other documents are kept.
    """
    return filter_by_quality(
        docs, train_quality_model_from_labels(spark, sf_dir), CLEAN
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that appear in an earlier document, then drop documents left blank.

    `n_chars` is recomputed if present. Null and empty texts, and rows without an ID, pass through.
    """
    length_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return deduplicate_lines(docs).withColumns(length_columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `ids` and `n_tokens`. The last two are null for null text."""
    encoded_df = encode(docs, load_vocabulary())
    return encoded_df.select("doc_id", "ids", array_size("ids").alias("n_tokens"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("sentencepiece_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
