"""Jobs that run each operator on the tables in a data directory, using production parameters.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    floor,
    forall,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from leadmill.llm.corpus import read_corpus_table, select_keyed_texts
from leadmill.llm.decontamination import contamination_report
from leadmill.llm.importance import HashedNgrams, importance_report
from leadmill.llm.language_id import document_language, train_language_model
from leadmill.llm.line_dedup import line_dedup_report
from leadmill.llm.piece_encoding import decode, encode
from leadmill.llm.quality import (
    MIN_PROBABILITY,
    QualityModel,
    predict_quality,
    train_quality_model,
)
from leadmill.llm.simhash import find_near_duplicate_groups
from leadmill.llm.spelling_variants import (
    find_spelling_variants,
    extract_word_occurrences,
)
from leadmill.llm.substring_dedup import passage_report, find_duplicate_passages
from leadmill.llm.surrogates import surrogate_report
from leadmill.llm.token_counts import count_tokens
from leadmill.llm.top_k import top_k_inner_products
from leadmill.llm.toxicity import (
    TOXICITY_THRESHOLD,
    build_toxicity_report,
    train_toxicity_model,
)
from leadmill.llm.vocabulary import load_vocabulary

SURROGATE_KEY_CONF = "spark.leadmill.surrogates.secret"

JUNK, TOXIC, CLEAN = range(3)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    language = document_language(
        col("text"), train_language_model(docs.where(~held_out))
    )
    predictions = select_keyed_texts(docs).select(
        "doc_id", held_out.alias("held_out"), language.alias("best")
    )
    return predictions.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, removing those seen in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return passage_report(docs, find_duplicate_passages(docs))


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    vocabulary = load_vocabulary(model_path)
    encoded = encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_tokens"),
        (xxhash64(decode(col("ids"), vocabulary)) == col("digest")).alias("round_trip"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Return the top `k` neighbours by integer inner product for every `query_every`-th vector.

    Each component x is quantized to floor(`scale` * x). Null and non-finite vectors are excluded.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    quantized = transform(components, lambda x: floor(x * scale))
    vectors = embeddings.where(is_finite).select("vec_id", quantized.alias("vector"))
    queries = vectors.where(col("vec_id") % query_every == 0)
    return top_k_inner_products(queries, vectors, k, exclude_self=True)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words match a benchmark window, and from which items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    report = contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, using the secret key in `SURROGATE_KEY_CONF`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return surrogate_report(docs, spark.conf.get(SURROGATE_KEY_CONF, None))


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    token_count = count_tokens(col("text"), load_vocabulary(model_path))
    docs = read_corpus_table(spark, data_dir, "documents")
    return select_keyed_texts(docs).select("doc_id", token_count.alias("n_tokens"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `keep` flag."""
    quality = predict_quality(
        col("text"), train_quality_model_from_labels(spark, data_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    prob_at_least = col("quality.at_least")
    return (
        select_keyed_texts(docs)
        .select("doc_id", quality.alias("quality"))
        .select(
            "doc_id",
            "quality.expected_grade",
            prob_at_least[TOXIC].alias("p_well_formed"),
            prob_at_least[CLEAN].alias("p_clean"),
            (prob_at_least[CLEAN] >= MIN_PROBABILITY).alias("keep"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate blocks of lines, removing those seen in an earlier document."""
    return line_dedup_report(read_corpus_table(spark, data_dir, "documents"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, repeated word to the much more frequent spelling it is a variant of."""
    return find_spelling_variants(
        extract_word_occurrences(read_corpus_table(spark, data_dir, "documents"))
    )


def benchmark_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's unigram similarity to the benchmark and rank the 10% that are sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    target = read_corpus_table(spark, data_dir, "benchmark")
    return importance_report(docs, target, HashedNgrams(orders=(1,))).drop("digest")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and list its toxic passages. A fifth of the labels are held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return build_toxicity_report(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def train_quality_model_from_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labels, graded as junk, well-formed but toxic, or clean.

    Labels whose grade cannot be determined because of nulls are ignored.
    """
    is_well_formed = col("quality") == 1
    grade = (
        when(col("quality") == 0, JUNK)
        .when(is_well_formed & (col("toxic") == 1), TOXIC)
        .when(is_well_formed & (col("toxic") == 0), CLEAN)
    )
    ratings = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), ratings, CLEAN
    )
