"""Predict a lead's loss reason from the manager's free-text comment."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, lower, split, translate, upper

from leadmill.models.intake import TRAINING_ENDS
from leadmill.models.store import ModelStore
from leadmill.plans.leads import deduplicate_leads, read_wide_leads
from leadmill.runtime import materialize
from leadmill.settings import ENTITY_KEY, LOSS_REASON
from leadmill.sources.warehouse import Warehouse

COMMENT_COLUMN = "lead_komment_k_prichine_op"

# Feature hashing means no word is dropped. Most buckets stay empty, hence the light smoothing.
_WORD_BUCKETS = 1 << 16
_SMOOTHING = 0.001


def tokenize_comment(comment: Column) -> Column:
    """Split a comment into lowercase words, normalising ё to е."""
    return split(translate(lower(upper(comment)), "ё", "е"), r"[^\p{L}\p{N}]+")


def predict_loss_reasons(
    wide_leads: DataFrame, model_store: ModelStore, training_ends: date = TRAINING_ENDS
) -> DataFrame:
    """Predict a loss reason with naive Bayes for each commented lead outside the training set."""
    stated_reason = col("stated_reason")
    leads = materialize(
        deduplicate_leads(
            wide_leads.where(col(COMMENT_COLUMN).isNotNull()),
            "created_at",
            col(LOSS_REASON).alias("stated_reason"),
            tokenize_comment(col(COMMENT_COLUMN)).alias("words"),
        )
    )
    is_training = (
        stated_reason.isNotNull() & (col("created_at") < training_ends)
    ).eqNullSafe(True)
    training_df = leads.where(is_training)
    scoring_df = leads.where(~is_training)

    if training_df.isEmpty():
        predictions = scoring_df.withColumn(
            "predicted_reason", lit(None).cast("string")
        )
    else:
        pipeline = Pipeline(
            stages=[
                StringIndexer(inputCol="stated_reason", outputCol="label"),
                HashingTF(
                    inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
                ),
                NaiveBayes(smoothing=_SMOOTHING),
            ]
        )
        label_indexer, hashing_tf, classifier = model_store.save(
            pipeline.fit(training_df)
        ).stages
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_reason"
        )
        classified = classifier.transform(hashing_tf.transform(scoring_df))
        predictions = label_decoder.setLabels(
            list(label_indexer.labelsArray[0])
        ).transform(classified)

    is_correct = (stated_reason == col("predicted_reason")).cast("int")
    model_store.report(
        predictions.agg(
            count(stated_reason).alias("leads"), avg(is_correct).alias("accuracy")
        )
    )
    return predictions.select(*ENTITY_KEY, stated_reason, "predicted_reason")


def loss_reason_from_comment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training_ends: date = TRAINING_ENDS,
) -> DataFrame:
    """Train a classifier on comments and predict loss reasons, so missing ones can be imputed."""
    model_store = ModelStore(Warehouse(spark, warehouse_dir), "loss_reason")
    return predict_loss_reasons(
        read_wide_leads(spark, data_dir), model_store, training_ends
    )
