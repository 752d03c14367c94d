"""Segment patients by recency, frequency and revenue (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from leadmill.plans.leads import read_wide_leads
from leadmill.plans.patients.value import patient_figures
from leadmill.runtime import materialize
from leadmill.settings import REPORT_DAY
from leadmill.sources.warehouse import Warehouse

SEGMENT_COUNT = 5
FEATURE_COLUMNS = ("recency_days", "pay_days", "revenue")


def segment_patients(
    patients: DataFrame, num_segments: int = SEGMENT_COUNT
) -> DataFrame:
    """Add each patient's standardised `features` and a `segment_no` assigned by k-means."""
    log_features = [
        log1p("recency_days"),
        log("pay_days"),
        log1p(greatest("revenue", lit(0.0))),
    ]
    feature_stats = patients.agg(
        *[struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features]
    ).first()
    features = [
        coalesce((x - mean) / stddev, lit(0.0)) if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(
            log_features, feature_stats, strict=True
        )
    ]
    scaled = patients.withColumn("features", array(*features))
    if not any(has_variance for _, _, has_variance in feature_stats):
        return scaled.withColumn("segment_no", lit(0))
    kmeans = KMeans(
        k=num_segments, predictionCol="segment_no", seed=1, tol=0.01, maxIter=50
    )
    return kmeans.fit(scaled).transform(scaled)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, centroid in feature space and unscaled feature means."""
    centroid = array(*[avg(get("features", i)) for i in range(len(FEATURE_COLUMNS))])
    return segmented.groupBy("segment_no").agg(
        count("*").alias("patients"),
        centroid.alias("centre"),
        *[avg(feature).alias(f"mean_{feature}") for feature in FEATURE_COLUMNS],
    )


def patient_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Cluster paying patients into five segments and write each segment's centroid and size."""
    patients = materialize(patient_figures(read_wide_leads(spark, data_dir), day))
    segmented = segment_patients(patients)
    Warehouse(spark, warehouse_dir).table("patient_segments").replace(
        describe_segments(segmented)
    )
    return segmented.drop("features")
