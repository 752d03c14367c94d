"""Market basket analysis of requested services, producing association rules for cross-selling."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    split,
)

from leadmill.operators.skew import lookup_join
from leadmill.operators.union import union_all
from leadmill.plans.leads import PATIENT_KEY, read_wide_leads, filter_leads_with_patient
from leadmill.runtime import (
    map_in_parallel,
    materialize,
    create_metadata_df,
    get_task_count,
)
from leadmill.settings import SOURCES

SERVICES_COLUMN = "lead_prichina_obraschenija"
SEPARATOR = ", "
# An itemset is frequent if it appears in at least `MIN_PATIENTS` baskets and its support is at
# least 1 / `MIN_SUPPORT_DENOMINATOR`.
MIN_PATIENTS = 3
MIN_SUPPORT_DENOMINATOR = 1000

_ITEMSET_SCHEMA = (
    "source string, services array<string>, patients bigint, baskets bigint"
)


def extract_requested_services(wide_leads: DataFrame) -> DataFrame:
    """Return the distinct (patient, `service`) pairs across all leads."""
    service = explode(array_remove(split(SERVICES_COLUMN, SEPARATOR), "")).alias(
        "service"
    )
    return (
        filter_leads_with_patient(wide_leads).select(*PATIENT_KEY, service).distinct()
    )


def find_frequent_itemsets(
    requests: DataFrame, source: str, min_patients: int, one_in: int
) -> DataFrame:
    """Return one account's frequent itemsets of any size.

    Each row has the sorted `services`, the number of `patients` who requested them and the total
    number of `baskets`. Infrequent services are dropped before baskets are built, so the basket
    size of a catch-all contact is bounded by the number of frequent services.
    """
    source_requests = requests.where(col("source") == source)
    (basket_count,) = source_requests.agg(count_distinct("contact_id")).first()
    min_count = max(min_patients, ceil(basket_count / one_in))
    if min_count > basket_count:
        return create_metadata_df(requests.sparkSession, [], _ITEMSET_SCHEMA)

    counts = materialize(
        source_requests.groupBy("service").count().where(col("count") >= min_count)
    )
    frequent = lookup_join(
        source_requests, counts, ["service"], spread_by=["contact_id"]
    ).dropna(subset="count")
    baskets = materialize(
        frequent.groupBy("contact_id").agg(collect_list("service").alias("items"))
    )
    # Spark uses ceil(minSupport * row count) as the threshold. Subtracting 0.5 keeps it exact.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_task_count(requests.sparkSession)
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        lit(source).alias("source"),
        sort_array("items").alias("services"),
        col("freq").alias("patients"),
        lit(basket_count).cast("bigint").alias("baskets"),
    )


def build_association_rules(itemsets: DataFrame) -> DataFrame:
    """Build one rule per item of each multi-item itemset, with that item as the consequent.

    `itemsets` is the materialized output of `find_frequent_itemsets`. Every subset of a frequent
    itemset is also frequent, so it already contains all the required counts.
    """
    exploded = itemsets.where(size("services") > 1).withColumn(
        "then_service", explode("services")
    )
    rules = exploded.withColumn("others", array_remove("services", col("then_service")))
    antecedents = itemsets.selectExpr(
        "source", "services as others", "patients as with_others"
    )
    consequents = itemsets.where(size("services") == 1).selectExpr(
        "source", "services[0] as then_service", "patients as with_service"
    )
    patients = col("patients")
    baskets = col("baskets")
    confidence = patients / col("with_others")
    return (
        lookup_join(
            rules, consequents, ["source", "then_service"], spread_by=["others"]
        )
        .join(antecedents, ["source", "others"])
        .select(
            "source",
            array_join("others", SEPARATOR).alias("if_services"),
            "then_service",
            patients,
            (patients / baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("with_service") / baskets)).alias("lift"),
        )
    )


def service_affinity_rules(
    spark: SparkSession,
    data_dir: str,
    min_patients: int = MIN_PATIENTS,
    one_in: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find services that patients frequently request together, with confidence and lift."""
    requests = materialize(extract_requested_services(read_wide_leads(spark, data_dir)))
    itemsets = map_in_parallel(
        spark,
        lambda source: find_frequent_itemsets(requests, source, min_patients, one_in),
        SOURCES,
    )
    return build_association_rules(materialize(union_all(itemsets)))
