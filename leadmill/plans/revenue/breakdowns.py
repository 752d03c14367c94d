"""Revenue broken down by month, account, clinic, payment method and cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    percentile_approx,
    struct,
    trunc,
    when,
)

from leadmill.functions.dates import month_index, month_start
from leadmill.functions.money import total
from leadmill.plans.leads import deduplicate_leads, extract_payments, read_wide_leads
from leadmill.plans.slots import PAY_METHOD
from leadmill.settings import CLINIC, ENTITY_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def roll_up_revenue(wide_leads: DataFrame) -> DataFrame:
    """Roll up revenue with subtotals. `depth` distinguishes them from a null clinic or method."""
    rollup_cols = ["month_start", "source", "clinic", "pay_method"]
    amount = col("amount")
    return (
        extract_payments(wide_leads, col(CLINIC).alias("clinic"), extras=PAY_METHOD)
        .select("*", month_start("pay_date"), struct(*ENTITY_KEY).alias("lead"))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("payments"),
            count_distinct("lead").alias("paying_leads"),
            total(amount).alias("revenue"),
            total(when(amount < 0, amount)).alias("refunds"),
        )
        .select("depth", *rollup_cols, "payments", "paying_leads", "revenue", "refunds")
    )


def compute_cohort_revenue(wide_leads: DataFrame) -> DataFrame:
    """Compute the revenue of each monthly lead cohort by months since creation."""
    dated_leads = wide_leads.where(col("created_at").isNotNull())
    cohort_month = trunc("created_at", "month").alias("cohort_month")
    cohort_keys = ["source", "cohort_month"]
    cohort_leads = deduplicate_leads(dated_leads, cohort_month)
    cohort_sizes = cohort_leads.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_leads")
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*cohort_keys).orderBy("age_months")
    )
    return (
        extract_payments(dated_leads, cohort_month)
        .withColumn("age_months", month_index("pay_date") - month_index("cohort_month"))
        .where(col("age_months") >= 0)
        .groupBy(*cohort_keys, "age_months")
        .agg(
            count_distinct("id").alias("paying_leads"), F.sum("amount").alias("revenue")
        )
        .join(cohort_sizes, cohort_keys)
        .select(
            *cohort_keys,
            "age_months",
            "cohort_leads",
            "paying_leads",
            col("revenue").cast("double"),
            (cumulative_revenue.cast("double") / col("cohort_leads")).alias(
                "revenue_per_lead"
            ),
        )
    )


def compute_payment_quantiles(wide_leads: DataFrame) -> DataFrame:
    """Estimate quantiles of positive payments per account and clinic using mergeable sketches."""
    approx_quantiles = percentile_approx(
        col("amount").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        extract_payments(wide_leads, col(CLINIC).alias("clinic"))
        .where(col("amount") > 0)
        .groupBy("source", "clinic")
        .agg(
            count("*").alias("payments"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and refunds with subtotals by month, account, clinic and payment method."""
    return roll_up_revenue(read_wide_leads(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each cohort's revenue accumulates in the months after lead creation."""
    return compute_cohort_revenue(read_wide_leads(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p90 and p99 payment amounts per account and clinic."""
    return compute_payment_quantiles(read_wide_leads(spark, data_dir))
