"""Streaming aggregates with retractions: updating a lead retracts its previous contribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    count,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    trunc,
    when,
    year,
)

from leadmill.functions.dates import epoch_to_local_date, month_start
from leadmill.functions.field_values import raw_values
from leadmill.functions.json_values import unquote_json
from leadmill.functions.literals import or_zero
from leadmill.functions.money import EXACT_DECIMAL_TYPE, plan_attainment
from leadmill.plans.extraction.catalog import Catalog, field_lookup
from leadmill.plans.extraction.documents import VERSION_KEY
from leadmill.plans.extraction.lookups import with_user_name
from leadmill.plans.reporting.roster import filter_by_roster, with_plans
from leadmill.plans.reporting.scorecard import PAID_AMOUNT, PLANNED_AMOUNT, month_total
from leadmill.plans.revenue.entries import document_payments
from leadmill.plans.upsert import upsert
from leadmill.settings import ENTITY_KEY, MANAGER, SEGMENTS
from leadmill.sources.landed import read_table
from leadmill.sources.roster import read_roster
from leadmill.sources.warehouse import Warehouse
from leadmill.streaming.runner import MicroBatch, StreamJob
from leadmill.streaming.state import track_latest_changes

# The catalog name of the field that distinguishes first visits from repeat visits.
SEGMENT_FIELD = "Первичка/Вторичка"

_LEAD_COLUMNS = (*VERSION_KEY, "doc_id", "responsible_user_id", "custom_fields_values")


class LeadTotals:
    """Incrementally maintains a table of sums over the latest version of each lead.

    Each lead document lists its contributions in `shares`: an array of structs with the
    `group_cols` and `measures`. The state store holds each lead's latest shares, so a batch adds
    the new shares of its leads and subtracts the old ones. The first grouping column must be a
    date, and only the affected month partitions are rewritten. Groups whose first measure is 0 are
    removed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        group_cols: Sequence[str],
        measures: Sequence[str],
    ):
        self.groups, self.measures = group_cols, measures
        self.totals = warehouse.partitioned(name, trunc(group_cols[0], "month"))

    def changes(self, docs: DataFrame) -> DataFrame:
        """Return a stream of deltas: new shares, plus retracted shares with negated measures."""
        lead_changes_df = track_latest_changes(
            docs, ENTITY_KEY, ["updated_at", "doc_id"]
        )
        share_changes_df = lead_changes_df.where(
            ~col("old.shares").eqNullSafe(col("new.shares"))
        )
        signed_df = share_changes_df.selectExpr(
            "stack(2, 1, new.shares, -1, old.shares) as (sign, shares)"
        )
        signed_measures = {
            name: when(col("sign") < 0, -col(name)).otherwise(col(name))
            for name in self.measures
        }
        return (
            signed_df.select("sign", inline("shares"))
            .withColumns(signed_measures)
            .drop("sign")
        )

    def add(self, batch: MicroBatch) -> None:
        if self.totals.note().get("batch") == batch.number:
            return
        contributions_df = batch.rows
        affected_months = set()
        if self.totals.exists():
            affected_months = self.totals.parts_of(contributions_df)
            contributions_df = contributions_df.unionByName(
                self.totals.read_parts(affected_months)
            )
        dtypes = dict(contributions_df.dtypes)
        totals_df = contributions_df.groupBy(*self.groups).agg(
            *[F.sum(name).cast(dtypes[name]).alias(name) for name in self.measures]
        )
        nonzero_df = totals_df.where(col(self.measures[0]) != 0)
        self.totals.replace_parts(nonzero_df, affected_months, {"batch": batch.number})


def new_lead_shares(
    docs: DataFrame, catalog: Catalog, users: DataFrame, roster: DataFrame
) -> DataFrame:
    """Build `shares` that count each lead once under its creation date, roster manager and segment."""
    is_segment_field = field_lookup(
        catalog.named("lead", [SEGMENT_FIELD]), lambda _: True, "boolean"
    )
    segment_entries = F.filter(
        "custom_fields_values", lambda entry: is_segment_field[entry["field_id"]]
    )
    managers_df = filter_by_roster(users.withColumn(MANAGER, col("name")), roster)
    share = struct(
        epoch_to_local_date(col("created_at")).alias("created_on"),
        MANAGER,
        "segment",
        lit(1).cast("bigint").alias("leads_count"),
    )
    is_reported = col(MANAGER).isNotNull() & col("segment").isin(*SEGMENTS)
    is_counted = is_reported & (col("created_at") > 0)
    return (
        with_user_name(docs, managers_df, "responsible_user_id", MANAGER)
        .withColumn("segment", unquote_json(get(raw_values(segment_entries), 0)))
        .select(*VERSION_KEY, "doc_id", when(is_counted, array(share)).alias("shares"))
    )


def payment_shares(docs: DataFrame, catalog: Catalog) -> DataFrame:
    """Build `shares` with each document's payment totals per day, attributed to the lead's owner."""

    def build_daily_share(pay_date: Column) -> Column:
        daily_payments = F.filter(
            "paid", lambda payment: payment["pay_date"] == pay_date
        )
        revenue = aggregate(
            daily_payments["amount"],
            lit(0).cast(EXACT_DECIMAL_TYPE),
            lambda acc, amount: (acc + amount).cast(EXACT_DECIMAL_TYPE),
        )
        return struct(
            "source",
            pay_date.alias("pay_date"),
            or_zero("responsible_user_id").alias("user_id"),
            size(daily_payments).cast("bigint").alias("payments"),
            lit(1).cast("bigint").alias("paying_leads"),
            revenue.alias("revenue"),
        )

    shares = transform(array_distinct("paid.pay_date"), build_daily_share).alias(
        "shares"
    )
    return docs.withColumn("paid", document_payments(catalog)).select(
        *VERSION_KEY, "doc_id", shares
    )


def stream_new_lead_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain new lead counts per day, roster manager and segment, accounting for reassignments."""
    job = StreamJob(spark, "new_lead_counts", data_dir, warehouse_dir)
    group_cols = ["created_on", MANAGER, "segment"]
    tracker = LeadTotals(job.warehouse, "new_lead_counts", group_cols, ["leads_count"])
    catalog = Catalog.load(read_table(spark, data_dir, "field_catalog"))
    users = read_table(spark, data_dir, "crm_users")
    roster = read_roster(spark, data_dir)
    docs = job.read("lead_docs", *_LEAD_COLUMNS, "created_at")
    job.catch_up(
        tracker.changes(new_lead_shares(docs, catalog, users, roster)), tracker.add
    )
    return tracker.totals.read()


def stream_payment_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain revenue per day and owner, accounting for late, corrected and deleted payments."""
    job = StreamJob(spark, "payment_totals", data_dir, warehouse_dir)
    group_cols = ["pay_date", "source", "user_id"]
    measures = ["payments", "paying_leads", "revenue"]
    tracker = LeadTotals(job.warehouse, "payment_totals", group_cols, measures)
    catalog = Catalog.load(read_table(spark, data_dir, "field_catalog"))
    shares_df = payment_shares(job.read("lead_docs", *_LEAD_COLUMNS), catalog)
    job.catch_up(tracker.changes(shares_df), tracker.add)
    totals_df = tracker.totals.read().select("source", "pay_date", "user_id", *measures)
    return totals_df.withColumn("revenue", col("revenue").cast("double"))


def stream_plan_attainment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each manager's monthly revenue as facts arrive, and compare it with current plans."""
    job = StreamJob(spark, "plan_attainment", data_dir, warehouse_dir)
    totals_table = job.warehouse.partitioned("month_totals", year("month_start"))
    monthly_totals_df = (
        job.read("fact_history", "fact_date", MANAGER, PAID_AMOUNT, PLANNED_AMOUNT)
        .where(col(MANAGER).isNotNull())
        .groupBy(MANAGER, month_start("fact_date"))
        .agg(count("*").alias("fact_rows"), month_total().alias("month_revenue"))
    )
    roster = read_roster(spark, data_dir)
    attainment_table = job.warehouse.table("plan_attainment")

    def compute_attainment() -> DataFrame:
        return with_plans(totals_table.read(), roster).select(
            "clinic",
            "manager",
            "month_start",
            "fact_rows",
            "month_revenue",
            "monthly_plan",
            plan_attainment(col("month_revenue"), col("monthly_plan")).alias(
                "attainment"
            ),
        )

    def write_batch(batch: MicroBatch) -> None:
        upsert(totals_table, batch.rows, [MANAGER, "month_start"], batch=batch.number)
        attainment_table.replace(compute_attainment())

    job.catch_up(monthly_totals_df, write_batch)
    return compute_attainment()
