"""Daily sales facts in the established paired format.

Each of a manager's paying leads is stored once for every new lead of the same day and segment.
Revenue summed from these facts is therefore multiplied by the number of new leads, and lost on days
with no new leads. `corrected_facts` has neither problem.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from leadmill.functions.literals import or_zero
from leadmill.functions.money import conversion_percent
from leadmill.operators.ordered import OrderedGroups
from leadmill.operators.pairing import pair_within_groups
from leadmill.plans.leads import read_wide_leads
from leadmill.plans.reporting.roster import filter_by_roster
from leadmill.plans.slots import (
    CREATION,
    PAYMENTS,
    PLANS,
    SlotColumns,
    is_slot_kind,
    is_payment,
    unpivot_slots,
)
from leadmill.runtime import default_settings, run_in_parallel, materialize
from leadmill.settings import (
    CLINIC,
    CONSULTED_ON,
    DOCTOR,
    ENTITY_KEY,
    MANAGER,
    REPORT_DAY,
    SEGMENT,
    SEGMENTS,
)
from leadmill.sources.landed import SCHEMAS, read_fact_history, read_table
from leadmill.sources.roster import read_roster
from leadmill.sources.warehouse import Warehouse

FACT_GROUP = ["fact_date", MANAGER, SEGMENT]

# Columns that a fact takes from its paying lead, falling back to its new lead when null.
LEAD_ATTRIBUTES = (
    "id",
    "contacts_0_responsible_user",
    "etap_sdelki",
    "klinika",
    CLINIC,
    DOCTOR,
    CONSULTED_ON,
)


def filter_reported_leads(wide_leads: DataFrame, roster: DataFrame) -> DataFrame:
    """Filter to the leads that facts are built from: first and repeat visits of roster managers."""
    return filter_by_roster(wide_leads.where(col(SEGMENT).isin(*SEGMENTS)), roster)


def filter_active_between(wide_leads: DataFrame, first: date, last: date) -> DataFrame:
    """Filter to leads with a creation date or payment slot between `first` and `last`, inclusive.

    The predicate is pushed down to the scan, so only matching rows are unpivoted into slots. Run
    any plan built on the result through `materialize_filtered`.
    """
    date_columns = [
        name for group in (CREATION, PAYMENTS) for name in group.columns(group.day)
    ]
    predicates = (
        f"cast({name} as date) between date '{first}' and date '{last}'"
        for name in date_columns
        if name in wide_leads.columns
    )
    return wide_leads.where(" or ".join(predicates) or "false")


def materialize_filtered(df: DataFrame) -> DataFrame:
    """Materialize a plan that filters on dozens of columns, with constraint propagation disabled.

    Spark would otherwise infer a constraint for every subset of those columns aliased downstream.
    """
    with default_settings(
        df.sparkSession, {"spark.sql.constraintPropagation.enabled": "false"}
    ):
        return materialize(df)


def extract_dated_events(
    leads: DataFrame, *columns: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Unpivot leads into creation, payment and planned payment events within a date range."""
    events = unpivot_slots(leads, columns, [CREATION, PAYMENTS, PLANS])
    return events.where(col("day").between(str(first), str(last)))


def aggregate_lead_days(
    events: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per lead and `fact_date` on which it was created or has a payment slot.

    Each row has `is_new` and `is_paying` flags, the day's `paid` amount and the count of non-zero
    `paid_slots`. `planned` amounts are included only on days when the lead is paying.
    """

    def sum_amounts(group: SlotColumns) -> Column:
        return F.sum(when(is_slot_kind(group), or_zero("amount")).otherwise(0))

    is_paying = F.max(is_slot_kind(PAYMENTS))
    return (
        events.groupBy(*keys, col("day").alias("fact_date"))
        .agg(
            F.max(is_slot_kind(CREATION)).alias("is_new"),
            is_paying.alias("is_paying"),
            sum_amounts(PAYMENTS).alias("paid"),
            count_if(is_payment()).cast("int").alias("paid_slots"),
            when(is_paying, sum_amounts(PLANS)).otherwise(0).alias("planned"),
            *extra_aggs,
        )
        .where("is_new or is_paying")
    )


def materialize_active_leads(
    wide_leads: DataFrame, roster: DataFrame, day: date
) -> DataFrame:
    """Materialize the reported leads that are new or paying on `day`, each with a unique `row_id`.

    Duplicate leads are preserved. `unreadable` lists slots whose unparseable amounts default to 0.
    """
    # Assign row IDs directly after the scan, where they are deterministic across task retries.
    scanned = filter_active_between(wide_leads, day, day).where(
        col(SEGMENT).isin(*SEGMENTS)
    )
    leads = filter_by_roster(
        scanned.withColumn("row_id", monotonically_increasing_id()), roster
    )
    columns = ["row_id", "source", MANAGER, SEGMENT, "price", *LEAD_ATTRIBUTES]
    is_unparseable = col("text").isNotNull() & col("amount").isNull()
    unparseable_slots = collect_list(
        when(is_unparseable, struct("kind", "slot", "text"))
    )
    events = extract_dated_events(leads, *columns, first=day, last=day)
    return materialize_filtered(
        aggregate_lead_days(events, columns, unparseable_slots.alias("unreadable"))
    )


def paired_facts(active_leads: DataFrame, index_offset: int = 0) -> DataFrame:
    """Build a day's fact rows from the output of `materialize_active_leads`.

    `fact_index` is consecutive and starts at `index_offset` + 1.
    """
    pairing_input = active_leads.select(
        *FACT_GROUP,
        "row_id",
        col("is_new").alias("is_left"),
        col("is_paying").alias("is_right"),
        struct(*LEAD_ATTRIBUTES, "price", "paid", "planned", "paid_slots").alias(
            "item"
        ),
    )
    new_lead = col("left")
    paying_lead = col("right")

    def paying_value_or_zero(name: str) -> Column:
        return coalesce(paying_lead[name], lit(0))

    sales = paying_value_or_zero("paid_slots")
    return conform_to_fact_schema(
        pair_within_groups(pairing_input, FACT_GROUP).select(
            (col("pair_no") + index_offset).alias("fact_index"),
            *FACT_GROUP,
            *[
                coalesce(paying_lead[name], new_lead[name]).alias(name)
                for name in LEAD_ATTRIBUTES
            ],
            paying_value_or_zero("paid").alias("oplata_summa"),
            paying_value_or_zero("planned").alias("oplata_credit_summa"),
            paying_value_or_zero("price").alias("price"),
            sales.alias("leads_with_summa"),
            col("left_rows").alias("leads_count"),
            conversion_percent(sales, col("left_rows")).alias("conversion"),
        )
    )


def conform_to_fact_schema(df: DataFrame) -> DataFrame:
    """Select and cast columns to match the fact table schema, filling missing ones with null."""
    return df.selectExpr(
        *[
            f"cast({field.name if field.name in df.columns else 'null'}"
            f" as {field.dataType.simpleString()}) as {field.name}"
            for field in StructType.fromDDL(SCHEMAS["fact_history"])
        ]
    )


def assign_fact_index(
    df: DataFrame, order_by: list[str], index_offset: int = 0
) -> DataFrame:
    """Add a consecutive `fact_index` ordered by date, then `order_by`. Reads `df` several times.

    Rows are ranked within each day, then offset by the cumulative row count of earlier days.
    """
    # There is one count per day, so the data is small enough for a global window and a broadcast.
    daily_counts = df.groupBy("fact_date").count()
    running_total = F.sum("count").over(Window.orderBy("fact_date"))
    offsets = daily_counts.select(
        "fact_date", (running_total - col("count") + index_offset).alias("offset")
    )
    ranked = OrderedGroups.of(df, ["fact_date"], order_by).numbered("place").rows
    return (
        ranked.join(broadcast(offsets), "fact_date")
        .withColumn("fact_index", col("offset") + col("place"))
        .drop("offset", "place")
    )


def append_daily_facts(
    wide_leads: DataFrame,
    roster: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    day: date,
) -> DataFrame:
    """Build the facts for `day`, overwrite that day in the fact table and return the written rows.

    A missing table is initialized from `history`. Other days are unchanged, and a day without facts
    ends up empty. The day's unparseable amounts are written to a quarantine table.
    """
    table = warehouse.facts

    def init_table_and_get_offset() -> int:
        if not table.exists():
            table.replace_dates(history)
        return table.highest_index_outside(day, day)

    active_leads, index_offset = run_in_parallel(
        warehouse.spark,
        lambda: materialize_active_leads(wide_leads, roster, day),
        init_table_and_get_offset,
    )
    unparseable_amounts = active_leads.select(
        "fact_date", *ENTITY_KEY, inline("unreadable")
    )
    quarantine = warehouse.dated("quarantine/amounts", "fact_date")
    written_facts, _ = run_in_parallel(
        warehouse.spark,
        lambda: table.replace_day(paired_facts(active_leads, index_offset), day),
        lambda: quarantine.replace_day(unparseable_amounts, day),
    )
    return written_facts


def deduplicate_fact_history(facts: DataFrame) -> DataFrame:
    """Deduplicate and reindex facts, adding each row's `old_index` and its number of `copies`."""
    dedup_columns = [
        name for name in conform_to_fact_schema(facts).columns if name != "fact_index"
    ]
    deduplicated = facts.groupBy(*dedup_columns).agg(
        F.min("fact_index").alias("old_index"), count("*").alias("copies")
    )
    return assign_fact_index(materialize(deduplicated), ["old_index"])


def daily_facts_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Pair each manager's new and paying leads for `day`, and add them to the fact history."""
    return append_daily_facts(
        read_wide_leads(spark, data_dir),
        read_roster(spark, data_dir),
        read_fact_history(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        day,
    )


def paying_leads_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid amount, planned amount and paid slot count per lead and payment date."""
    leads = read_wide_leads(spark, data_dir).where(col(SEGMENT).isin(*SEGMENTS))
    lead_columns = [*ENTITY_KEY, MANAGER, "price"]
    return (
        aggregate_lead_days(
            extract_dated_events(leads, *lead_columns).distinct(), lead_columns
        )
        .where("is_paying")
        .select(
            *ENTITY_KEY,
            col("fact_date").alias("pay_date"),
            MANAGER,
            or_zero("price"),
            col("paid").cast("double"),
            "paid_slots",
            col("planned").cast("double"),
        )
    )


def fact_history_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated fact history, and return the mapping from old to new indexes."""
    warehouse = Warehouse(spark, warehouse_dir)
    repaired = materialize(
        deduplicate_fact_history(read_table(spark, data_dir, "fact_history"))
    )
    warehouse.dated("repaired_facts", "fact_date", ["fact_index"]).replace_dates(
        conform_to_fact_schema(repaired)
    )
    return repaired.select(
        "old_index", "fact_index", "copies", "fact_date", "id", MANAGER, "oplata_summa"
    )
