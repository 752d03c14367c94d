"""Lead-level payments: ledger, data entry audit, receivables aging and balance reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    row_number,
    when,
)

from leadmill.functions.dates import month_start
from leadmill.functions.literals import or_zero
from leadmill.functions.money import plain_amount
from leadmill.plans.leads import compute_lead_totals, extract_payments, read_wide_leads
from leadmill.plans.slots import (
    PAY_KIND,
    PAY_METHOD,
    PAYMENTS,
    PLANS,
    is_slot_kind,
    is_payment,
    unpivot_slots,
)
from leadmill.runtime import run_in_parallel
from leadmill.settings import ENTITY_KEY, MANAGER, REPORT_DAY
from leadmill.sources.warehouse import Warehouse

# Maximum days overdue (inclusive) for each age band. Anything older is 'over_90'.
AGE_BANDS = {"not_due": 0, "1-30": 30, "31-90": 90}


def build_ledger(wide_leads: DataFrame) -> DataFrame:
    """Return one row per payment (at most 25 per lead) with a sequence number and running total."""
    lead_window = Window.partitionBy(*ENTITY_KEY).orderBy("pay_date", "slot")
    return extract_payments(wide_leads, extras=PAY_METHOD | PAY_KIND).select(
        *ENTITY_KEY,
        "slot",
        "pay_date",
        col("amount").cast("double"),
        "pay_method",
        "pay_kind",
        row_number().over(lead_window).alias("payment_no"),
        F.sum("amount").over(lead_window).cast("double").alias("paid_so_far"),
        datediff("pay_date", lag("pay_date").over(lead_window)).alias(
            "days_since_previous"
        ),
    )


def audit_slots(wide_leads: DataFrame) -> DataFrame:
    """Return one row per payment slot and failed data quality check."""
    day = col("day")
    text = col("text")
    amount = col("amount")
    first_matching_slot = F.min("slot").over(
        Window.partitionBy(*ENTITY_KEY, day, amount)
    )
    checks = {
        "no_date": day.isNull(),
        "no_amount": text.isNull(),
        "bad_amount": text.isNotNull() & amount.isNull(),
        "before_created": day < col("created_at"),
        "after_updated": day > col("updated_at"),
        "double_entry": is_payment() & (col("slot") > col("first_twin")),
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return (
        unpivot_slots(wide_leads, [*ENTITY_KEY, "created_at", "updated_at"])
        .distinct()
        .withColumn("first_twin", first_matching_slot)
        .select(
            *ENTITY_KEY,
            "slot",
            explode(failed_checks).alias("problem"),
            day.alias("slot_date"),
            text.alias("amount_text"),
        )
    )


def age_receivables(wide_leads: DataFrame, day: date) -> DataFrame:
    """Allocate payments up to `day` to planned instalments, oldest first, and age what is owed."""
    due_date = col("day")
    amount_due = col("amount")
    is_credit = is_payment() & (col("day") <= day)
    is_instalment = is_slot_kind(PLANS) & due_date.isNotNull() & (amount_due > 0)
    # Payments sort first, so the running balance is the amount available for each instalment.
    preceding_window = (
        Window.partitionBy(*ENTITY_KEY)
        .orderBy(is_slot_kind(PLANS), due_date, "slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_balance = F.sum(
        when(is_instalment, -amount_due).otherwise(col("amount"))
    ).over(preceding_window)
    owed = amount_due - col("covered")
    days_overdue = when(
        owed > 0, greatest(datediff(lit(day), due_date), lit(0))
    ).otherwise(0)
    band_cases = [
        when(days_overdue <= max_days, band) for band, max_days in AGE_BANDS.items()
    ]
    return (
        unpivot_slots(wide_leads, ENTITY_KEY, [PAYMENTS, PLANS])
        .where(is_credit | is_instalment)
        .distinct()
        .withColumn("covered", least(greatest(running_balance, lit(0)), amount_due))
        .where(is_instalment)
        .select(
            *ENTITY_KEY,
            "slot",
            due_date.alias("due_date"),
            amount_due.cast("double").alias("due"),
            col("covered").cast("double"),
            owed.cast("double").alias("owed"),
            days_overdue.alias("days_overdue"),
            coalesce(when(owed == 0, "paid"), *band_cases, lit("over_90")).alias(
                "age_band"
            ),
        )
    )


def reconcile_balances(wide_leads: DataFrame) -> DataFrame:
    """Return leads whose manually entered balance differs from their price minus payments."""
    stated_balance = plain_amount(
        coalesce("lead_ostatok_k_oplate", "lead_ostatok_k_oplate__2")
    )
    lead_totals = compute_lead_totals(
        wide_leads.where(stated_balance.isNotNull()),
        MANAGER,
        or_zero("price"),
        stated_balance.alias("stated"),
    )
    # A price that overflows the decimal has no fraction to round, and no payment can offset it.
    price = col("price")
    decimal_price = col("price").try_cast("decimal(30,2)")
    implied_price = col("stated") + col("revenue")
    difference = coalesce(
        (implied_price - decimal_price).cast("double"), implied_price - price
    )
    return lead_totals.where(difference != 0).select(
        *ENTITY_KEY,
        MANAGER,
        coalesce(decimal_price.cast("double"), price).alias("price"),
        col("revenue").cast("double").alias("paid"),
        col("stated").cast("double"),
        difference.alias("difference"),
    )


def payment_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the payment ledger partitioned by month, and quarantine invalid slots."""
    warehouse = Warehouse(spark, warehouse_dir)
    wide_leads = read_wide_leads(spark, data_dir)
    table = warehouse.dated("payment_ledger", "month_start", ENTITY_KEY)
    problem = when(isnull("day"), "no_date").when(
        isnull("amount"), "no_readable_amount"
    )
    invalid_slots = (
        unpivot_slots(wide_leads, ENTITY_KEY)
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )
    run_in_parallel(
        spark,
        lambda: table.replace_dates(
            build_ledger(wide_leads).select("*", month_start("pay_date"))
        ),
        lambda: warehouse.quarantine("payment_slots").replace(invalid_slots.distinct()),
    )
    return table.read().drop("month_start")


def payment_slot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payment slots with data entry errors that omit or misstate revenue."""
    return audit_slots(read_wide_leads(spark, data_dir))


def receivables_aging(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Allocate payments to planned instalments, and age the outstanding amounts as of `day`."""
    return age_receivables(read_wide_leads(spark, data_dir), day)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose manually entered balance does not match their price and payments."""
    return reconcile_balances(read_wide_leads(spark, data_dir))
