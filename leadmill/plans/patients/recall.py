"""Daily call list of patients who are overdue for a check-up. This module sends nothing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    datediff,
    get,
    lit,
    struct,
    transform,
    unix_date,
    when,
)

from leadmill.functions.dates import SECONDS_PER_DAY, epoch_text_date
from leadmill.functions.field_values import raw_values
from leadmill.plans.extraction.catalog import Catalog, field_lookup
from leadmill.plans.extraction.documents import get_current_leads
from leadmill.plans.extraction.lookups import with_user_name
from leadmill.plans.patients.identity import (
    CLUSTER_KEY,
    cluster_contacts,
    extract_match_keys,
)
from leadmill.runtime import run_in_parallel, materialize
from leadmill.settings import ENTITY_KEY, REPORT_DAY, UTC_OFFSET_SECONDS
from leadmill.sources.landed import read_table, read_tables
from leadmill.sources.warehouse import Warehouse

# Catalog name of the field that holds the next check-up date.
CHECKUP_FIELD = "Дата проф. осмотра"
# Lead tag marking a patient who has opted out of calls.
DO_NOT_CALL_TAG = "не звонить"


def summarize_contact_checkups(
    docs: DataFrame, catalog: Catalog, day: date, field_name: str, do_not_call_tag: str
) -> DataFrame:
    """Aggregate check-up and opt-out data from current leads by first contact (`source`, `id`).

    `due` holds the latest check-up on or before `day` and the lead it comes from; the most recent
    check-up sorts lowest. Aggregating before any join avoids skew from contacts with many leads.
    """
    is_checkup = field_lookup(
        catalog.named("lead", [field_name]), lambda _: True, "boolean"
    )
    entries = F.filter(
        "custom_fields_values", lambda entry: is_checkup[entry["field_id"]]
    )
    checkup_dates = transform(raw_values(entries), epoch_text_date)
    leads = get_current_leads(
        docs,
        "responsible_user_id",
        "created_at",
        get("contacts", 0)["id"].alias("contact_id"),
        array_max(F.filter(checkup_dates, lambda checkup: checkup <= day)).alias(
            "due_on"
        ),
        array_contains("tags.name", do_not_call_tag).alias("declined"),
    )
    due = struct(
        datediff(lit(day), "due_on").alias("days_overdue"),
        "source",
        col("id").alias("lead_id"),
        "due_on",
        "responsible_user_id",
    )
    by_contact = leads.groupBy("source", "contact_id").agg(
        F.min(when(col("due_on").isNotNull(), due)).alias("due"),
        F.max("created_at").alias("last_lead_at"),
        F.max("declined").alias("declined"),
    )
    return by_contact.withColumnRenamed("contact_id", "id")


def find_due_patients(
    checkups: DataFrame, clusters: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return one row per patient due for a check-up, with a `reason` if they must not be called."""
    phones = extract_match_keys(contacts).where(~col("key").contains("@"))
    per_contact = checkups.unionByName(
        phones.select(*ENTITY_KEY, "key"), allowMissingColumns=True
    )
    due_at = (
        unix_date("due.due_on").cast("bigint") * SECONDS_PER_DAY - UTC_OFFSET_SECONDS
    )
    reason = when(col("declined"), "declined_calls")
    return (
        per_contact.join(clusters, ENTITY_KEY)
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.min("due").alias("due"),
            F.min("key").alias("phone"),
            *[F.max(name).alias(name) for name in ("last_lead_at", "declined")],
        )
        .where(col("due").isNotNull())
        .withColumn("reason", reason.when(col("last_lead_at") >= due_at, "returned"))
        .select(*CLUSTER_KEY, "due.*", "phone", "reason")
    )


def patient_recall_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    checkup_field: str = CHECKUP_FIELD,
    do_not_call_tag: str = DO_NOT_CALL_TAG,
) -> DataFrame:
    """Write the call list of overdue patients for `day`, deduplicated across accounts.

    A patient is excluded if any of their leads has the do-not-call tag, or was created on or after
    the check-up due date. Excluded patients are written to `recall_left_out` with the reason and
    without their phone number. A rerun overwrites that day in both tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    docs, contacts, users = read_tables(
        spark, data_dir, "lead_docs", "crm_contacts", "crm_users"
    )

    def read_checkups() -> DataFrame:
        catalog = Catalog.load(read_table(spark, data_dir, "field_catalog"))
        return materialize(
            summarize_contact_checkups(
                docs, catalog, day, checkup_field, do_not_call_tag
            )
        )

    checkups, clusters = run_in_parallel(
        spark, read_checkups, lambda: cluster_contacts(contacts)
    )
    due_patients = find_due_patients(checkups, clusters, contacts).withColumn(
        "call_date", lit(day)
    )
    due_patients = materialize(
        with_user_name(due_patients, users, "responsible_user_id", "manager")
    )
    output_columns = [
        "call_date",
        *CLUSTER_KEY,
        "due_on",
        "days_overdue",
        "source",
        "lead_id",
        "manager",
    ]

    def write_table(table_name: str, condition: str, extra_column: str) -> DataFrame:
        df = due_patients.where(condition).select(*output_columns, extra_column)
        return warehouse.dated(table_name, "call_date").replace_day(df, day)

    write_table("recall_left_out", "reason is not null", "reason")
    return write_table("recall_calls", "reason is null", "phone").drop("call_date")
