"""The sales mart: one fact per payment, with manager, stage and patient dimensions.

Facts reference surrogate keys instead of names, so members with the same name stay distinct and a
rename updates one row. Keys are stable across loads, even after a member is removed from the CRM.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from leadmill.folders import get_shared_folder
from leadmill.operators.dedupe import require_unique
from leadmill.operators.skew import lookup_join
from leadmill.operators.union import union_all
from leadmill.plans.extraction.catalog import Catalog
from leadmill.plans.extraction.documents import get_current_leads, current_parties
from leadmill.plans.revenue.entries import document_payments
from leadmill.runtime import (
    broadcast_if_small,
    run_in_parallel,
    materialize,
    create_metadata_df,
    get_task_count,
)
from leadmill.sources.landed import read_tables
from leadmill.sources.tables import StagedWrite, TableGroup
from leadmill.sources.warehouse import Warehouse

FACT_TABLE = "payments"
FACT_KEY = ["source", "lead_id", "slot"]
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension's table, surrogate key, CRM ID columns (unique per source) and name columns."""

    table: str
    key: str
    ids: tuple[str, ...]
    names: tuple[str, ...]

    @property
    def identity(self) -> list[str]:
        return ["source", *self.ids]


MANAGERS = Dimension("managers", "manager_key", ("user_id",), ("manager_name",))
STAGES = Dimension(
    "stages", "stage_key", ("pipeline_id", "status_id"), ("stage_name", "funnel_name")
)
PATIENTS = Dimension("patients", "patient_key", ("contact_id",), ("patient_name",))
DIMENSIONS = (MANAGERS, STAGES, PATIENTS)


def get_current_members(
    users: DataFrame, funnels: DataFrame, stages: DataFrame, contacts: DataFrame
) -> dict[Dimension, DataFrame]:
    """Return each dimension's natural keys and names from the lookups, one row per member."""
    funnel_names = broadcast_if_small(funnels).select(
        "source", col("id").alias("pipeline_id"), col("name").alias("funnel_name")
    )
    named_stages = stages.join(funnel_names, ["source", "pipeline_id"], "left")
    members = {
        MANAGERS: users.select("source", "id", "name"),
        STAGES: named_stages.select(
            "source", "pipeline_id", "id", "name", "funnel_name"
        ),
        PATIENTS: current_parties(contacts, "name").select("source", "id", "name"),
    }
    return {dim: df.toDF(*dim.identity, *dim.names) for dim, df in members.items()}


def get_current_payments(docs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the payments of each lead's latest version, with manager, stage and patient IDs."""
    leads = get_current_leads(
        docs,
        col("responsible_user_id").alias("user_id"),
        *STAGES.ids,
        get("contacts", 0)["id"].alias("contact_id"),
        document_payments(catalog).alias("payments"),
    )
    id_cols = [
        nullif(name, lit(0)).alias(name) for dim in DIMENSIONS for name in dim.ids
    ]
    return leads.select(
        "source", col("id").alias("lead_id"), inline("payments"), *id_cols
    )


def upsert_dimension(
    dim: Dimension, members: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Upsert `members` into a dimension, updating names and assigning keys to new members.

    New members are hashed into n buckets by natural key, and each bucket assigns every n-th
    surrogate key above the current maximum. This avoids a global sort and is deterministic across
    task retries.
    """
    spark = members.sparkSession
    if stored is None:
        unknown_member = create_metadata_df(
            spark, [(UNKNOWN_KEY,)], f"{dim.key} bigint"
        )
        existing_members = unknown_member
        new_members = members
        max_key = UNKNOWN_KEY
    else:
        updates = members.select(*dim.identity, struct(*dim.names).alias("listed"))
        latest_names = coalesce("listed", struct(*dim.names))
        existing_members = stored.join(updates, dim.identity, "left").select(
            dim.key,
            *dim.identity,
            *[latest_names[name].alias(name) for name in dim.names],
        )
        new_members = members.join(stored, dim.identity, "left_anti")
        max_key = stored.agg(F.max(dim.key)).first()[0]

    num_buckets = get_task_count(spark)
    bucket = pmod(xxhash64(*dim.identity), num_buckets)
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*dim.identity))
        .cast("bigint")
        - 1
    )
    inserts = new_members.withColumn(
        dim.key, max_key + 1 + row_index * num_buckets + bucket
    )
    return union_all([existing_members, inserts]).select(
        dim.key, *dim.identity, *dim.names
    )


def keyed_facts(payments: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the CRM IDs in `payments` with surrogate keys. Unmatched IDs get `UNKNOWN_KEY`."""
    for dim in DIMENSIONS:
        keys = tables[dim.table].select(*dim.identity, dim.key)
        payments = lookup_join(payments, keys, dim.identity, spread_by=FACT_KEY)
    keys = [coalesce(dim.key, lit(UNKNOWN_KEY)).alias(dim.key) for dim in DIMENSIONS]
    return payments.select(*FACT_KEY, "pay_date", "amount", *keys)


def validate_mart(tables: Mapping[str, DataFrame], payment_count: int) -> None:
    """Raise unless each payment has one fact and each key matches exactly one dimension row."""
    facts = tables[FACT_TABLE]

    def check_dimension(dim: Dimension) -> None:
        fact_keys = facts.select(dim.key, lit(0).alias("members"))
        dim_keys = tables[dim.table].select(dim.key, lit(1).alias("members"))
        counts = (
            fact_keys.union(dim_keys)
            .groupBy(dim.key)
            .agg(F.sum("members").alias("members"))
        )
        if violation := counts.where("members != 1").first():
            raise ValueError(
                f"{dim.key} {violation[dim.key]} has {violation.members} members"
            )

    run_in_parallel(
        facts.sparkSession,
        partial(require_unique, facts, FACT_KEY, payment_count),
        *[partial(check_dimension, dim) for dim in DIMENSIONS],
    )


def load_mart(
    mart: TableGroup, payments: DataFrame, members: Mapping[Dimension, DataFrame]
) -> None:
    """Upsert the dimensions, rebuild the facts, and publish all four tables in a single commit."""
    spark = mart.spark
    stored = mart.read() if mart.exists() else {}

    def stage_dimension(dim: Dimension) -> tuple[str, StagedWrite]:
        return dim.table, mart.draft(
            upsert_dimension(dim, members[dim], stored.get(dim.table))
        )

    with get_shared_folder(spark).workspace("mart") as workspace:
        payments, *staged_dimensions = run_in_parallel(
            spark,
            partial(materialize, payments, workspace),
            *[partial(stage_dimension, dim) for dim in DIMENSIONS],
        )
        tables = {name: staged.rows for name, staged in staged_dimensions}
        staged_facts = mart.draft(keyed_facts(payments, tables))
        validate_mart(tables | {FACT_TABLE: staged_facts.rows}, payments.count())
    mart.publish(dict(staged_dimensions) | {FACT_TABLE: staged_facts})


def denormalize_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the facts to their dimensions, adding each member's IDs and names."""
    facts = tables[FACT_TABLE]
    for dim in DIMENSIONS:
        facts = lookup_join(
            facts, tables[dim.table].drop("source"), [dim.key], spread_by=FACT_KEY
        )
    dim_cols = [name for dim in DIMENSIONS for name in (dim.key, *dim.ids, *dim.names)]
    return facts.select(*FACT_KEY, "pay_date", col("amount").cast("double"), *dim_cols)


def sales_mart_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store payment facts and manager, stage and patient dimensions with stable surrogate keys.

    Every load rebuilds the facts from all landed documents, so it picks up corrected and deleted
    payments as well as late-arriving dimension members.
    """
    docs, catalog = read_tables(spark, data_dir, "lead_docs", "field_catalog")
    lookups = read_tables(
        spark, data_dir, "crm_users", "crm_funnels", "crm_stages", "crm_contacts"
    )
    mart = Warehouse(spark, warehouse_dir).sales_mart
    load_mart(
        mart,
        get_current_payments(docs, Catalog.load(catalog)),
        get_current_members(*lookups),
    )
    return denormalize_facts(mart.read()).drop(*STAGES.ids)
