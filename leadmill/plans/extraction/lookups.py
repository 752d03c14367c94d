"""Resolve a lead's user, funnel and stage ids to names."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from leadmill.functions.dates import lead_export_date
from leadmill.functions.literals import nested_literal, or_zero
from leadmill.functions.text import blank_as_null, concat_tag_names
from leadmill.plans.extraction.documents import get_current_leads
from leadmill.runtime import broadcast_if_small
from leadmill.settings import ACCOUNTS
from leadmill.sources.landed import read_table, read_tables

# Lead document fields required for the base columns, in addition to the key and `updated_at`.
BASE_FIELDS = (
    "name",
    "price",
    "responsible_user_id",
    "created_at",
    "created_by",
    "updated_by",
    "closed_at",
    "tags",
    "pipeline_id",
    "status_id",
)


@dataclass(frozen=True)
class Lookups:
    """The lookup tables referenced by a lead's foreign keys."""

    contacts: DataFrame
    companies: DataFrame
    users: DataFrame
    funnels: DataFrame
    stages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        return cls(
            *read_tables(
                spark, data_dir, *(f"crm_{field.name}" for field in fields(cls))
            )
        )

    def where(self, condition: Column) -> "Lookups":
        return Lookups(*(table.where(condition) for table in vars(self).values()))


def with_user_name(
    df: DataFrame, users: DataFrame, user_id_col: str, output_col: str
) -> DataFrame:
    """Add the user name for `user_id_col`; null for the system user (0), a null id or no match."""
    return _join_name(df, users, {"id": user_id_col}, output_col)


def with_stage_name(
    df: DataFrame,
    stages: DataFrame,
    funnel_id_col: str = "pipeline_id",
    status_id_col: str = "status_id",
    output_col: str = "etap_sdelki",
) -> DataFrame:
    """Add the funnel stage name; null if either id is 0 or null, or if there is no match."""
    return _join_name(
        df, stages, {"pipeline_id": funnel_id_col, "id": status_id_col}, output_col
    )


def select_base_columns(
    leads: DataFrame, lookups: Lookups, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Select the source, the fourteen base columns and `extra_cols` for each lead document."""
    funnels = broadcast_if_small(lookups.funnels).select(
        "source", col("id").alias("pipeline_id"), struct("name").alias("funnel")
    )
    enriched = with_stage_name(leads, lookups.stages).join(
        funnels, ["source", "pipeline_id"], "left"
    )
    roles = {
        "responsible_user_id": "owner",
        "created_by": "creator",
        "updated_by": "updater",
    }
    for user_id_col, role in roles.items():
        enriched = with_user_name(enriched, lookups.users, user_id_col, role)

    funnel = col("funnel")
    funnel_id = col("pipeline_id")
    funnel_name = when(funnel.isNull(), funnel_id.cast("string")).otherwise(
        funnel["name"]
    )
    labels = nested_literal(
        {account.source: account.label for account in ACCOUNTS}, "map<string,string>"
    )
    return enriched.select(
        "source",
        "id",
        "name",
        or_zero("price"),
        col("owner").alias("responsible_user"),
        lead_export_date("created_at"),
        col("creator").alias("created_by"),
        lead_export_date("updated_at"),
        col("updater").alias("updated_by"),
        lead_export_date("closed_at"),
        blank_as_null(concat_tag_names(col("tags"))).alias("tags"),
        when(funnel_id != 0, funnel_name).alias("pipeline"),
        "status_id",
        "etap_sdelki",
        labels[col("source")].alias("klinika"),
        *extra_cols,
    )


def _join_name(
    df: DataFrame, lookup: DataFrame, join_keys: dict[str, str], output_col: str
) -> DataFrame:
    for lookup_key in join_keys:
        lookup = lookup.where(col(lookup_key) != 0)
    renamed = lookup.select("source", *join_keys, "name").toDF(
        "source", *join_keys.values(), output_col
    )
    return df.join(broadcast_if_small(renamed), ["source", *join_keys.values()], "left")


def lead_base_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's base columns: user, funnel and stage names, local dates, tags, label."""
    leads = get_current_leads(read_table(spark, data_dir, "lead_docs"), *BASE_FIELDS)
    return select_base_columns(leads, Lookups.read(spark, data_dir))
