"""Deduplicate landed documents into lead versions and the current state of each entity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from leadmill.operators.dedupe import latest_per_key
from leadmill.operators.ordered import OrderedGroups
from leadmill.settings import (
    ACCOUNTS,
    ENTITY_KEY,
    REPORT_DAY,
    Account,
    get_export_cutoff,
)
from leadmill.sources.landed import read_table

VERSION_KEY = [*ENTITY_KEY, "updated_at"]
LEAD_ORDER = ["updated_at", "doc_id"]


def get_current_leads(
    docs_df: DataFrame, *columns: str | Column, count_as: str | None = None
) -> DataFrame:
    """Return the key, `updated_at`, `doc_id` and `columns` of each lead's latest document."""
    projected_df = docs_df.select(*VERSION_KEY, "doc_id", *columns)
    return latest_per_key(projected_df, ENTITY_KEY, LEAD_ORDER, count_as)


def current_parties(
    docs_df: DataFrame, *columns: str | Column, count_as: str | None = None
) -> DataFrame:
    """Return the key, `doc_id` and `columns` of each contact's or company's latest fetch."""
    return latest_per_key(
        docs_df.select(*ENTITY_KEY, "doc_id", *columns),
        ENTITY_KEY,
        ["doc_id"],
        count_as,
    )


def deduplicate_lead_versions(docs_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per lead and `updated_at`, keeping the most recently landed document."""
    return latest_per_key(
        docs_df.select(*VERSION_KEY, "doc_id", *columns), VERSION_KEY, ["doc_id"]
    )


def build_lead_timelines(
    docs_df: DataFrame, *columns: str | Column, sized_like: DataFrame | None = None
) -> OrderedGroups:
    """Group each lead's versions in `updated_at` order, tolerating skewed version counts."""
    sizing_df = docs_df if sized_like is None else sized_like
    return OrderedGroups.of(
        deduplicate_lead_versions(docs_df, *columns),
        ENTITY_KEY,
        ["updated_at"],
        sizing_df,
    )


def filter_changed_versions(
    timelines: OrderedGroups, *tracked_cols: str
) -> OrderedGroups:
    """Keep only the versions in which `tracked_cols` differ from the previous version.

    The `before` struct holds the previous values and is null for a lead's first version.
    """
    state = struct(*tracked_cols)
    return timelines.lag(before=state).where(~col("before").eqNullSafe(state))


def is_exported(cutoff: int, accounts: Sequence[Account] = ACCOUNTS) -> Column:
    """Return whether a lead is in an exported funnel and was created and last updated by `cutoff`."""
    in_funnel = lit(False)
    for account in accounts:
        in_account_funnel = col("pipeline_id").isin(*account.exported_funnels)
        in_funnel |= (col("source") == account.source) & in_account_funnel
    return in_funnel & (col("created_at") <= cutoff) & (col("updated_at") <= cutoff)


def lead_snapshot_cutoff(
    spark: SparkSession, data_dir: str, cutoff: int = get_export_cutoff(REPORT_DAY)
) -> DataFrame:
    """Return the leads to export. Leads updated after the cutoff are excluded, not rolled back."""
    leads_df = get_current_leads(
        read_table(spark, data_dir, "lead_docs"), "pipeline_id", "created_at"
    )
    return leads_df.where(is_exported(cutoff)).select(
        *ENTITY_KEY, "pipeline_id", "created_at", "updated_at"
    )
