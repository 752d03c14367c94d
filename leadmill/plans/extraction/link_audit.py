"""Referential integrity audit for lead links, e.g. to deleted users, stages, contacts or fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    nvl2,
    struct,
    transform,
    when,
)

from leadmill.operators.skew import find_hot_keys, skew_join
from leadmill.operators.union import union_all
from leadmill.plans.extraction.documents import get_current_leads
from leadmill.plans.extraction.lookups import Lookups
from leadmill.runtime import broadcast_if_small
from leadmill.settings import ENTITY_KEY
from leadmill.sources.landed import read_tables

# A target is an id within a scope. Only stages are scoped, by their funnel.
_TARGET_KEY = ["source", "kind", "scope", "target"]
_NO_SCOPE = -1
_USER_ROLES = {
    "owner": "responsible_user_id",
    "creator": "created_by",
    "updater": "updated_by",
}


def audit_links(docs_df: DataFrame, catalog: DataFrame, lookups: Lookups) -> DataFrame:
    """Count the total and broken links of the current leads, by source and link kind."""
    setting_links = array(
        *[
            _link_struct(role, col(user_id_col))
            for role, user_id_col in _USER_ROLES.items()
        ],
        _link_struct("funnel", col("pipeline_id")),
        _link_struct("stage", col("status_id"), col("pipeline_id")),
    )
    party_links = concat(
        _link_array("contact", "contacts.id"), _link_array("company", "companies.id")
    )
    leads_df = get_current_leads(
        docs_df,
        *_USER_ROLES.values(),
        "pipeline_id",
        "status_id",
        "contacts",
        "companies",
        col("custom_fields_values.field_id").alias("field_ids"),
    )

    lead_fields_df = catalog.where(col("entity") == "lead").selectExpr(
        "source", "field_id as id"
    )
    settings_df = union_all(
        [
            *[_select_link_targets(role, lookups.users) for role in _USER_ROLES],
            _select_link_targets("funnel", lookups.funnels),
            _select_link_targets("stage", lookups.stages, col("pipeline_id")),
            _select_link_targets("field", lead_fields_df.distinct()),
        ]
    )
    parties_df = _select_link_targets("contact", lookups.contacts).union(
        _select_link_targets("company", lookups.companies)
    )
    setting_links_df = leads_df.select(
        *ENTITY_KEY, inline(concat(setting_links, _link_array("field", "field_ids")))
    ).join(broadcast_if_small(settings_df), _TARGET_KEY, "left")
    party_links_df = skew_join(
        leads_df.select(*ENTITY_KEY, inline(party_links)),
        parties_df.distinct(),
        _TARGET_KEY,
        "left",
        spread_by=["id"],
        hot=find_hot_keys(docs_df.select("source", inline(party_links)), _TARGET_KEY),
    )
    links_df = setting_links_df.unionByName(party_links_df).where(
        "scope != 0 and target != 0"
    )

    # Pre-aggregate valid links into one row per kind, so only broken ones reach the distinct counts.
    is_broken = col("found").isNull()
    return (
        links_df.groupBy(
            "source",
            "kind",
            *[
                when(is_broken, col(name)).alias(name)
                for name in ("scope", "target", "id")
            ],
        )
        .agg(count("*").alias("links"))
        .groupBy("source", "kind")
        .agg(
            F.sum("links").alias("refs"),
            F.sum(nvl2("id", "links", lit(0))).alias("broken"),
            count_distinct("scope", "target").alias("broken_targets"),
            count_distinct("id").alias("leads_affected"),
        )
    )


def _link_struct(kind: str, target: Column, scope: Column | int = _NO_SCOPE) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(scope).cast("bigint").alias("scope"),
        target.alias("target"),
    )


def _link_array(kind: str, ids_col: str) -> Column:
    return transform(
        coalesce(ids_col, array()), lambda target: _link_struct(kind, target)
    )


def _select_link_targets(
    kind: str, df: DataFrame, scope: Column | int = _NO_SCOPE
) -> DataFrame:
    targets_df = df.select("source", _link_struct(kind, col("id"), scope).alias("link"))
    return targets_df.select("source", "link.*", lit(True).alias("found"))


def broken_links_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken links from leads to users, funnels, stages, parties and fields."""
    docs_df, catalog = read_tables(spark, data_dir, "lead_docs", "field_catalog")
    return audit_links(docs_df, catalog, Lookups.read(spark, data_dir))
