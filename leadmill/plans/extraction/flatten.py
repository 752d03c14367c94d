"""Flatten enriched leads into one wide row each.

Leads stay narrow and nested through every join. The hundreds of flat columns appear only in the
final projection, just before the write.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from leadmill.functions.literals import quoted
from leadmill.functions.text import make_names_unique
from leadmill.operators.dedupe import latest_per_key_in_files, require_unique
from leadmill.operators.profile import profile_columns
from leadmill.operators.union import union_all
from leadmill.plans.extraction.catalog import Catalog
from leadmill.plans.extraction.custom_fields import cell_map, fold_cells
from leadmill.plans.extraction.documents import LEAD_ORDER
from leadmill.plans.extraction.lookups import BASE_FIELDS, Lookups, select_base_columns
from leadmill.plans.extraction.parties import lead_slots, named_parties
from leadmill.runtime import map_in_parallel, materialize, repartition_if_small
from leadmill.settings import ENTITY_KEY, SOURCES
from leadmill.sources.landed import read_table
from leadmill.sources.warehouse import Warehouse

BASE_COLUMNS = (
    "id",
    "name",
    "price",
    "responsible_user",
    "created_at",
    "created_by",
    "updated_at",
    "updated_by",
    "closed_at",
    "tags",
    "pipeline",
    "status_id",
    "etap_sdelki",
    "klinika",
)


def enrich_parties(
    lookups: Lookups,
    catalog: Catalog,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return the current parties with their names and `cells`, in the schema `lead_slots` expects.

    `normalize` is applied to each text value once, regardless of how many leads link to the party.
    """
    party_key = ["entity", *ENTITY_KEY]
    parties_df = named_parties(lookups, "companies", "custom_fields_values")
    cells_df = fold_cells(parties_df, party_key, catalog).withColumn(
        "cell", normalize(col("cell"))
    )
    name_cols = [
        normalize(col(name)).alias(name) for name in ("name", "responsible_user")
    ]
    return parties_df.join(
        cells_df.groupBy(*party_key).agg(cell_map()), party_key, "left"
    ).select(*party_key, "companies", struct("id", *name_cols, "cells").alias("party"))


def nest_leads(
    leads_df: DataFrame,
    keys: Sequence[str],
    slots_df: DataFrame,
    lookups: Lookups,
    catalog: Catalog,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each lead document with its base columns and its `cells` and `slots` maps.

    `keys` must start with `source` and uniquely identify a document. `normalize` is applied to the
    lead's own text values.
    """
    cells_df = fold_cells(
        leads_df.withColumn("entity", lit("lead")), ["entity", *keys], catalog
    )
    slot_entries = collect_list(when(col("slot").isNotNull(), struct("slot", "party")))
    children_df = (
        union_all([cells_df.withColumn("cell", normalize(col("cell"))), slots_df])
        .groupBy(*keys)
        .agg(cell_map(), map_from_entries(slot_entries).alias("slots"))
    )
    base_df = select_base_columns(
        leads_df, lookups, [key for key in keys if key not in ENTITY_KEY]
    )
    string_cols = [
        name
        for name, dtype in base_df.dtypes
        if dtype == "string" and name in BASE_COLUMNS
    ]
    return base_df.withColumns(
        {name: normalize(col(name)) for name in string_cols}
    ).join(children_df, list(keys))


def flatten(nested_df: DataFrame, catalog: Catalog, source: str) -> DataFrame:
    """Flatten one account's nested leads. `nested_df` is read twice, so materialize it first.

    The result has a column for every catalog field, and as many party slots as the longest lists
    need. A missing slot has id 0.
    """
    leads_df = nested_df.where(col("source") == source)

    def build_field_columns(
        entity: str, parent_path: str, prefix: str
    ) -> list[tuple[str, str]]:
        return [
            (prefix + field.column_name, f"{parent_path}cells[{field.column_no}]")
            for field in catalog.of(entity, source)
        ]

    def build_party_columns(slot: str) -> list[tuple[str, str]]:
        path = f"slots['{slot}']"
        return [
            (f"{slot}_id", f"coalesce({path}.id, 0)"),
            (f"{slot}_name", f"{path}.name"),
            (f"{slot}_responsible_user", f"{path}.responsible_user"),
            *build_field_columns(
                "company" if "companies" in slot else "contact", f"{path}.", f"{slot}_"
            ),
        ]

    columns = [
        *[(name, name) for name in BASE_COLUMNS],
        *[
            column
            for slot in _collect_used_slots(leads_df)
            for column in build_party_columns(slot)
        ],
        *build_field_columns("lead", "", ""),
    ]
    names, exprs = zip(*columns, strict=True)
    named_exprs = zip(exprs, make_names_unique(names), strict=True)
    return repartition_if_small(leads_df, "id").selectExpr(
        *[f"{expr} as {quoted(name)}" for expr, name in named_exprs]
    )


def _collect_used_slots(nested_df: DataFrame) -> list[str]:
    """Return the slots in use, ordered as each contact and its companies, then lead companies.

    Collecting is safe: there are fewer slots than output columns, and the driver already has to
    hold the output schema.
    """
    slots_df = nested_df.select(explode(map_keys("slots")).alias("slot")).distinct()
    return sorted(
        (row.slot for row in slots_df.collect()),
        key=lambda slot: (
            slot.startswith("companies"),
            [int(n) for n in slot.split("_")[1::2]],
        ),
    )


def flatten_leads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one wide table of current leads per account, and profile its columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    docs_df = read_table(spark, data_dir, "lead_docs")
    catalog = Catalog.load(read_table(spark, data_dir, "field_catalog"))
    lead_cols = [*BASE_FIELDS, "custom_fields_values", "contacts", "companies"]
    leads_df = latest_per_key_in_files(docs_df, ENTITY_KEY, LEAD_ORDER, *lead_cols)
    lookups = Lookups.read(spark, data_dir)
    leads_df, parties_df = map_in_parallel(
        spark, materialize, [leads_df, enrich_parties(lookups, catalog)]
    )
    slots_df = lead_slots(leads_df, ENTITY_KEY, parties_df)
    nested_df = materialize(
        nest_leads(leads_df, ENTITY_KEY, slots_df, lookups, catalog)
    )

    def write_and_profile(source: str) -> DataFrame:
        expected_count = leads_df.where(col("source") == source).count()
        written_df = warehouse.table(f"flat_leads/{source}").replace(
            flatten(nested_df, catalog, source),
            check=partial(require_unique, keys=["id"], expected_rows=expected_count),
        )
        return profile_columns(
            written_df, {name: name for name in written_df.columns}
        ).select(
            lit(source).alias("source"),
            "column_name",
            lit(expected_count).cast("bigint").alias("leads"),
            "filled",
            "distinct_values",
        )

    return union_all(map_in_parallel(spark, write_and_profile, SOURCES))
