"""Data retention: erase personal data of expired leads and their patients, keeping sales figures."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    every,
    explode,
    lit,
    lower,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from leadmill.folders import get_shared_folder
from leadmill.operators.skew import lookup_join
from leadmill.operators.union import union_all
from leadmill.plans.extraction.documents import get_current_leads
from leadmill.runtime import (
    broadcast_if_small,
    map_in_parallel,
    run_in_parallel,
    materialize,
)
from leadmill.settings import (
    ENTITY_KEY,
    LOST_STATUS_ID,
    RETENTION_CUTOFF,
    WON_STATUS_ID,
)
from leadmill.sources.landed import read_table, table_path
from leadmill.sources.tables import StagedWrite, TableGroup
from leadmill.sources.warehouse import Warehouse

TABLE_BY_ENTITY = {"lead": "lead_docs", "contact": "crm_contacts"}
ERASURE_LOG = "erased"
FREE_TEXT_TYPES = ("text", "textarea")

_CUSTOM_FIELDS_COLUMN = "custom_fields_values"


def find_expired_leads(docs: DataFrame, limit: int) -> DataFrame:
    """Return the keys of leads whose latest version is closed and was updated before `limit`."""
    is_expired = col("status_id").isin(WON_STATUS_ID, LOST_STATUS_ID) & (
        col("updated_at") < limit
    )
    return get_current_leads(docs, "status_id").where(is_expired).select(*ENTITY_KEY)


def find_expired_contacts(docs: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the keys of contacts referenced only by the expired `leads`, across all versions."""
    links = docs.select(
        *ENTITY_KEY, explode("contacts.id").alias("contact_id")
    ).distinct()
    return (
        mark_expired(links, leads, spread_by="contact_id")
        .groupBy("source", col("contact_id").alias("id"))
        .agg(every("expired").alias("expired"))
        .where("expired")
        .select(*ENTITY_KEY)
    )


def mark_expired(
    df: DataFrame, keys: DataFrame, spread_by: str = "doc_id"
) -> DataFrame:
    """Add an `expired` flag that is true if the row's entity key is in the materialized `keys`."""
    flags = keys.select(*ENTITY_KEY, lit(True).alias("expired"))
    marked = lookup_join(df, flags, ENTITY_KEY, spread_by=[spread_by])
    return marked.select(*df.columns, col("expired").isNotNull().alias("expired"))


def erase_contacts(marked: DataFrame) -> DataFrame:
    """Clear the name and all custom fields of the expired rows."""
    return _erase_expired_content(marked, lit(None))


def erase_leads(marked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clear the name of the expired rows, and drop their free-text and unknown custom fields.

    A field with duplicate catalog entries is dropped if any of them has a free-text type.
    """
    is_text = coalesce(lower("field_type").isin(*FREE_TEXT_TYPES), lit(False))
    allowed_fields = (
        catalog.where(col("entity") == "lead")
        .groupBy("source", "field_id")
        .agg(bool_or(is_text).alias("is_text"))
        .where("not is_text")
        .groupBy("source")
        .agg(collect_list("field_id").alias("_harmless"))
    )
    retained_fields = F.filter(
        _CUSTOM_FIELDS_COLUMN,
        lambda entry: array_contains("_harmless", entry["field_id"]),
    )
    joined = marked.join(broadcast_if_small(allowed_fields), "source", "left")
    return _erase_expired_content(joined, retained_fields).select(*marked.columns)


def validate_erasure(before: DataFrame, after: DataFrame, keys: DataFrame) -> None:
    """Raise if row counts differ, or anything but expired rows' names and custom fields changed.

    The tables are compared by checksum (the sum of row hashes) to avoid joining them.
    """

    def compute_checksum(df: DataFrame) -> Row:
        row_hash = xxhash64(to_json(struct(*before.columns))).cast("decimal(38, 0)")
        masked = _erase_expired_content(mark_expired(df, keys), lit(None))
        return masked.agg(
            count("*").alias("rows"), F.sum(row_hash).alias("content")
        ).first()

    expected, actual = map_in_parallel(
        before.sparkSession, compute_checksum, [before, after]
    )
    if actual.rows != expected.rows:
        raise ValueError(f"erasing left {actual.rows} of {expected.rows} rows")
    if actual.content != expected.content:
        raise ValueError("erasing changed data that must be kept")


def publish_erased_tables(
    table_group: TableGroup,
    docs: DataFrame,
    contacts: DataFrame,
    catalog: DataFrame,
    limit: int,
) -> None:
    """Publish both tables with expired content erased, along with a log of the affected entities."""
    with get_shared_folder(table_group.spark).workspace("retention") as workspace:
        expired_leads = materialize(find_expired_leads(docs, limit), workspace)
        expired_contacts = find_expired_contacts(docs, expired_leads).join(
            contacts, ENTITY_KEY, "left_semi"
        )
        erasure_log = table_group.draft(
            union_all(
                [
                    _with_entity_type(expired_leads, "lead"),
                    _with_entity_type(expired_contacts, "contact"),
                ]
            )
        )

    def stage_and_validate(
        entity: str, df: DataFrame, erase_fn: Callable
    ) -> tuple[str, StagedWrite]:
        keys = erasure_log.rows.where(col("entity") == entity)
        staged = table_group.draft(erase_fn(mark_expired(df, keys)).drop("expired"))
        validate_erasure(df, staged.rows, keys)
        return TABLE_BY_ENTITY[entity], staged

    staged_writes = run_in_parallel(
        table_group.spark,
        partial(
            stage_and_validate, "lead", docs, partial(erase_leads, catalog=catalog)
        ),
        partial(stage_and_validate, "contact", contacts, erase_contacts),
    )
    table_group.publish(
        dict(staged_writes) | {ERASURE_LOG: erasure_log}, note={"limit": limit}
    )


def read_retained_rows(table_group: TableGroup) -> DataFrame:
    """Return every published row with its name, its custom field IDs and whether it was erased."""
    tables = table_group.read()
    field_ids = transform(
        _CUSTOM_FIELDS_COLUMN,
        lambda entry: coalesce(entry["field_id"], lit(0)).cast("string"),
    )

    def read_entity_rows(entity: str) -> DataFrame:
        df = tables[TABLE_BY_ENTITY[entity]].select(
            "doc_id", *ENTITY_KEY, "name", concat_ws(",", field_ids).alias("field_ids")
        )
        marked = mark_expired(df, tables[ERASURE_LOG].where(col("entity") == entity))
        return _with_entity_type(marked, entity)

    combined = union_all([read_entity_rows(entity) for entity in TABLE_BY_ENTITY])
    return combined.select(
        "entity", "doc_id", *ENTITY_KEY, "expired", "name", "field_ids"
    )


def _erase_expired_content(marked: DataFrame, retained_fields: Column) -> DataFrame:
    is_unexpired = ~col("expired")
    fields = when(is_unexpired, col(_CUSTOM_FIELDS_COLUMN)).otherwise(retained_fields)
    return marked.withColumns(
        {"name": when(is_unexpired, col("name")), _CUSTOM_FIELDS_COLUMN: fields}
    )


def _with_entity_type(df: DataFrame, entity: str) -> DataFrame:
    return df.select(lit(entity).alias("entity"), "*")


def patient_data_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limit: int = RETENTION_CUTOFF,
) -> DataFrame:
    """Erase names, contact details and free text from expired leads and their patients.

    `limit` is the retention cutoff in epoch seconds. The erased tables are written to the warehouse
    with all of their columns. No files are deleted: the landed files and the output directories of
    earlier runs still contain the original data until their owner removes them.
    """
    docs, contacts = (
        spark.read.parquet(table_path(data_dir, name), mergeSchema=True)
        for name in TABLE_BY_ENTITY.values()
    )
    table_group = Warehouse(spark, warehouse_dir).retained
    publish_erased_tables(
        table_group, docs, contacts, read_table(spark, data_dir, "field_catalog"), limit
    )
    return read_retained_rows(table_group)
