"""Schemas and readers for the landing tables, each a Parquet file or folder named after it."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.folders import Folder
from leadmill.runtime import create_metadata_df

CUSTOM_FIELDS_SCHEMA = (
    "array<struct<field_id: bigint, field_name: string, field_code: string,"
    " vals: array<struct<value_json: string, enum_id: bigint>>>>"
)
LINKS_SCHEMA = "array<struct<id: bigint>>"

_PARTY_SCHEMA = f"""doc_id bigint, source string, id bigint, name string, responsible_user_id bigint,
    custom_fields_values {CUSTOM_FIELDS_SCHEMA}"""

SCHEMAS = {
    "lead_docs": f"""doc_id bigint, fetched_at timestamp, source string, id bigint, name string,
        price double, responsible_user_id bigint, created_at bigint, created_by bigint,
        updated_at bigint, updated_by bigint, closed_at bigint, pipeline_id bigint,
        status_id bigint, custom_fields_values {CUSTOM_FIELDS_SCHEMA}, tags array<struct<name: string>>,
        contacts {LINKS_SCHEMA}, companies {LINKS_SCHEMA}""",
    "lead_pages": """page_id bigint, source string, crawl_id bigint, page_no int,
        fetched_at timestamp, http_status int, body string""",
    "crm_contacts": f"{_PARTY_SCHEMA}, companies {LINKS_SCHEMA}",
    "crm_companies": _PARTY_SCHEMA,
    "crm_users": "id bigint, source string, name string",
    "crm_funnels": "id bigint, source string, name string",
    "crm_stages": "id bigint, source string, pipeline_id bigint, name string",
    "field_catalog": """entry_no bigint, source string, entity string, field_id bigint,
        name string, field_type string""",
    "export_lines": """line_id bigint, file_id bigint, source string, modified_at timestamp,
        line_no bigint, line_text string""",
    "fact_history": """fact_index bigint, fact_date date, oplata_summa double,
        oplata_credit_summa double, id bigint, contacts_0_responsible_user string,
        responsible_user string, lead_pervichkavtorichka string, etap_sdelki string, price double,
        klinika string, lead_klinika string, lead_konsdoktor_perv_doktor string,
        lead_data_1oj_konsultatsii date, leads_with_summa bigint, leads_count bigint,
        conversion double""",
    "roster": "line_no bigint, manager string, clinic string, chat_id bigint, monthly_plan double",
}
# The flat lead table's columns depend on the field catalog, so its schema is read from its files.
TABLES = (*SCHEMAS, "wide_leads")


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table, applying its declared schema if it has one."""
    if table_name not in TABLES:
        raise ValueError(f"unknown table {table_name!r}")
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical facts that seed a new fact table; empty if there are no earlier loads."""
    if Folder(spark, data_dir).has("fact_history.parquet"):
        return read_table(spark, data_dir, "fact_history")
    return create_metadata_df(spark, [], SCHEMAS["fact_history"])
