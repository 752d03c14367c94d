"""Report failed or incomplete lookup responses, which leave blank values in the exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from leadmill.folders import Folder
from leadmill.operators.union import union_all
from leadmill.sources.answers import LOOKUP_ERRORS
from leadmill.sources.landed import read_table, table_path
from leadmill.sources.warehouse import Warehouse

_TABLES = {
    "contacts": "crm_contacts",
    "companies": "crm_companies",
    "users": "crm_users",
    "funnels": "crm_funnels",
    "stages": "crm_stages",
    "fields": "field_catalog",
}


def find_incomplete_responses(df: DataFrame, kind: str) -> DataFrame:
    """Return one row per failed completeness check, with the full response as JSON in `raw`."""

    def has_null_field(array_col: str, field: str) -> Column:
        return exists(array_col, lambda item: item[field].isNull())

    key = col("id" if "id" in df.columns else "field_id")
    checks = {"no_id": key == 0, "no_name": coalesce(trim("name"), lit("")) == ""}
    if "field_type" in df.columns:
        checks["no_type"] = col("field_type").isNull()
    if "custom_fields_values" in df.columns:
        checks["field_without_id"] = has_null_field("custom_fields_values", "field_id")
        checks["field_without_values"] = has_null_field("custom_fields_values", "vals")
    if "companies" in df.columns:
        checks["company_without_id"] = has_null_field("companies", "id")
    problems = array_compact(
        array(*[when(check, name) for name, check in checks.items()])
    )
    return df.withColumn("problem", explode(problems)).select(
        "source",
        lit(kind).alias("kind"),
        key.alias("id"),
        "problem",
        to_json(struct(*df.columns)).alias("raw"),
    )


def lookup_error_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every failed or incomplete party, name or field lookup, with the reason.

    Responses that produced no row are included if `land` recorded them in the data directory.
    """
    error_dfs = [
        find_incomplete_responses(read_table(spark, data_dir, t), kind)
        for kind, t in _TABLES.items()
    ]
    if Folder(spark, data_dir).has(f"{LOOKUP_ERRORS}.parquet"):
        error_dfs.append(
            spark.read.parquet(table_path(data_dir, LOOKUP_ERRORS)).drop("file")
        )
    quarantine = Warehouse(spark, warehouse_dir).quarantine("lookups")
    return quarantine.replace(union_all(error_dfs)).drop("raw")
