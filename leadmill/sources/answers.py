"""Read saved CRM API responses (one JSON file each) and build the landing tables from them.

Files are stored in `<folder>/<source>/<kind>/`. The kinds are `leads`, `contacts`, `companies`,
`users`, `funnels`, `stages`, `lead_fields`, `contact_fields` and `company_fields`. When several
responses describe the same entity, the most recently written one takes precedence.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    from_json,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    split,
    substring_index,
    try_variant_get,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from leadmill.functions.dates import epoch_to_local_date
from leadmill.functions.json_values import (
    allow_duplicate_json_keys,
    variant_integer,
    get_json_field_strict,
)
from leadmill.operators.dedupe import latest_per_key
from leadmill.operators.ordered import OrderedGroups
from leadmill.runtime import materialize, with_costly_column
from leadmill.settings import SOURCES
from leadmill.sources.landed import SCHEMAS, table_path
from leadmill.sources.pages import (
    DOCUMENT_SCHEMA,
    HTTP_NO_CONTENT,
    HTTP_OK,
    document_columns,
    needs_raw_extraction,
    quote_lossy_numbers,
)

LOOKUP_ERRORS = "lookup_errors"

_NAME_TABLE_KEYS = {"users": ["id"], "funnels": ["id"], "stages": ["pipeline_id", "id"]}
_CATALOG_PAGE_SCHEMA = """_page int,
    _embedded struct<custom_fields: array<struct<id: bigint, name: string, type: string>>>"""


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's `source`, `kind`, `fetched_at` and `body`, with a time-ordered `doc_id`."""
    path_parts = split("_metadata.file_path", "/")
    files_df = spark.read.text(f"{folder}/*/*/*.json", wholetext=True).select(
        element_at(path_parts, -3).alias("source"),
        element_at(path_parts, -2).alias("kind"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("_metadata.file_path").alias("file"),
        col("value").alias("body"),
    )
    files_df = materialize(files_df.where(col("source").isin(*SOURCES)))
    return (
        OrderedGroups.of(files_df, ["kind"], ["fetched_at", "file"])
        .numbered("doc_id")
        .rows
    )


def scan_lead_pages(responses_df: DataFrame) -> DataFrame:
    """Convert lead list responses to raw pages, taking the page number from the file name suffix.

    Each day is treated as one crawl. A blank file represents the HTTP 204 response that ended it.
    """
    crawl_id = unix_date(epoch_to_local_date(unix_seconds("fetched_at"))).cast("bigint")
    file_page_no = regexp_extract("file", r"([0-9]+)\.json\z", 1).try_cast("int")
    return _filter_by_kind(responses_df, "leads").select(
        col("doc_id").alias("page_id"),
        "source",
        crawl_id.alias("crawl_id"),
        coalesce(file_page_no, lit(0)).alias("page_no"),
        "fetched_at",
        when(col("body").rlike(r"\S"), HTTP_OK)
        .otherwise(HTTP_NO_CONTENT)
        .alias("http_status"),
        "body",
    )


def scan_parties(responses_df: DataFrame, kind: str) -> DataFrame:
    """Parse `contacts` or `companies` responses into one row each, dropping those without an id."""
    document, body = col("document"), col("body")
    body_variant = get_json_field_strict(quote_lossy_numbers(body), "", "variant")
    parsed_df = with_costly_column(
        allow_duplicate_json_keys(_filter_by_kind(responses_df, kind)),
        "document",
        body_variant,
    )
    members = try_variant_get(document, "$", DOCUMENT_SCHEMA)
    members_df = parsed_df.withColumns(
        {"members": members, "text": when(needs_raw_extraction(body), body)}
    )
    parties_df = members_df.select(
        "doc_id", "source", *document_columns(col("members"), document, "text")
    )
    return _select_table_columns(parties_df.where(col("id").isNotNull()), f"crm_{kind}")


def scan_names(responses_df: DataFrame, kind: str) -> DataFrame:
    """Parse `users`, `funnels` or `stages` responses, deduplicated by key to avoid join fan-out."""
    key_columns = _NAME_TABLE_KEYS[kind]
    parsed_body = from_json("body", "id bigint, pipeline_id bigint, name string").alias(
        "named"
    )
    names_df = (
        _filter_by_kind(responses_df, kind)
        .select("doc_id", "source", parsed_body)
        .select("*", "named.*")
    )
    return _select_table_columns(
        latest_per_key(
            names_df.dropna(subset=key_columns), ["source", *key_columns], ["doc_id"]
        ),
        f"crm_{kind}",
    )


def scan_field_catalog(responses_df: DataFrame) -> DataFrame:
    """Build the field catalog from pages of field definitions, preserving their listing order."""
    pages_df = responses_df.where(col("kind").endswith("_fields")).select(
        "doc_id",
        "source",
        substring_index("kind", "_", 1).alias("entity"),
        from_json("body", _CATALOG_PAGE_SCHEMA).alias("page"),
    )
    fields_df = pages_df.select(
        "*", posexplode("page._embedded.custom_fields").alias("place", "field")
    ).selectExpr(
        "doc_id",
        "source",
        "entity",
        "page._page as page_no",
        "place",
        "coalesce(field.id, 0) as field_id",
        "field.name",
        "field.type as field_type",
    )
    latest_df = latest_per_key(
        fields_df, ["source", "entity", "field_id"], ["doc_id", "place"]
    )
    # An unpartitioned window is fine here: the catalog has only one row per flat table column.
    catalog_window = Window.orderBy(
        "source", desc("entity"), "page_no", "place", "field_id"
    )
    entry_no = row_number().over(catalog_window).cast("bigint")
    return _select_table_columns(
        latest_df.withColumn("entry_no", entry_no), "field_catalog"
    )


def find_unreadable_lookups(responses_df: DataFrame) -> DataFrame:
    """Return the party, name and field responses that cannot be parsed, each with its `problem`."""
    document, kind = col("document"), col("kind")

    def is_missing_id(field_name: str) -> Column:
        return variant_integer(
            try_variant_get(document, f"$.{field_name}", "variant")
        ).isNull()

    is_field_list_missing = try_variant_get(
        document, "$._embedded.custom_fields", "array<variant>"
    ).isNull()
    problem = (
        when(~col("body").rlike(r"\S"), "empty")
        .when(document.isNull(), "bad_json")
        .when(kind.endswith("_fields"), when(is_field_list_missing, "no_envelope"))
        .when(
            is_missing_id("id") | ((kind == "stages") & is_missing_id("pipeline_id")),
            "no_id",
        )
    )
    body_variant = get_json_field_strict(col("body"), "", "variant")
    return (
        with_costly_column(
            allow_duplicate_json_keys(responses_df).where(kind != "leads"),
            "document",
            body_variant,
        )
        .select(
            "source", "kind", "file", problem.alias("problem"), col("body").alias("raw")
        )
        .where(col("problem").isNotNull())
    )


def land_answers(spark: SparkSession, raw_dir: str, data_dir: str) -> None:
    """Load a folder of saved CRM responses into the landing tables that the extraction reads.

    Lookup responses that cannot be parsed are written to `lookup_errors` with the reason.
    """
    responses_df = materialize(read_responses(spark, raw_dir))
    tables = {
        "lead_pages": scan_lead_pages(responses_df),
        "field_catalog": scan_field_catalog(responses_df),
        LOOKUP_ERRORS: find_unreadable_lookups(responses_df),
        **{
            f"crm_{kind}": scan_parties(responses_df, kind)
            for kind in ("contacts", "companies")
        },
        **{f"crm_{kind}": scan_names(responses_df, kind) for kind in _NAME_TABLE_KEYS},
    }
    for table_name, df in tables.items():
        df.write.parquet(table_path(data_dir, table_name))


def _filter_by_kind(responses_df: DataFrame, kind: str) -> DataFrame:
    return responses_df.where(col("kind") == kind)


def _select_table_columns(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(*StructType.fromDDL(SCHEMAS[table_name]).names)
