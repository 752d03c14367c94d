"""Parse raw JSON pages of the CRM's lead list into typed leads and validation problems.

Fields are first parsed as variants and then validated individually, so a field of the wrong type
becomes null without invalidating its lead or page. All functions also support streaming DataFrames.

A variant serializes 5.0 as 5 and sorts object keys, but custom values must keep their original
representation. Numbers, which are common, are quoted before parsing. Arrays and objects are rare,
and are extracted from the raw text afterwards, as are quarantined leads.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    explode_outer,
    expr,
    flatten,
    greatest,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from leadmill.functions.json_cutting import (
    compact_json,
    json_array_elements,
    get_json_member,
)
from leadmill.functions.json_values import (
    allow_duplicate_json_keys,
    is_present,
    variant_integer,
    variant_number,
    variant_string,
    get_json_field_strict,
)
from leadmill.runtime import with_costly_column

HTTP_OK = 200
HTTP_NO_CONTENT = 204
WHOLE_PAGE_POS = -1

# The fields of a lead. Contacts and companies share a subset of them.
DOCUMENT_SCHEMA = """struct<
    id: variant, name: variant, price: variant, responsible_user_id: variant,
    created_at: variant, created_by: variant, updated_at: variant, updated_by: variant,
    closed_at: variant, pipeline_id: variant, status_id: variant,
    _embedded: struct<
        tags: array<struct<name: variant>>,
        contacts: array<struct<id: variant>>,
        companies: array<struct<id: variant>>>>"""
FIELD_LIST_SCHEMA = """array<struct<
    field_id: bigint, field_name: string, field_code: string,
    values: array<struct<value: variant, enum_id: bigint>>>>"""

_FIELD_LIST_PATH = "$.custom_fields_values"
_VALUE_KEY_PATTERN = r'"value"[ \t\r\n]*+:[ \t\r\n]*+'
_EXPONENT_PATTERN = "[eE][-+]?[0-9]++"
_LOSSY_NUMBER_PATTERN = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:{_EXPONENT_PATTERN})?|{_EXPONENT_PATTERN})|-0|-?[1-9][0-9]{{38,}}+"
# Prefix that marks a JSON string as a number quoted by `quote_lossy_numbers`.
_NUMBER_MARKER = r'"\u0000'
_TIMESTAMP_FIELDS = ("created_at", "updated_at", "closed_at")
_INTEGER_FIELDS = (
    "responsible_user_id",
    "created_at",
    "created_by",
    "updated_at",
    "updated_by",
    "closed_at",
    "pipeline_id",
    "status_id",
)


def quote_lossy_numbers(body: Column) -> Column:
    """Quote and mark the numeric custom values that would not round-trip through a variant."""
    escaped_marker = _NUMBER_MARKER.replace("\\", "\\\\")
    return regexp_replace(
        body,
        f"{_VALUE_KEY_PATTERN}({_LOSSY_NUMBER_PATTERN})",
        f'"value":{escaped_marker}$1"',
    )


def needs_raw_extraction(body: Column) -> Column:
    """Check whether quoting numbers may be insufficient to preserve custom values verbatim.

    This applies to non-empty arrays and objects, and to Unicode escapes that could hide a key or
    collide with the number marker.
    """
    return body.rlike(rf"{_VALUE_KEY_PATTERN}[\[{{]\s*+[^\]}}]") | body.rlike(
        r"\\u00[067]"
    )


def parse_lead_list(body: Column, element_type: str = "variant") -> Column:
    """Parse a page's array of leads, returning null if the page is unreadable."""
    leads = get_json_field_strict(body, "._embedded.leads", f"array<{element_type}>")
    return when(col("http_status") == HTTP_OK, leads)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per lead list element, or one row at `pos` -1 if there are none.

    `is_lead` flags the rows that contain a lead, in the lead document schema. `problems` lists any
    parse errors, in which case `raw` holds the original text of the affected page or lead.
    """
    body = col("body")
    leads = col("listed")
    lead_problems = col("faults")
    parsed_df = (
        allow_duplicate_json_keys(pages_df)
        .transform(
            with_costly_column, "listed", parse_lead_list(quote_lossy_numbers(body))
        )
        .transform(
            with_costly_column, "faults", transform(leads, _detect_lead_problems)
        )
        .withColumn("cut_values", needs_raw_extraction(body))
    )
    is_unreadable = leads.isNull() & (col("http_status") != HTTP_NO_CONTENT)
    page_problem = (
        when(col("http_status") != HTTP_OK, "http_error")
        .when(get_json_field_strict(body, "", "variant").isNull(), "bad_json")
        .otherwise("no_envelope")
    )
    page_failure = when(is_unreadable, struct(page_problem.alias("problem"), body))
    needs_raw_text = leads.isNotNull() & (
        col("cut_values") | (size(flatten(lead_problems)) > 0)
    )
    raw_leads = expr(
        json_array_elements(
            get_json_member(get_json_member("body", "_embedded"), "leads")
        )
    )
    lead = col("lead")
    element = col("col.element")
    exploded_df = (
        parsed_df.withColumns(
            {
                "page": page_failure,
                "text": when(needs_raw_text, raw_leads).otherwise(array()),
            }
        )
        .withColumn(
            "elements", arrays_zip(leads.alias("element"), lead_problems, "text")
        )
        .select("page_id", "source", "page", "cut_values", posexplode_outer("elements"))
        .transform(
            with_costly_column, "lead", try_variant_get(element, "$", DOCUMENT_SCHEMA)
        )
        .withColumn(
            "problems", coalesce("col.faults", array_compact(array("page.problem")))
        )
    )
    return exploded_df.select(
        "page_id",
        coalesce("pos", lit(WHOLE_PAGE_POS)).alias("pos"),
        "source",
        *document_columns(lead, element, "if(cut_values, col.text, null)"),
        lead.isNotNull().alias("is_lead"),
        "problems",
        when(size("problems") > 0, coalesce("page.body", "col.text")).alias("raw"),
    )


def extract_page_leads(parsed_df: DataFrame) -> DataFrame:
    """Return the leads from parsed pages, including duplicates and incomplete records."""
    return (
        parsed_df.where("is_lead")
        .drop("is_lead", "problems", "raw")
        .fillna(0, ["id", "price"])
    )


def is_valid_response() -> Column:
    """Check whether a parsed row comes from a readable page or an end-of-pagination response."""
    return (col("pos") != WHOLE_PAGE_POS) | (size("problems") == 0)


def extract_page_problems(parsed_df: DataFrame) -> DataFrame:
    """Return one row per problem in the parsed pages, with the raw text of its page or lead."""
    return parsed_df.select(
        "page_id",
        "pos",
        explode_outer("problems").alias("problem"),
        "source",
        col("id").alias("lead_id"),
        "raw",
    ).where(col("problem").isNotNull())


def document_columns(
    members: Column, document: Column, raw_json_sql: str
) -> list[Column]:
    """Build a CRM document's typed columns from its variant and its `DOCUMENT_SCHEMA` struct.

    The variant must be parsed from the output of `quote_lossy_numbers`. `raw_json_sql` is a SQL
    expression that returns the original JSON when `needs_raw_extraction` is true, otherwise null.
    """

    def parse_embedded(
        name: str, field_name: str, convert: Callable[[Column], Column]
    ) -> Column:
        def convert_item(item: Column) -> Column:
            return struct(convert(item[field_name]).alias(field_name))

        return transform(members["_embedded"][name], convert_item).alias(name)

    return [
        variant_integer(members["id"]).alias("id"),
        variant_string(members["name"]).alias("name"),
        variant_number(members["price"]).alias("price"),
        *[variant_integer(members[name]).alias(name) for name in _INTEGER_FIELDS],
        _parse_custom_fields(document, raw_json_sql).alias("custom_fields_values"),
        parse_embedded("tags", "name", variant_string),
        parse_embedded("contacts", "id", variant_integer),
        parse_embedded("companies", "id", variant_integer),
    ]


def _parse_custom_fields(document: Column, raw_json_sql: str) -> Column:
    def build_entry(parsed_entry: Column, values: Column) -> Column:
        metadata_columns = (
            parsed_entry[name].alias(name)
            for name in ("field_id", "field_name", "field_code")
        )
        return struct(*metadata_columns, values.alias("vals"))

    def build_value(parsed_value: Column, value_json: Column) -> Column:
        return struct(
            value_json.alias("value_json"), parsed_value["enum_id"].alias("enum_id")
        )

    def build_unquoted_value(parsed_value: Column) -> Column:
        marked_number_pattern = rf'\A{re.escape(_NUMBER_MARKER)}(.*)"'
        return build_value(
            parsed_value,
            regexp_replace(to_json(parsed_value["value"]), marked_number_pattern, "$1"),
        )

    def build_raw_entry(parsed_entry: Column, raw_values: Column) -> Column:
        return build_entry(
            parsed_entry, zip_with(parsed_entry["values"], raw_values, build_value)
        )

    raw_value_sql = compact_json(get_json_member("item", "value"))
    raw_values_sql = f"transform({json_array_elements(get_json_member('entry', 'values'))}, item -> {raw_value_sql})"
    raw_entries_sql = json_array_elements(
        get_json_member(raw_json_sql, "custom_fields_values")
    )
    raw_values_by_entry = expr(
        f"transform({raw_entries_sql}, entry -> {raw_values_sql})"
    )

    entries = try_variant_get(document, _FIELD_LIST_PATH, FIELD_LIST_SCHEMA)
    unquoted_entries = transform(
        entries, lambda e: build_entry(e, transform(e["values"], build_unquoted_value))
    )
    raw_entries = zip_with(entries, raw_values_by_entry, build_raw_entry)
    return when(expr(raw_json_sql).isNull(), unquoted_entries).otherwise(raw_entries)


def _detect_lead_problems(element: Column) -> Column:
    def get_field(name: str) -> Column:
        return try_variant_get(element, f"$.{name}", "variant")

    def has_invalid_type(name: str, convert: Callable[[Column], Column]) -> Column:
        return is_present(get_field(name)) & convert(get_field(name)).isNull()

    is_field_list_missing = try_variant_get(
        element, _FIELD_LIST_PATH, "array<boolean>"
    ).isNull()
    problems = array(
        when(variant_integer(get_field("id")).isNull(), "no_id"),
        when(has_invalid_type("price", variant_number), "bad_price"),
        when(
            greatest(
                *[has_invalid_type(name, variant_integer) for name in _TIMESTAMP_FIELDS]
            ),
            "bad_time",
        ),
        when(
            is_field_list_missing & is_present(get_field("custom_fields_values")),
            "bad_fields",
        ),
    )
    is_object = try_variant_get(element, "$", "struct<id: boolean>").isNotNull()
    return when(is_object, array_compact(problems)).otherwise(array(lit("not_object")))
