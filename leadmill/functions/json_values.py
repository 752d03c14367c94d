"""Expressions for individual JSON values stored as compact JSON strings or variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_ZERO_PATTERN = r"\A-?0(\.0+)?([eE][+-]?[0-9]+)?\z"


def json_value_type(json_text: Column) -> Column:
    """Classify a JSON value as 'string', 'number', 'boolean' or 'other'."""
    # The minus sign and digits sort between "-" and ":", and only numbers start with them.
    return (
        when(json_text.startswith('"'), "string")
        .when(json_text.between("-", ":"), "number")
        .when(json_text.isin("true", "false"), "boolean")
        .otherwise("other")
    )


def is_json_truthy(json_text: Column) -> Column:
    """Return false for null, false, zero and empty strings, arrays and objects. "0" is truthy."""
    is_zero = json_text.between("-", "1") & json_text.rlike(_ZERO_PATTERN)
    return ~(json_text.isin("null", "false", '""', "[]", "{}") | is_zero)


def unquote_json(json_text: Column) -> Column:
    """Unquote and unescape a JSON string. Other JSON values are returned unchanged."""
    decoded = try_variant_get(try_parse_json(json_text), "$", "string")
    return (
        when(~json_text.startswith('"'), json_text)
        .when(json_text.contains("\\"), decoded)
        .otherwise(btrim(json_text, lit('"')))
    )


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the DataFrame's session to accept duplicate JSON keys, keeping the last value.

    Duplicate keys are valid JSON, but Spark only allows them through a session config. Setting it
    here ensures that it applies regardless of how the session was created.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return df


def get_json_field_strict(json_text: Column, path: str, data_type: str) -> Column:
    """Extract the field at a path such as `.a.b`; null unless the input is one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is wrapped in an array followed by its checksum, which must parse as the second element.
    Call `allow_duplicate_json_keys` on the DataFrame first.
    """
    checksum = xxhash64(json_text)
    wrapped_json = concat(
        lit("["), json_text, lit(","), checksum.cast("string"), lit("]")
    )
    validated = F.filter(
        array(try_parse_json(wrapped_json)),
        lambda pair: try_variant_get(pair, "$[1]", "bigint") == checksum,
    )
    return try_variant_get(get(validated, 0), f"$[0]{path}", data_type)


def is_present(value: Column) -> Column:
    """Check whether a variant field exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def variant_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint. Anything else, including "5" and 5.0, returns null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def variant_number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def variant_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
