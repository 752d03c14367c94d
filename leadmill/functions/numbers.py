"""Numeric string formatting. Uses string operations only, so no precision is lost."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    when,
)

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *\z"

_CANONICAL_INTEGER_PATTERN = r"\A-?[1-9][0-9]*\z"


def plain_number(text: Column, whole: Column | bool = False) -> Column:
    """Normalize a numeric string to have no exponent, plus sign or zero padding: 1.50e2 -> 150.

    If `whole` is true, the value is truncated toward zero.
    """
    integer_part = regexp_extract(text, r"\A *[+-]?([0-9]*)", 1)
    fractional_part = regexp_extract(text, r"\.([0-9]*)", 1)
    exponent = coalesce(
        regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), lit(0)
    )
    zero = lit("0")
    digits = concat(
        zero,
        repeat(zero, -exponent),
        integer_part,
        fractional_part,
        repeat(zero, exponent),
    )
    decimal_point_pos = length(integer_part) + greatest(exponent, lit(0)) + 2
    padded = overlay(digits, lit("."), decimal_point_pos, lit(0))

    truncated = call_function(
        "substring_index", padded, lit("."), 2 - lit(whole).cast("int")
    )
    magnitude = regexp_extract(truncated, r"\A0*([0-9]+(\.[0-9]*[1-9])?)", 1)
    signed = concat(regexp_extract(text, r"\A *(-?)", 1), magnitude)
    return when(text.rlike(_CANONICAL_INTEGER_PATTERN), text).when(
        text.rlike(DECIMAL_PATTERN), regexp_replace(signed, r"\A-0\z", "0")
    )


def number_text(number: Column) -> Column:
    """Format a numeric column for export: 5.0 -> 5 and 1.2E7 -> 12000000."""
    text = number.cast("string")
    return coalesce(plain_number(text), text)


def truncate_number(text: Column) -> Column:
    """Truncate a numeric string toward zero and cast to bigint, returning null on overflow."""
    return plain_number(text, whole=True).try_cast("bigint")
