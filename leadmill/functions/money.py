"""Monetary amounts and related ratios. Sums are exact, so they do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, try_divide, when

# Manually entered amounts are valid only in this format: no spaces, commas or currency names.
PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}([.][0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(14,2)"
EXACT_DECIMAL_TYPE = "decimal(28,8)"


def plain_amount(text: Column) -> Column:
    """Parse a manually entered amount as a decimal; null unless it matches `PLAIN_AMOUNT_PATTERN`."""
    return when(text.rlike(PLAIN_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def total(amount: str | Column) -> Column:
    """Aggregate function: sum decimal amounts and cast to double; 0 if there are no values."""
    return coalesce(F.sum(amount).cast("double"), lit(0.0))


def exact_sum(value: Column) -> Column:
    """Aggregate function: sum doubles using decimal arithmetic; null if there are no values."""
    decimal, residual = _split_decimal_and_residual(value)
    return F.sum(decimal).cast("double") + F.sum(residual)


def add_as_decimals(left: Column, right: Column) -> Column:
    """Add two doubles using their decimal representations."""
    (left_decimal, left_residual), (right_decimal, right_residual) = (
        _split_decimal_and_residual(left),
        _split_decimal_and_residual(right),
    )
    return (left_decimal + right_decimal).cast("double") + (
        left_residual + right_residual
    )


def conversion_percent(sales: Column, leads: Column) -> Column:
    """Return sales as a percentage of new leads, or 0 if there are no leads.

    The result is floored to one decimal place using double arithmetic.
    """
    return coalesce(floor(try_divide(sales, leads) * 100 * 10) / 10, lit(0.0))


def plan_attainment(revenue: Column, plan: Column) -> Column:
    """Return revenue as a percentage of plan: 0 if revenue is 0, else null if there is no plan."""
    return when(revenue == 0, lit(0)).otherwise(try_divide(revenue, plan) * 100)


def _split_decimal_and_residual(value: Column) -> tuple[Column, Column]:
    """Split a number into a decimal and a double residual beyond the decimal's scale or range."""
    decimal = coalesce(
        value.try_cast(EXACT_DECIMAL_TYPE), lit(0).cast(EXACT_DECIMAL_TYPE)
    )
    return decimal, value.cast("double") - decimal.cast("double")
