"""Unpivot the numbered payment columns of flattened leads into rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, when

from leadmill.functions.literals import nested_literal
from leadmill.functions.money import EXACT_DECIMAL_TYPE, plain_amount
from leadmill.settings import PAYMENT_SLOTS, PLANNED_SLOTS

_NUMBER_TYPES = ("bigint", "double")


@dataclass(frozen=True)
class SlotColumns:
    """A repeating group of columns, named by patterns where `{}` is the slot number."""

    kind: str
    count: int
    day: str
    amount: str = ""

    def columns(self, pattern: str) -> list[str]:
        return [pattern.format(slot) for slot in range(1, self.count + 1)]


PAYMENTS = SlotColumns(
    "payment", PAYMENT_SLOTS, "lead_data_oplaty_{}", "lead_summa_oplaty_{}"
)
PLANS = SlotColumns(
    "plan", PLANNED_SLOTS, "lead_data_plan_oplaty_{}", "lead_summa_plan_oplaty_{}"
)
# A synthetic slot with the creation date and no amount, so that every lead produces a row.
CREATION = SlotColumns("creation", 1, "created_at")

PAY_METHOD = {"pay_method": "lead_tip_oplaty_{}"}
PAY_KIND = {"pay_kind": "lead_vid_oplaty_{}"}


def unpivot_slots(
    leads: DataFrame,
    columns: Sequence[str | Column],
    groups: Sequence[SlotColumns] = (PAYMENTS,),
    extras: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per input row and non-empty slot.

    The output has `columns`, `kind`, `slot`, `day`, `text` and `amount`. `text` is the raw amount
    and `amount` is its parsed value, which is null unless the text is a plain number or the source
    column is numeric. `extras` maps additional output columns to their source column patterns.
    Accounts use different numbers of slots, so columns missing from `leads` are treated as null.
    """
    dtypes, extras = dict(leads.dtypes), extras or {}
    slots = [
        (group, number) for group in groups for number in range(1, group.count + 1)
    ]

    def build_stack_row(index: int, group: SlotColumns, number: int) -> str:
        patterns = [
            (group.day, "date"),
            *((p, "string") for p in (group.amount, *extras.values())),
        ]
        typed_cols = (
            (pattern.format(number), data_type) for pattern, data_type in patterns
        )
        cast_exprs = (
            f"cast({name if name in dtypes else 'null'} as {target_type})"
            for name, target_type in typed_cols
        )
        return ", ".join([str(index), *cast_exprs])

    def lookup_by_index(values: list, data_type: str) -> Column:
        return get(nested_literal(values, f"array<{data_type}>"), "place")

    stack_args = ", ".join(
        build_stack_row(index, *slot) for index, slot in enumerate(slots)
    )
    stack_aliases = ", ".join(["place", "day", "text", *extras])
    text = col("text")
    kind = lookup_by_index([group.kind for group, _ in slots], "string")
    amount = plain_amount(text)
    is_numeric = [
        dtypes.get(group.amount.format(n)) in _NUMBER_TYPES for group, n in slots
    ]
    if any(is_numeric):
        amount = when(
            lookup_by_index(is_numeric, "boolean"), text.try_cast(EXACT_DECIMAL_TYPE)
        ).otherwise(amount)

    return (
        leads.select(
            "*", expr(f"stack({len(slots)}, {stack_args}) as ({stack_aliases})")
        )
        .where(col("day").isNotNull() | text.isNotNull() | (kind == CREATION.kind))
        .select(
            *columns,
            kind.alias("kind"),
            lookup_by_index([number for _, number in slots], "int").alias("slot"),
            "day",
            text,
            amount.alias("amount"),
            *extras,
        )
    )


def is_slot_kind(group: SlotColumns) -> Column:
    return col("kind") == group.kind


def is_payment() -> Column:
    """Match payment slots that have a date and a non-zero amount. Refunds are negative."""
    return is_slot_kind(PAYMENTS) & col("day").isNotNull() & (col("amount") != 0)
