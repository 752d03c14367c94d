"""Column expressions for spans: structs with a 0-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge an array of non-empty spans into sorted, non-overlapping, non-adjacent spans."""

    def positions_to_spans(positions: Column) -> Column:
        run_starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(run_starts, run_ends, lambda start, end: span(start, end + 1))

    covered_positions = flatten(
        transform(spans, lambda s: sequence(s["start"], s["end"] - 1))
    )
    return bind_once(sort_array(array_distinct(covered_positions)), positions_to_spans)


def total_span_length(spans: Column) -> Column:
    """Return the total length of merged spans, or 0 if the array is null."""
    zero = lit(0).cast("long")
    return coalesce(
        aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"]), zero
    )


def filter_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array items that are not covered by any of the merged spans."""

    def collect_uncovered(items: Column, spans: Column) -> Column:
        gap_starts = array_prepend(spans["end"], 0)
        gap_ends = array_append(spans["start"], size(items))
        return flatten(
            zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(items, start + 1, end - start),
            )
        )

    return bind_once(
        items,
        lambda bound_items: bind_once(
            spans, lambda bound_spans: collect_uncovered(bound_items, bound_spans)
        ),
    )


def apply_span_edits(tokens: Column, edits: Column) -> Column:
    """Concatenate an array of strings, replacing each span in `edits` with its `text`.

    The edits must be sorted and disjoint.
    """

    def apply_edits(tokens: Column, edits: Column) -> Column:
        def render_edit_with_prefix(edit: Column, i: Column) -> Column:
            start = coalesce(get(edits, i - 1)["end"], lit(0))
            prefix = F.slice(tokens, start + 1, edit["start"] - start)
            return concat(array_join(prefix, ""), edit["text"])

        last_edit_end = coalesce(get(edits, size(edits) - 1)["end"], lit(0))
        suffix = F.slice(tokens, last_edit_end + 1, size(tokens) - last_edit_end)
        return array_join(concat(transform(edits, render_edit_with_prefix), suffix), "")

    return bind_once(
        tokens,
        lambda bound_tokens: bind_once(
            edits, lambda bound_edits: apply_edits(bound_tokens, bound_edits)
        ),
    )


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words covered by merged spans, along with each word's trailing separators.

    `separators` is the body of a regex character class, without the brackets.
    """
    leading_separators = regexp_extract(text, f"^[{separators}]*+", 0)
    words = regexp_extract_all(text, lit(f"[^{separators}]++[{separators}]*+"), 0)
    return concat(
        leading_separators, array_join(filter_outside_spans(words, spans), "")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    Referencing `value` directly in a higher-order function's lambda would re-evaluate it for every
    element.
    """
    return transform(array(value), func)[0]
