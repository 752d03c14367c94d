"""Stateful per-key operators for streams that need to retract earlier output.

A streaming aggregate emits only a key's new value. These operators also emit the value it replaces.
Rows are serialized as JSON, so any schema is supported. Each task pre-aggregates its rows before
the shuffle, so even a hot key with a third of all deliveries shuffles only a few rows.

The last key column must be an integer id. Each state store entry costs milliseconds of Python call
overhead, so consecutive ids are bucketed into one entry. A batch accesses only the entries for its
own keys.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

IDS_PER_ENTRY = 256


def track_latest_changes(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the `old` and `new` row whenever a key's latest row, ranked by `order_by`, changes.

    `old` is null for a key's first row. The keys and the integer `order_by` columns must be non-null.
    """

    def keep_latest(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(list(order_by)).drop_duplicates(list(keys), keep="last")

    def diff_states(old: list, new: list) -> list[tuple]:
        return [(old[-1] if old else None, new[-1])]

    serialized_df = stream.select(*keys, *order_by, to_json(struct("*")).alias("row"))
    changes_df = _apply_stateful_merge(
        serialized_df, keys, keep_latest, max, diff_states, "old string, new string"
    )
    return changes_df.withColumns(
        {name: from_json(name, stream.schema) for name in ("old", "new")}
    )


def track_inactivity_gaps(
    stream: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    max_gap: int,
) -> DataFrame:
    """Emit a changelog of the rows that precede a gap longer than `max_gap` or are a key's latest.

    Each such row is emitted with `stands` true and with `resumed_at`, the time of the key's next
    row, if any. Once outdated, it is retracted by emitting it again with `stands` false. For equal
    times, the row with the highest `tiebreaker` is used. The state holds each key's activity
    intervals, whose number is bounded by elapsed time.
    """

    def aggregate_by_slot(pdf: pd.DataFrame) -> pd.DataFrame:
        slots = pdf.sort_values([time_column, tiebreaker]).groupby(
            [*keys, pdf[time_column] // max_gap]
        )
        return slots.tail(1).assign(first=slots["first"].transform("min"))

    def merge_intervals(stored_intervals: list[list], new_interval: list) -> list[list]:
        merged = []
        for start, *last_event in sorted([*stored_intervals, new_interval]):
            if merged and start - merged[-1][1] <= max_gap:
                start, *prev_last_event = merged.pop()
                last_event = max(last_event, prev_last_event)
            merged.append([start, *last_event])
        return merged

    def get_gaps(intervals: list[list]) -> set[tuple]:
        next_starts = [str(start) for start, *_ in intervals[1:]]
        return set(zip((row for *_, row in intervals), [*next_starts, None]))

    def diff_states(old: list[list], new: list[list]) -> list[tuple]:
        current_gaps = get_gaps(new)
        return [(*gap, gap in current_gaps) for gap in get_gaps(old) ^ current_gaps]

    row_json = to_json(struct("*")).alias("row")
    serialized_df = stream.select(
        *keys, col(time_column).alias("first"), time_column, tiebreaker, row_json
    )
    return (
        _apply_stateful_merge(
            serialized_df,
            keys,
            aggregate_by_slot,
            merge_intervals,
            diff_states,
            "row string, next string, stands boolean",
        )
        .withColumn("row", from_json("row", stream.schema))
        .select("row.*", col("next").cast("bigint").alias("resumed_at"), "stands")
    )


def _apply_stateful_merge(
    serialized_df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[list, list], list],
    diff_states: Callable[[list, list], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Use `merge` to fold each row's non-key columns into its key's state, which starts as [].

    For each key whose state changes in a batch, emit the rows from `diff_states(old, new)`.
    """
    *key_prefix, id_column = keys
    output_cols = StructType.fromDDL(output_schema).names

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator:
        old_states = dict(json.loads(group_state.get[0])) if group_state.exists else {}
        new_states = {}
        for pdf in pdfs:
            for key, *row in pdf.values[:, len(key_prefix) : -1].tolist():
                new_states[key] = merge(
                    new_states.get(key) or old_states.get(key, []), row
                )
        changed = {
            key: state
            for key, state in new_states.items()
            if state != old_states.get(key)
        }
        if changed:
            group_state.update((json.dumps(list((old_states | changed).items())),))
        if rows := [
            row
            for key in changed
            for row in diff_states(old_states.get(key, []), changed[key])
        ]:
            yield pd.DataFrame(rows, columns=output_cols, dtype=object)

    return (
        serialized_df.mapInPandas(
            lambda pdfs: map(pre_aggregate, pdfs), serialized_df.schema
        )
        .withColumn("entry", expr(f"{id_column} div {IDS_PER_ENTRY}"))
        .groupBy(*key_prefix, "entry")
        .applyInPandasWithState(
            update_state, output_schema, "states string", "update", "NoTimeout"
        )
    )
