"""Freshness checks and day-over-day change detection for the nightly exports."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    count_if,
    explode,
    get,
    lit,
    max_by,
    size,
    struct,
    unix_seconds,
    when,
    zip_with,
)

from leadmill.functions.dates import epoch_to_local_date
from leadmill.functions.literals import map_literal
from leadmill.operators.calendar import build_date_spine
from leadmill.runtime import with_costly_column
from leadmill.settings import REPORT_DAY, SOURCES
from leadmill.sources.exports import Exports, Header
from leadmill.sources.landed import read_table
from leadmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_export_freshness(
    lines: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Check whether each expected source has an export on each day in the date range of `lines`."""
    day, is_fresh = col("check_day"), col("fresh")
    file_counts = (
        lines.groupBy(
            "source",
            epoch_to_local_date(unix_seconds("modified_at")).alias("check_day"),
            "file_id",
        )
        .agg(count_if(col("line_no") > 0).alias("records"))
        .select("source", "check_day", lit(1).alias("files"), "records")
    )
    expected = build_date_spine(file_counts, "check_day").select(
        day,
        explode(lit(list(sources))).alias("source"),
        lit(0).alias("files"),
        lit(0).alias("records"),
    )
    running_window = Window.partitionBy("source").orderBy(day)
    return (
        file_counts.where(col("source").isin(list(sources)))
        .unionByName(expected)
        .groupBy("source", day)
        .agg(F.sum("files").alias("files"), F.sum("records").alias("records"))
        .withColumn("fresh", col("files") > 0)
        .withColumn("last_export_day", F.max(when(is_fresh, day)).over(running_window))
        .withColumn("load_allowed", F.min(is_fresh).over(Window.partitionBy(day)))
    )


def find_stale_sources(
    freshness: DataFrame, day: date, sources: Sequence[str] = SOURCES
) -> list[str]:
    """Return the sources that must be re-extracted before `day` can be loaded."""
    fresh_sources = freshness.where((col("check_day") == day) & col("fresh")).select(
        "source"
    )
    return sorted(set(sources) - {row.source for row in fresh_sources.collect()})


def compare_exports(exports: Exports, later_day: date) -> DataFrame:
    """Return the leads added, removed or changed between an earlier export and a later one."""
    column_names = sorted(exports.names)

    def describe_layout(header: Header) -> dict:
        positions = header.places
        return {
            "is_later": header.export_day == later_day,
            "id_place": positions.get("id"),
            "columns": [
                {"name": name, "place": positions.get(name)} for name in column_names
            ],
        }

    layouts = map_literal(
        {header.layout: describe_layout(header) for header in exports.headers},
        "bigint",
        "struct<is_later boolean, id_place int, columns array<struct<name string, place int>>>",
    )
    layout = layouts[col("layout")]
    is_later = col("is_later")
    keyed_records = exports.records.select(
        "source",
        get("cells", layout["id_place"]).alias("lead_id"),
        layout["is_later"].alias("is_later"),
        "line_id",
        struct("layout", "cells").alias("record"),
    ).where(col("lead_id") != "")
    record_pairs = keyed_records.groupBy("source", "lead_id").agg(
        max_by("record", when(~is_later, col("line_id"))).alias("old"),
        max_by("record", when(is_later, col("line_id"))).alias("new"),
    )

    old = col("old")
    new = col("new")
    changed_cols = col("differing")

    def name_if_changed(old_field: Column, new_field: Column) -> Column:
        is_changed = get(old["cells"], old_field["place"]) != get(
            new["cells"], new_field["place"]
        )
        return when(is_changed, new_field["name"])

    column_diffs = zip_with(
        layouts[old["layout"]]["columns"],
        layouts[new["layout"]]["columns"],
        name_if_changed,
    )
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        with_costly_column(record_pairs, "differing", array_compact(column_diffs))
        .where(changed_cols.isNull() | (size(changed_cols) > 0))
        .select(
            "source",
            "lead_id",
            change_kind.alias("change_kind"),
            array_join(changed_cols, ",").alias("changed_columns"),
            array_size(changed_cols).alias("changed_count"),
        )
    )


def export_freshness_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Check for each day whether every account has a fresh export, so that loading can start.

    The results are stored, and a warning is logged for each source that blocks loading `day`.
    """
    table = Warehouse(spark, warehouse_dir).table("export_freshness")
    freshness = table.replace(
        check_export_freshness(read_table(spark, data_dir, "export_lines"))
    )
    for source in find_stale_sources(freshness, day):
        log.warning(
            "%s has no export of %s; its extraction must run again", source, day
        )
    return freshness


def export_day_changes(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find the leads added, removed or changed since the previous day, and the changed columns."""
    lines = read_table(spark, data_dir, "export_lines")
    return compare_exports(Exports.from_lines(lines, day - timedelta(days=1), day), day)
