"""Load CSV exports of any size into a caller-provided schema.

`csv_records` splits the files across tasks, and each file is parsed using its own header. Nothing
is dropped silently: malformed records and cells that fail to cast are reported as problems, along
with their raw text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    inline,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from leadmill.folders import Folder
from leadmill.sources.exports import Exports, Header


class LoadedCsv(NamedTuple):
    """The typed `rows`, and `problems` with columns `line_id`, `problem`, `column_name` and `text`.

    A problem is either a 'rejected_record', which produces no row, or a 'misfit_cell', which fails
    to cast and is null in its row. `line_id` is the zero-based number of the record's first line,
    counted across all files in path order.
    """

    rows: DataFrame
    problems: DataFrame


def load_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    workspace: Folder | None = None,
    recover: bool = False,
) -> LoadedCsv:
    """Load export files or folders into `schema`, matching columns by case-sensitive header name.

    Empty cells and missing columns become null. Columns outside the schema are ignored, and the
    last occurrence of a duplicate header name is used. All records of a file without a readable
    header are rejected. The files are scanned eagerly; the results read from a copy in `workspace`.
    With `recover`, a record truncated mid-cell is rejected without rejecting subsequent records.
    """
    exports = Exports.from_paths(spark, paths, workspace, recover)
    is_valid = col("cells").isNotNull()
    fields_by_alias = {f"c{index}": field for index, field in enumerate(schema)}
    cells_df = exports.records.where(is_valid).select(
        "line_id",
        *(
            _get_cell(field.name, exports.headers).alias(alias)
            for alias, field in fields_by_alias.items()
        ),
    )
    typed_cols = [
        col(c).try_cast(field.dataType).alias(field.name)
        for c, field in fields_by_alias.items()
    ]

    problems_df = exports.records.where(~is_valid).select(
        "line_id",
        lit("rejected_record").alias("problem"),
        lit(None).cast("string").alias("column_name"),
        col("rejected").alias("text"),
    )
    cast_checks = [
        _detect_cast_failure(col(c), f)
        for c, f in fields_by_alias.items()
        if f.dataType != StringType()
    ]
    if cast_checks:
        cast_failures = inline(array_compact(array(*cast_checks)))
        problems_df = problems_df.union(
            cells_df.select("line_id", lit("misfit_cell"), cast_failures)
        )
    return LoadedCsv(cells_df.select(*typed_cols), problems_df)


def _get_cell(column_name: str, headers: Sequence[Header]) -> Column:
    """Look up a cell by column name in the record's own header; null if empty or missing."""
    index = lit(None).cast("int")
    for header in headers:
        if column_name in header.names:
            index = when(
                col("layout") == header.layout, header.places[column_name]
            ).otherwise(index)
    return nullif(get("cells", index), lit(""))


def _detect_cast_failure(cell: Column, field: StructField) -> Column:
    failure = struct(lit(field.name).alias("column_name"), cell.alias("text"))
    return when(cell.isNotNull() & cell.try_cast(field.dataType).isNull(), failure)
