"""Read and write CSV exports.

Exports are UTF-8 and semicolon-delimited, with a header, all cells quoted and inner quotes doubled.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from leadmill.functions.cell_types import format_cell
from leadmill.functions.literals import quoted
from leadmill.functions.text import make_names_unique
from leadmill.sources.tables import Table

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Multiline CSV files are not splittable in Spark, so exports are written as many smaller files.
ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame as a folder of CSV files. Nulls are written as empty cells."""
    formatted_columns = {
        name: format_cell(col(quoted(name)), dtype)
        for name, dtype in df.dtypes
        if dtype in ("double", "boolean")
    }
    df.withColumns(formatted_columns).write.options(
        **_CSV_OPTIONS,
        quoteAll=True,
        emptyValue="",
        lineSep="\n",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a `write_csv` export, whose files all have the same header."""
    first_line = spark.read.text(path).first()
    if first_line is None:
        raise ValueError(f"the export at {path} has no header")
    return next(
        csv.reader([first_line.value.removeprefix(BYTE_ORDER_MARK)], delimiter=";")
    )


def read_cells(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read an export as string columns `c0`, `c1`, ..., with empty cells as null.

    A record with the wrong number of cells has its raw text in `malformed`. A header mismatch
    fails the read. Spark does not support column names that differ only by case, so if the header
    has such duplicates, a mismatch only logs a warning.
    """
    *column_names, corrupt_record_column = make_names_unique([*header, "malformed"])
    schema = StructType(
        [
            StructField(name, StringType())
            for name in [*column_names, corrupt_record_column]
        ]
    )
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=column_names != list(header)
        )
        .option("columnNameOfCorruptRecord", corrupt_record_column)
        # The default is the NUL character, which would be stripped from cells containing quotes.
        .option("charToEscapeQuoteEscaping", '"')
        .csv(path)
        .toDF(*(f"c{position}" for position in range(len(header))), "malformed")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export and cast it to `schema`, matching columns by name. Missing columns are null.

    Each file is read by a single task, which suits the size-limited files from `write_csv`. For
    large or unvalidated files, use `typed_csv.load_csv`.
    """
    header = read_header(spark, path)
    column_mapping = {name: f"c{position}" for position, name in enumerate(header)}
    return read_cells(spark, path, header).selectExpr(
        *[
            f"cast({column_mapping.get(field.name, 'null')} as {field.dataType.simpleString()})"
            f" as {quoted(field.name)}"
            for field in schema
        ]
    )


class CsvTable(Table):
    """A CSV export that atomically replaces the previous version once it is fully written."""

    def _write(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        (path,) = paths
        return read_csv(self.spark, path, schema)
