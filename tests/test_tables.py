"""Test that stored tables are updated atomically."""

from datetime import date
from functools import partial
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from leadmill.folders import Folder, get_shared_folder
from leadmill.operators.dedupe import require_unique
from leadmill.runtime import materialize, create_metadata_df
from leadmill.sources.csv_export import read_csv, write_csv
from leadmill.sources.partitions import DatePartitionedTable
from tests.event_log import count_rows_read
from tests.support import collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (15, 16, 17))


def test_failed_write_or_validation_keeps_previous_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))

    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) as id")
        )
    with pytest.raises(ValueError, match="expected 4 rows"):
        table.replace(
            spark.range(5), partial(require_unique, keys=["id"], expected_rows=4)
        )

    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert len(table.superseded()) == 2


def test_replace_changes_schema_without_breaking_existing_readers(spark, warehouse):
    table = warehouse.table("numbers")
    first_version_df = table.replace(spark.range(1))
    for number in range(5):
        table.replace(
            spark.range(1).selectExpr(f"'{number}' as text"), note={"number": number}
        )
        assert table.note() == {"number": number}
    assert collect_sorted_rows(table.read(), "text") == [("4",)]
    assert collect_sorted_rows(first_version_df) == [(0,)]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()


def test_partitioned_table_overwrites_and_clears_only_the_given_dates(spark, warehouse):
    def make_df(*rows) -> DataFrame:
        return create_metadata_df(spark, list(rows), "day date, n int")

    table = warehouse.dated("daily", "day")
    table.replace_dates(make_df((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    table.replace_dates(make_df((WEDNESDAY, 4)), TUESDAY, WEDNESDAY)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (WEDNESDAY, 4)]
    assert len(table.read(MONDAY, MONDAY).inputFiles()) == 1

    table.replace_day(make_df(), MONDAY)
    assert collect_sorted_rows(table.read()) == [(WEDNESDAY, 4)]
    assert table.read(TUESDAY, TUESDAY).isEmpty()
    with pytest.raises(Exception, match="day is outside"):
        table.replace_day(make_df((TUESDAY, 5)), MONDAY)


def test_initial_load_scans_input_once_and_scales_file_count_with_partition_size(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    day_expr = f"if(id < 10, date '{MONDAY}', date '{TUESDAY}') as day"
    df = materialize(session.range(0, 100_000, 1, 8).selectExpr("id", day_expr))
    table = DatePartitionedTable(
        Folder(session, tmp_path / "facts"), "day", ["id"], index="id"
    )

    rows_read = count_rows_read(spark, tmp_path, lambda: table.replace_dates(df))
    small_partition_files, large_partition_files = (
        len(table.read(day, day).inputFiles()) for day in (MONDAY, TUESDAY)
    )
    assert small_partition_files == 1 and large_partition_files > 2
    # In addition to the input, one row is read from each output file's footer.
    assert rows_read == 100_000 + small_partition_files + large_partition_files
    assert table.highest_index_outside(TUESDAY, TUESDAY) == 9
    assert table.highest_index_outside(MONDAY, MONDAY) == 99_999


def test_workspace_is_removed_after_use(spark):
    with get_shared_folder(spark).workspace("test") as workspace:
        assert materialize(spark.range(3), workspace).count() == 3
    assert workspace.names() == []


def test_csv_export_round_trips_arbitrary_text(spark, warehouse):
    special_chars = ['"', ";", "\n", "\r", "\\", " ", "#", "я🙂", "\t", "\0"]
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(special_chars, repeat=size)
    ]
    rows = [
        (text, n, text, 1.2e7, n % 2 == 0)
        for n, text in enumerate([*texts, "x" * 50_000, None])
    ]
    df = create_metadata_df(
        spark, rows, "a string, n int, b string, price double, flag boolean"
    )
    table = warehouse.csv("export")
    assert collect_sorted_rows(table.replace(df)) == collect_sorted_rows(df)


def test_export_format_and_byte_order_mark(spark, tmp_path):
    schema = "name string, day date, price double, flag boolean, note string"
    df = create_metadata_df(spark, [('a "b"', MONDAY, 5.0, True, None)], schema)
    write_csv(df, str(tmp_path / "out"))
    (output_file,) = (tmp_path / "out").glob("*.csv")
    text = output_file.read_text("utf-8")
    assert (
        text
        == '"name";"day";"price";"flag";"note"\n"a ""b""";"2024-01-15";"5";"True";""\n'
    )

    (tmp_path / "marked.csv").write_text(text, "utf-8-sig")
    read_schema = StructType.fromDDL("flag boolean, name string, absent int")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "marked.csv"), read_schema)
    ) == [(True, 'a "b"', None)]


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = materialize(spark.range(0, 5, 1, 1)).inputFiles()
    assert get_shared_folder(spark).path.removeprefix("file:") in file_path
