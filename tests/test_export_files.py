"""Tests for loading CSV files from disk: input splits and freshness checks.

All records, including the deliberately malformed ones, are synthetic.
"""

import re
from datetime import date
from random import Random

import pytest
from pyspark.sql.types import StructType
from leadmill.plans.journal import StageFailed
from leadmill.plans.loading.intake import export_file_intake
from leadmill.plans.loading.warehouse_load import warehouse_load_job
from leadmill.settings import REPORT_DAY
from leadmill.sources.landed import read_table
from leadmill.sources.typed_csv import load_csv
from leadmill.sources.warehouse import Warehouse
from tests.event_log import get_rows_read_by_stage
from tests.odd_tables import format_csv_line, write_export_file, write_tables
from tests.support import collect_sorted_rows


def session_with_block_size(spark, block_bytes: int, batch_lines: int = 10_000):
    """Return a new session that splits input files into blocks of `block_bytes`."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    return session


def format_csv_text(*records: list[str]) -> str:
    return "".join(f"{format_csv_line(record)}\n" for record in records)


def test_large_file_loads_in_multiple_tasks_with_same_rows_and_quarantine(
    spark, tmp_path
):
    # The inner lines of this multiline cell look like standalone records.
    note = 'first\n"7";"x";"2024-01-15"\n\nlast; ' * 5
    valid_records = [[str(n), note if n % 3 else "", "2024-01-15"] for n in range(3000)]
    records = [
        *valid_records[:1000],
        ["cut\noff"],
        *valid_records[1000:],
        ["-1", "", "x"],
    ]
    text = format_csv_text(["id", "note", "day"], *records)
    write_export_file(tmp_path / "in/msc.csv", text)

    def load_with_block_size(block_bytes: int) -> tuple:
        session = session_with_block_size(spark, block_bytes)
        warehouse_dir = str(tmp_path / str(block_bytes))

        def run_intake() -> None:
            export_file_intake(
                session, str(tmp_path / "in"), warehouse_dir, sources=["msc"]
            )

        stages = get_rows_read_by_stage(spark, tmp_path, run_intake)
        warehouse = Warehouse(spark, warehouse_dir)
        scan_task_counts = [
            len(task_rows) for task_rows in stages if sum(task_rows) == text.count("\n")
        ]
        tables = warehouse.account_leads("msc"), warehouse.quarantine(
            "account_leads/msc"
        )
        return scan_task_counts, *(
            collect_sorted_rows(table.read()) for table in tables
        )

    (unsplit_task_counts, *unsplit_results), (split_task_counts, rows, problems) = (
        load_with_block_size(1 << 27),
        load_with_block_size(50_000),
    )
    assert (
        unsplit_task_counts == [1, 1]
        and len(split_task_counts) == 2
        and min(split_task_counts) > 4
    )
    assert [rows, problems] == unsplit_results
    assert rows[1:] == [(n, note if n % 3 else None, REPORT_DAY) for n in range(3000)]
    assert [row[1:] for row in problems] == [
        ("rejected_record", '"cut\noff"', None, None, None),
        ("misfit_cell", "x", "-1", "day", "Date"),
    ]


@pytest.mark.parametrize("block_bytes", [200, 1 << 27])
def test_columns_map_to_schema_by_each_file_header(spark, tmp_path, block_bytes):
    note = 'first\n"7";"x"\r\nlast; '
    valid_records = [[str(n), note, "2024-01-15"] for n in range(40)]
    malformed_records = [["short"], ["1.5", "", "2024-02-30"]]
    write_export_file(
        tmp_path / "a.csv",
        format_csv_text(["id", "a.b", "day"], *malformed_records, *valid_records),
    )
    duplicate_columns_csv = format_csv_text(
        ["flag", "id", "ID", "id"], ["True", "0", "1", "99"]
    )
    write_export_file(tmp_path / "b.csv", duplicate_columns_csv, encoding="utf-8")
    write_export_file(tmp_path / "c.csv", 'no header\n"5"\n')

    schema = StructType.fromDDL(
        "id long, `a.b` string, day date, flag boolean, absent double"
    )
    rows_df, problems_df = load_csv(
        session_with_block_size(spark, block_bytes), [str(tmp_path)], schema
    )
    assert rows_df.schema == schema
    assert collect_sorted_rows(rows_df) == [
        (None, None, None, None, None),
        *((n, note, REPORT_DAY, None, None) for n in range(40)),
        (99, None, None, True, None),
    ]
    assert collect_sorted_rows(problems_df) == [
        (1, "rejected_record", None, '"short"'),
        (2, "misfit_cell", "day", "2024-02-30"),
        (2, "misfit_cell", "id", "1.5"),
        (126, "rejected_record", None, '"5"'),
    ]


def test_empty_files_load_as_no_rows(spark, tmp_path):
    write_export_file(tmp_path / "a.csv", "", encoding="utf-8")
    write_export_file(tmp_path / "b.csv", format_csv_text(["name"]))
    result = load_csv(spark, [str(tmp_path)], StructType.fromDDL("name string"))
    assert [collect_sorted_rows(df) for df in result] == [[], []]


def test_truncated_record_drops_rest_of_file_unless_recovery_is_enabled(
    spark, tmp_path
):
    note = 'first\n"7";"x"\nlast'
    truncated_record = '"0";"two\nlin'
    remaining_csv = format_csv_text(
        *[[str(n), note if n % 2 else ""] for n in range(1, 50)]
    )
    write_export_file(
        tmp_path / "a.csv",
        f"{format_csv_text(['id', 'note'])}{truncated_record}\n{remaining_csv}",
    )
    session = session_with_block_size(spark, 200)
    schema = StructType.fromDDL("id long, note string")
    assert load_csv(session, [str(tmp_path)], schema).rows.isEmpty()

    rows_df, problems_df = load_csv(session, [str(tmp_path)], schema, recover=True)
    assert collect_sorted_rows(rows_df) == [
        (n, note if n % 2 else None) for n in range(1, 50)
    ]
    assert collect_sorted_rows(problems_df) == [
        (1, "rejected_record", None, truncated_record)
    ]


def test_stale_file_fails_load_and_preserves_existing_tables(
    spark, tmp_path, warehouse
):
    export_dir = tmp_path / "in"
    warehouse_dir = warehouse.folder.path
    previous_day = date(2024, 1, 14)
    msc_csv = format_csv_text(["id", "note"], ["1", "two\nlines"], ["2", ""], ["3"])
    write_export_file(export_dir / "msc.csv", msc_csv, "2024-01-14 19:00")
    write_export_file(
        export_dir / "spb.csv", format_csv_text(["id"]), "2024-01-14 19:00", "utf-8"
    )
    expected_metrics = (previous_day, 2, 1, 3, 1), (previous_day, 0, 0, 0, 0)
    for _ in range(2):
        assert collect_sorted_rows(
            export_file_intake(spark, str(export_dir), warehouse_dir, previous_day)
        ) == [
            (previous_day, "msc", "fresh", True, *expected_metrics[0], None),
            (previous_day, "spb", "fresh", True, *expected_metrics[1], None),
        ]

    commits = [warehouse.account_leads(source).current() for source in ("msc", "spb")]
    write_export_file(export_dir / "spb.csv", format_csv_text(["id"], ["9"]))
    expected_error = "the exports of 2024-01-15 are refused: msc is stale"
    assert collect_sorted_rows(
        export_file_intake(spark, str(export_dir), warehouse_dir)
    ) == [
        (REPORT_DAY, "msc", "stale", False, *expected_metrics[0], expected_error),
        (REPORT_DAY, "spb", "fresh", False, *expected_metrics[1], None),
    ]
    with pytest.raises(StageFailed, match=expected_error):
        warehouse_load_job(
            spark,
            write_tables(tmp_path, roster=[]),
            warehouse_dir,
            export_dir=str(export_dir),
        )
    assert commits == [
        warehouse.account_leads(source).current() for source in ("msc", "spb")
    ]


def test_fresh_empty_file_is_reported_without_blocking_other_sources(spark, tmp_path):
    write_export_file(tmp_path / "msc.csv", "", encoding="utf-8")
    write_export_file(
        tmp_path / "spb.csv", format_csv_text(["id", "_fault"], ["only rejected"])
    )
    report = collect_sorted_rows(
        export_file_intake(spark, str(tmp_path)), "row_count", "failure"
    )
    assert report == [(None, "msc has no export with a readable header"), (0, None)]
