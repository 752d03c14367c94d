"""Tests for the command-line interface."""

from datetime import date

from leadmill.cli import build_parser, main
from leadmill.jobs import JOBS
from leadmill.settings import REPORT_DAY
from tests.support import collect_sorted_rows


def test_every_job_has_a_command():
    parser = build_parser()
    assert parser.format_help()
    for name in JOBS:
        assert parser.parse_args([name, "somewhere"]).command == name


def test_job_runs_for_given_day_and_rerun_overwrites_output(
    spark, small_tables, warehouse, tmp_path
):
    command = [
        "scorecard_outbox",
        small_tables,
        "--warehouse-dir",
        warehouse.folder.path,
    ]
    main([*command, "--day", "2024-01-11"])
    main(command)
    main([*command, "--output", str(tmp_path / "result")])

    assert set(collect_sorted_rows(warehouse.outbox.read(), "report_date")) == {
        (date(2024, 1, 11),),
        (REPORT_DAY,),
    }
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(
        warehouse.outbox.read(REPORT_DAY, REPORT_DAY)
    ) == collect_sorted_rows(result_df)
