"""Test exports with a fresh timestamp but stale or truncated content. All records are synthetic."""

from datetime import date

from leadmill.plans.loading.intake import export_file_intake
from tests.odd_tables import format_csv_line, write_export_file
from tests.support import collect_sorted_rows


def test_replayed_or_truncated_export_keeps_previous_table(spark, tmp_path, warehouse):
    def run_intake(day: int, **records_by_source: list[str]) -> list[tuple]:
        for source, records in records_by_source.items():
            text = "".join(f"{format_csv_line(record)}\n" for record in records)
            write_export_file(
                tmp_path / f"in/{source}.csv", text, f"2024-01-{day} 19:00"
            )
        paths = str(tmp_path / "in"), warehouse.folder.path
        validation_rules = {"min_row_share": 0.5, "refuse_replayed": True}
        report_df = export_file_intake(
            spark,
            *paths,
            date(2024, 1, day),
            list(records_by_source),
            **validation_rules,
        )
        return collect_sorted_rows(
            report_df, "source", "table_day", "row_count", "failure"
        )

    initial_records = ["ab", "1x", "2y", "3z"]
    initial_date = date(2024, 1, 14)
    assert run_intake(14, msc=initial_records, spb=initial_records) == [
        ("msc", initial_date, 3, None),
        ("spb", initial_date, 3, None),
    ]
    assert run_intake(14, msc=initial_records) == [("msc", initial_date, 3, None)]
    assert run_intake(15, msc=["ba", "z3", "y2", "x1"], spb=["ab", "4w"]) == [
        ("msc", initial_date, 3, "msc repeats its export of 2024-01-14"),
        ("spb", initial_date, 3, "spb has shrunk from 3 records to 1"),
    ]
    assert run_intake(16, msc=["ab", "1x", "2y", "3w"]) == [
        ("msc", date(2024, 1, 16), 3, None)
    ]
