"""Test audits and reports on small inputs against hand-computed results.

All names, birthdays and malformed records are synthetic.
"""

import json
from datetime import date

import pytest

from leadmill.jobs import JOBS
from leadmill.settings import (
    MANAGER,
    PRIMARY_SEGMENT,
    REPORT_DAY,
    SEGMENT,
)
from tests.odd_tables import (
    REPORT_NOON,
    format_csv_line,
    make_export_rows,
    write_tables,
)
from tests.support import collect_sorted_rows

# 2024-01-01 00:00 in the clinics' time zone.
NEW_YEAR = 1_704_056_400


def make_landed_docs(*rows: dict) -> list[dict]:
    """Build documents with doc_id in ingestion order and source defaulting to "msc"."""
    return [
        {"source": "msc", "doc_id": n, "updated_at": REPORT_NOON, **row}
        for n, row in enumerate(rows)
    ]


def make_field_entry(field_id: int, *values: str, code: str | None = None) -> dict:
    return {
        "field_id": field_id,
        "field_code": code,
        "vals": [{"value_json": v} for v in values],
    }


def lead_fields(*field_ids: int) -> list[dict]:
    return [
        {"source": "msc", "entity": "lead", "entry_no": n, "field_id": n}
        for n in field_ids
    ]


def export(source: str, day: int, *records: str) -> tuple:
    """Build an export file tuple for a day in January 2024 from comma-separated records."""
    return (
        source,
        f"2024-01-{day} 19:00",
        [format_csv_line(record.split(",")) for record in records],
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *columns: str, **tables) -> list[tuple]:
        lookup_tables = (
            "crm_contacts crm_companies crm_users crm_funnels crm_stages".split()
        )
        data_dir = write_tables(
            tmp_path / "data", **{name: [] for name in lookup_tables} | tables
        )
        return collect_sorted_rows(JOBS[job_name](spark, data_dir), *columns)

    return run_job


def test_broken_links_audit_resolves_references_within_each_source(run):
    contacts = [{"id": n} for n in (10, 11, 11, 0)]
    leads = make_landed_docs(
        {"id": 1, "responsible_user_id": 404},
        {"id": 1, "responsible_user_id": 5, "created_by": 0, "contacts": contacts},
        {"id": 2, "responsible_user_id": 6, "pipeline_id": 101, "status_id": 7},
        {
            "id": 3,
            "contacts": [{"id": 11}],
            "custom_fields_values": [make_field_entry(1), make_field_entry(2)],
        },
    )
    actual = run(
        "broken_links_audit",
        lead_docs=leads,
        field_catalog=lead_fields(1),
        crm_contacts=make_landed_docs({"id": 10}, {"id": 10}),
        crm_users=make_landed_docs({"id": 5}, {"id": 6, "source": "spb"}),
        crm_funnels=make_landed_docs({"id": 101}),
        crm_stages=make_landed_docs({"id": 7, "pipeline_id": 102}),
    )
    assert actual == [
        ("msc", "contact", 4, 3, 1, 2),
        ("msc", "field", 2, 1, 1, 1),
        ("msc", "funnel", 1, 0, 0, 0),
        ("msc", "owner", 2, 1, 1, 1),
        ("msc", "stage", 1, 1, 1, 1),
    ]


def test_export_party_reach_follows_only_current_contact_company_links(run):
    def make_lead(
        pipeline_id: int, contact_ids: list[int], company_ids: list[int]
    ) -> dict:
        links = {"contacts": contact_ids, "companies": company_ids}
        embedded = {entity: [{"id": n} for n in ids] for entity, ids in links.items()}
        timestamps = dict.fromkeys(["created_at", "updated_at"], REPORT_NOON)
        return {
            "id": pipeline_id,
            "pipeline_id": pipeline_id,
            **timestamps,
            "_embedded": embedded,
        }

    leads = [make_lead(101, [10, 10, 404], [22]), make_lead(999, [11], [23])]
    page = {
        "page_id": 1,
        "http_status": 200,
        "body": json.dumps({"_embedded": {"leads": leads}}),
    }
    contacts = [
        {"id": n, "companies": [{"id": company_id}]}
        for n, company_id in ((10, 20), (10, 21), (11, 23))
    ]
    actual = run(
        "export_party_reach",
        lead_pages=make_landed_docs(page),
        crm_contacts=make_landed_docs(*contacts, {"id": 10, "source": "spb"}),
        crm_companies=make_landed_docs(*({"id": n} for n in (20, 21, 22, 22, 23))),
    )
    assert actual == [
        ("msc", "company", 5, 4, 2, 3),
        ("msc", "contact", 3, 2, 1, 2),
        ("spb", "contact", 1, 1, 0, 1),
    ]


def test_field_usage_skips_empty_values_and_lists_unused_fields(run):
    values = [['"b"', '"a"', '"🙂🙂🙂"'], ['"b"', '"a"'], ['""', "0"], []]
    leads = [
        {"id": n, "custom_fields_values": [make_field_entry(1, *v)]}
        for n, v in enumerate(values)
    ]
    assert run(
        "custom_field_usage",
        lead_docs=make_landed_docs(*leads),
        field_catalog=lead_fields(1, 2),
    ) == [
        ("msc", "lead", 1, 4, 2, 0.5, 5, 3, "a", 2, 3),
        ("msc", "lead", 2, 4, 0, 0.0, 0, 0, None, 0, None),
    ]


def test_export_diff_compares_only_columns_present_in_both_exports(run):
    lines = make_export_rows(
        export("msc", 14, "id,a,B,old", "1,x,y,p", "2,5,y,p", "3,x,y,p", ",x,y,p"),
        export(
            "msc",
            15,
            "B,a,id,new",
            "z,z,1,q",
            "y,x,1,q",
            "Y,5.0,2,q",
            "y,x,4,q",
            "y,x,3",
        ),
    )
    assert run("export_day_changes", export_lines=lines) == [
        ("msc", "2", "changed", "B,a", 2),
        ("msc", "3", "removed", None, None),
        ("msc", "4", "added", None, None),
    ]


def test_month_total_is_sum_of_paid_amounts_plus_max_planned_amount(run):
    jan_31 = date(2024, 1, 31)
    feb_1 = date(2024, 2, 1)
    columns = [
        "fact_date",
        MANAGER,
        SEGMENT,
        "leads_count",
        "oplata_summa",
        "oplata_credit_summa",
    ]
    facts = [
        (REPORT_DAY, "M", PRIMARY_SEGMENT, 2, 100.0, 7.0),
        (REPORT_DAY, "M", PRIMARY_SEGMENT, 3, 100.0, 7.0),
        (jan_31, "M", None, None, 50.0, 9.0),
        (feb_1, "M", PRIMARY_SEGMENT, 1, 40.0, None),
        (REPORT_DAY, "M ", PRIMARY_SEGMENT, 1, 1.0, 1.0),
    ]
    history = [
        dict(zip(columns, row, strict=True), fact_index=n)
        for n, row in enumerate(facts)
    ]
    roster = [
        {"line_no": n, "manager": "M", "clinic": clinic}
        for n, clinic in enumerate("AB")
    ]
    actual = run(
        "fact_summary_history",
        *columns,
        "month_total",
        fact_history=history,
        roster=roster,
    )
    assert actual == [
        (REPORT_DAY, "M", PRIMARY_SEGMENT, 3, 200, 14, 259),
        (jan_31, "M", None, None, 50, 9, 259),
        (feb_1, "M", PRIMARY_SEGMENT, 1, 40, None, 0),
    ]
