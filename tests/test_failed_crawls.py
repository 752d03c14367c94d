"""Tests for nightly runs with unusual, missing or malformed pages. All data is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from leadmill.plans.extraction.crawls import lead_pages_ingest
from leadmill.plans.extraction.flatten import flatten_leads
from leadmill.plans.extraction.lookup_errors import lookup_error_report
from leadmill.plans.guarded_night import guarded_night_job
from leadmill.plans.journal import StageFailed
from leadmill.plans.nightly import nightly_run
from leadmill.settings import PRIMARY_SEGMENT, REPORT_DAY, get_export_cutoff
from leadmill.sources.answers import land_answers
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows

NOON = get_export_cutoff(REPORT_DAY) - 9 * 3600
SECONDS_PER_DAY = 86_400
FIELDS = {1: ("Первичка/Вторичка", "select"), 2: ("Дата оплаты 1", "date")}
FIELDS |= {3: ("Сумма оплаты 1", "numeric"), 4: ("Note", "text")}


def lead(
    lead_id: int, created_at: int = NOON, paid: tuple = (), updated_at: int = NOON
) -> dict:
    """Build a lead whose `values` maps field IDs to JSON text; `paid` is (timestamp, amount)."""
    values = {
        1: json.dumps(PRIMARY_SEGMENT),
        **dict(zip((2, 3), map(str, paid), strict=False)),
    }
    members = {
        "id": lead_id,
        "created_at": created_at,
        "updated_at": updated_at,
        "pipeline_id": 101,
    }
    return members | {"responsible_user_id": 1, "values": values}


def make_document(doc_id: int, values: dict, **members) -> dict:
    entries = [
        {"field_id": i, "vals": [{"value_json": text}]} for i, text in values.items()
    ]
    return {
        "doc_id": doc_id,
        "source": "msc",
        "custom_fields_values": entries,
        **members,
    }


def make_response_body(*leads: dict) -> str:
    def serialize_lead(values: dict, **members) -> str:
        entries = (
            f'{{"field_id":{i},"values":[{{"value": {v}}}]}}' for i, v in values.items()
        )
        return (
            f'{json.dumps(members)[:-1]},"custom_fields_values":[{",".join(entries)}]}}'
        )

    return f'{{"_embedded":{{"leads":[{",".join(serialize_lead(**record) for record in leads)}]}}}}'


def make_crawl_pages(
    *responses: str | int, crawl_id: int = 1, source: str = "msc"
) -> list[dict]:
    """Build consecutive page rows, each from a response body or an HTTP status code."""
    return [
        {
            "source": source,
            "crawl_id": crawl_id,
            "page_no": page_no,
            "fetched_at": datetime.now(),
        }
        | {"http_status": 200}
        | {"http_status" if isinstance(response, int) else "body": response}
        for page_no, response in enumerate(responses, 1)
    ]


def write_landing_tables(folder: Path, pages: list[dict], docs: list[dict] = ()) -> str:
    return write_tables(
        folder,
        lead_pages=[page | {"page_id": n} for n, page in enumerate(pages)],
        lead_docs=list(docs),
        field_catalog=[
            {"entry_no": i, "source": "msc", "entity": "lead", "field_id": i}
            | {"name": name, "field_type": field_type}
            for i, (name, field_type) in FIELDS.items()
        ],
        crm_users=[{"source": "msc", "id": 1, "name": "Анна"}],
        roster=[
            {
                "line_no": 1,
                "manager": "Анна",
                "clinic": "A",
                "chat_id": 5,
                "monthly_plan": 1e3,
            }
        ],
        **dict.fromkeys(
            ["crm_contacts", "crm_companies", "crm_funnels", "crm_stages"], []
        ),
    )


LEADS = [
    lead(1),
    lead(2),
    lead(3, NOON - 9 * SECONDS_PER_DAY, (NOON, 100)),
    lead(4, NOON - SECONDS_PER_DAY, (NOON - SECONDS_PER_DAY, 50)),
]
EMPTY_SPB_CRAWL = make_crawl_pages(204, source="spb")


def test_failed_crawl_preserves_existing_tables(spark, tmp_path, warehouse):
    def get_table_paths() -> list:
        tables = [
            warehouse.export("msc"),
            warehouse.combined_leads,
            warehouse.facts,
            warehouse.outbox,
        ]
        return [table.paths() for table in tables]

    complete_dir = write_landing_tables(
        tmp_path / "good",
        make_crawl_pages(make_response_body(*LEADS), 204) + EMPTY_SPB_CRAWL,
    )
    assert collect_sorted_rows(
        nightly_run(spark, complete_dir, warehouse.folder.path), "primary_revenue"
    ) == [(200,)]
    paths_before = get_table_paths()

    failed_dir = write_landing_tables(
        tmp_path / "failed", make_crawl_pages(502, 502) + EMPTY_SPB_CRAWL
    )
    with pytest.raises(StageFailed, match="no page of msc could be read"):
        nightly_run(spark, failed_dir, warehouse.folder.path)
    partial_dir = write_landing_tables(
        tmp_path / "partial",
        make_crawl_pages(make_response_body(LEADS[0]), 502, 204) + EMPTY_SPB_CRAWL,
    )
    with pytest.raises(StageFailed, match="1 crawls are incomplete"):
        nightly_run(
            spark,
            partial_dir,
            warehouse.folder.path,
            start_over=True,
            only_if_complete=True,
        )
    assert get_table_paths() == paths_before


def test_corrected_run_counts_each_payment_once(spark, tmp_path, warehouse):
    data_dir = write_landing_tables(
        tmp_path,
        make_crawl_pages(make_response_body(*LEADS), make_response_body(LEADS[2]), 204)
        + EMPTY_SPB_CRAWL,
    )
    scorecard_df = nightly_run(
        spark, data_dir, warehouse.folder.path, corrected=True, publish=True
    )
    columns = [
        "primary_leads",
        "primary_sales",
        "primary_revenue",
        "month_revenue",
        "attainment",
    ]
    assert collect_sorted_rows(scorecard_df, *columns) == [(2, 1, 100, 150, 15)]
    assert "Выручка с первички:</i> 100.00" in warehouse.outbox.read().first().message
    published_counts = dict(
        collect_sorted_rows(
            warehouse.table("last_publication").read(), "table_name", "row_count"
        )
    )
    assert published_counts == {
        "daily_facts": 3,
        "leads_combined": 5,
        "leads_msc": 5,
        "leads_spb": 0,
    }


def test_guarded_run_merges_only_complete_crawls(spark, tmp_path, warehouse):
    def make_repriced_lead(amount: int, updated_at: int) -> dict:
        return lead(3, NOON - 9 * SECONDS_PER_DAY, (NOON, amount), updated_at)

    tied_lead = lead(4, NOON - SECONDS_PER_DAY, (NOON - SECONDS_PER_DAY, 999))
    post_cutoff_lead = make_repriced_lead(999, NOON + SECONDS_PER_DAY)
    pages = make_crawl_pages(
        make_response_body(
            make_repriced_lead(120, NOON + 1),
            lead(5),
            tied_lead,
            post_cutoff_lead,
            lead(0),
        ),
        204,
    )
    pages += make_crawl_pages(
        502,
        make_response_body(make_repriced_lead(999, NOON + 2), lead(6)),
        429,
        "{",
        204,
        crawl_id=2,
    )
    pages += make_crawl_pages(make_response_body(lead(7)), source="spb")
    data_dir = write_landing_tables(
        tmp_path, pages, [make_document(n, **record) for n, record in enumerate(LEADS)]
    )

    messages_df = guarded_night_job(spark, data_dir, warehouse.folder.path)
    columns = [
        "report_date",
        "chat_id",
        "primary_leads",
        "primary_revenue",
        "month_revenue",
    ]
    assert collect_sorted_rows(messages_df, *columns) == [
        (date(2024, 1, 15), 5, 3, 120, 170)
    ]
    assert (
        messages_df.columns[-1] == "message"
        and "месяц:</i> 170.00" in messages_df.first().message
    )
    status_rows = collect_sorted_rows(warehouse.table("source_status").read())
    assert status_rows == [("msc", 1, 1, False), ("spb", 0, 1, True)]
    missing_ranges = collect_sorted_rows(warehouse.table("pages_to_fetch").read())
    assert missing_ranges == [("msc", 2, 1, 1), ("msc", 2, 3, 4), ("spb", 1, 2, None)]


def test_duplicate_json_key_drops_no_leads_regardless_of_session_config(
    spark, tmp_path
):
    body = make_response_body(lead(1), lead(2)).replace(
        '{"id": 1,', '{"id": 9, "id": 1,'
    )
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    leads_df = lead_pages_ingest(
        default_session, write_landing_tables(tmp_path, make_crawl_pages(body))
    )
    assert collect_sorted_rows(leads_df, "id") == [(1,), (2,)]


def test_flattens_lead_with_hundreds_of_contacts(spark, tmp_path):
    many_contacts_doc = make_document(
        1, **lead(1), contacts=[{"id": n} for n in range(501)]
    )
    columns = {
        row.column_name
        for row in flatten_leads(
            spark, write_landing_tables(tmp_path, [], [many_contacts_doc])
        ).collect()
    }
    assert "contacts_500_name" in columns


def test_reports_malformed_lookup_responses(spark, tmp_path):
    responses = {
        "contacts/1.json": '{"id": 1, "name": "Ok"}',
        "contacts/2.json": '{"id": 2, "custom_fields_values": [{"values": []}]}',
        "companies/3.json": '{"id": 3, "na',
        "users/4.json": '{"title": "Not found"}',
        "stages/5.json": " ",
        "lead_fields/1.json": "{}",
    }
    for name, body in responses.items():
        (tmp_path / "raw/msc" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw/msc" / name).write_text(body)
    land_answers(spark, f"{tmp_path}/raw", f"{tmp_path}/data")
    assert collect_sorted_rows(
        lookup_error_report(spark, f"{tmp_path}/data").drop("source")
    ) == [
        ("companies", None, "bad_json"),
        ("contacts", 2, "field_without_id"),
        ("contacts", 2, "no_name"),
        ("lead_fields", None, "no_envelope"),
        ("stages", None, "empty"),
        ("users", None, "no_id"),
    ]
