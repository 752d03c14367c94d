"""Boundary tests that run analytics jobs on a few synthetic leads against hand-computed results."""

from datetime import date, timedelta

import pytest

from leadmill.jobs import JOBS
from leadmill.plans.reporting.audits import audit_loads
from leadmill.plans.reporting.facts import daily_facts_append
from leadmill.settings import (
    MANAGER,
    PRIMARY_SEGMENT,
    REPEAT_SEGMENT,
    REPORT_DAY,
    SEGMENT,
    WON_STATUS_ID,
    get_export_cutoff,
)
from tests.odd_tables import REPORT_NOON, write_tables
from tests.support import assert_same_rows, collect_sorted_rows

JANUARY = date(2024, 1, 1)
DECEMBER = date(2023, 12, 1)
SECONDS_PER_WEEK = 604_800
MIDNIGHT = REPORT_NOON + 12 * 3600
ROSTER = [
    {"line_no": n, "manager": "M", "clinic": clinic} for n, clinic in enumerate("AB")
]
SLOT_FIELDS = [
    {"entry_no": n, "source": "msc", "entity": "lead", "field_id": n, "name": name}
    for n, name in enumerate(["Дата оплаты 1", "Сумма оплаты 1"], 1)
]


def day(offset: int) -> date:
    return REPORT_DAY + timedelta(offset)


def lead(lead_id: int, *paid: tuple, planned=(), **columns) -> dict:
    """Build a `wide_leads` row. Each slot is (day offset from the report day, raw amount)."""
    for infix, slots in (("", paid), ("plan_", planned)):
        for slot, (offset, amount) in enumerate(slots, 1):
            columns[f"lead_data_{infix}oplaty_{slot}"] = (
                None if offset is None else day(offset)
            )
            columns[f"lead_summa_{infix}oplaty_{slot}"] = amount
    return {"source": "msc", "id": lead_id, **columns}


def make_lead_versions(field_names: str, *rows: tuple) -> list[dict]:
    """Build lead documents in ingestion order from tuples of id, `updated_at` and named fields."""
    columns = ["id", "updated_at", *field_names.split()]
    return [
        {"source": "msc", "doc_id": doc_id, **dict(zip(columns, row, strict=True))}
        for doc_id, row in enumerate(rows)
    ]


def make_entity_docs(field_names: str, *rows: tuple) -> list[dict]:
    """Build contact or company documents in ingestion order from tuples of id and named fields."""
    return [
        {
            "source": "msc",
            "doc_id": doc_id,
            **dict(zip(["id", *field_names.split()], row, strict=True)),
        }
        for doc_id, row in enumerate(rows)
    ]


def links(*ids: int) -> list[dict]:
    return [{"id": entity_id} for entity_id in ids]


def make_payment_fields(amount: str) -> list[dict]:
    """Build the custom fields for a payment made on the report day."""
    values = enumerate([str(REPORT_NOON), amount], 1)
    return [{"field_id": n, "vals": [{"value_json": text}]} for n, text in values]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job and collect the selected columns. Every lead is duplicated in `wide_leads`."""

    def run_job(
        job_name: str, columns: str, *leads: dict, options=(), **tables
    ) -> list[tuple]:
        tables = {
            "wide_leads": [*leads, *leads],
            "crm_users": [],
            "crm_stages": [],
            **tables,
        }
        df = JOBS[job_name](spark, write_tables(tmp_path / "data", **tables), *options)
        return collect_sorted_rows(df, *columns.split())

    return run_job


def test_duplicate_burst_continues_within_three_days_of_previous_lead(run):
    leads = [lead(n, contacts_0_id=7, created_at=day(n)) for n in (0, 3, 6, 10)]
    leads += [lead(n, contacts_0_id=0, created_at=day(0)) for n in (20, 21)]
    actual = run("duplicate_leads", "id first_id days_after burst_size", *leads)
    assert actual == [(3, 0, 3, 3), (6, 0, 6, 3)]


def test_repeat_visit_window_boundaries(run):
    def make_visits(patient_id: int, wait_days: int) -> list[dict]:
        return [
            lead(
                2 * patient_id,
                contacts_0_id=patient_id,
                created_at=day(0),
                **{SEGMENT: PRIMARY_SEGMENT},
            ),
            lead(
                2 * patient_id + 1,
                contacts_0_id=patient_id,
                created_at=day(wait_days),
                **{SEGMENT: REPEAT_SEGMENT},
            ),
        ]

    leads = [
        visit
        for n, wait_days in enumerate([0, 30, 31, 180, 181], 1)
        for visit in make_visits(n, wait_days)
    ]
    columns = "primary_leads returned_30 returned_90 returned_180 mean_wait"
    assert_same_rows(run("primary_to_repeat", columns, *leads), [(5, 1, 2, 3, 241 / 3)])


def test_receivables_aging_applies_payments_to_oldest_instalments_first(run):
    planned = [
        (-30, "10"),
        (-100, "10"),
        (-91, "10"),
        (-90, "10"),
        (-31, "10"),
        (0, "10"),
    ]
    overdue_lead = lead(1, (-5, "20"), (0, "-5.5"), (1, "100"), planned=planned)
    assert run(
        "receivables_aging", "slot owed days_overdue age_band", overdue_lead
    ) == [
        (1, 10, 30, "1-30"),
        (2, 0, 0, "paid"),
        (3, 5.5, 91, "over_90"),
        (4, 10, 90, "31-90"),
        (5, 10, 31, "31-90"),
        (6, 10, 0, "not_due"),
    ]


def test_ledger_orders_payments_and_quarantines_invalid_slots(run, warehouse):
    slots = [(2, "0.1"), (0, "0.2"), (2, "-0.3"), (None, "5"), (1, "900 руб"), (1, "0")]
    columns = "payment_no slot paid_so_far days_since_previous"
    actual = run(
        "payment_ledger", columns, lead(1, *slots), options=[warehouse.folder.path]
    )
    assert actual == [(1, 2, 0.2, None), (2, 1, 0.3, 2), (3, 3, 0, 0)]
    quarantined = collect_sorted_rows(
        warehouse.quarantine("payment_slots").read(), "slot", "problem"
    )
    assert quarantined == [(4, "no_date"), (5, "no_readable_amount")]


def test_balance_reconciliation_is_exact_for_any_price(run):
    leads = [
        lead(1, (0, "0.1"), (0, "0.2"), price=0.5, lead_ostatok_k_oplate="0.2"),
        lead(2, (0, "-1"), price=1.005, lead_ostatok_k_oplate__2="2"),
        lead(3, price=1e30, lead_ostatok_k_oplate="0"),
        lead(4, price=5.0, lead_ostatok_k_oplate="1,5"),
    ]
    actual = run("balance_reconciliation", "id price difference", *leads)
    assert actual == [(2, 1.01, -0.01), (3, 1e30, -1e30)]


def test_leaderboard_ties_share_rank(run):
    amounts = [*range(20, 11, -1), 5, 5, 4]
    leads = [lead(n, (0, str(a)), **{MANAGER: f"M{n}"}) for n, a in enumerate(amounts)]
    leads.append(lead(99, (20, "1"), **{MANAGER: "M11"}))
    actual = run(
        "manager_leaderboard", f"month_start place {MANAGER} previous_place", *leads
    )
    expected_tail = [
        (JANUARY, 10, "M10", None),
        (JANUARY, 10, "M9", None),
        (date(2024, 2, 1), 1, "M11", 12),
    ]
    assert actual[9:] == expected_tail


def test_rolling_windows_span_7_and_28_days(run):
    slots = [(-28, "1"), (-27, "10"), (-7, "100"), (-6, "1000"), (1, "5")]
    leads = [lead(n, paid, **{MANAGER: "M"}) for n, paid in enumerate(slots)]
    columns = "pay_date revenue revenue_7d revenue_28d paying_leads_28d"
    actual = run("rolling_manager_revenue", columns, *leads)
    assert len(actual) == 29 and actual[-1] == (day(0), 0, 1000, 1110, 3)


def test_refund_can_reset_plan_reached(run):
    roster = [
        {"line_no": n, "manager": "M", "clinic": "C", "monthly_plan": 50.0 * n}
        for n in (1, 2)
    ]
    paying_lead = lead(1, (-15, "7"), (-5, "100"), (5, "-20"), **{MANAGER: "M"})
    columns = "pay_date month_to_date projected plan_reached"
    assert_same_rows(
        run("plan_progress", columns, paying_lead, roster=roster),
        [(day(-15), 7, 7, False), (day(-5), 100, 310, True), (day(5), 80, 124, False)],
    )


def test_cohort_age_uses_calendar_months(run):
    slots = [[(-15, "10"), (-14, "20")], [(-14, "-6"), (-46, "99")], []]
    leads = [lead(n, *paid, created_at=day(-15)) for n, paid in enumerate(slots)]
    actual = run(
        "cohort_revenue",
        "cohort_month age_months paying_leads revenue_per_lead",
        *leads,
    )
    assert_same_rows(actual, [(DECEMBER, 0, 1, 10 / 3), (DECEMBER, 1, 2, 8.0)])


def test_session_continues_across_gap_of_exactly_30_minutes(run):
    docs = make_lead_versions(
        "updated_by", (1, 0, 7), (1, 3600, 7), (2, 5401, 7), (3, 4000, 0), (2, 1800, 7)
    )
    actual = run(
        "stream_edit_sessions", "started_at ended_at edits leads", lead_docs=docs
    )
    assert actual == [(0, 3600, 3, 2), (5401, 5401, 1, 1)]


def test_lead_is_idle_only_after_more_than_one_week(run):
    rows = [
        (1, 0, None),
        (2, 0, 0),
        (3, 0, 5),
        (4, 1, None),
        (5, 0, None),
        (6, 0, None),
    ]
    rows += [
        (1, SECONDS_PER_WEEK + 1, None),
        (6, SECONDS_PER_WEEK + 1, None),
        (2, SECONDS_PER_WEEK, None),
        (6, 9, None),
    ]
    actual = run(
        "stream_idle_lead_alerts",
        "id resumed_at",
        lead_docs=make_lead_versions("closed_at", *rows),
    )
    assert actual == [(1, SECONDS_PER_WEEK + 1), (5, None)]


def test_unreported_revenue_returns_first_matching_reason(run):
    cases = [
        (None, None),
        ("X", None),
        ("M", " первичка"),
        ("M", None),
        ("M", PRIMARY_SEGMENT),
    ]
    leads = [
        lead(n, (0, str(n)), **{MANAGER: m, SEGMENT: s})
        for n, (m, s) in enumerate(cases, 1)
    ]
    roster = [{"line_no": 1, "manager": "M", "clinic": "C"}]
    actual = run("unreported_revenue", "revenue reason", *leads, roster=roster)
    assert actual == [
        *enumerate(["no_manager", "not_on_roster", "misspelt_segment", "no_segment"], 1)
    ]


def test_load_audit_counts_duplicate_loads_as_surplus(spark, tables):
    facts_df = loaded_df = daily_facts_append(spark, tables)
    row_count, total_paid = facts_df.selectExpr("count(*)", "sum(oplata_summa)").first()
    for extra_loads in range(3):
        audit_rows = collect_sorted_rows(
            audit_loads(loaded_df, REPORT_DAY), "loads", "surplus_rows", "surplus_paid"
        )
        assert_same_rows(
            audit_rows,
            [(extra_loads + 1, extra_loads * row_count, extra_loads * total_paid)],
        )
        loaded_df = loaded_df.union(facts_df)


def test_load_audit_includes_unpaid_missing_and_future_days(run):
    facts = [{"fact_date": day(-1), "id": n % 3, "leads_count": 3} for n in range(6)]
    facts.append({"fact_date": day(2), "id": 1, "leads_count": 1})
    actual = run(
        "fact_load_audit", "fact_date loads fact_rows surplus_rows", fact_history=facts
    )
    assert actual == [(day(-1), 2, 6, 3), (day(0), 0, 0, 0), (day(2), 1, 1, 0)]


def test_rollup_depth_distinguishes_null_group_from_subtotal(run):
    leads = [
        lead(1, (0, "10"), (0, "-4"), lead_tip_oplaty_1="card"),
        lead(2, (-15, "1"), (0, "0")),
    ]
    columns = "depth month_start pay_method payments paying_leads revenue refunds"
    actual = run("revenue_rollup", columns, *leads)
    assert len(actual) == 10 and actual[0] == (0, None, None, 3, 2, 7, -4)
    assert actual[-4:] == [
        (3, JANUARY, None, 2, 1, 6, -4),
        (4, DECEMBER, None, 1, 1, 1, 0),
        (4, JANUARY, None, 1, 1, -4, -4),
        (4, JANUARY, "card", 1, 1, 10, 0),
    ]


def test_slot_audit_reports_multiple_problems_per_slot(run):
    slots = [(0, "5"), (0, "5.00"), (None, " 5"), (-1, None), (1, "0"), (1, "0")]
    invalid_lead = lead(1, *slots, created_at=day(0), updated_at=day(0))
    assert run(
        "payment_slot_audit", "slot problem", invalid_lead, lead(2, (9, "5"))
    ) == [
        (2, "double_entry"),
        (3, "bad_amount"),
        (3, "no_date"),
        (4, "before_created"),
        (4, "no_amount"),
        (5, "after_updated"),
        (6, "after_updated"),
    ]


def test_paying_days_include_any_dated_payment_but_exclude_plan_only_days(run):
    slots = [(0, "5"), (0, "-2"), (1, "1,5")]
    planned = [(0, "7"), (2, "8")]
    leads = [
        lead(1, *slots, planned=planned, **{SEGMENT: REPEAT_SEGMENT}),
        lead(2, *slots),
    ]
    actual = run(
        "paying_leads_by_day", "pay_date price paid paid_slots planned", *leads
    )
    assert actual == [(day(0), 0, 3, 2, 7), (day(1), 0, 0, 0, 0)]


def test_roster_keeps_first_chat_id_and_last_plan_even_if_null(run):
    lines = [("M", None, 5.0), ("M", 1, None), ("m", 2, 6.0)]
    roster = [
        {
            "line_no": n,
            "clinic": "C",
            "manager": manager,
            "chat_id": chat_id,
            "monthly_plan": plan,
        }
        for n, (manager, chat_id, plan) in enumerate(lines)
    ]
    users = [{"source": source, "id": 1, "name": "M"} for source in ("msc", "spb")]
    columns = "manager chat_id monthly_plan entries chat_conflict matching_users"
    actual = run("roster_load", columns, roster=roster, crm_users=users)
    assert actual == [("M", None, None, 2, True, 2), ("m", None, 6, 1, True, 0)]


def test_snapshot_excludes_lead_updated_after_cutoff(run):
    cutoff = get_export_cutoff(REPORT_DAY)
    rows = [(1, cutoff, -1, 101), (2, 5, 5, 101), (2, cutoff + 1, 5, 101)]
    docs = make_lead_versions(
        "created_at pipeline_id", *rows, (3, 5, None, 101), (4, 5, 5, 201)
    )
    assert run("lead_snapshot_cutoff", "id", lead_docs=docs) == [(1,)]


def test_lead_counts_once_per_company_across_direct_and_contact_links(run):
    rows = [
        (1, 0, WON_STATUS_ID, 5.0, links(7, 7), links(1)),
        (2, 0, WON_STATUS_ID, None, links(7), links(99)),
    ]
    tables = {
        "lead_docs": make_lead_versions("status_id price contacts companies", *rows),
        "crm_contacts": make_entity_docs("companies", (7, links(2)), (7, links(1))),
        "crm_companies": make_entity_docs("name", (1, "Firm"), (2, "Former employer")),
    }
    actual = run(
        "company_portfolio",
        "company_id leads direct_leads won_leads won_price",
        **tables,
    )
    assert actual == [(1, 2, 1, 2, 5), (2, 0, 0, 0, 0)]


def test_complete_crawl_requires_end_marker_and_all_preceding_pages(run):
    requests = [
        (1, 1, 502),
        (1, 1, 200),
        (1, 1, 200),
        (1, 2, 204),
        (2, 1, 200),
        (2, 4, 204),
    ]
    response = {"source": "msc", "body": '{"_embedded":{"leads":[{},{}]}}'}
    pages = [
        response
        | {
            "page_id": n,
            "crawl_id": crawl_id,
            "page_no": page_no,
            "http_status": status,
        }
        for n, (crawl_id, page_no, status) in enumerate([*requests, (3, 1, 200)])
    ]
    columns = "crawl_id leads missing_pages first_missing complete"
    actual = run("crawl_completeness", columns, lead_pages=pages)
    assert actual == [
        (1, 2, 0, None, True),
        (2, 2, 2, 2, False),
        (3, 2, 0, None, False),
    ]
