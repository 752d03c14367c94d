"""Test recall lists, conversion curves and association rules on synthetic leads and phones."""

from datetime import date

import pytest

from leadmill.plans.funnel.conversion import lead_conversion_curve
from leadmill.plans.patients.affinity import SERVICES_COLUMN, service_affinity_rules
from leadmill.plans.patients.recall import (
    CHECKUP_FIELD,
    DO_NOT_CALL_TAG,
    patient_recall_job,
)
from leadmill.settings import LOST_STATUS_ID
from tests.odd_tables import REPORT_NOON, write_tables
from tests.support import assert_same_rows, collect_sorted_rows


def january_timestamp(day: int) -> int:
    return REPORT_NOON + (day - 15) * 86_400


def test_recall_lists_each_overdue_patient_once_unless_returned_or_opted_out(
    spark, tmp_path, warehouse
):
    def make_contact(source: str, contact_id: int, phone: str) -> dict:
        fields = [{"field_code": "PHONE", "vals": [{"value_json": phone}]}]
        return {
            "doc_id": 1,
            "source": source,
            "id": contact_id,
            "custom_fields_values": fields,
        }

    def make_lead(
        source: str, lead_id: int, contact_id: int, *checkup_days: int, **overrides
    ) -> dict:
        fields = [
            {
                "field_id": 7,
                "vals": [
                    {"value_json": f'"{january_timestamp(d)}"'} for d in checkup_days
                ],
            }
        ]
        base_fields = {
            "doc_id": lead_id,
            "source": source,
            "id": lead_id,
            "updated_at": 1,
        }
        return (
            base_fields
            | {"contacts": [{"id": contact_id}], "custom_fields_values": fields}
            | overrides
        )

    catalog_entry = {
        "entry_no": 1,
        "entity": "lead",
        "field_id": 7,
        "name": CHECKUP_FIELD,
    }
    data_dir = write_tables(
        tmp_path,
        field_catalog=[catalog_entry | {"source": source} for source in ("msc", "spb")],
        crm_users=[{"source": "spb", "id": 5, "name": "Вера"}],
        crm_contacts=[
            make_contact(s, n, f"900555010{n}")
            for s in ("msc", "spb")
            for n in (1, 2, 3, 4)
        ],
        lead_docs=[
            make_lead("msc", 1, 1, 3),
            make_lead(
                "spb",
                2,
                1,
                10,
                16,
                responsible_user_id=5,
                created_at=january_timestamp(9),
            ),
            make_lead("spb", 3, 1, 10),
            make_lead("msc", 4, 2, 10),
            make_lead("spb", 5, 2, created_at=january_timestamp(10) - 3600),
            make_lead("msc", 6, 3, 10),
            make_lead("spb", 7, 3, tags=[{"name": None}, {"name": DO_NOT_CALL_TAG}]),
            make_lead("msc", 8, 4, 16),
            make_lead("msc", 9, 99, 10),
        ],
    )
    for _ in range(2):
        calls_df = patient_recall_job(spark, data_dir, warehouse.folder.path)
    assert collect_sorted_rows(calls_df) == [
        ("msc", 1, date(2024, 1, 10), 5, "spb", 2, "Вера", "79005550101")
    ]
    assert warehouse.dated("recall_calls", "call_date").read().count() == 1
    excluded_df = warehouse.dated("recall_left_out", "call_date").read()
    assert collect_sorted_rows(excluded_df, "cluster_id", "reason") == [
        (2, "returned"),
        (3, "declined_calls"),
    ]


def test_conversion_curve_treats_open_leads_as_censored_not_lost(spark, tmp_path):
    def make_lead(
        lead_id: int, created: int, paid: int = 0, amount: str = "5", lost: int = 0
    ) -> dict:
        days = {"created_at": created, "lead_data_oplaty_2": paid, "closed_at": lost}
        date_fields = {name: date(2024, 1, day) for name, day in days.items() if day}
        base_fields = {
            "source": "msc",
            "id": lead_id,
            "status_id": LOST_STATUS_ID,
            "lead_summa_oplaty_2": amount,
        }
        return base_fields | date_fields

    leads = [make_lead(1, 1, paid=2, lost=1)] * 2 + [
        make_lead(2, 14, paid=16),
        make_lead(3, 5, 6, "-5", lost=7),
    ]
    leads += [make_lead(4, 5, paid=8), make_lead(5, 16)]
    curve_df = lead_conversion_curve(spark, write_tables(tmp_path, wide_leads=leads))
    assert collect_sorted_rows(curve_df.drop("source", "segment")) == [
        (1, 4, 1, 0, 1, 0.75, 0.25, 0.0),
        (2, 2, 0, 1, 0, 0.375, 0.25, 0.375),
        (3, 1, 1, 0, 0, 0.0, 0.625, 0.375),
    ]


@pytest.mark.usefixtures("lookups_are_large")
def test_affinity_rules_use_itemsets_of_any_size_with_min_support_of_three_patients(
    spark, tmp_path
):
    contact_services = [
        (1, "a, b"),
        (1, "c, , a"),
        (2, "c, b, a"),
        (3, "a, b, c, rare"),
        (4, "a, b"),
    ]
    contact_services += [(5, "rare"), (6, None), (0, "a, b"), (2, "c, b, a")]
    leads = [
        {"source": "msc", "id": 1, "contacts_0_id": n, SERVICES_COLUMN: services}
        for n, services in contact_services
    ]
    rules_df = service_affinity_rules(spark, write_tables(tmp_path, wide_leads=leads))
    full_confidence_rules = [("c", "a"), ("c", "b"), ("a, c", "b"), ("b, c", "a")]
    expected = [(*rule, 3, 0.6, 1.0, 1.25) for rule in full_confidence_rules]
    expected += [
        (antecedent, "c", 3, 0.6, 0.75, 1.25) for antecedent in ("a", "b", "a, b")
    ]
    expected += [("a", "b", 4, 0.8, 1.0, 1.25), ("b", "a", 4, 0.8, 1.0, 1.25)]
    assert_same_rows(collect_sorted_rows(rules_df.drop("source")), expected)
