"""Tests for extraction jobs on a few synthetic documents, with hand-computed expected results."""

from datetime import date

import pytest
from leadmill.plans.extraction.lookups import lead_base_enriched
from leadmill.settings import REPORT_DAY
from tests.odd_tables import REPORT_NOON, write_tables
from tests.support import collect_sorted_rows


def make_entity(entity_id: int, name: str, **members) -> dict:
    return {
        "source": "msc",
        "doc_id": entity_id,
        "id": entity_id,
        "name": name,
        **members,
    }


def make_field_entry(field_id: int, *values: str) -> dict:
    return {"field_id": field_id, "vals": [{"value_json": value} for value in values]}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    fields = [
        ("Сумма оплаты 1", "numeric"),
        ("utm_source", "text"),
        ("UTM_SOURCE", "text"),
    ]
    lead_attributes = {
        "updated_at": REPORT_NOON + 12 * 3600,
        "created_at": -1,
        "responsible_user_id": 5,
        "pipeline_id": 101,
        "status_id": 7,
        "contacts": [{"id": 99}, {"id": 10}],
        "custom_fields_values": [
            make_field_entry(1, "0", "12.7"),
            make_field_entry(3, '"maps"', '"0"'),
            make_field_entry(4, "1"),
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        lead_docs=[
            make_entity(1, "newer", **lead_attributes),
            make_entity(1, "older", doc_id=9, updated_at=REPORT_NOON),
            make_entity(2, "bare", updated_at=REPORT_NOON, pipeline_id=404),
        ],
        field_catalog=[
            make_entity(
                n, name, entry_no=n, entity="lead", field_id=n, field_type=field_type
            )
            for n, (name, field_type) in enumerate(fields, 1)
        ],
        crm_contacts=[
            make_entity(10, "Ян", responsible_user_id=5, companies=[{"id": 20}])
        ],
        crm_companies=[make_entity(20, "Фирма")],
        crm_users=[make_entity(5, "Вера")],
        crm_funnels=[make_entity(101, "Продажи")],
        crm_stages=[make_entity(7, "Запись", pipeline_id=101)],
    )


def test_resolves_ids_to_names_and_converts_epochs_to_local_dates(spark, data):
    columns = (
        "name price responsible_user created_at updated_at pipeline etap_sdelki".split()
    )
    assert collect_sorted_rows(lead_base_enriched(spark, data), *columns) == [
        ("bare", 0, None, None, REPORT_DAY, "404", None),
        (
            "newer",
            0,
            "Вера",
            date(2011, 11, 11),
            date(2024, 1, 16),
            "Продажи",
            "Запись",
        ),
    ]
