"""Test erasure of expired personal data. All names and notes are synthetic."""

import pytest
from pyspark.sql.functions import lit

from leadmill.plans.patients import retention
from leadmill.plans.patients.retention import (
    patient_data_retention,
    publish_erased_tables,
)
from leadmill.settings import LOST_STATUS_ID, WON_STATUS_ID
from leadmill.sources.landed import read_table
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, collect_sorted_rows

LIMIT = 1000


def make_document(doc_id: int, entity_id: int, source: str = "msc", **members) -> dict:
    field_ids = [3, 1, 2, None, 4, 5]
    fields = [
        {"field_id": field_id, "vals": [{"value_json": '"заметка"'}]}
        for field_id in field_ids
    ]
    content = {"name": "Ян", "custom_fields_values": fields}
    return {"doc_id": doc_id, "source": source, "id": entity_id, **content, **members}


def make_lead_version(
    doc_id: int, lead_id: int, updated_at: int, status_id: int | None, *contact_ids: int
) -> dict:
    links = [{"id": contact_id} for contact_id in contact_ids]
    return make_document(
        doc_id, lead_id, updated_at=updated_at, status_id=status_id, contacts=links
    )


@pytest.fixture
def landed(tmp_path) -> str:
    lead_fields = [(1, "numeric"), (2, "TextArea"), (3, None), (4, "date"), (4, "text")]
    fields = [*[("lead", *field) for field in lead_fields], ("contact", 5, "date")]
    return write_tables(
        tmp_path / "landed",
        lead_docs=[
            make_lead_version(1, 1, 10, 7, 30, 31),
            make_lead_version(2, 1, LIMIT - 1, WON_STATUS_ID, 99),
            make_lead_version(3, 2, 10, LOST_STATUS_ID, 31),
            make_lead_version(4, 2, LIMIT, LOST_STATUS_ID),
            make_lead_version(5, 3, 10, WON_STATUS_ID),
            make_lead_version(6, 3, 10, None),
        ],
        crm_contacts=[
            *[
                make_document(doc_id, contact_id)
                for doc_id, contact_id in enumerate([30, 30, 31, 32])
            ],
            make_document(4, 30, "spb"),
        ],
        field_catalog=[
            {
                "entry_no": entry_no,
                "source": "msc",
                "entity": entity,
                "field_id": field_id,
                "field_type": field_type,
            }
            for entry_no, (entity, field_id, field_type) in enumerate(fields)
        ],
    )


def test_erasure_removes_only_expired_content_and_is_idempotent(
    spark, landed, warehouse
):
    result_df = patient_data_retention(spark, landed, warehouse.folder.path, LIMIT)
    assert collect_sorted_rows(
        result_df.where("expired"), "entity", "doc_id", "name", "field_ids"
    ) == [
        ("contact", 0, None, ""),
        ("contact", 1, None, ""),
        ("lead", 1, None, "3,1"),
        ("lead", 2, None, "3,1"),
    ]
    assert (
        collect_sorted_rows(result_df.where("not expired"), "name", "field_ids")
        == [("Ян", "3,1,2,0,4,5")] * 7
    )

    first_run = warehouse.retained.read()
    assert collect_sorted_rows(first_run["erased"]) == [
        ("contact", "msc", 30),
        ("lead", "msc", 1),
    ]
    catalog_df = read_table(spark, landed, "field_catalog")
    publish_erased_tables(
        warehouse.retained,
        first_run["lead_docs"],
        first_run["crm_contacts"],
        catalog_df,
        LIMIT,
    )
    second_run = warehouse.retained.read()
    for table_name in ("lead_docs", "crm_contacts"):
        assert (
            first_run[table_name].dtypes == read_table(spark, landed, table_name).dtypes
        )
        assert (
            second_run[table_name].sort("doc_id").collect()
            == first_run[table_name].sort("doc_id").collect()
        )


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (lambda df: df.where("not expired"), "left 3 of 5 rows"),
        (lambda df: df.withColumn("name", lit("")), "changed data"),
    ],
)
def test_erasure_that_fails_validation_is_not_published(
    spark, landed, warehouse, monkeypatch, fault, message
):
    monkeypatch.setattr(retention, "erase_contacts", fault)
    with pytest.raises(ValueError, match=message):
        patient_data_retention(spark, landed, warehouse.folder.path, LIMIT)
    assert not warehouse.retained.exists()


def test_erasure_with_salted_joins_matches_reference_sql(
    spark, small_tables, lookups_are_large
):
    result_df = patient_data_retention(spark, small_tables)
    assert_matches_sql(result_df, "patient_data_retention", small_tables)


def test_empty_input_produces_empty_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, lead_docs=[], crm_contacts=[], field_catalog=[])
    assert patient_data_retention(spark, data_dir).isEmpty()
