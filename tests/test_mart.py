"""Tests for the sales mart across successive loads. All names are synthetic."""

from datetime import date

import pytest

from leadmill.plans.revenue import mart
from leadmill.plans.revenue.mart import DIMENSIONS, validate_mart, sales_mart_build
from tests.odd_tables import REPORT_NOON, write_tables
from tests.support import collect_sorted_rows

DIMENSION_KEYS = [dim.key for dim in DIMENSIONS]


def make_msc_rows(column_names: str, *rows: tuple) -> list[dict]:
    return [
        {"source": "msc", **dict(zip(column_names.split(), row, strict=True))}
        for row in rows
    ]


def make_lead_version(
    doc_id: int, lead_id: int, amount: str, owner_id: int, *contact_ids: int | None
) -> tuple:
    values = {1: str(REPORT_NOON), 2: amount}
    fields = [
        {"field_id": field_id, "vals": [{"value_json": text}]}
        for field_id, text in values.items()
    ]
    return (
        doc_id,
        doc_id,
        lead_id,
        owner_id,
        101,
        7,
        fields,
        [{"id": contact_id} for contact_id in contact_ids],
    )


def write_landing_tables(
    folder, versions: list[tuple], users: list[tuple], contacts: list[tuple]
) -> str:
    lead_columns = (
        "responsible_user_id pipeline_id status_id custom_fields_values contacts"
    )
    fields = [(1, "lead", 1, "Дата оплаты 1"), (2, "lead", 2, "Сумма оплаты 1")]
    return write_tables(
        folder,
        lead_docs=make_msc_rows(f"doc_id updated_at id {lead_columns}", *versions),
        field_catalog=make_msc_rows("entry_no entity field_id name", *fields),
        crm_users=make_msc_rows("id name", *users),
        crm_funnels=[],
        crm_stages=make_msc_rows("pipeline_id id name", (101, 7, "Запись")),
        crm_contacts=make_msc_rows("doc_id id name", *contacts),
    )


FIRST_VERSIONS = [
    make_lead_version(1, 1, "100", 5, 30),
    make_lead_version(2, 2, "200", 6, None, 30),
    make_lead_version(3, 3, "300", 0, 31),
    make_lead_version(4, 4, "400", 8),
]


@pytest.fixture
def first_load(spark, warehouse, tmp_path):
    users = [(0, "Робот"), (5, "Анна"), (6, "Анна")]
    data_dir = write_landing_tables(
        tmp_path / "first", FIRST_VERSIONS, users, [(1, 30, "Ян"), (2, 30, "Яна")]
    )
    return sales_mart_build(spark, data_dir, warehouse.folder.path)


def test_subsequent_load_applies_changes_and_preserves_surrogate_keys(
    spark, warehouse, tmp_path, first_load
):
    columns = ["lead_id", "amount", "user_id", "manager_name", "patient_name"]
    assert collect_sorted_rows(first_load, *columns) == [
        (1, 100, 5, "Анна", "Яна"),
        (2, 200, 6, "Анна", None),
        (3, 300, None, None, None),
        (4, 400, None, None, None),
    ]
    assert set(
        collect_sorted_rows(first_load, "pay_date", "stage_name", "funnel_name")
    ) == {(date(2024, 1, 15), "Запись", None)}
    old_keys = dict(
        collect_sorted_rows(
            warehouse.sales_mart.read()["managers"], "user_id", "manager_key"
        )
    )

    versions = [
        *FIRST_VERSIONS,
        make_lead_version(5, 1, "150.5", 5, 30),
        make_lead_version(6, 3, "0", 0, 31),
    ]
    data_dir = write_landing_tables(
        tmp_path / "later", versions, [(5, "Вера"), (8, "Глеб")], [(3, 30, None)]
    )
    assert collect_sorted_rows(
        sales_mart_build(spark, data_dir, warehouse.folder.path), *columns
    ) == [
        (1, 150.5, 5, "Вера", None),
        (2, 200, 6, "Анна", None),
        (4, 400, 8, "Глеб", None),
    ]
    new_keys = dict(
        collect_sorted_rows(
            warehouse.sales_mart.read()["managers"], "user_id", "manager_key"
        )
    )
    assert new_keys.pop(8) > max(old_keys.values())
    assert new_keys == old_keys and len(set(new_keys.values())) == 4


def test_failed_validation_preserves_published_mart(
    spark, warehouse, tmp_path, first_load, monkeypatch
):
    tables = warehouse.sales_mart.read()
    published_commit = warehouse.sales_mart.current()
    with pytest.raises(ValueError, match="has 2 members"):
        validate_mart(tables | {"stages": tables["stages"].union(tables["stages"])}, 4)

    orphaned_facts_df = tables["payments"].replace(0, -1, "patient_key")
    monkeypatch.setattr(mart, "keyed_facts", lambda *_: orphaned_facts_df)
    data_dir = write_landing_tables(
        tmp_path / "later", FIRST_VERSIONS, [(5, "Вера")], []
    )
    with pytest.raises(ValueError, match="patient_key -1 has 0 members"):
        sales_mart_build(spark, data_dir, warehouse.folder.path)
    assert warehouse.sales_mart.current() == published_commit


def test_empty_tables_produce_no_facts(spark, tmp_path):
    assert sales_mart_build(spark, write_landing_tables(tmp_path, [], [], [])).isEmpty()
