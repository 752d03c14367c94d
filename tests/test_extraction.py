"""Tests for exporting saved CRM responses. All documents, names and phones are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from leadmill.cli import main
from leadmill.plans.extraction.export import lead_export_job
from leadmill.plans.extraction.field_profile import frequent_field_values
from leadmill.sources.warehouse import Warehouse
from tests.odd_tables import REPORT_NOON
from tests.support import connect_duckdb, collect_sorted_rows


def test_builds_export_from_saved_responses(spark, tmp_path):
    def make_catalog_response(*fields) -> dict:
        custom_fields = [
            dict(zip(("id", "name", "type"), field, strict=True)) for field in fields
        ]
        return {"_page": 1, "_embedded": {"custom_fields": custom_fields}}

    lead = {
        "id": 1,
        "name": "2024/01/15 10:00",
        "price": "not a number",
        "created_at": REPORT_NOON,
        "updated_at": REPORT_NOON,
        "pipeline_id": 101,
        "status_id": 2,
        "custom_fields_values": [{"field_id": 10, "values": [{"value": "100.50"}]}],
        "_embedded": {"contacts": [{"id": 404}, {"id": 21}]},
    }
    responses = {
        "leads/page-1": {
            "_embedded": {"leads": [lead, lead | {"id": 2, "pipeline_id": 999}]}
        },
        "leads/page-2": {"title": "no envelope"},
        "contacts/21": {
            "id": 21,
            "responsible_user_id": 7,
            "_embedded": {"companies": [{"id": 5}]},
        },
        "companies/5": {"id": 5, "name": 'ООО "Пример"'},
        "users/7": {"id": 7, "name": "Анна"},
        "stages/2": {"id": 2, "pipeline_id": 101, "name": "Запись"},
        "lead_fields/1": make_catalog_response(
            (10, "Сумма оплаты 1", "numeric"), (11, "Пустое", "text")
        ),
    }
    for name, response in responses.items():
        file = tmp_path / "raw" / "msc" / f"{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps(response))
    data_dir = str(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    main(["land", str(tmp_path / "raw"), data_dir])

    cells_df = lead_export_job(spark, data_dir, warehouse_dir, sources=["msc"])
    assert dict(collect_sorted_rows(cells_df, "column_name", "cell")) == {
        "id": "1",
        "name": "2024-01-15",
        "price": "0",
        "created_at": "2024-01-15",
        "updated_at": "2024-01-15",
        "pipeline": "101",
        "status_id": "2",
        "etap_sdelki": "Запись",
        "klinika": "МСК",
        "contacts_0_id": "0",
        "contacts_1_id": "21",
        "contacts_1_responsible_user": "Анна",
        "contacts_1_companies_0_id": "5",
        "contacts_1_companies_0_name": 'ООО "Пример"',
        "companies_0_id": "0",
        "lead_Summa_oplaty_1": "100.5",
    }
    warehouse = Warehouse(spark, warehouse_dir)
    assert "lead_Pustoe" in warehouse.export("msc").read().columns
    problems_df = warehouse.quarantine("export_pages/msc").read()
    assert collect_sorted_rows(problems_df, "problem") == [
        ("bad_price",),
        ("bad_price",),
        ("no_envelope",),
    ]
    assert problems_df.where(col("raw").isNull()).isEmpty()


def test_rejects_unknown_source(spark, small_tables):
    with pytest.raises(ValueError, match="unknown source 'kzn'"):
        lead_export_job(spark, small_tables, sources=["kzn"])


def test_export_can_require_complete_crawls(spark, odd_tables, warehouse):
    with pytest.raises(ValueError, match="crawls are incomplete"):
        lead_export_job(spark, odd_tables, warehouse.folder.path, only_if_complete=True)
    assert not warehouse.export("msc").exists()


def test_frequent_value_estimates_are_within_error_bounds(spark, large_tables):
    counts_query = connect_duckdb(large_tables).sql("""
        SELECT source, field_id, value_json, count(*),
            sum(count(*)) OVER (PARTITION BY source, field_id)
        FROM (SELECT source, entry.field_id, unnest(entry.vals).value_json AS value_json
              FROM (SELECT source, unnest(custom_fields_values) AS entry FROM lead_docs))
        WHERE field_id IS NOT NULL AND value_json IS NOT NULL GROUP BY source, field_id, value_json
    """)
    exact_counts = {row[:3]: row[3:] for row in counts_query.fetchall()}
    estimated_counts = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(frequent_field_values(spark, large_tables))
    }

    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.02 * total
    } <= set(estimated_counts)
    for key, (field_total, estimate) in estimated_counts.items():
        count, total = exact_counts[key]
        assert field_total == total
        assert count >= 0.01 * total
        assert abs(estimate - count) <= 0.005 * total
