"""Tests that the rows read by an incremental batch stay roughly constant as history grows."""

import pytest
from pyspark.sql import DataFrame
from leadmill.plans.reporting.facts import daily_facts_append
from leadmill.settings import REPORT_DAY
from tests.event_log import count_rows_read

BATCH_LEADS = 6_000


def make_lead_docs(spark, start: int, end: int) -> DataFrame:
    """Generate synthetic leads ten minutes apart, each with its own payment and contact."""
    field_exprs = [
        f"struct({field_id}L as field_id, array(struct(string({value}) as value_json)) as vals)"
        for field_id, value in enumerate(["1 + n * 600", "5"])
    ]
    return (
        spark.range(start, end, 1, 1)
        .toDF("n")
        .selectExpr(
            "'msc' as source",
            "n * 20 as id",
            "n as doc_id",
            "n * 600 + n div 50 * 3600 as updated_at",
            "1L as updated_by",
            "array(struct(n * 20 as id)) as contacts",
            f"array({', '.join(field_exprs)}) as custom_fields_values",
        )
    )


def test_max_index_lookup_does_not_scan_facts(spark, small_tables, warehouse, tmp_path):
    daily_facts_append(spark, small_tables, warehouse.folder.path)
    facts_table, results = warehouse.facts, []

    def look_up_max_index() -> None:
        results.append(facts_table.highest_index_outside(REPORT_DAY, REPORT_DAY))

    assert count_rows_read(spark, tmp_path, look_up_max_index) == 0
    other_days_df = facts_table.read_outside(REPORT_DAY, REPORT_DAY)
    assert results == [other_days_df.agg({"fact_index": "max"}).first()[0]]
