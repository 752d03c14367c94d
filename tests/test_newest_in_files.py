"""Tests for selecting the latest documents without passing custom field values through a sort."""

from random import Random

import pytest

from leadmill.operators.dedupe import latest_per_key, latest_per_key_in_files
from leadmill.plans.extraction.field_profile import custom_field_usage
from leadmill.plans.guarded_night import get_leads_as_of
from leadmill.sources.landed import read_tables
from tests.event_log import capture_spark_events, get_sort_columns
from tests.odd_tables import write_rows, write_tables
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_returns_one_row_per_key_with_duplicates_and_null_keys(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "leadmill.operators.dedupe.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    df = spark.range(0, 400, numPartitions=2).selectExpr(
        "nullif(id % 250, 7) as key",
        "nullif(id, 200) as version",
        "array(id) as payload",
    )
    df.union(df).write.parquet(str(tmp_path / "rows"))
    scan_df = spark.read.parquet(str(tmp_path / "rows")).where("payload[0] != 399")
    latest_rows = collect_sorted_rows(
        latest_per_key_in_files(scan_df, ["key"], ["version"], "payload")
    )
    assert len(latest_rows) == 250 and latest_rows == collect_sorted_rows(
        latest_per_key(scan_df, ["key"], ["version"])
    )


@pytest.mark.parametrize(
    "job",
    [
        custom_field_usage,
    ],
)
def test_jobs_exclude_custom_field_values_from_sorts(spark, odd_tables, tmp_path, job):
    columns = get_sort_columns(
        spark, tmp_path, lambda: job(spark, odd_tables).collect()
    )
    assert "doc_id" in columns and "custom_fields_values" not in columns


def test_lead_merge_does_not_shuffle_superseded_versions(spark, tmp_path):
    rng, data_dir = Random(0), tmp_path / "tables"
    for version in range(1, 9):
        common_fields = {"source": "msc", "updated_at": version}
        # Use random 2,000-character names so compression does not mask the shuffle size.
        rows = [
            common_fields
            | {"doc_id": 1000 * version + i, "id": i, "name": rng.randbytes(1000).hex()}
            for i in range(1, 101)
        ]
        write_rows(
            data_dir / "lead_docs.parquet" / f"{version}.parquet", "lead_docs", rows
        )
    docs_df, pages_df = read_tables(
        spark, write_tables(data_dir, lead_pages=[]), "lead_docs", "lead_pages"
    )
    leads = []
    events = capture_spark_events(
        spark,
        tmp_path,
        lambda: leads.extend(get_leads_as_of(docs_df, pages_df, 7).collect()),
    )
    assert sorted((lead.id, lead.updated_at) for lead in leads) == [
        (i, 7) for i in range(1, 101)
    ]
    shuffle_metrics = [
        e["Task Metrics"]["Shuffle Write Metrics"]
        for e in events
        if "Task Metrics" in e
    ]
    assert (
        sum(metrics["Shuffle Bytes Written"] for metrics in shuffle_metrics)
        < 2 * 100 * 2000
    )
