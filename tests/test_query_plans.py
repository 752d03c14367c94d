"""Test the physical plan properties that jobs need in order to scale to large inputs."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from leadmill.plans.extraction.lookups import lead_base_enriched
from leadmill.plans.patients.identity import build_shared_key_edges
from leadmill.plans.reporting import facts
from leadmill.plans.reporting.scorecard import build_scorecard
from leadmill.settings import REPORT_DAY
from leadmill.sources.landed import read_table, read_tables


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scorecard_pushes_down_month_filter(spark, small_tables, plan_of):
    history_df, roster_df = read_tables(spark, small_tables, "fact_history", "roster")
    plan = plan_of(build_scorecard(history_df, roster_df, REPORT_DAY))
    assert (
        "GreaterThanOrEqual(fact_date,2024-01-01), LessThanOrEqual(fact_date,2024-01-31)"
        in plan
    )


def test_lead_base_enriched_shuffles_once_and_prunes_custom_fields(
    spark, small_tables, plan_of
):
    plan = plan_of(lead_base_enriched(spark, small_tables))
    assert plan.count("hashpartitioning") == 1
    assert "partial_max_by" in plan
    assert "custom_fields_values" not in plan


def test_contacts_sharing_a_placeholder_phone_are_limited_before_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(
        build_shared_key_edges(read_table(spark, small_tables, "crm_contacts"))
    )
    assert re.search(r"row_number\(\), 21, Partial", plan)
