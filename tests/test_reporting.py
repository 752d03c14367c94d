"""Test facts, scorecards and messages for nine synthetic leads against hand-computed values."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from leadmill.plans.reporting.facts import (
    conform_to_fact_schema,
    daily_facts_append,
    fact_history_repair,
    deduplicate_fact_history,
)
from leadmill.plans.reporting.outbox import render_messages
from leadmill.plans.reporting.scorecard import (
    PAID_AMOUNT,
    PLANNED_AMOUNT,
    build_scorecard,
    scorecard_corrected,
)
from leadmill.plans.slots import PAYMENTS, PLANS
from leadmill.settings import (
    MANAGER,
    PRIMARY_SEGMENT,
    REPEAT_SEGMENT,
    REPORT_DAY,
    SEGMENT,
)
from leadmill.sources.landed import read_fact_history
from leadmill.sources.roster import read_roster
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

DAY = REPORT_DAY


def lead(lead_id, manager, segment, age_days, price, paid=(), planned=()) -> dict:
    """Build a flattened lead row. Its age and slot dates are in days before the report day."""
    row = {
        "source": "msc",
        "id": lead_id,
        MANAGER: manager,
        SEGMENT: segment,
        "price": price,
    }
    for slot_group, slots in ((PAYMENTS, paid), (PLANS, planned)):
        for slot_number, (days_ago, amount) in enumerate(slots, 1):
            row[slot_group.day.format(slot_number)] = DAY - timedelta(days_ago)
            row[slot_group.amount.format(slot_number)] = str(amount)
    return row | {"created_at": DAY - timedelta(age_days)}


LEADS = [
    lead(
        1,
        "Anna",
        PRIMARY_SEGMENT,
        0,
        1000,
        [(0, 100), (0, 200), (0, "9 руб")],
        [(0, 50)],
    ),
    lead(2, "Anna", PRIMARY_SEGMENT, 0, 2000),
    lead(3, "Anna", PRIMARY_SEGMENT, 0, 3000, planned=[(0, 70)]),
    lead(4, "Anna", PRIMARY_SEGMENT, 5, 4000, [(1, 999), (0, 400)]),
    lead(5, "Anna", REPEAT_SEGMENT, 0, 500, [(0, 500)], [(0, 30)]),
    lead(6, "Boris", PRIMARY_SEGMENT, 0, 600),
    lead(7, "Vera", PRIMARY_SEGMENT, 3, 700, [(0, 700)]),
    lead(8, "Gleb", PRIMARY_SEGMENT, 0, 800, [(0, 800)]),
    lead(9, "Anna", None, 0, 900, [(0, 900)]),
]
ROSTER = "who;where;chat;plan\nAnna;A;100;1\nBoris;A;999;5000\nVera;B;200;8000\nAnna;A;7;10000\n"


def write_scenario(folder: Path, leads: list[dict]) -> str:
    data_dir = write_tables(folder, wide_leads=leads)
    (folder / "roster.csv").write_text(ROSTER)
    return data_dir


@pytest.fixture
def data(spark, tmp_path) -> str:
    return write_scenario(tmp_path / "data", LEADS)


def test_paired_facts_and_scorecard_match_expected_values(spark, data, warehouse):
    facts_df = daily_facts_append(spark, data, warehouse.folder.path)
    columns = [
        "id",
        PAID_AMOUNT,
        PLANNED_AMOUNT,
        "price",
        "leads_with_summa",
        "leads_count",
        "conversion",
    ]
    assert collect_sorted_rows(facts_df, *columns) == [
        *[(1, 300, 50, 1000, 2, 3, 66.6)] * 3,
        *[(4, 400, 0, 4000, 1, 3, 33.3)] * 3,
        (5, 500, 30, 500, 1, 1, 100.0),
        (6, 0, 0, 0, 0, 1, 0.0),
    ]
    quarantined_df = warehouse.quarantine("amounts").read()
    assert collect_sorted_rows(quarantined_df, "id", "slot", "text") == [
        (1, 3, "9 руб")
    ]

    scorecard_df = build_scorecard(facts_df, read_roster(spark, data), DAY)
    assert collect_sorted_rows(scorecard_df) == [
        ("A", "Anna", 100, 3, 2, 66.6, 2100, 1, 1, 500, 30, 2650, 10000, 26.5),
        ("A", "Boris", 100, 1, 0, 0, 0, 0, 0, 0, 0, 0, 5000, 0),
    ]
    message = (
        render_messages(scorecard_df.where("manager = 'Anna'"), DAY).first().message
    )
    lines = message.split("\n")
    assert len(lines) == 12
    assert lines[0] == "<b>Anna (15.01.2024)</b>"
    assert [line.partition("</i> ")[2] for line in lines[3:5]] == ["66.6%", "2100.00 ₽"]
    assert lines[11] == "<i>RunRate:</i> 26.50 %"


def test_corrected_scorecard_counts_every_payment_once(spark, data):
    assert_same_rows(
        collect_sorted_rows(scorecard_corrected(spark, data)),
        [
            ("A", "Anna", 100, 3, 2, 66.6, 700, 1, 1, 500, 80, 2279, 10000, 22.79),
            ("A", "Boris", 100, 1, 0, 0, 0, 0, 0, 0, 0, 0, 5000, 0),
            ("B", "Vera", 200, 0, 1, 0, 700, 0, 0, 0, 0, 700, 8000, 8.75),
        ],
    )


def test_empty_result_clears_only_the_target_partition(
    spark, data, tmp_path, warehouse
):
    earlier_day = DAY - timedelta(3)
    daily_facts_append(spark, data, warehouse.folder.path, earlier_day)
    daily_facts_append(spark, data, warehouse.folder.path)
    assert collect_sorted_rows(warehouse.facts.read(), "fact_index") == [
        (n,) for n in range(1, 10)
    ]

    daily_facts_append(
        spark, write_scenario(tmp_path / "none", []), warehouse.folder.path
    )
    assert collect_sorted_rows(warehouse.facts.read(), "fact_date", "id") == [
        (earlier_day, 7)
    ]


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_append_is_idempotent_and_continues_the_fact_index(
    spark, request, warehouse, small_keys_are_hot, folder
):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        facts_df = daily_facts_append(spark, data_dir, warehouse.folder.path)
    assert_matches_sql(facts_df.drop("fact_index"), "paired_facts", data_dir)

    other_day_rows = collect_sorted_rows(
        read_fact_history(spark, data_dir).where(col("fact_date") != DAY)
    )
    fact_indexes = [index for (index,) in collect_sorted_rows(facts_df, "fact_index")]
    assert fact_indexes == [
        other_day_rows[-1][0] + n + 1 for n in range(len(fact_indexes))
    ]
    assert collect_sorted_rows(
        warehouse.facts.read()
    ) == other_day_rows + collect_sorted_rows(facts_df)


def test_fact_history_repair_is_idempotent(spark, odd_tables, warehouse):
    fact_history_repair(spark, odd_tables, warehouse.folder.path)
    repaired_df = warehouse.table("repaired_facts").read()
    assert collect_sorted_rows(
        conform_to_fact_schema(deduplicate_fact_history(repaired_df))
    ) == collect_sorted_rows(repaired_df)
