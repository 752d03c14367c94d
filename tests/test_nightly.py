"""Tests for the nightly run, both uninterrupted and resumed after failures."""

import csv
import shutil
from collections import Counter
from functools import partial
from itertools import product

import pytest
from pyspark.sql import DataFrame

from leadmill.plans import nightly
from leadmill.plans.extraction.export import export_accounts
from leadmill.plans.journal import RunJournal, StageFailed
from leadmill.plans.nightly import nightly_run
from leadmill.plans.reporting.outbox import store_outbox
from leadmill.settings import REPORT_DAY
from leadmill.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows


def stored(warehouse: Warehouse) -> list[list[tuple]]:
    facts_df = warehouse.facts.read()
    dfs = [
        facts_df.drop("fact_index"),
        facts_df.select("fact_index"),
        warehouse.outbox.read(),
    ]
    return [collect_sorted_rows(df) for df in dfs]


@pytest.fixture(scope="module")
def unbroken(spark, tables, tmp_path_factory) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("night")))
    return nightly_run(spark, tables, warehouse.folder.path), warehouse


def test_interrupted_run_resumes_with_same_result(
    spark, tables, unbroken, warehouse, monkeypatch
):
    attempts = Counter()

    def flaky_export(data_dir, warehouse, sources, cutoff):
        (source,) = sources
        attempts[source] += 1
        if source == "spb" or attempts[source] > 1:
            export_accounts(data_dir, warehouse, sources, cutoff)

    def fail_after_write(*args):
        store_outbox(*args)
        raise OSError("power cut")

    monkeypatch.setattr(nightly, "export_accounts", flaky_export)
    with monkeypatch.context() as patch, pytest.raises(StageFailed, match="outbox"):
        patch.setattr(nightly, "store_outbox", fail_after_write)
        nightly_run(spark, tables, warehouse.folder.path)
    scorecard_df = nightly_run(spark, tables, warehouse.folder.path)

    assert attempts == {"msc": 2, "spb": 1}
    assert collect_sorted_rows(scorecard_df) == collect_sorted_rows(unbroken[0])
    assert stored(warehouse) == stored(unbroken[1])
    entries_df = RunJournal(warehouse, "nightly_run", REPORT_DAY).entries()
    assert collect_sorted_rows(entries_df.where("outcome = 'failed'"), "stage") == [
        ("export_msc",),
        ("outbox",),
    ]


def test_rerun_is_idempotent(spark, tables, unbroken):
    scorecard_df, warehouse = unbroken
    rows_before = stored(warehouse)
    assert collect_sorted_rows(
        nightly_run(spark, tables, warehouse.folder.path)
    ) == collect_sorted_rows(scorecard_df)
    assert stored(warehouse) == rows_before


def test_nothing_is_loaded_without_fresh_exports(
    spark, small_tables, warehouse, monkeypatch
):
    monkeypatch.setattr(nightly, "export_accounts", lambda *args: None)
    with pytest.raises(StageFailed, match="no export of 2024-01-15"):
        nightly_run(spark, small_tables, warehouse.folder.path)
    assert warehouse.loaded_sources() == []


def test_journal_restarts_finished_run_and_resumes_unfinished_run(warehouse):
    calls = []
    for should_finish in (False, True, False):
        journal = RunJournal(warehouse, "job", REPORT_DAY)
        journal.stage("only", partial(calls.append, journal.run_no))
        if should_finish:
            journal.finish()
    assert calls == [1, 2]
    assert not RunJournal(warehouse, "job", REPORT_DAY, start_over=True).is_done("only")
