"""End-to-end nightly pipeline: extract every account, load the exports, append facts and report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadmill.plans.extraction.crawls import require_complete_crawls
from leadmill.plans.extraction.export import export_accounts
from leadmill.plans.journal import RunJournal
from leadmill.plans.loading.warehouse_load import load_warehouse
from leadmill.plans.reporting.outbox import store_outbox
from leadmill.plans.reporting.scorecard import build_scorecard_for_day, store_scorecard
from leadmill.runtime import map_in_parallel
from leadmill.settings import REPORT_DAY, SOURCES, get_export_cutoff
from leadmill.sources.exports import Exports
from leadmill.sources.landed import read_table
from leadmill.sources.warehouse import Warehouse

MAX_EXPORT_ATTEMPTS = 3


def require_fresh_exports(warehouse: Warehouse, day: date, *sources: str) -> None:
    """Raise unless each source has an export for `day` from a crawl with successful responses."""
    expected_metadata = {"cutoff": get_export_cutoff(day), "answered": True}
    stale = [
        source
        for source in sources
        if warehouse.export(source).note() != expected_metadata
    ]
    if stale:
        raise FileNotFoundError(f"no export of {day} for {', '.join(stale)}")


def run_daily_report(
    data_dir: str, warehouse: Warehouse, journal: RunJournal, day: date, corrected: bool
) -> DataFrame:
    """Run the scorecard and outbox stages, and return the stored scorecard."""

    def write_scorecard() -> None:
        store_scorecard(
            build_scorecard_for_day(data_dir, warehouse, day, corrected), warehouse, day
        )

    prefix = "corrected_" if corrected else ""
    journal.stage(f"{prefix}scorecard", write_scorecard)
    scorecard = warehouse.scorecards.read(day, day).drop("report_date")
    journal.stage(f"{prefix}outbox", partial(store_outbox, scorecard, warehouse, day))
    return scorecard


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    start_over: bool = False,
    only_if_complete: bool = False,
    corrected: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Run a day's extraction, load and report, and return the stored scorecard.

    Accounts are extracted in parallel, and any that produces no fresh export is retried. Nothing
    is loaded if all of an account's requests failed or, with `only_if_complete`, if one of its
    crawls is missing pages. `corrected` and `publish` are passed to `load_warehouse`.

    Every stage is idempotent and overwrites its previous output, so a run can be repeated or
    resumed without duplicating facts or messages. An interrupted run is resumed unless
    `start_over` is set, for example after fixing the input.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    journal = RunJournal(warehouse, "nightly_run", day, start_over)

    def extract_source(source: str) -> None:
        def export_and_validate() -> None:
            export_accounts(data_dir, warehouse, [source], get_export_cutoff(day))
            require_fresh_exports(warehouse, day, source)

        journal.stage(f"export_{source}", export_and_validate, MAX_EXPORT_ATTEMPTS)

    def open_exports() -> Exports:
        require_fresh_exports(warehouse, day, *SOURCES)
        return Exports.from_tables(
            {source: warehouse.export(source) for source in SOURCES}, day
        )

    if only_if_complete:
        pages = read_table(spark, data_dir, "lead_pages")
        journal.stage("crawl_check", partial(require_complete_crawls, pages))
    map_in_parallel(spark, extract_source, SOURCES)
    load_warehouse(
        open_exports,
        data_dir,
        warehouse,
        journal,
        day,
        corrected=corrected,
        publish=publish,
    )
    scorecard = run_daily_report(data_dir, warehouse, journal, day, corrected)
    journal.finish()
    return scorecard
