"""Load a day's CSV exports into the account tables, the combined table and the fact history."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadmill.folders import Folder
from leadmill.functions.cell_types import SPARK_SQL_TYPES
from leadmill.functions.literals import quoted
from leadmill.plans.journal import RunJournal
from leadmill.plans.loading.account_tables import (
    DEFAULT_RULES,
    LoadRules,
    load_accounts,
    typed_columns,
)
from leadmill.plans.loading.combined_table import column_as, refresh_combined
from leadmill.plans.loading.publish import publish_warehouse
from leadmill.plans.reporting.corrected_facts import store_corrected_facts
from leadmill.plans.reporting.facts import LEAD_ATTRIBUTES, append_daily_facts
from leadmill.plans.reporting.scorecard import summarize_daily_facts
from leadmill.plans.slots import PAYMENTS, PLANS
from leadmill.settings import (
    CONSULTED_ON,
    MANAGER,
    REPORT_DAY,
    SEGMENT,
    SOURCES,
    get_account,
)
from leadmill.sources.export_files import find_exports
from leadmill.sources.exports import Exports
from leadmill.sources.landed import read_fact_history, read_table
from leadmill.sources.roster import read_roster
from leadmill.sources.tables import Table
from leadmill.sources.warehouse import Warehouse


def to_wide_leads(combined_table: Table) -> DataFrame:
    """Convert the combined table to the wide lead table used by facts and analyses.

    Column names are lowercased. Inferred types vary between loads, so the columns that facts depend
    on are cast to their expected types, or added as null if missing. Amounts that were loaded as
    numbers stay numeric.
    """
    existing = {
        column.stored.lower(): column for column in typed_columns(combined_table)
    }
    target_types = {name: column.column_type for name, column in existing.items()}
    target_types |= dict.fromkeys([MANAGER, SEGMENT, *LEAD_ATTRIBUTES], "String")
    target_types |= dict.fromkeys(["id", "status_id", "contacts_0_id"], "Int64") | {
        "price": "Float64"
    }
    target_types |= dict.fromkeys(
        ["created_at", "updated_at", "closed_at", CONSULTED_ON], "Date"
    )
    for group in (PAYMENTS, PLANS):
        target_types |= {name: "Date" for name in group.columns(group.day)}
        target_types |= {
            n: existing[n].column_type
            for n in group.columns(group.amount)
            if n in existing
        }

    def build_select_expr(name: str, column_type: str) -> str:
        if name in existing:
            return f"{quoted(existing[name].stored)} as {quoted(name)}"
        return f"cast(null as {SPARK_SQL_TYPES[column_type]}) as {name}"

    casts = {
        existing[name].stored: column_as(existing[name], column_type)
        for name, column_type in target_types.items()
        if name in existing and existing[name].column_type != column_type
    }
    df = combined_table.read().withColumns(casts)
    return df.selectExpr(
        "source", *[build_select_expr(*column) for column in target_types.items()]
    )


def load_warehouse(
    open_exports: Callable[[], Exports],
    data_dir: str,
    warehouse: Warehouse,
    journal: RunJournal,
    day: date,
    sources: Sequence[str] = SOURCES,
    *,
    corrected: bool = False,
    max_rejected_share: float = DEFAULT_RULES.max_rejected_share,
    publish: bool = False,
) -> None:
    """Run the load stages for a day. A failed stage is recorded and stops the remaining stages.

    Accounts not in `sources` are included in the combined table as last loaded. A `corrected` load
    uses lossless column types and, instead of appending the day's paired facts, restates the
    corrected facts for all days, so that every payment counts exactly once, even if it arrives
    late. Only changed days are rewritten. `publish` adds a final stage that publishes the tables
    and those days to the analytics database.
    """
    rules = LoadRules(corrected, max_rejected_share)

    def load_account_tables() -> None:
        if failures := load_accounts(open_exports(), warehouse, sources, rules):
            reasons = "; ".join(
                f"{source}: {error}" for source, error in failures.items()
            )
            raise ExceptionGroup(reasons, list(failures.values()))

    def refresh_combined_table() -> None:
        refresh_combined(warehouse, warehouse.loaded_sources())

    def load_facts() -> None:
        roster = read_roster(warehouse.spark, data_dir)
        wide_leads = to_wide_leads(warehouse.combined_leads)
        if corrected:
            store_corrected_facts(wide_leads, roster, warehouse, date.min, day)
        else:
            history = read_fact_history(warehouse.spark, data_dir)
            append_daily_facts(wide_leads, roster, history, warehouse, day)

    journal.stage("account_tables", load_account_tables)
    journal.stage("combined_table", refresh_combined_table)
    journal.stage("corrected_facts" if corrected else "facts", load_facts)
    if publish:
        journal.stage(
            "publish", lambda: publish_warehouse(warehouse, corrected=corrected)
        )


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Aggregate the fact table by day, manager and segment as a quick sanity check of a load."""
    return summarize_daily_facts(facts).select(
        "fact_date",
        MANAGER,
        SEGMENT,
        "fact_rows",
        col("oplata_summa").alias("paid"),
        col("oplata_credit_summa").alias("planned"),
        "leads_count",
        "conversion",
    )


def warehouse_load_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    sources: Sequence[str] = SOURCES,
    export_dir: str | None = None,
    start_over: bool = False,
    corrected: bool = False,
    max_rejected_share: float = DEFAULT_RULES.max_rejected_share,
    publish: bool = False,
    recover: bool = False,
) -> DataFrame:
    """Load a day's exports through to the fact table, and summarize that table by day and manager.

    Exports are read from the day's landed lines, or from the accounts' CSV files in `export_dir`.
    If those files are missing or were last modified before the day, the job reports the affected
    accounts and changes no table. `recover` keeps the records that follow a truncated record in
    those files. See `load_warehouse` for `corrected`, `max_rejected_share` and `publish`.
    """
    sources = [get_account(source).source for source in sources]
    warehouse = Warehouse(spark, warehouse_dir)
    journal = RunJournal(warehouse, "warehouse_load_job", day, start_over)

    def open_exports() -> Exports:
        if export_dir:
            export_files = find_exports(Folder(spark, export_dir), sources, day)
            return Exports.from_files(spark, export_files, recover=recover)
        lines = read_table(spark, data_dir, "export_lines")
        return Exports.from_lines(lines.where(col("source").isin(sources)), day)

    options = {
        "corrected": corrected,
        "max_rejected_share": max_rejected_share,
        "publish": publish,
    }
    load_warehouse(open_exports, data_dir, warehouse, journal, day, sources, **options)
    journal.finish()
    return summarize_facts(
        (warehouse.corrected_facts if corrected else warehouse.facts).read()
    )
