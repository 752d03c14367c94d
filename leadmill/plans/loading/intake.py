"""Ingest the nightly CSV files into account tables, unless any file is stale or missing."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from leadmill.folders import Folder, get_shared_folder
from leadmill.functions.literals import quoted
from leadmill.operators.profile import filled_count, true_count
from leadmill.operators.union import union_all
from leadmill.plans.loading.account_tables import (
    DEFAULT_RULES,
    LoadRules,
    load_accounts,
)
from leadmill.runtime import create_metadata_df
from leadmill.settings import REPORT_DAY, SOURCES
from leadmill.sources.export_files import NightRefused, find_exports
from leadmill.sources.exports import Exports
from leadmill.sources.tables import Table
from leadmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_METRICS_SCHEMA = """table_day date, row_count bigint, rejected_records bigint, filled_cells bigint,
    multiline_cells bigint"""


def compute_account_metrics(table: Table) -> DataFrame:
    """Return one row with an account table's export date and row and cell counts.

    All values are null if the table does not exist.
    """
    if not table.exists():
        return create_metadata_df(table.spark, [(None,) * 5], _METRICS_SCHEMA)
    df, metadata = table.read(), table.note()
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    multiline_count = true_count(
        f"contains({quoted(name)}, '\\n')" for name in string_cols
    )
    return df.agg(
        lit(metadata["day"]).cast("date").alias("table_day"),
        count("*").alias("row_count"),
        lit(metadata["rejected_records"]).cast("bigint").alias("rejected_records"),
        coalesce(F.sum(filled_count(df.columns)), lit(0)).alias("filled_cells"),
        coalesce(F.sum(multiline_count), lit(0)).alias("multiline_cells"),
    )


def export_file_intake(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    sources: Sequence[str] = SOURCES,
    corrected_types: bool = False,
    max_rejected_share: float = DEFAULT_RULES.max_rejected_share,
    recover: bool = False,
    min_row_share: float = DEFAULT_RULES.min_row_share,
    refuse_replayed: bool = False,
) -> DataFrame:
    """Load one night's account CSV files from a directory, provided all of them are fresh.

    Returns one row per source, also stored in the `intake_nights` table, with the `file_state`,
    whether the batch was `loaded`, and the metrics of the source's table afterwards. A rejected
    batch changes no account table. In a loaded batch, a source whose files are fresh but invalid
    also keeps its existing table, and `failure` gives the reason. With `recover`, a record
    truncated mid-cell is quarantined without losing the records after it. See `LoadRules` for the
    other options.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export_files = find_exports(Folder(spark, export_dir), sources, day)
    rules = LoadRules(
        corrected_types, max_rejected_share, min_row_share, refuse_replayed
    )
    try:
        with get_shared_folder(spark).workspace("intake") as workspace:
            exports = Exports.from_files(spark, export_files, workspace, recover)
            loaded, failures = True, load_accounts(exports, warehouse, sources, rules)
    except NightRefused as exc:
        log.warning("%s", exc)
        loaded, failures = False, dict.fromkeys(exc.states, exc)

    failure_reasons = {source: str(error) for source, error in failures.items()}
    report = union_all(
        compute_account_metrics(warehouse.account_leads(files.source)).select(
            lit(day).alias("night"),
            lit(files.source).alias("source"),
            lit(files.state).alias("file_state"),
            lit(loaded).alias("loaded"),
            "*",
            lit(failure_reasons.get(files.source)).cast("string").alias("failure"),
        )
        for files in export_files
    )
    return warehouse.dated("intake_nights", "night").replace_day(report, day)
