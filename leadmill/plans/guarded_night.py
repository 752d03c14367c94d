"""Fault-tolerant nightly job that merges only complete crawls and reports corrected revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from leadmill.folders import get_shared_folder
from leadmill.operators.dedupe import latest_per_key, latest_per_key_in_files
from leadmill.operators.union import union_all
from leadmill.plans.extraction.crawls import (
    CRAWL_KEY,
    check_crawl_completeness,
    pages_to_fetch,
)
from leadmill.plans.extraction.documents import LEAD_ORDER, VERSION_KEY, is_exported
from leadmill.plans.extraction.export import ExportWriter
from leadmill.plans.journal import RunJournal
from leadmill.plans.loading.lead_store import STORED_MEMBERS
from leadmill.plans.loading.warehouse_load import load_warehouse
from leadmill.plans.nightly import run_daily_report
from leadmill.runtime import (
    broadcast_if_small,
    run_in_parallel,
    create_metadata_df,
    repartition_if_small,
)
from leadmill.settings import ENTITY_KEY, REPORT_DAY, SOURCES, get_export_cutoff
from leadmill.sources.exports import Exports
from leadmill.sources.landed import read_tables
from leadmill.sources.pages import extract_page_leads, parse_pages
from leadmill.sources.warehouse import Warehouse


def get_leads_as_of(docs: DataFrame, pages: DataFrame, cutoff: int) -> DataFrame:
    """Return each lead's latest version as of `cutoff`, preferring stored documents on ties.

    `docs` must be a Parquet scan; its superseded versions are dropped without being sorted.
    """
    is_eligible = (col("id") != 0) & (col("updated_at") <= cutoff)
    stored = latest_per_key_in_files(
        docs.where(is_eligible), ENTITY_KEY, LEAD_ORDER, *STORED_MEMBERS
    )
    columns = [*VERSION_KEY, *STORED_MEMBERS]
    crawled = extract_page_leads(parse_pages(pages)).select(*columns, "page_id", "pos")
    candidates = union_all([stored, crawled.where(is_eligible)])
    return latest_per_key(
        candidates, ENTITY_KEY, ["updated_at", "doc_id", "page_id", "pos"]
    ).select(*columns)


def source_status(crawls: DataFrame) -> DataFrame:
    """Count complete and incomplete crawls per source, marking it `stale` if none is complete."""
    is_complete = col("complete")
    sources = create_metadata_df(
        crawls.sparkSession, [(name,) for name in SOURCES], "source string"
    )
    return (
        sources.join(crawls, "source", "left")
        .groupBy("source")
        .agg(
            count_if(is_complete).alias("merged"),
            count_if(~is_complete).alias("held_back"),
        )
        .withColumn("stale", col("merged") == 0)
    )


def guarded_night_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
    cutoff: int | None = None,
    start_over: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Merge complete crawls into the stored leads, restate the facts and store corrected messages.

    A failed crawl loses no leads: its source falls back to the stored documents. The
    `source_status` and `pages_to_fetch` tables record what was skipped. Stages are journaled and
    resumed as in `nightly_run`. Returns the day's scorecard rows with their messages.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    journal = RunJournal(warehouse, "guarded_night_job", day, start_over)
    cutoff = get_export_cutoff(day) if cutoff is None else cutoff
    docs, pages = read_tables(spark, data_dir, "lead_docs", "lead_pages")
    merged_table = warehouse.table("merged_leads")

    def merge_leads() -> None:
        crawls = warehouse.table("crawls").replace(check_crawl_completeness(pages))
        complete_crawls = broadcast_if_small(crawls.where("complete"))
        valid_pages = repartition_if_small(pages, "page_id").join(
            complete_crawls, CRAWL_KEY, "left_semi"
        )
        run_in_parallel(
            spark,
            lambda: merged_table.replace(get_leads_as_of(docs, valid_pages, cutoff)),
            lambda: warehouse.table("source_status").replace(source_status(crawls)),
            lambda: warehouse.table("pages_to_fetch").replace(
                pages_to_fetch(pages, crawls)
            ),
        )

    def write_exports() -> None:
        metadata = dict.fromkeys(SOURCES, {"cutoff": cutoff, "answered": True})
        with get_shared_folder(spark).workspace("export") as workspace:
            writer = ExportWriter(data_dir, warehouse, SOURCES, workspace)
            writer.write(
                merged_table.read().where(is_exported(cutoff)), ENTITY_KEY, metadata
            )

    def open_exports() -> Exports:
        return Exports.from_tables(
            {source: warehouse.export(source) for source in SOURCES}, day
        )

    journal.stage("merged_leads", merge_leads)
    journal.stage("exports", write_exports)
    load_warehouse(
        open_exports, data_dir, warehouse, journal, day, corrected=True, publish=publish
    )
    scorecard = run_daily_report(data_dir, warehouse, journal, day, corrected=True)
    journal.finish()
    messages = warehouse.outbox.read(day, day).drop("chat_id")
    report = scorecard.join(messages, ["clinic", "manager"])
    return report.select("report_date", *scorecard.columns, "message")
