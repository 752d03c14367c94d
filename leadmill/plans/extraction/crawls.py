"""Jobs that ingest leads from raw crawl pages and report parse errors and missing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from leadmill.functions.json_values import allow_duplicate_json_keys
from leadmill.functions.literals import or_zero
from leadmill.functions.text import concat_link_ids, concat_tag_names
from leadmill.operators.ordered import OrderedGroups
from leadmill.runtime import (
    broadcast_if_small,
    run_in_parallel,
    materialize,
    repartition_if_small,
)
from leadmill.sources.landed import read_table
from leadmill.sources.pages import (
    HTTP_NO_CONTENT,
    parse_lead_list,
    extract_page_leads,
    extract_page_problems,
    parse_pages,
)
from leadmill.sources.warehouse import Warehouse

CRAWL_KEY = ["source", "crawl_id"]


def check_crawl_completeness(pages: DataFrame) -> DataFrame:
    """Summarize each crawl's fetched pages and the pages missing before its end page."""
    page_no = col("page_no")
    lead_count = col("leads")
    lead_list = parse_lead_list(col("body"), "boolean")
    responses_df = allow_duplicate_json_keys(pages).withColumn(
        "leads", array_size(lead_list)
    )
    page_stats_df = responses_df.groupBy(*CRAWL_KEY, "page_no").agg(
        count("*").alias("requests"),
        max_by(lead_count, when(lead_count.isNotNull(), col("page_id"))).alias("leads"),
        F.max((col("http_status") == HTTP_NO_CONTENT).cast("int")).alias("is_end"),
    )
    is_valid_page = lead_count.isNotNull() & (page_no >= 1)
    ordered_pages = OrderedGroups.of(
        page_stats_df, CRAWL_KEY, ["page_no"], sized_like=pages
    ).running_sum(ends_so_far=col("is_end"), read_so_far=is_valid_page.cast("int"))
    crawls_df = ordered_pages.rows.groupBy(*CRAWL_KEY).agg(
        F.sum("requests").alias("requests"),
        count(lead_count).alias("good_pages"),
        F.sum(lead_count).alias("leads"),
        F.min(when(col("is_end") == 1, page_no)).alias("end_page"),
        F.max(page_no).alias("last_page"),
        count_if(is_valid_page & (col("ends_so_far") == 0)).alias("read_in_range"),
        count_if(is_valid_page & (col("read_so_far") == page_no)).alias(
            "read_without_gap"
        ),
    )
    expected_count = coalesce(col("end_page").cast("bigint") - 1, "last_page")
    missing_count = greatest(expected_count, lit(0)) - col("read_in_range")
    return crawls_df.select(
        *CRAWL_KEY,
        "requests",
        "good_pages",
        or_zero("leads"),
        "end_page",
        missing_count.alias("missing_pages"),
        when(missing_count > 0, col("read_without_gap") + 1)
        .cast("int")
        .alias("first_missing"),
        (col("end_page").isNotNull() & (missing_count == 0)).alias("complete"),
    )


def pages_to_fetch(pages: DataFrame, crawls_df: DataFrame) -> DataFrame:
    """Return the missing page ranges of incomplete crawls. A null `last_page` means open-ended."""
    incomplete_df = crawls_df.where(~col("complete")).select(*CRAWL_KEY, "end_page")
    page_no = col("page_no").cast("long")
    last_page = col("last_page")
    is_valid_page = parse_lead_list(col("body"), "boolean").isNotNull() & (page_no > 0)
    valid_df = (
        allow_duplicate_json_keys(pages)
        .join(broadcast_if_small(incomplete_df), CRAWL_KEY)
        .where(is_valid_page)
    )
    page_numbers_df = incomplete_df.withColumn("page_no", lit(0))
    page_numbers_df = page_numbers_df.union(
        valid_df.select(*page_numbers_df.columns)
    ).distinct()
    ordered_pages = OrderedGroups.of(
        page_numbers_df, CRAWL_KEY, ["page_no"], sized_like=pages
    ).lead(next=page_no)
    gaps_df = ordered_pages.rows.select(
        *CRAWL_KEY,
        (page_no + 1).alias("first_page"),
        (least("next", "end_page") - 1).alias("last_page"),
    )
    return gaps_df.where(last_page.isNull() | (last_page >= col("first_page")))


def require_complete_crawls(pages: DataFrame) -> None:
    """Raise `ValueError` if any crawl has missing pages or ended early."""
    if (
        incomplete_count := check_crawl_completeness(pages)
        .where(~col("complete"))
        .count()
    ):
        raise ValueError(
            f"{incomplete_count} crawls are incomplete; see crawl_completeness"
        )


def lead_pages_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the leads in raw pages as typed rows, quarantine parse errors, and return the leads."""
    warehouse = Warehouse(spark, warehouse_dir)
    parsed_df = materialize(
        parse_pages(
            repartition_if_small(read_table(spark, data_dir, "lead_pages"), "page_id")
        )
    )
    leads_df, _ = run_in_parallel(
        spark,
        lambda: warehouse.table("page_leads").replace(extract_page_leads(parsed_df)),
        lambda: warehouse.quarantine("pages").replace(extract_page_problems(parsed_df)),
    )
    return leads_df.select(
        "page_id",
        "pos",
        "source",
        "id",
        "name",
        "price",
        "responsible_user_id",
        "created_at",
        "updated_at",
        "closed_at",
        "pipeline_id",
        "status_id",
        concat_tag_names(col("tags")).alias("tags"),
        concat_link_ids(col("contacts")).alias("contact_ids"),
        concat_link_ids(col("companies")).alias("company_ids"),
        coalesce(array_size("custom_fields_values"), lit(0)).alias("field_count"),
    )


def page_error_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report pages and leads that did not fully parse. The quarantine table keeps the raw text."""
    parsed_df = parse_pages(
        repartition_if_small(read_table(spark, data_dir, "lead_pages"), "page_id")
    )
    quarantine_table = Warehouse(spark, warehouse_dir).quarantine("pages")
    return quarantine_table.replace(extract_page_problems(parsed_df)).drop("raw")


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crawls that have missing pages or ended early, before partial data is published."""
    return check_crawl_completeness(read_table(spark, data_dir, "lead_pages"))
