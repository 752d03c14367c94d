"""Extraction job that converts raw lead pages into one flat CSV export per account."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size

from leadmill.folders import Folder, get_shared_folder
from leadmill.functions.dates import normalize_date_text
from leadmill.functions.literals import nested_literal
from leadmill.operators.union import union_all
from leadmill.plans.extraction.catalog import Catalog
from leadmill.plans.extraction.crawls import require_complete_crawls
from leadmill.plans.extraction.documents import is_exported
from leadmill.plans.extraction.flatten import enrich_parties, flatten, nest_leads
from leadmill.plans.extraction.lookups import Lookups
from leadmill.plans.extraction.parties import lead_slots, reached_parties
from leadmill.runtime import (
    map_in_parallel,
    run_in_parallel,
    materialize,
    repartition_if_small,
)
from leadmill.settings import REPORT_DAY, SOURCES, get_account, get_export_cutoff
from leadmill.sources.csv_export import read_cells, read_header
from leadmill.sources.landed import read_table
from leadmill.sources.pages import (
    is_valid_response,
    extract_page_leads,
    extract_page_problems,
    parse_pages,
)
from leadmill.sources.warehouse import Warehouse

# A lead may be delivered more than once; each delivery is exported as a separate record.
_DELIVERY_KEY = ["source", "page_id", "pos"]


class ExportWriter:
    """Enrich lead documents and write them as exports, staging intermediate data in `workspace`."""

    def __init__(
        self,
        data_dir: str,
        warehouse: Warehouse,
        sources: Sequence[str],
        workspace: Folder,
    ):
        spark = warehouse.spark
        self.warehouse = warehouse
        self.workspace = workspace
        self.lookups = Lookups.read(spark, data_dir).where(col("source").isin(*sources))
        self.catalog = Catalog.load(read_table(spark, data_dir, "field_catalog"))

    def write(
        self, leads_df: DataFrame, keys: Sequence[str], metadata: Mapping[str, dict]
    ) -> None:
        """Overwrite the export of each source in `metadata` with one record per input lead."""
        spark = self.warehouse.spark

        def enrich() -> DataFrame:
            linked_lookups = reached_parties(self.lookups, leads_df)
            parties_df = enrich_parties(
                linked_lookups, self.catalog, normalize_date_text
            )
            slots_df = lead_slots(
                leads_df, keys, materialize(parties_df, self.workspace)
            )
            nested_df = nest_leads(
                leads_df,
                keys,
                slots_df,
                self.lookups,
                self.catalog,
                normalize_date_text,
            )
            return materialize(nested_df, self.workspace)

        nested_df, input_count = run_in_parallel(spark, enrich, leads_df.count)
        if (enriched_count := nested_df.count()) != input_count:
            raise ValueError(
                f"enrichment turned {input_count} leads into {enriched_count}"
            )

        def overwrite_export(source: str) -> None:
            flat_df = flatten(nested_df, self.catalog, source)
            self.warehouse.export(source).replace(flat_df, note=metadata[source])

        map_in_parallel(spark, overwrite_export, metadata)


def export_accounts(
    data_dir: str, warehouse: Warehouse, sources: Sequence[str], cutoff: int
) -> None:
    """Write the export of each source as of `cutoff` (epoch seconds), reading the input once.

    Malformed pages and errors from partially parsed leads go to the account's quarantine table.
    The previous export stays current until the new one is complete. If every request for a source
    failed, this raises instead of overwriting a valid export with an empty one.
    """
    export_filter = is_exported(cutoff, [get_account(source) for source in sources])
    spark = warehouse.spark
    pages_df = read_table(spark, data_dir, "lead_pages").where(
        col("source").isin(*sources)
    )
    parsed_df = parse_pages(repartition_if_small(pages_df, "page_id"))
    # Also keep the first row of each page, to record that the request got a response.
    filtered_df = parsed_df.where(
        export_filter | (size("problems") > 0) | (col("pos") <= 0)
    )

    def quarantine_errors(source: str) -> None:
        errors_df = extract_page_problems(staged_df.where(col("source") == source))
        warehouse.quarantine(f"export_pages/{source}").replace(errors_df)

    def write_exports() -> None:
        valid_sources_df = (
            staged_df.where(is_valid_response()).select("source").distinct()
        )
        valid_sources = {row.source for row in valid_sources_df.collect()}
        for source in set(sources) - valid_sources:
            if warehouse.export(source).note().get("answered"):
                raise ValueError(
                    f"no page of {source} could be read; its old export stays"
                )
        metadata = {
            source: {"cutoff": cutoff, "answered": source in valid_sources}
            for source in sources
        }
        writer.write(
            extract_page_leads(staged_df).where(export_filter), _DELIVERY_KEY, metadata
        )

    with get_shared_folder(spark).workspace("export") as workspace:
        staged_df, writer = run_in_parallel(
            spark,
            partial(materialize, filtered_df, workspace),
            partial(ExportWriter, data_dir, warehouse, sources, workspace),
        )
        run_in_parallel(
            spark,
            write_exports,
            *[partial(quarantine_errors, source) for source in sources],
        )


def export_cells(warehouse: Warehouse, source: str) -> DataFrame:
    """Read an account's current export, unpivoted to one row per record and non-empty cell."""
    (path,) = warehouse.export(source).paths()
    header = read_header(warehouse.spark, path)
    columns_sql = ", ".join(f"c{i}" for i in range(len(header)))
    return (
        read_cells(warehouse.spark, path, header)
        .selectExpr(
            f"cast(c{header.index('id')} as bigint) as lead_id",
            f"posexplode(array({columns_sql})) as (place, cell)",
        )
        .where(col("cell") != "")
        .select(
            lit(source).alias("source"),
            "lead_id",
            get(nested_literal(header, "array<string>"), "place").alias("column_name"),
            "cell",
        )
    )


def lead_export_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sources: Sequence[str] = SOURCES,
    day: date = REPORT_DAY,
    cutoff: int | None = None,
    only_if_complete: bool = False,
) -> DataFrame:
    """Export the accounts' leads as flat CSV files, and return the cells that were written.

    The cutoff defaults to the start of the day's export. An unknown source raises an error. With
    `only_if_complete`, an incomplete crawl fails the job and leaves existing exports unchanged.
    """
    if only_if_complete:
        pages_df = read_table(spark, data_dir, "lead_pages")
        require_complete_crawls(pages_df.where(col("source").isin(*sources)))
    warehouse = Warehouse(spark, warehouse_dir)
    export_accounts(
        data_dir,
        warehouse,
        sources,
        get_export_cutoff(day) if cutoff is None else cutoff,
    )
    return union_all(map_in_parallel(spark, partial(export_cells, warehouse), sources))
