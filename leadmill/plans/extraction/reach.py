"""Audit which fetched contacts and companies an export uses, to find fetches a crawl could skip."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from leadmill.operators.union import union_all
from leadmill.plans.extraction.documents import current_parties, is_exported
from leadmill.plans.extraction.lookups import Lookups
from leadmill.plans.extraction.parties import reached_parties
from leadmill.runtime import map_in_parallel, materialize, repartition_if_small
from leadmill.settings import REPORT_DAY, get_export_cutoff
from leadmill.sources.landed import read_table
from leadmill.sources.pages import extract_page_leads, parse_pages


def audit_party_reachability(lookups: Lookups, leads: DataFrame) -> DataFrame:
    """Count `fetches` and distinct `parties` for each `source` and `entity` with any fetches.

    A party is `reached` if one of `leads` references it. A company is also reached if the latest
    fetch of a reached contact references it. `unneeded_fetches` is the total minus one fetch per
    reached party. Only ids and links are read, and parties referenced by many leads are
    deduplicated before any join.
    """
    projections = [
        leads.select("source", "contacts", "companies"),
        current_parties(lookups.contacts, "companies", count_as="fetches"),
        current_parties(lookups.companies, count_as="fetches"),
    ]
    links, contacts, companies = map_in_parallel(
        leads.sparkSession, materialize, projections
    )
    fetched = replace(lookups, contacts=contacts, companies=companies)
    flagged = union_all(
        parties.select(
            "source",
            lit(entity).alias("entity"),
            "fetches",
            lit(is_reached).alias("reached"),
        )
        for is_reached, tables in (
            (False, fetched),
            (True, reached_parties(fetched, links)),
        )
        for entity, parties in (
            ("contact", tables.contacts),
            ("company", tables.companies),
        )
    )
    reached = col("reached")
    counts = flagged.groupBy("source", "entity").agg(
        F.sum(when(~reached, col("fetches"))).alias("fetches"),
        count_if(~reached).alias("parties"),
        count_if(reached).alias("reached"),
    )
    return counts.withColumn("unneeded_fetches", col("fetches") - reached)


def export_party_reach(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count the contacts and companies referenced by a day's export, and the unneeded fetches."""
    pages = repartition_if_small(read_table(spark, data_dir, "lead_pages"), "page_id")
    leads = extract_page_leads(parse_pages(pages)).where(
        is_exported(get_export_cutoff(day))
    )
    return audit_party_reachability(Lookups.read(spark, data_dir), leads)
