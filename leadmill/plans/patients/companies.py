"""Leads and won value attributed to each company, directly or through its employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from leadmill.functions.literals import or_zero
from leadmill.functions.money import exact_sum
from leadmill.operators.skew import skew_join
from leadmill.plans.extraction.documents import get_current_leads, current_parties
from leadmill.plans.extraction.parties import PARTY_KEY, hot_parties, listed_ids
from leadmill.settings import ENTITY_KEY, WON_STATUS_ID
from leadmill.sources.landed import read_tables

_COMPANY_KEY = ["source", "company_id"]


def build_portfolio(
    docs: DataFrame, contacts: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate leads and won value per company. A lead with several links to it counts once."""
    won_price = when(col("status_id") == WON_STATUS_ID, or_zero("price")).alias(
        "won_price"
    )
    leads = get_current_leads(docs, won_price, "contacts", "companies")
    lead_columns = [*ENTITY_KEY, "won_price"]
    employers = current_parties(contacts, "companies").select(
        "source", col("id").alias("party_id"), listed_ids("companies", "company_id")
    )
    direct_links = leads.select(
        *lead_columns,
        listed_ids("companies", "company_id"),
        lit(True).alias("is_direct")
    )
    indirect_links = skew_join(
        leads.select(*lead_columns, listed_ids("contacts")),
        employers,
        PARTY_KEY,
        spread_by=["id"],
        hot=hot_parties(docs, "contacts"),
    ).select(*lead_columns, "company_id", lit(False).alias("is_direct"))

    totals = (
        direct_links.unionByName(indirect_links)
        .groupBy(*lead_columns, "company_id")
        .agg(F.max("is_direct").alias("is_direct"))
        .groupBy(*_COMPANY_KEY)
        .agg(
            count("*").alias("leads"),
            count_if("is_direct").alias("direct_leads"),
            count("won_price").alias("won_leads"),
            exact_sum(col("won_price")).alias("won_price"),
        )
    )
    metrics = map(or_zero, ["leads", "direct_leads", "won_leads", "won_price"])
    current_companies = current_parties(companies, "name").withColumnRenamed(
        "id", "company_id"
    )
    return current_companies.join(totals, _COMPANY_KEY, "left").select(
        *_COMPANY_KEY, "name", *metrics
    )


def company_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's leads and won value, linked directly or through its employees."""
    tables = read_tables(spark, data_dir, "lead_docs", "crm_contacts", "crm_companies")
    return build_portfolio(*tables)
