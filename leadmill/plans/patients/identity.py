"""Identity resolution: cluster contacts into patients, and group related parties."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lower,
    row_number,
    size,
    struct,
    transform,
    trim,
    when,
)

from leadmill.functions.json_values import unquote_json
from leadmill.functions.literals import or_zero
from leadmill.functions.money import total
from leadmill.operators.components import assign_components
from leadmill.operators.skew import find_hot_keys, skew_join
from leadmill.plans.extraction.documents import get_current_leads, current_parties
from leadmill.plans.leads import compute_lead_totals, read_wide_leads
from leadmill.plans.patients.contacts import contact_values, phone_of
from leadmill.settings import ENTITY_KEY
from leadmill.sources.landed import read_table, read_tables
from leadmill.sources.warehouse import Warehouse

# A phone or email shared by more contacts than this is a placeholder and is not used for matching.
MAX_KEY_HOLDERS = 20

CLUSTER_KEY = ["cluster_source", "cluster_id"]


def extract_match_keys(contacts: DataFrame) -> DataFrame:
    """Return one row per contact and phone or email `key`, excluding placeholder values.

    `first` is the lowest node ID among the contacts that share the key.
    """

    def normalize_email(json: Column) -> Column:
        text = unquote_json(json)
        return when(json.startswith('"') & text.contains("@"), lower(trim(text)))

    phones = transform(contact_values("PHONE"), phone_of)
    keys = array_union(phones, transform(contact_values("EMAIL"), normalize_email))
    key_window = Window.partitionBy("key")
    # One row over the limit is enough to detect a placeholder. Spark applies this rank filter in
    # each task before the shuffle, so a placeholder phone on most contacts does not cause skew.
    return (
        current_parties(contacts, array_compact(keys).alias("keys"))
        .select(*ENTITY_KEY, _contact_node_id(), explode("keys").alias("key"))
        .withColumn("holder_no", row_number().over(key_window.orderBy("node")))
        .where(col("holder_no") <= MAX_KEY_HOLDERS + 1)
        .withColumns(
            {
                "first": F.min("node").over(key_window),
                "holders": count("*").over(key_window),
            }
        )
        .where(col("holders") <= MAX_KEY_HOLDERS)
    )


def build_shared_key_edges(contacts: DataFrame) -> DataFrame:
    """Build edges from the first contact with each match key to the others that share it."""
    return (
        extract_match_keys(contacts)
        .selectExpr("first as a", "node as b")
        .where("a != b")
    )


def cluster_contacts(contacts: DataFrame) -> DataFrame:
    """Cluster contacts into connected components linked by shared phones or emails."""
    vertices = contacts.select(*ENTITY_KEY).distinct().select("*", _contact_node_id())
    return (
        assign_components(vertices, build_shared_key_edges(contacts), ENTITY_KEY)
        .select(*ENTITY_KEY, "lowest.*", "size")
        .toDF(*ENTITY_KEY, *CLUSTER_KEY, "cluster_size")
    )


def merge_patients(
    clusters: DataFrame, contacts: DataFrame, wide_leads: DataFrame
) -> DataFrame:
    """Build one golden record per cluster with its longest name, lead count and lifetime revenue."""
    contact_totals = (
        compute_lead_totals(wide_leads, "contacts_0_id", "created_at")
        .groupBy("source", col("contacts_0_id").alias("id"))
        .agg(
            count("*").alias("leads"),
            F.min("created_at").alias("first_lead_on"),
            F.sum("revenue").alias("paid"),
        )
    )
    name = trim("name")
    name_sort_key = when(name != "", struct(-length(name), name.alias("name")))
    return (
        clusters.join(current_parties(contacts, "name"), ENTITY_KEY)
        .join(contact_totals, ENTITY_KEY, "left")
        .groupBy(*CLUSTER_KEY)
        .agg(
            count("*").alias("contacts"),
            size(collect_set("source")).alias("sources"),
            F.min(name_sort_key)["name"].alias("name"),
            F.sum(or_zero("leads")).alias("leads"),
            F.min("first_lead_on").alias("first_lead_on"),
            total("paid").alias("revenue"),
        )
    )


def cluster_parties(
    docs: DataFrame, contacts: DataFrame, companies: DataFrame
) -> DataFrame:
    """Group contacts and companies into connected components linked by shared leads or employers.

    A lead links all the parties it references, and a contact is linked to its companies. Each such
    set becomes a star graph centered on one member, which avoids an edge for every pair.
    """

    def to_node_id(entity: str, party_id: Column) -> Column:
        return concat(lit(f"{entity}:"), party_id.cast("string"), lit(":"), "source")

    def to_node_ids(entity: str, ids: Column) -> Column:
        return transform(
            coalesce(ids, array()), lambda party_id: to_node_id(entity, party_id)
        )

    def build_vertices(entity: str, parties: DataFrame) -> DataFrame:
        return parties.select(
            lit(entity).alias("entity"),
            *ENTITY_KEY,
            to_node_id(entity, col("id")).alias("node"),
        )

    def extract_links(entity: str, df: DataFrame, contact_ids: Column) -> DataFrame:
        linked_nodes = array_union(
            to_node_ids("contact", contact_ids),
            to_node_ids("company", col("companies.id")),
        )
        return df.select(
            to_node_id(entity, col("id")).alias("tie"),
            explode(when(size(linked_nodes) > 1, array_compact(linked_nodes))).alias(
                "node"
            ),
        )

    def extract_all_links(leads_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
        lead_links = extract_links("lead", leads_df, col("contacts.id"))
        return lead_links.union(extract_links("contact", contacts_df, array("id")))

    vertices = (
        build_vertices("contact", contacts)
        .union(build_vertices("company", companies))
        .distinct()
    )
    current_links = extract_all_links(
        get_current_leads(docs, "contacts", "companies"),
        current_parties(contacts, "companies"),
    )
    hot_keys = find_hot_keys(extract_all_links(docs, contacts), ["node"])
    edges = (
        skew_join(
            current_links,
            vertices,
            ["node"],
            "left_semi",
            spread_by=["tie"],
            hot=hot_keys,
        )
        .groupBy("tie")
        .agg(collect_list("node").alias("listed"))
        .select(array_min("listed").alias("a"), explode("listed").alias("b"))
        .where(col("a") != col("b"))
    )
    return (
        assign_components(vertices, edges, ["entity", "id"])
        .select("entity", *ENTITY_KEY, "lowest.*", "size")
        .toDF("entity", *ENTITY_KEY, "group_entity", "group_id", "group_size")
    )


def _contact_node_id() -> Column:
    return concat_ws(":", *ENTITY_KEY).alias("node")


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve contacts from all accounts into patients by shared phones or emails."""
    return cluster_contacts(read_table(spark, data_dir, "crm_contacts"))


def golden_patient_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one golden record per patient, along with the contact-to-patient mapping."""
    warehouse = Warehouse(spark, warehouse_dir)
    contacts = read_table(spark, data_dir, "crm_contacts")
    clusters = warehouse.table("patient_contacts").replace(cluster_contacts(contacts))
    records = merge_patients(clusters, contacts, read_wide_leads(spark, data_dir))
    return warehouse.table("patients").replace(records)


def related_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related contacts and companies, such as families and employers."""
    tables = read_tables(spark, data_dir, "lead_docs", "crm_contacts", "crm_companies")
    return cluster_parties(*tables)
