"""Streaming jobs that maintain lead tables: version history, latest version and first contact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    when,
)

from leadmill.functions.dates import epoch_to_local_date
from leadmill.functions.literals import or_zero
from leadmill.operators.skew import lookup_join
from leadmill.operators.union import union_all
from leadmill.plans.extraction.documents import VERSION_KEY, get_current_leads
from leadmill.plans.extraction.lookups import with_stage_name, with_user_name
from leadmill.plans.upsert import id_partition, upsert
from leadmill.runtime import run_in_parallel
from leadmill.settings import ENTITY_KEY
from leadmill.sources.landed import read_table, read_tables
from leadmill.sources.pages import (
    extract_page_leads,
    extract_page_problems,
    parse_pages,
)
from leadmill.sources.warehouse import Warehouse
from leadmill.streaming.runner import MicroBatch, StreamJob
from leadmill.streaming.state import track_latest_changes

_CONTACT_KEY = ["source", "contact_id"]


def deduplicate_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same lead version from a stream of parsed pages.

    All rows with problems are kept for quarantine. In the output, `is_lead` marks new versions.
    """
    is_valid_version = col("is_lead") & (col("id") != 0) & col("updated_at").isNotNull()
    is_missing_version = col("is_lead") & ~coalesce(is_valid_version, lit(False))
    problems = array_compact(
        array_append("problems", when(is_missing_version, "no_version"))
    )
    # A partially populated lead is emitted twice: once as a version and once as a problem.
    has_problems = size("problems") > 0
    is_lead_flags = array_compact(
        array(when(is_valid_version, True), when(has_problems, False))
    )
    is_lead = col("is_lead")
    dedup_key = when(is_lead, array("id", "updated_at")).otherwise(
        array("page_id", "pos")
    )
    return (
        parsed_df.withColumn("problems", problems)
        .withColumn("is_lead", explode(is_lead_flags))
        .withColumn("identity", dedup_key)
        .dropDuplicates(["source", "is_lead", "identity"])
        .drop("identity")
    )


class FirstContacts:
    """Maintains a table of leads joined to their first contact, updated when either side changes.

    Leads are partitioned by contact id, falling back to the lead id if they have no contact. All
    leads of an updated contact are therefore in one partition, and the state store identifies the
    previous partition of a lead whose contact changed.
    """

    def __init__(self, warehouse: Warehouse, users: DataFrame):
        self.users = users
        self.leads = warehouse.partitioned(
            "leads_with_contact", id_partition("filed_under")
        )
        self._contacts = warehouse.partitioned(
            "current_contacts", id_partition("contact_id")
        )

    @staticmethod
    def changes(docs: DataFrame, contacts_df: DataFrame) -> DataFrame:
        """Union both streams and emit the `old` and `new` state of each changed lead or contact."""
        first_contact_id = get("contacts", 0)["id"].alias("contact_id")
        leads_df = docs.select(
            lit(True).alias("is_lead"), *VERSION_KEY, "doc_id", first_contact_id
        )
        contact_versions_df = contacts_df.withColumns(
            {"is_lead": lit(False), "updated_at": lit(0)}
        )
        combined_df = union_all([leads_df, contact_versions_df])
        return track_latest_changes(
            combined_df, ["is_lead", *ENTITY_KEY], ["updated_at", "doc_id"]
        )

    def add(self, batch: MicroBatch) -> None:
        contact_updates_df = batch.rows.where("not new.is_lead").select("new.*")
        contacts_df = with_user_name(
            contact_updates_df, self.users, "responsible_user_id", "owner"
        ).selectExpr("source", "id as contact_id", "struct(id, name, owner) as contact")
        upsert(self._contacts, contacts_df, _CONTACT_KEY, batch=batch.number)

        is_new_or_relinked = "old is null or not old.contact_id <=> new.contact_id"
        link_changes_df = batch.rows.where("new.is_lead").where(is_new_or_relinked)
        link_cols = [
            *ENTITY_KEY,
            "contact_id",
            coalesce("contact_id", "id").alias("filed_under"),
        ]
        affected_df = link_changes_df.select("new.*").select(*link_cols)
        stale_links_df = (
            link_changes_df.where("old is not null").select("old.*").select(*link_cols)
        )
        if self.leads.exists():
            stored_leads_df = self.leads.read_parts(
                self._contacts.parts_of(contacts_df)
            ).drop("contact")
            joined_df = lookup_join(
                stored_leads_df, contacts_df, _CONTACT_KEY, spread_by=["id"]
            )
            still_linked_df = joined_df.where("contact is not null").join(
                affected_df, ENTITY_KEY, "left_anti"
            )
            affected_df = batch.store(
                affected_df.unionByName(still_linked_df.drop("contact"))
            )

        stored_contacts_df = self._contacts.read_parts(
            self._contacts.parts_of(affected_df)
        )
        enriched_df = batch.store(
            lookup_join(affected_df, stored_contacts_df, _CONTACT_KEY, spread_by=["id"])
        )
        upsert(
            self.leads,
            enriched_df,
            [*ENTITY_KEY, "filed_under"],
            stale_links_df,
            batch=batch.number,
        )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest lead pages as they arrive, storing each lead version exactly once."""
    job = StreamJob(spark, "page_ingest", data_dir, warehouse_dir)
    versions = job.warehouse.partitioned("page_versions", col("batch"))
    quarantine = job.warehouse.partitioned("quarantine/streamed_pages", col("batch"))

    def write_batch(batch: MicroBatch) -> None:
        problems_df = extract_page_problems(batch.rows.where(~col("is_lead")))
        for table, df in (
            (versions, extract_page_leads(batch.rows)),
            (quarantine, problems_df),
        ):
            batch_df = df.withColumn("batch", lit(batch.number))
            table.replace_parts(batch_df, [str(batch.number)], {"batch": batch.number})

    job.catch_up(
        deduplicate_deliveries(parse_pages(job.read("lead_pages"))),
        write_batch,
        mode="append",
    )
    updated_on = epoch_to_local_date(col("updated_at")).alias("updated_on")
    return versions.read().select(*VERSION_KEY, updated_on, "page_id", "status_id")


def stream_lead_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current leads. A late-arriving older version never replaces a newer one."""
    job = StreamJob(spark, "lead_state", data_dir, warehouse_dir)
    table = job.warehouse.partitioned("current_leads", id_partition())
    lead_cols = ["responsible_user_id", "pipeline_id", "status_id", "price"]
    docs = job.read("lead_docs", *VERSION_KEY, "doc_id", *lead_cols)
    leads_df = get_current_leads(docs, *lead_cols, count_as="deliveries")
    users, stages = read_tables(spark, data_dir, "crm_users", "crm_stages")

    def enrich_with_names(df: DataFrame) -> DataFrame:
        with_owner_df = with_user_name(
            df[leads_df.columns], users, "responsible_user_id", "responsible_user"
        )
        return with_stage_name(with_owner_df, stages).withColumn(
            "price", or_zero("price")
        )

    def write_batch(batch: MicroBatch) -> None:
        upsert(table, enrich_with_names(batch.rows), ENTITY_KEY, batch=batch.number)

    job.catch_up(leads_df, write_batch)
    # Look up names again on read, so that renamed users and stages also show on unchanged leads.
    return enrich_with_names(table.read()).select(
        *ENTITY_KEY,
        "doc_id",
        "updated_at",
        "status_id",
        "price",
        "responsible_user",
        "etap_sdelki",
        "deliveries",
    )


def stream_contact_enrichment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally join leads to their first contact as both streams receive updates."""
    job = StreamJob(spark, "contact_enrichment", data_dir, warehouse_dir)
    tracker = FirstContacts(job.warehouse, read_table(spark, data_dir, "crm_users"))
    docs, contacts_df = run_in_parallel(
        spark,
        lambda: job.read("lead_docs", *VERSION_KEY, "doc_id", "contacts"),
        lambda: job.read(
            "crm_contacts", *ENTITY_KEY, "doc_id", "name", "responsible_user_id"
        ),
    )
    job.catch_up(tracker.changes(docs, contacts_df), tracker.add)
    return tracker.leads.read().select(
        *ENTITY_KEY,
        coalesce("contact.id", lit(0)).alias("contacts_0_id"),
        col("contact.name").alias("contacts_0_name"),
        col("contact.owner").alias("contacts_0_responsible_user"),
    )
