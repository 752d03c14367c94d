"""The warehouse folder where jobs store their tables."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from leadmill.folders import Folder, create_scratch_folder
from leadmill.settings import SOURCES
from leadmill.sources.csv_export import CsvTable
from leadmill.sources.partitions import DatePartitionedTable, PartitionedTable
from leadmill.sources.tables import MAX_ROWS_PER_FILE, Table, TableGroup


class Warehouse:
    """Provides access by name to the tables stored under a root folder.

    Without a path, tables are written to a scratch folder that lasts for the lifetime of the
    application, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            Folder(spark, path) if path else create_scratch_folder(spark, "warehouse")
        )

    def table(self, name: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> Table:
        return Table(self.folder / name, max_rows_per_file)

    def partitioned(self, name: str, partition_expr: Column) -> PartitionedTable:
        return PartitionedTable(self.folder / name, partition_expr)

    def dated(
        self, name: str, date_column: str, order_by: Sequence[str] = ()
    ) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / name, date_column, order_by)

    def csv(self, name: str) -> CsvTable:
        return CsvTable(self.folder / name)

    def quarantine(self, name: str) -> Table:
        """Return the table that holds a job's rejected input and the rejection reasons."""
        return self.table(f"quarantine/{name}")

    def export(self, source: str) -> CsvTable:
        return self.csv(f"exports/{source}")

    def account_leads(self, source: str) -> Table:
        return self.table(f"account_leads/{source}")

    def loaded_sources(self) -> list[str]:
        """Return the sources whose account leads table exists."""
        return [source for source in SOURCES if self.account_leads(source).exists()]

    @property
    def combined_leads(self) -> Table:
        return self.table("combined_leads")

    @property
    def facts(self) -> DatePartitionedTable:
        return self._fact_table("facts")

    @property
    def corrected_facts(self) -> DatePartitionedTable:
        return self._fact_table("corrected_facts")

    @property
    def fact_changes(self) -> PartitionedTable:
        """The change log of the corrected facts, partitioned by commit number (`revision`)."""
        return self.partitioned("fact_changes", col("revision"))

    @property
    def scorecards(self) -> DatePartitionedTable:
        return self.dated("scorecards", "report_date")

    @property
    def outbox(self) -> DatePartitionedTable:
        return self.dated("outbox", "report_date")

    @property
    def sales_mart(self) -> TableGroup:
        """The tables `payments`, `managers`, `stages` and `patients`."""
        return TableGroup(self.folder / "sales_mart")

    @property
    def retained(self) -> TableGroup:
        """`lead_docs` and `crm_contacts` without expired personal data, plus the `erased` log."""
        return TableGroup(self.folder / "retained")

    def _fact_table(self, name: str) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder / name, "fact_date", ["fact_index"], index="fact_index"
        )
