"""Publish tables to a SQL database over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from leadmill.folders import Folder, is_local_mode

# Session configs with this prefix are passed to Spark as JDBC options: url, user, password, ...
SETTINGS_PREFIX = "spark.leadmill.jdbc."

_WRITE_DEFAULTS = {"numPartitions": "16", "batchsize": "5000"}
_STAGING_ATTEMPTS = 3
# Some databases reject longer IN lists in a single statement.
_MAX_LISTED = 500


@dataclass(frozen=True)
class Database:
    """A database that executors write to directly, over at most `numPartitions` connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession, derby_folder: Folder) -> "Database":
        """Create a `Database` from the session's JDBC configuration.

        A local session with no URL falls back to an embedded Derby database in `derby_folder`, for
        trial runs. Derby runs in-process: it opens no port and is not externally accessible.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {SETTINGS_PREFIX}url to the database to publish to"
                )
            options["url"] = _embedded_derby_url(derby_folder)
        return cls(spark, options)

    @property
    def fingerprint(self) -> str:
        """A hash that identifies the database without storing its URL, which may hold a password."""
        return sha256(self.options["url"].encode()).hexdigest()[:8]

    def read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self.options, dbtable=table).load()
        )

    def count(self, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        return self.read(f"(select count(*) as n from {table}) counted").first()[0]

    def has_table(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            with closing(metadata.getTables(catalog, schema, name, None)) as result_set:
                return result_set.next()

    def stage(self, df: DataFrame, table: str) -> int:
        """Load `df` into a staging table, leaving `table` unchanged, and return the row count.

        A task retried after an executor loss may insert duplicate rows. This is detected as a row
        count mismatch, and the load is retried.
        """
        options = {**_WRITE_DEFAULTS, **self.options, "dbtable": _staged(table)}
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            df.write.format("jdbc").options(**options).mode("overwrite").save()
            if (actual_count := self.count(_staged(table))) == expected_count:
                return expected_count
        raise ValueError(
            f"{table} was staged with {actual_count} rows instead of {expected_count}"
        )

    def swap_in(self, conditions_by_table: Mapping[str, Sequence[str] | None]) -> None:
        """Move staged rows into their target tables, in one transaction where supported.

        Each table maps to SQL conditions selecting the rows to replace, or to None to replace the
        entire table, including its schema.
        """
        statements = []
        for table, conditions in conditions_by_table.items():
            if conditions:
                statements += [
                    *[
                        f"delete from {table} where {condition}"
                        for condition in conditions
                    ],
                    f"insert into {table} select * from {_staged(table)}",
                    f"drop table {_staged(table)}",
                ]
            else:
                statements += [f"drop table {table}"] if self.has_table(table) else []
                statements.append(
                    _rename_table_sql(self.options["url"], _staged(table), table)
                )
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for statement in statements:
                jdbc_statement.executeUpdate(statement)

    def among(self, column: str, days: Sequence[str]) -> list[str]:
        """Build batched SQL IN conditions that together match the given dates."""
        batches = (
            days[start : start + _MAX_LISTED]
            for start in range(0, len(days), _MAX_LISTED)
        )
        return [
            f"{self.identifier(column)} in ({', '.join(map(repr, batch))})"
            for batch in batches
        ]

    def identifier(self, name: str) -> str:
        """Quote a column name using the same JDBC dialect that Spark used to create the table."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"]).quoteIdentifier(name)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name in self.options.keys() & {"user", "password"}:
            properties.setProperty(name, self.options[name])
        with closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            if not connection.getMetaData().supportsTransactions():
                yield connection
                return
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _embedded_derby_url(folder: Folder) -> str:
    # Discard Derby's log, which would otherwise be written to the working directory.
    system = folder.spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    location = urlparse(folder.path)
    storage = "directory" if location.scheme in ("", "file") else "memory"
    return f"jdbc:derby:{storage}:{location.path};create=true"


def _staged(table: str) -> str:
    return f"{table}_staged"


def _rename_table_sql(url: str, old_name: str, new_name: str) -> str:
    if url.startswith(("jdbc:postgresql:", "jdbc:h2:", "jdbc:sqlite:")):
        return f"alter table {old_name} rename to {new_name}"
    return f"rename table {old_name} to {new_name}"
