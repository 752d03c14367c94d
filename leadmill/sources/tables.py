"""Parquet tables with atomic commits.

Each write goes to a new folder. A small numbered commit file then lists the folders that make up
the table. A job that fails before committing leaves the table unchanged, readers never see partial
writes, and nothing is overwritten or deleted. Each table supports a single writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.types import StructField, StructType

from leadmill.folders import Folder
from leadmill.functions.literals import quoted

MAX_ROWS_PER_FILE = 5_000_000
# Partition column name reserved by `draft_apart`.
SET_ASIDE_DIR = "_set_aside"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its folders by part name, its schema and the writer's metadata (`note`)."""

    number: int
    parts: dict[str, str]
    schema: dict[str, Any]
    note: dict[str, Any]


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written to the folder `part` but not yet committed."""

    part: str
    rows: DataFrame


class Table:
    """A table that is fully overwritten on each write, including its schema."""

    def __init__(self, folder: Folder, max_rows_per_file: int = MAX_ROWS_PER_FILE):
        self.folder = folder
        self.max_rows_per_file = max_rows_per_file
        self.spark = folder.spark
        self._commits = folder / "_commits"

    def exists(self) -> bool:
        return self._commits.has(_commit_file_name(1))

    def current(self) -> Commit | None:
        """Find the latest commit by binary search, relying on contiguous commit numbers."""
        low, high = 0, 1
        while self._commits.has(_commit_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commits.has(_commit_file_name(mid)):
                low = mid
            else:
                high = mid
        return self._commit_numbered(low)

    def note(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if the table does not exist."""
        commit = self.current()
        return commit.note if commit else {}

    def paths(self) -> list[str]:
        """Return the data folder paths of the latest commit."""
        return self._paths(self._required().parts)

    def schema(self) -> StructType:
        return StructType.fromJson(self._required().schema)

    def read(self) -> DataFrame:
        return self._rows_of(self._required())

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        `check` validates the staged rows before the commit, and can raise to abort it.
        """
        staged = self.draft(df)
        if check:
            check(staged.rows)
        return self.publish(staged, note)

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage `df` so that it can be reused and validated before it is published."""
        folder_name = self._write_folder(df)
        return StagedWrite(
            folder_name, self._scan([(self.folder / folder_name).path], df.schema)
        )

    def draft_apart(
        self,
        df: DataFrame,
        columns: Sequence[str],
        exclude_condition: Column | None = None,
    ) -> tuple[StagedWrite, DataFrame]:
        """Write `df` in one pass, staging only `columns` of rows not matching `exclude_condition`.

        Returns the staged write and a DataFrame of all written rows with all their columns.
        """
        relative_path = new_folder_name()
        output_folder = self.folder / relative_path
        included_partition = f"{SET_ASIDE_DIR}=false"
        if exclude_condition is None:
            self._write(df, output_folder.path)
        else:
            flagged_df = df.withColumn(SET_ASIDE_DIR, exclude_condition)
            self._writer(flagged_df).partitionBy(SET_ASIDE_DIR).parquet(
                output_folder.path
            )
            relative_path = (
                f"{relative_path}/{included_partition}"
                if output_folder.has(included_partition)
                else self._write_folder(df.limit(0))
            )
        schema = df.select(*map(quoted, columns)).schema
        staged = StagedWrite(
            relative_path, self._scan([(self.folder / relative_path).path], schema)
        )
        return staged, self._scan([output_folder.path], df.schema)

    def publish(
        self, staged: StagedWrite, note: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Commit a staged write as the table's entire contents and return its rows."""
        self._commit(self.current(), {"all": staged.part}, staged.rows.schema, note)
        return staged.rows

    def superseded(self) -> list[str]:
        """Return the data folders that a retention job can safely delete between writes.

        The previous commit's folders are retained for in-flight readers and batch replays.
        """
        latest_commit = self.current()
        retained_commits = filter(
            None,
            [
                latest_commit,
                latest_commit and self._commit_numbered(latest_commit.number - 1),
            ],
        )
        referenced_folders = {
            part.partition("/")[0]
            for commit in retained_commits
            for part in commit.parts.values()
        }
        unreferenced_folders = (
            name for name in self.folder.names() if name not in referenced_folders
        )
        return [
            (self.folder / name).path
            for name in unreferenced_folders
            if name.startswith("data-")
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        self._writer(df).parquet(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("maxRecordsPerFile", self.max_rows_per_file)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_folder(self, df: DataFrame) -> str:
        folder_name = new_folder_name()
        self._write(df, (self.folder / folder_name).path)
        return folder_name

    def _paths(self, parts: Mapping[str, str]) -> list[str]:
        return [(self.folder / part).path for part in parts.values()]

    def _rows_of(self, commit: Commit) -> DataFrame:
        return self._scan(self._paths(commit.parts), StructType.fromJson(commit.schema))

    def _required(self) -> Commit:
        commit = self.current()
        if commit is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return commit

    def _commit_numbered(self, commit_number: int) -> Commit | None:
        return (
            Commit(**self._commits.read_json(_commit_file_name(commit_number)))
            if commit_number
            else None
        )

    def _commit(
        self,
        previous_commit: Commit | None,
        parts: Mapping[str, str],
        schema: StructType,
        note: Mapping[str, Any] | None = None,
    ) -> Commit:
        commit_number = previous_commit.number + 1 if previous_commit else 1
        commit = Commit(
            commit_number, dict(parts), schema.jsonValue(), dict(note or {})
        )
        self._commits.create_json(_commit_file_name(commit_number), asdict(commit))
        return commit


class TableGroup:
    """Named tables replaced atomically in one commit, so readers never see a mix of two loads."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self._table = Table(folder)

    def exists(self) -> bool:
        return self._table.exists()

    def current(self) -> Commit | None:
        return self._table.current()

    def superseded(self) -> list[str]:
        return self._table.superseded()

    def read(self) -> dict[str, DataFrame]:
        """Read all tables from the same commit, keyed by name."""
        commit = self._table._required()
        schemas = StructType.fromJson(commit.schema)
        parts = commit.parts.items()
        return {name: self._scan(part, schemas[name].dataType) for name, part in parts}

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage one table's rows so that they can be reused and validated before publishing."""
        return self._table.draft(df)

    def publish(
        self,
        staged_writes: Mapping[str, StagedWrite],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        parts = {name: staged.part for name, staged in staged_writes.items()}
        schemas = [
            StructField(name, staged.rows.schema)
            for name, staged in staged_writes.items()
        ]
        self._table._commit(self.current(), parts, StructType(schemas), note)

    def _scan(self, part: str, schema: StructType) -> DataFrame:
        return self._table._scan([(self._table.folder / part).path], schema)


def new_folder_name() -> str:
    return f"data-{uuid4().hex}"


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:012d}.json"
