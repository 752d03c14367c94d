"""Tables with one folder per partition, where a write overwrites only the affected partitions."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when
from pyspark.sql.types import StructType

from leadmill.folders import Folder
from leadmill.runtime import default_settings, clone_session, get_task_count
from leadmill.sources.tables import Table, new_folder_name

_PARTITION_COLUMN = "_part"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Every partition writes its own file, so even a few rows justify a separate task.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
# Enable aggregate pushdown so that Spark computes `max` from Parquet footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class PartitionedTable(Table):
    """A table partitioned by `partition_expr`, a numeric or date expression over its columns."""

    def __init__(
        self, folder: Folder, partition_expr: Column, sort_columns: Sequence[str] = ()
    ):
        super().__init__(folder)
        self.order = sort_columns
        self._part_name = coalesce(partition_expr.cast("string"), lit("none"))

    def part_names(self) -> list[str]:
        commit = self.current()
        return list(commit.parts) if commit else []

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the partition names in `df`. The result is no larger than a commit's listing."""
        return {name for (name,) in df.select(self._part_name).distinct().collect()}

    def read_parts(self, partition_names: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        commit = self._required()
        partitions = {
            name: commit.parts[name] for name in partition_names if name in commit.parts
        }
        return self._scan(self._paths(partitions), StructType.fromJson(commit.schema))

    def replace_parts(
        self,
        df: DataFrame,
        partition_names: Collection[str],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the named partitions, and any others present in `df`, with the rows of `df`."""
        self._swap(self._write_parts(df), partition_names, df.schema, note)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        # Cap listing parallelism; Spark would otherwise launch one task per folder.
        with default_settings(
            self.spark, {_LISTING_PARALLELISM_SETTING: get_task_count(self.spark)}
        ):
            return super()._scan(paths, schema)

    def _write_parts(self, df: DataFrame) -> dict[str, str]:
        """Write `df` in a single pass and return a mapping of partition name to folder.

        Tasks are sized by shuffle bytes, so a large partition is split across several tasks and a
        small one produces a single file.
        """
        folder_name = new_folder_name()
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._part_name).hint(
            "rebalance", _PARTITION_COLUMN
        )
        writer = self._writer(
            rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *self.order)
        )
        with default_settings(df.sparkSession, _SMALL_TASK_SETTINGS):
            writer.partitionBy(_PARTITION_COLUMN).parquet(
                (self.folder / folder_name).path
            )
        partition_dirs = (
            child for child in (self.folder / folder_name).names() if "=" in child
        )
        return {
            child.partition("=")[2]: f"{folder_name}/{child}"
            for child in partition_dirs
        }

    def _swap(
        self,
        new_partitions: Mapping[str, str],
        removed_partitions: Collection[str],
        schema: StructType,
        note: Mapping[str, Any] | None,
    ) -> None:
        previous_commit = self.current()
        partitions = _merge_metadata(
            previous_commit.parts if previous_commit else {},
            new_partitions,
            removed_partitions,
        )
        self._commit(previous_commit, partitions, schema, note)


class DatePartitionedTable(PartitionedTable):
    """A table with one partition for each value of a date column.

    Commits can store per-date metadata. If an `index` column is given, its maximum for each date
    is stored under `peaks`.
    """

    def __init__(
        self,
        folder: Folder,
        date_column: str,
        sort_columns: Sequence[str] = (),
        index: str | None = None,
    ):
        super().__init__(folder, col(date_column), sort_columns)
        self.date_column = date_column
        self.index = index

    def days(self, start_date: date = date.min, end_date: date = date.max) -> set[str]:
        """Return the stored dates from `start_date` to `end_date` inclusive, as strings."""
        return {
            day
            for day in self.part_names()
            if _is_in_date_range(day, start_date, end_date)
        }

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        return self.read_parts(sorted(self.days(start_date, end_date)))

    def read_outside(self, start_date: date, end_date: date) -> DataFrame:
        return self.read_parts(sorted(self.days() - self.days(start_date, end_date)))

    def highest_index_outside(self, start_date: date, end_date: date) -> int:
        return self.highest_index_without(self.days(start_date, end_date))

    def highest_index_without(self, excluded_days: Collection[str]) -> int:
        """Return the maximum `index` on all other dates, or 0, from metadata without a row scan."""
        return max(
            _merge_metadata(self._noted_peaks(), {}, excluded_days).values(), default=0
        )

    def replace_day(self, df: DataFrame, day: date) -> DataFrame:
        """Overwrite one date partition with `df`, which may be empty, without a shuffle."""
        staged = self.draft(self._guarded(df, day, day))
        self._replace({day.isoformat(): staged.part}, (), df.schema, {})
        return staged.rows

    def replace_dates(
        self, df: DataFrame, start_date: date = date.min, end_date: date = date.max
    ) -> None:
        """Overwrite an inclusive date range with `df`, clearing dates in it that have no rows."""
        self.replace_days(
            self._guarded(df, start_date, end_date), self.days(start_date, end_date)
        )

    def replace_days(
        self, df: DataFrame, days: Collection[str], **notes: Mapping[str, Any]
    ) -> None:
        """Overwrite the given dates with `df`. Each of `notes` maps dates to commit metadata."""
        self._replace(self._write_parts(df), days, df.schema, notes)

    def _guarded(self, df: DataFrame, start_date: date, end_date: date) -> DataFrame:
        if (start_date, end_date) == (date.min, date.max):
            return df
        day = col(self.date_column)
        out_of_range_error = raise_error(
            f"{self.date_column} is outside {start_date} to {end_date}"
        )
        return df.withColumn(
            self.date_column,
            when(day.between(str(start_date), str(end_date)), day).otherwise(
                out_of_range_error
            ),
        )

    def _replace(
        self,
        new_partitions: dict[str, str],
        removed_partitions: Collection[str],
        schema: StructType,
        notes: dict,
    ) -> None:
        removed_partitions, existing_notes = {
            *removed_partitions,
            *new_partitions,
        }, self.note()
        if self.index:
            existing_notes["peaks"], notes["peaks"] = self._noted_peaks(), self._peaks(
                new_partitions
            )
        merged_notes = {
            key: _merge_metadata(
                existing_notes.get(key, {}), notes.get(key, {}), removed_partitions
            )
            for key in existing_notes.keys() | notes.keys()
        }
        self._swap(new_partitions, removed_partitions, schema, merged_notes)

    def _noted_peaks(self) -> dict[str, int]:
        commit = self.current()
        return commit.note.get("peaks") or self._peaks(commit.parts) if commit else {}

    def _peaks(self, partitions: Mapping[str, str]) -> dict[str, int]:
        """Return the maximum index for each date, read from Parquet footer statistics."""
        listing_settings = {_LISTING_PARALLELISM_SETTING: get_task_count(self.spark)}
        session = clone_session(
            self.spark, _AGGREGATE_PUSHDOWN_SETTINGS | listing_settings
        )
        max_index_by_path = {}
        for folder_name, has_partition_dirs in {
            path.partition("/")[:2] for path in partitions.values()
        }:
            partition_columns = [_PARTITION_COLUMN] if has_partition_dirs else []
            schema_ddl = ", ".join(
                [
                    f"{self.index} bigint",
                    *(f"{column} string" for column in partition_columns),
                ]
            )
            index_df = session.read.schema(schema_ddl).parquet(
                (self.folder / folder_name).path
            )
            for *day, max_index in (
                index_df.groupBy(*partition_columns).agg(F.max(self.index)).collect()
            ):
                max_index_by_path[
                    (
                        f"{folder_name}/{_PARTITION_COLUMN}={day[0]}"
                        if day
                        else folder_name
                    )
                ] = max_index
        return {
            day: max_index_by_path.get(path) or 0 for day, path in partitions.items()
        }


def _merge_metadata(
    existing: Mapping[str, Any],
    updates: Mapping[str, Any],
    removed_keys: Collection[str],
) -> dict:
    retained = {
        key: value for key, value in existing.items() if key not in removed_keys
    }
    return dict(sorted({**retained, **updates}.items()))


def _is_in_date_range(day: str, start_date: date, end_date: date) -> bool:
    is_on_or_after_start = start_date == date.min or day >= start_date.isoformat()
    return is_on_or_after_start and (
        end_date == date.max or day <= end_date.isoformat()
    )
