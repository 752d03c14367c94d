"""Read landed tables as streams, and run a streaming query until all available data is processed.

None of these streams use a watermark, because documents can arrive months late and must still be
processed.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill.folders import Folder, is_local_mode, get_shared_folder
from leadmill.runtime import default_settings, materialize, get_task_count
from leadmill.sources.landed import read_table, table_path
from leadmill.sources.tables import MAX_ROWS_PER_FILE
from leadmill.sources.warehouse import Warehouse

# Target number of micro-batches for processing a backlog, subject to a cap on files per batch.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000

_REPLAY_FILES = 12

# Without a watermark, state grows with the number of leads, so keep it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class MicroBatch(NamedTuple):
    """The output of one micro-batch. Its rows are stored in `workspace` until the batch ends."""

    number: int
    rows: DataFrame
    workspace: Folder

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the batch."""
        return materialize(df, self.workspace)


class StreamJob:
    """A named streaming job that is checkpointed in a warehouse.

    Rerunning it against the same warehouse processes only newly arrived data. Spark retries an
    incomplete batch with the same batch id and starting state. Applying a batch is idempotent, so
    an interruption at any point neither loses nor duplicates rows.
    """

    def __init__(
        self, spark: SparkSession, name: str, data_dir: str, warehouse_dir: str | None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = Warehouse(spark, warehouse_dir)
        self._home = self.warehouse.folder / "streams" / name

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a landed table (all by default) as a file stream.

        A single-file table has no folder to monitor, so its rows are copied to a replay folder.
        Each later run appends the rows that have since been added to the file.
        """
        df = read_table(self.spark, self.data_dir, table).select(*columns or "*")
        path = table_path(self.data_dir, table)
        files = df.inputFiles()
        replay_dir = self._home / "replay"
        if replay_dir.has(table) or (
            len(files) == 1 and files[0].endswith(f"/{table}.parquet")
        ):
            path = (replay_dir / table).path
            files = _append_missing_rows(replay_dir / table, df).inputFiles()
        files_per_batch = min(
            max(ceil(len(files) / CATCH_UP_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        reader = self.spark.readStream.schema(df.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def catch_up(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], object],
        mode: str = "update",
    ) -> None:
        """Process all available data, calling `process_batch` on each micro-batch."""

        def materialize_and_process(df: DataFrame, batch_id: int) -> None:
            # Materialize so that stateful operators run once and later reads use adaptive execution.
            with get_shared_folder(self.spark).workspace("batch") as workspace:
                path = (workspace / "rows").path
                df.write.parquet(path)
                process_batch(
                    MicroBatch(
                        batch_id,
                        self.spark.read.schema(df.schema).parquet(path),
                        workspace,
                    )
                )

        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(materialize_and_process)
            .option("checkpointLocation", (self._home / "progress").path)
            .trigger(availableNow=True)
        )
        settings = dict(_STATE_SETTINGS)
        if is_local_mode(self.spark):
            # Streaming queries never coalesce small shuffle partitions, and each of the default 200
            # would open its own state store.
            settings["spark.sql.shuffle.partitions"] = get_task_count(self.spark)
        with default_settings(self.spark, settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _append_missing_rows(target_dir: Folder, df: DataFrame) -> DataFrame:
    """Idempotently append the rows missing from `target_dir`, split across several files."""
    reader = target_dir.spark.read.schema(df.schema)
    if target_dir.names():
        df = df.exceptAll(reader.parquet(target_dir.path))
    if (row_count := df.count()) or not target_dir.names():
        rows_per_file = min(ceil(row_count / _REPLAY_FILES), MAX_ROWS_PER_FILE)
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            target_dir.path
        )
    return reader.parquet(target_dir.path)
