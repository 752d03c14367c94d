"""Job runtime helpers for truncating lineage, sizing partitions and running concurrent writes."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from math import ceil, inf
from threading import Lock
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.folders import Folder, get_shared_folder

MAX_BROADCAST_BYTES = 8 << 20

# Spark's minimum file split size. CPU-bound work benefits from much smaller partitions.
_SPLIT_BYTES = 4 << 20
_CPU_BOUND_TASK_BYTES = 160 << 10
# Inputs with more files than this are assumed to be large and are not measured.
_MAX_MEASURED_FILES = 64

_SETTINGS_LOCK = Lock()
# Per-session reference counts of the active `default_settings` blocks using each setting.
_SETTING_BLOCKS: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()


def materialize(rows: DataFrame, workspace: Folder | None = None) -> DataFrame:
    """Write `rows` to the shared folder, or to a `workspace` in it, and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and Spark has accurate size statistics when deciding whether to broadcast.
    """
    folder = workspace or get_shared_folder(rows.sparkSession)
    path = (folder.temporary_child("step") / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it. It
    cannot inline a generator's output, so the explode acts as an optimization barrier.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings, skipping any that the user has already set.

    Blocks may overlap, including across threads. A setting is unset when the last block using it
    exits.
    """
    with _SETTINGS_LOCK:
        ref_counts = _SETTING_BLOCKS.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, str(settings[key]))
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone a session and apply `settings` to it, without affecting queries in the original."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        cloned.conf.set(key, str(value))
    return cloned


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 1), spark.sparkContext.defaultParallelism)


def estimate_input_bytes(rows: DataFrame) -> float:
    """Return the total size of the input files, or infinity if there are none or too many."""
    files = rows.inputFiles()
    if not 0 < len(files) <= _MAX_MEASURED_FILES:
        return inf
    path_parts = (unquote(file).rpartition("/") for file in files)
    return sum(
        Folder(rows.sparkSession, folder).size_of(name)
        for folder, _, name in path_parts
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input that is large enough for Spark to give each core a split is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if not _CPU_BOUND_TASK_BYTES < input_bytes < num_cores * _SPLIT_BYTES:
        return df
    return df.repartition(
        min(num_cores, ceil(input_bytes / _CPU_BOUND_TASK_BYTES)), key
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup if the files it is filtered or aggregated from are small.

    Otherwise the join is left to Spark, which shuffles it and splits skewed partitions itself.
    """
    return (
        broadcast(rows) if estimate_input_bytes(rows) <= MAX_BROADCAST_BYTES else rows
    )


def create_metadata_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as column names, with known size statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply `action` to each of a few items, such as accounts, using `run_in_parallel`."""
    return run_in_parallel(spark, *[partial(action, item) for item in items])
