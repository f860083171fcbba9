"""Spark runtime utilities: shared working storage, size checks and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, reduce
from math import ceil
from threading import Lock, Semaphore
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A table of up to this many bytes may be broadcast.
SMALL_TABLE_SETTING = "spark.deedwright.smallTableBytes"
SMALL_TABLE_BYTES = 64 * 2**20

# Job-wide limit on concurrent independent actions, such as model fits.
CONCURRENT_ACTIONS_SETTING = "spark.deedwright.concurrentActions"
CONCURRENT_ACTIONS = 12
_ACTION_SEMAPHORE: ContextVar[Semaphore | None] = ContextVar("seats", default=None)

# Fewer rows than this do not justify the overhead of a separate task.
MIN_ROWS_PER_TASK = 20_000
# An iterative fit caches its input in memory, where it is many times larger than on disk.
MAX_BYTES_PER_FIT_TASK = 128 * 2**20
_SPARSE_ROW_BYTES = 512

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="deedwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/deedwright/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, preserving partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet so that later scans can prune columns and partitions."""
    spark = rows.sparkSession
    path = new_work_dir(spark, "stash")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        max_bytes = self.rows.sparkSession.conf.get(
            SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)
        )
        return self.size <= int(max_bytes)

    def fits_one_task(self, max_rows: int) -> bool:
        return self.count <= max_rows and self.is_small


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate that estimates the rows' size in a hash table or sort buffer."""
    terms = [f"{32 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"coalesce(2 * octet_length(string(`{field.name}`)), 0)")
    return F.expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def materialize_with_stats(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> Measured:
    """Materialize a DataFrame and compute size statistics that callers can use to choose a plan.

    A very small table is coalesced to one partition to avoid downstream shuffles.
    """
    materialized_df = materialize(rows)
    [(row_count, size_bytes)] = materialized_df.agg(
        F.expr("count(*)"), total_bytes(materialized_df.schema)
    ).collect()
    table = Measured(materialized_df, row_count, size_bytes)
    if table.fits_one_task(MIN_ROWS_PER_TASK):
        return Measured(materialized_df.coalesce(1), row_count, size_bytes)
    return table


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return collected


def estimate_fit_partitions(
    spark: SparkSession, row_count: int, row_bytes: int = _SPARSE_ROW_BYTES
) -> int:
    """Estimate the partitions a fit needs to use the cores and keep each task's input in memory."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, ceil(row_count / MIN_ROWS_PER_TASK)),
        ceil(row_count * max(row_bytes, _SPARSE_ROW_BYTES) / MAX_BYTES_PER_FIT_TASK),
    )


def repartition_for_fit(
    rows: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort by unique keys so that a seeded fit is independent of input layout."""
    return rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def run_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Nested calls share one semaphore: a task releases its permit while waiting for its subtasks.
    """
    max_workers = int(
        spark.conf.get(CONCURRENT_ACTIONS_SETTING, str(CONCURRENT_ACTIONS))
    )
    parent_semaphore = _ACTION_SEMAPHORE.get()
    semaphore = parent_semaphore or Semaphore(max_workers)

    def run_with_permit(item: Item) -> Result:
        _ACTION_SEMAPHORE.set(semaphore)
        with semaphore:
            return task(item)

    if parent_semaphore:
        parent_semaphore.release()
    try:
        with ThreadPoolExecutor(max_workers) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_with_permit), item)
                for item in items
            ]
            return [future.result() for future in futures]
    finally:
        if parent_semaphore:
            parent_semaphore.acquire()


def memoize(func: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap an expensive function in a thread-safe cache that computes each result on first use."""
    cached_func, lock = cache(func), Lock()

    def wrapper(*args: Hashable) -> Result:
        with lock:
            return cached_func(*args)

    return wrapper


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as centroids or coefficients."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)
