"""Streaming Parquet file sources with exactly-once publishing of results."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedwright.runtime import (
    PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
    new_work_dir,
)
from deedwright.sources.store import Store
from deedwright.sources.tables import table_path

REPLAY_BATCHES = 3
_ROWS_PER_STATE_PARTITION = 50_000

# Delivery IDs are retained indefinitely, so keep state on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """A directory of incoming Parquet files, with its batch size and trigger settings.

    Without an ``interval``, such as '5 minutes', a job processes the available files and stops;
    the next run resumes from its checkpoint. ``state_partitions`` applies only to the first run.
    """

    path: str
    files_per_batch: int | None = None
    state_partitions: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def consume(
        self,
        stream_df: DataFrame,
        store: Store,
        process_batch: Callable[[DataFrame, int], Mapping[str, DataFrame]],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> "Store | NothingYet":
        """Run a streaming query, publishing ``process_batch(batch_df, batch_id)`` for each batch.

        The batch ID is the version number, so a batch that Spark replays after a restart is not
        published twice. The query's checkpoint is also kept in the store. Returns the store, or an
        ``EmptyStore`` if no batch has been committed. ``settings`` apply only to this query.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if store.version(batch_id):
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                store.publish(process_batch(batch_df, batch_id), batch_id)

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(publish_batch)
            .trigger(**trigger_options)
        )
        settings = {**_STATE_SETTINGS, **(settings or {})}
        if self.state_partitions:
            settings[PARTITIONS_SETTING] = str(self.state_partitions)
        # A query copies the session settings on start, so they can be restored immediately after.
        with _QUERY_START_LOCK, session_settings(stream_df.sparkSession, settings):
            query = writer.start(checkpointLocation=f"{store.root}/_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if store.version(0):
            return store
        return EmptyStore(
            process_batch(
                stream_df.sparkSession.createDataFrame([], stream_df.schema), 0
            )
        )


@dataclass(frozen=True)
class EmptyStore:
    """A placeholder store that returns empty tables when a stream has processed no batches."""

    tables: Mapping[str, DataFrame]

    def latest(self, table: str) -> DataFrame:
        return self.tables[table].limit(0)

    appended = latest


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Create a multi-batch feed from a stored table to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first copied into smaller
    files, preserving its contents and stored order.
    """
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    row_count = df.count()
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        path = new_work_dir(spark, "replay")
        df.write.option("maxRecordsPerFile", ceil(row_count / num_batches)).parquet(
            path
        )
        file_count = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    num_partitions = min(
        ceil(row_count / _ROWS_PER_STATE_PARTITION), get_shuffle_partitions(spark)
    )
    return Feed(path, max(file_count // num_batches, 1), max(num_partitions, 2))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first record for each ``delivery_id``.

    There is no watermark because duplicates can arrive arbitrarily late. Spark shuffles all copies
    of an ID to one task, so each Arrow batch is deduplicated first to limit skew from messages
    that are redelivered repeatedly.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["delivery_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return deliveries.mapInArrow(deduplicate_batches, deliveries.schema).dropDuplicates(
        ["delivery_id"]
    )
