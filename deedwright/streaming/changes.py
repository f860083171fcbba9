"""Streaming jobs that apply register changes, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from deedwright.functions.sales import is_usable
from deedwright.operators.changes import (
    ID_COLUMNS,
    is_valid_change,
    get_latest_changes,
    is_usable_upsert,
)
from deedwright.operators.quantiles import histogram
from deedwright.operators.vocabulary import ENTRY_KEYS, category_counts
from deedwright.runtime import checkpoint, new_work_dir
from deedwright.schema import CATEGORY_COLUMNS, CHANGE_SCHEMA, SALE_COLUMNS
from deedwright.sources.store import Store
from deedwright.sources.tables import read_sales
from deedwright.streaming.feed import Feed, replay
from deedwright.streaming.retractions import PAGE_SETTINGS, to_retraction_stream


class ChangeState:
    """The latest change for each changed sale, kept in a store's merge-on-read ``state`` table.

    Each batch writes only the sales it changed, and reads keep the highest ``change_id``. Deletes
    remain as tombstones so that a late-arriving older change cannot restore a sale. Snapshots
    speed up reads; they are written outside the stream, never by a micro-batch.
    """

    VERSIONS_PER_SNAPSHOT = 8

    def __init__(self, store: Store):
        self._store = store
        self._snapshots = Store(store.spark, f"{store.root}/_snapshots")

    def read(self) -> DataFrame:
        """Return the current state of all changed sales."""
        return self._merged(self._recent())

    def compact(self) -> None:
        """Write a snapshot if enough batches have accumulated. Safe while the stream is running."""
        if len(recent_versions := self._recent()) >= self.VERSIONS_PER_SNAPSHOT:
            self._snapshots.publish(
                {"state": self._merged(recent_versions)}, max(recent_versions)
            )

    def _recent(self) -> dict[int, str]:
        """Return the directories of the latest snapshot and all later batches, keyed by version."""
        snapshot = dict([*self._snapshots.versions().items()][-1:])
        snapshot_version = max(snapshot, default=-1)
        return snapshot | {
            version_id: path
            for version_id, path in self._store.versions().items()
            if version_id > snapshot_version
        }

    def _merged(self, versions: dict[int, str]) -> DataFrame:
        paths = [f"{version_dir}/state" for version_dir in versions.values()]
        return get_latest_changes(self._store.spark.read.parquet(*paths))


def track_sale_states(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Upsert valid changes into ``state`` and return it. Invalid changes go to ``quarantine``."""

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        valid_df = batch_df.filter(is_valid_change()).select("change_id", *SALE_COLUMNS)
        return {
            "state": get_latest_changes(valid_df),
            "quarantine": batch_df.filter(~is_valid_change()),
        }

    store = Store(spark, output)
    result_store = feed.consume(feed.read(spark, CHANGE_SCHEMA), store, process_batch)
    if result_store is not store:
        return result_store.latest("state")
    state = ChangeState(store)
    state.compact()
    return state.read()


def track_category_counts(
    spark: SparkSession, feed: Feed, output: str, register: DataFrame
) -> DataFrame:
    """Publish the register's updated category ``counts`` after each batch and return the latest.

    The first batch loads the register's categories into Spark's state store. Each later batch
    reads state only for the sales it changes, retracts their previous contributions and adds
    the new ones.
    """
    store = Store(spark, output)
    initial_snapshot = _get_initial_snapshot(
        register, Store(spark, f"{store.root}/start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        previous_counts = (
            store.at("counts", batch_id - 1)
            if batch_id
            else initial_snapshot.latest("counts")
        )
        count_deltas = category_counts(batch_df, CATEGORY_COLUMNS, weight="weight")
        combined_counts = count_deltas.unionByName(
            previous_counts.withColumnRenamed("sale_count", "weight")
        )
        updated_counts = histogram(combined_counts, ENTRY_KEYS, "weight").filter(
            "weight > 0"
        )
        return {"counts": updated_counts.withColumnRenamed("weight", "sale_count")}

    changes = (
        feed.read(spark, CHANGE_SCHEMA)
        .filter(is_valid_change())
        .withColumn("weight", is_usable_upsert().cast("long"))
        .select("change_id", *ID_COLUMNS, *CATEGORY_COLUMNS, "weight")
    )
    initial_state = spark.readStream.schema(changes.schema[1:]).parquet(
        initial_snapshot.path("register")
    )
    [(row_count,)] = initial_snapshot.latest("size").collect()
    deltas = to_retraction_stream(
        initial_state, changes, *ID_COLUMNS, "change_id", CATEGORY_COLUMNS, row_count
    )
    return feed.consume(deltas, store, process_batch, settings=PAGE_SETTINGS).latest(
        "counts"
    )


def stream_latest_sale_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes and return each changed sale's final state, with null values if deleted."""
    feed = replay(spark, data_dir, "register_changes")
    value_columns = ("price", "sale_date", "property_type", "county")
    return track_sale_states(
        spark, feed, new_work_dir(spark, "sale-states")
    ).selectExpr(
        *ID_COLUMNS,
        "change_id",
        "change_count",
        "record_status = 'D' AS is_deleted",
        *(f"if(record_status = 'D', NULL, {name}) AS {name}" for name in value_columns),
    )


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes and return the register's final category counts."""
    feed = replay(spark, data_dir, "register_changes")
    output = new_work_dir(spark, "category-counts")
    return track_category_counts(spark, feed, output, read_sales(spark, data_dir))


def _get_initial_snapshot(register: DataFrame, store: Store) -> Store:
    """Return a snapshot of usable sales' categories by ID and their counts, written on first run."""
    if not store.version(0):
        sale_categories = checkpoint(
            histogram(register.filter(is_usable()), [*ID_COLUMNS, *CATEGORY_COLUMNS])
        )
        counts = category_counts(sale_categories, CATEGORY_COLUMNS, weight="weight")
        counts = counts.withColumnRenamed("weight", "sale_count")
        store.publish(
            {
                "register": sale_categories,
                "size": sale_categories.groupBy().count(),
                "counts": counts,
            }
        )
    return store
