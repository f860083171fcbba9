"""Convert an upsert stream into a retraction stream using Spark's keyed state store.

Calling Python once per key would dominate the runtime, so keys are hash-bucketed into state
pages. A micro-batch reads and writes only the pages that contain its keys.
"""

import pickle
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_KEYS_PER_PAGE = 128
# Leaves room for a small table to grow.
_MIN_PAGES = 512

# Spark sizes Arrow batches by row count, but each row may carry an entire state page.
PAGE_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def to_retraction_stream(
    snapshot: DataFrame,
    upserts: DataFrame,
    key_col: str,
    sequence_col: str,
    value_cols: Sequence[str],
    snapshot_size: int,
) -> DataFrame:
    """Return the changes that upserts make to a table, as ``value_cols`` with a signed ``weight``.

    Both input streams have the key column, the value columns and a ``weight`` (row count), which
    is 0 for a delete. ``snapshot`` must deliver the entire initial table in the first micro-batch.
    An upsert replaces all rows for its key, unless one with a higher ``sequence_col`` was already
    applied. ``snapshot_size``, the snapshot's row count, determines the number of pages and must
    be the same on every run. Start the stream with ``PAGE_SETTINGS`` to limit the number of pages
    a task holds in memory.
    """
    # The nested functions capture only plain values, so executors need not import this package.
    output_cols = [*value_cols, "weight"]
    num_pages = max(snapshot_size // _KEYS_PER_PAGE, _MIN_PAGES)
    noop_delta = pd.DataFrame([(*[None] * len(value_cols), 0)], columns=output_cols)

    def deduplicate_upserts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep the latest upsert per key in each Arrow batch to reduce shuffle for hot keys."""
        for batch in batches:
            newest_first = batch.sort_by([(sequence_col, "descending")])
            key_codes = newest_first[key_col].dictionary_encode().indices.to_numpy()
            yield newest_first.take(np.unique(key_codes, return_index=True)[1])

    def update_page_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sequence_by_key, rows_by_key = (
            pickle.loads(state.get[0]) if state.exists else ({}, {})
        )
        latest_upserts = {}
        for batch in batches:
            columns = (
                batch[name] for name in ("is_seed", key_col, sequence_col, *output_cols)
            )
            for is_seed, key, sequence, *row in zip(*columns):
                if is_seed:
                    rows_by_key.setdefault(key, []).append(row)
                elif key not in sequence_by_key or sequence > sequence_by_key[key]:
                    sequence_by_key[key], latest_upserts[key] = sequence, row
        deltas = Counter()
        for key, row in latest_upserts.items():
            for *old_values, weight in rows_by_key.get(key, ()):
                deltas[tuple(old_values)] -= weight
            deltas[tuple(row[:-1])] += row[-1]
            rows_by_key[key] = [row]
        state.update((pickle.dumps((sequence_by_key, rows_by_key)),))
        delta_rows = [(*row, weight) for row, weight in deltas.items() if weight]
        # Always emit a row: state is flushed from Python only with a full batch of output rows,
        # so pages without output would accumulate in memory.
        yield (
            pd.DataFrame(delta_rows, columns=output_cols) if delta_rows else noop_delta
        )

    combined = (
        upserts.mapInArrow(deduplicate_upserts, upserts.schema)
        .withColumn("is_seed", F.lit(False))
        .unionByName(
            snapshot.withColumns({"is_seed": F.lit(True), sequence_col: F.lit(0)})
        )
        .withColumn("page", F.pmod(F.xxhash64(key_col), F.lit(num_pages)))
    )
    changes = combined.groupBy("page").applyInPandasWithState(
        update_page_state,
        combined.select(*output_cols).schema,
        "page binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changes.where("weight != 0")
