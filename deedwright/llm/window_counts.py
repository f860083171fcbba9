"""Count word windows across a corpus and map the counts back to each document.

One row per window would be many times larger than the text. Instead, windows are packed into
binary columns at twelve bytes each and processed with two shuffles:

1. Each task hashes a chunk of documents, pre-aggregates duplicate windows within the chunk, and
   partitions them into buckets. A chunk emits each distinct window once, regardless of frequency.
2. Each bucket sums counts by fingerprint and emits totals only for windows in multiple chunks.
3. The totals are regrouped by chunk and converted into output rows for its documents.

The number of buckets scales with the corpus, so bucket size stays bounded. Separate hashes are used
for bucketing and for the 64-bit fingerprint, keeping a window's collision probability below 1e-12.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.llm.batches import (
    find_run_bounds,
    pack_segments,
    concat_ranges,
    iter_text_chunks,
    unpack_segments,
)
from deedwright.llm.documents import DOC_KEY
from deedwright.llm.words import HASH_BASE, SECONDARY_HASH_BASE, rabin_karp

_CHUNK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_MIN_TEXT_BYTES_PER_BUCKET = 2**20
# Above this many buckets, tasks process multiple buckets sequentially.
_MAX_TASKS = 100_000

_COUNTS_SCHEMA = "chunk long, places binary, counts binary, layout binary"
_BUCKETED_SCHEMA = f"{_COUNTS_SCHEMA}, bucket int, fingerprints binary"


@dataclass(frozen=True)
class Windows:
    """Spans of ``tokens``. Windows ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    tokens: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, base: int = HASH_BASE) -> np.ndarray:
        return rabin_karp(self.tokens, self.starts, self.ends, base)


@dataclass(frozen=True)
class CountedChunk:
    """A chunk's document keys and the corpus-wide count of each of its windows, in text order."""

    ids: np.ndarray
    tags: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray


def count_windows(
    texts: DataFrame,
    text_bytes: int,
    find_windows: Callable[[pa.Array], Windows],
    summarise: Callable[[CountedChunk], pa.Table],
    schema: str,
    once_per_text: bool = False,
) -> DataFrame:
    """Count windows across the keyed ``texts`` and apply ``summarise`` to each counted chunk.

    ``text_bytes`` is the total size of the texts. Counts are total occurrences, or document
    frequencies if ``once_per_text`` is set.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(
        1,
        min(parallelism, text_bytes // _MIN_TEXT_BYTES_PER_BUCKET),
        ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )

    def partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, chunk in enumerate(
            iter_text_chunks(batches, _CHUNK_BYTES), first_chunk_id
        ):
            yield _partition_chunk(
                chunk_id, chunk, find_windows(chunk["text"]), buckets, once_per_text
            )

    # Sort so that a retried task produces the same chunks regardless of input row order.
    return (
        texts.sortWithinPartitions(*DOC_KEY)
        .mapInArrow(partition_windows, _BUCKETED_SCHEMA)
        .repartitionById(min(buckets, _MAX_TASKS), F.col("bucket"))
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket, _COUNTS_SCHEMA)
        .groupBy("chunk")
        .applyInArrow(
            lambda bucket_results: summarise(_assemble_chunk(bucket_results)), schema
        )
    )


def _partition_chunk(
    chunk_id: int,
    chunk: pa.RecordBatch,
    windows: Windows,
    buckets: int,
    once_per_text: bool,
) -> pa.RecordBatch:
    """Pack a chunk's windows into one row per non-empty bucket, plus a final layout metadata row."""
    bucket_hashes = windows.hashes(SECONDARY_HASH_BASE)
    positions = np.argsort(bucket_hashes)
    bucket_hashes = bucket_hashes[positions]
    fingerprints = windows.hashes()[positions]
    run_bounds = find_run_bounds(bucket_hashes, fingerprints)
    run_starts = run_bounds[:-1]
    counts = np.diff(run_bounds)

    duplicate_runs = np.flatnonzero(counts > 1)
    duplicate_positions = positions[
        concat_ranges(run_starts[duplicate_runs], counts[duplicate_runs])
    ]
    run_ids = np.repeat(duplicate_runs, counts[duplicate_runs])
    if once_per_text:
        text_indices = np.searchsorted(windows.bounds, duplicate_positions, "right") - 1
        pairs = np.sort(run_ids * len(chunk) + text_indices)
        counts[duplicate_runs] = np.diff(
            find_run_bounds(pairs[find_run_bounds(pairs)[:-1]] // len(chunk))
        )

    layout = io.BytesIO()
    np.savez(
        layout,
        ids=chunk["id"].to_numpy(),
        tags=chunk["tag"].to_numpy(),
        bounds=windows.bounds,
        twins=duplicate_positions.astype(np.uint32),
        delegates=positions[run_starts[duplicate_runs]].astype(np.uint32),
        twin_counts=np.diff(run_bounds)[duplicate_runs].astype(np.uint32),
        own_counts=counts[duplicate_runs].astype(np.uint32),
    )
    bucket_ids = (
        (bucket_hashes[run_starts] >> np.uint64(32)) * np.uint64(buckets)
    ) >> np.uint64(32)
    bucket_bounds = find_run_bounds(bucket_ids)
    row_bounds = np.append(bucket_bounds, bucket_bounds[-1])
    return pa.record_batch(
        {
            "chunk": np.full(len(bucket_bounds), chunk_id, np.int64),
            "places": pack_segments(
                positions[run_starts].astype(np.uint32), row_bounds
            ),
            "counts": pack_segments(counts.astype(np.uint32), row_bounds),
            "layout": pa.array(
                [None] * (len(bucket_bounds) - 1) + [layout.getvalue()], pa.binary()
            ),
            "bucket": np.append(
                bucket_ids[bucket_bounds[:-1]], hash((chunk_id,)) % buckets
            ).astype(np.int32),
            "fingerprints": pack_segments(fingerprints[run_starts], row_bounds),
        }
    )


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    """Sum counts by fingerprint, keeping only each row's windows that occur in other chunks too."""
    fingerprints, bounds = unpack_segments(rows["fingerprints"], np.uint64)
    order = np.argsort(fingerprints)
    run_bounds = find_run_bounds(fingerprints[order])
    run_lengths = np.diff(run_bounds)
    shared_runs = np.flatnonzero(run_lengths > 1)
    shared_indices = order[
        concat_ranges(run_bounds[shared_runs], run_lengths[shared_runs])
    ]
    group_ids = np.repeat(np.arange(len(shared_runs)), run_lengths[shared_runs])
    totals = np.bincount(
        group_ids, unpack_segments(rows["counts"], np.uint32)[0][shared_indices]
    )
    totals = np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)

    row_order = np.argsort(shared_indices)
    shared_indices = shared_indices[row_order]
    shared_bounds = np.searchsorted(shared_indices, bounds)
    results = pa.table(
        {
            "chunk": rows["chunk"],
            "places": pack_segments(
                unpack_segments(rows["places"], np.uint32)[0][shared_indices],
                shared_bounds,
            ),
            "counts": pack_segments(totals[group_ids[row_order]], shared_bounds),
            "layout": rows["layout"],
        }
    )
    has_layout = rows["layout"].is_valid().to_numpy()
    return results.filter(has_layout | (np.diff(shared_bounds) > 0))


def _assemble_chunk(bucket_results: pa.Table) -> CountedChunk:
    [layout_bytes] = bucket_results["layout"].drop_null().to_pylist()
    layout = dict(np.load(io.BytesIO(layout_bytes)))
    counts = np.ones(layout["bounds"][-1], np.uint32)
    counts[layout["delegates"]] = layout["own_counts"]
    counts[unpack_segments(bucket_results["places"], np.uint32)[0]] = unpack_segments(
        bucket_results["counts"], np.uint32
    )[0]
    counts[layout["twins"]] = np.repeat(
        counts[layout["delegates"]], layout["twin_counts"]
    )
    return CountedChunk(layout["ids"], layout["tags"], layout["bounds"], counts)
