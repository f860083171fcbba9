"""Convert texts and ragged arrays between Arrow and NumPy in memory-bounded chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit the chunk size, because processing text takes many times its size in memory.
CHUNK_BYTES = 2 * 2**20
_ROW_BYTES = 32


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers across tasks. Their allocators would otherwise retain the peak
    memory of earlier tasks, leaving less for the rest of the executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` each. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    start = 0
    while start < len(end_offsets):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
        release_memory()


def map_texts(
    function: Callable[..., pa.Array], texts: pa.Array, *arrays: pa.Array
) -> pa.Array:
    """Apply a function that returns one value per text, one chunk at a time."""
    slices = list(iter_text_slices(texts)) or [slice(0, 0)]
    values = pa.concat_arrays(
        [
            function(texts[row_slice], *(arr[row_slice] for arr in arrays))
            for row_slice in slices
        ]
    )
    release_memory()
    return values


def iter_rows(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """Yield rows as Python tuples, materializing at most ``step`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )
    release_memory()


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds, where segment ``i`` is ``bounds[i]:bounds[i + 1]``."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty_ids = np.flatnonzero(np.diff(bounds))
    sums[non_empty_ids] = np.add.reduceat(values, bounds[non_empty_ids])
    return sums


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment into a binary value that Spark can shuffle without per-element work."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_segments(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array with no nulls into flat values and segment bounds."""
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
