"""Substring deduplication: remove passages repeated in a corpus, using Rabin-Karp window hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.llm.batches import find_run_bounds, map_texts
from deedwright.llm.documents import (
    join_results,
    build_key_columns,
    select_keyed_texts,
    materialise,
    sanitise_text,
    with_outputs,
)
from deedwright.llm.window_counts import CountedChunk, Windows, count_windows
from deedwright.llm.words import split_words, window_starts

WINDOW_WORDS = 35
_INTERVALS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, and repeats within a document count. Duplicates are detected once, on the input text.

    Every row is returned with its deduplicated text, preserving whitespace between adjacent
    retained words, plus ``n_words``, ``n_removed`` and ``removed`` (the merged intervals, as
    zero-based, end-exclusive word offsets). These overwrite input columns of the same name; all
    other columns pass through.

    Null text has zero words and stays null. Texts shorter than a window are unchanged, and long
    texts are processed in full. Ids may be null or non-unique. Duplicate rows share all their
    windows, so the passages are removed from every copy. Empty input gives empty output.
    """
    intervals = materialise(
        find_repeated_intervals(select_keyed_texts(docs, id_col, text_col), width)
    )
    joined, result_col = join_results(
        docs, build_key_columns(id_col, text_col), intervals
    )
    removed = F.coalesce(F.col(result_col)["removed"], F.array().cast(_INTERVALS_TYPE))

    @F.arrow_udf("n_words long, rest string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return map_texts(_remove_spans, texts, spans)

    lengths = F.transform(removed, lambda span: span["end"] - span["start"])
    return with_outputs(
        joined,
        remove_spans_udf(sanitise_text(text_col), removed),
        lambda result: {
            text_col: F.coalesce(result["rest"], F.col(text_col)),
            "n_words": result["n_words"],
            "n_removed": F.aggregate(
                lengths, F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
            "removed": removed,
        },
    ).drop(result_col)


def find_repeated_intervals(texts: DataFrame, width: int) -> DataFrame:
    """Return the key and ``removed`` intervals of each keyed text containing a repeated window."""
    if width < 1:
        raise ValueError(f"A window cannot have {width} words")
    [(total_bytes,)] = texts.agg(F.sum(F.octet_length("text"))).collect()
    schema = f"id long, tag long, removed {_INTERVALS_TYPE}"
    build_windows = partial(_build_windows, width=width)
    merge_windows = partial(_merge_windows, width=width)
    return count_windows(
        texts, total_bytes or 0, build_windows, merge_windows, schema
    ).distinct()


def _build_windows(texts: pa.Array, width: int) -> Windows:
    words = split_words(texts)
    starts, bounds = window_starts(words.bounds, width)
    return Windows(words.hashes(), starts, starts + width, bounds)


def _merge_windows(chunk: CountedChunk, width: int) -> pa.Table:
    """Merge overlapping or adjacent repeated windows into intervals for each document."""
    repeated_idx = np.flatnonzero(chunk.counts > 1)
    doc_idx = np.searchsorted(chunk.bounds, repeated_idx, "right") - 1
    starts = repeated_idx - chunk.bounds[doc_idx]
    cumulative_gaps = np.cumsum(np.diff(starts, prepend=0) > width)
    interval_bounds = find_run_bounds(doc_idx, cumulative_gaps)
    first = interval_bounds[:-1]
    last = interval_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [starts[first], starts[last] + width], ["start", "end"]
    )
    doc_bounds = find_run_bounds(doc_idx[first])
    affected_docs = doc_idx[first][doc_bounds[:-1]]
    removed = pa.ListArray.from_arrays(doc_bounds.astype(np.int32), spans)
    return pa.table(
        {
            "id": chunk.ids[affected_docs],
            "tag": chunk.tags[affected_docs],
            "removed": removed,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's original word count and remaining text (null if nothing was removed)."""
    words = split_words(texts)
    remaining_texts = [None] * len(texts)
    for row in np.flatnonzero(pc.list_value_length(spans).to_numpy()):
        text_end = words.offsets[row + 1] - 1
        starts = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
        )
        segments, position = [], words.offsets[row]
        for span in spans[row].as_py():
            segments.append(words.data[position : starts[span["start"]]])
            position = starts[span["end"]]
        remaining_texts[row] = b"".join([*segments, words.data[position:text_end]])
    columns = [np.diff(words.bounds), pa.array(remaining_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "rest"])
