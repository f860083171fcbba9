"""Detect benchmark items in a corpus, even when their numbers, names and units were changed.

Documents and items are tokenized both literally and as templates, and their token windows are
joined on hash. A size-bounded Bloom filter runs before the join, so that only candidate windows
are emitted as rows. The windows that a document shares with an item are then aligned, and their
slots are checked for consistency.

Many items may share boilerplate, such as an instruction or a template. Items with identical
boilerplate get one representative, so a document containing it is not joined to all of them.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.llm.batches import (
    iter_rows,
    pack_segments,
    concat_ranges,
    iter_text_chunks,
)
from deedwright.llm.documents import (
    DOC_KEY,
    build_key_columns,
    select_keyed_texts,
    materialise,
    with_result_columns,
)
from deedwright.llm.templates import (
    LITERAL,
    TokenizedTexts,
    tokenize_literal_and_template,
    slot_consistency,
)
from deedwright.operators.lookup import lookup
from deedwright.runtime import Measured, checkpoint, materialize_with_stats

_MAX_FILTER_CELLS = 2**21
# Bit offsets into a window's hash that select the four bits set in its Bloom filter cell.
_FILTER_SHIFTS = (32, 38, 44, 50)

_ITEM_KEYS = ["item_id", "item_tag"]
_WINDOW_KEYS = ["is_template", "hash"]
_WINDOW_SHAPE_COLUMNS = ["is_template", "width", "is_alone"]
_SLOT_DTYPE = np.dtype([("place", "<u4"), ("kind", "u1"), ("value", "<u8")])
_WINDOW_SCHEMA = (
    "id long, tag long, is_template boolean, hash long, "
    "token long, start long, end long, words long, slots binary"
)
_INDEX_SCHEMA = f"{_WINDOW_SCHEMA}, width long, is_alone boolean"
_SIGNATURE_SCHEMA = "item_id long, item_tag long, is_template boolean, profile binary"
_MATCH_SCHEMA = (
    "id long, tag long, item_id long, matched_words long, item_words long, "
    "consistency double, changed_slots long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for reporting a benchmark item as leaked.

    Aligned windows of ``window`` tokens must cover ``min_words`` of an item's words or a
    ``min_share`` fraction of them, whichever is fewer. At least ``min_consistency`` of their slots
    must agree with a single substitution. Up to ``max_drift`` tokens may be inserted or deleted
    between two windows. An item shorter than a window must match in full, and one shorter than
    ``min_item_tokens`` must also match literally. If such an item's letters and digits total fewer
    than ``min_item_bytes`` UTF-8 bytes, it could occur in any text by chance, so it only matches a
    document with no other words. Counting bytes gives more weight to characters in dense scripts.

    A window shared by more than ``max_sharers`` items is boilerplate. If a document matches only
    the boilerplate that a group of items has in common, the lowest item id is reported.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.85
    max_drift: int = 3
    min_item_tokens: int = 5
    max_sharers: int = 16
    min_item_bytes: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError(
                "The shortest template must have between one token and a window"
            )

    def needed_words(self, item_words: int) -> int:
        return min(self.min_words, ceil(self.min_share * item_words))

    def accepts(self, alignment: dict) -> bool:
        required_words = self.needed_words(alignment["item_words"])
        is_consistent = alignment["consistency"] >= self.min_consistency
        return is_consistent and alignment["matched_words"] >= required_words


class _WindowHit(NamedTuple):
    """A matched window. ``shift`` is its token offset in the document minus that in the item."""

    id: int
    tag: int
    item_id: int
    item_tag: int
    is_template: bool
    shift: int
    start: int
    end: int
    words: int
    old_slots: bytes
    new_slots: bytes


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add ``leaks``: the benchmark items found anywhere in each document, sorted by ``item_id``.

    Each leak also reports ``matched_words`` out of ``item_words``, slot ``consistency``, and
    ``changed_slots``, which is positive for a re-parameterised item. Clean documents get an empty
    array.

    Documents and items with null text or no words never match. Items with identical text are
    deduplicated to the lowest id. Document ids may be null or duplicated, and duplicate rows get
    identical results. An empty benchmark flags nothing, and empty input produces empty output. An
    existing ``leaks`` column is overwritten; all other columns pass through.
    """
    items_df = select_keyed_texts(benchmark_df, item_id_col, item_text_col)
    index = materialize_with_stats(
        items_df.groupBy("tag", "text")
        .agg(F.min("id").alias("id"))
        .mapInArrow(partial(_extract_item_windows, matching=matching), _INDEX_SCHEMA)
        .withColumnsRenamed(
            {
                "id": "item_id",
                "tag": "item_tag",
                "token": "item_token",
                "slots": "old_slots",
            }
        )
    )
    window_shapes = [
        *map(tuple, index.rows.select(*_WINDOW_SHAPE_COLUMNS).distinct().collect())
    ]
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index)
    )
    candidates_df = checkpoint(
        select_keyed_texts(docs_df, id_col, text_col)
        .mapInArrow(
            lambda batches: _extract_candidate_windows(
                batches, window_shapes, bloom_broadcast.value
            ),
            _WINDOW_SCHEMA,
        )
        .select(
            *DOC_KEY, "is_template", "hash", "token", F.col("slots").alias("new_slots")
        )
        .distinct()
    )
    matches_df = (
        _join_windows(candidates_df, index, matching)
        .withColumn("shift", F.col("token") - F.col("item_token"))
        .select(*_WindowHit._fields)
        .repartition(*DOC_KEY, "item_id")
        .sortWithinPartitions(
            *DOC_KEY, "item_id", "item_tag", "is_template", "shift", "start"
        )
        .mapInArrow(partial(_select_best_alignments, matching=matching), _MATCH_SCHEMA)
    )
    leak = F.struct(*matches_df.drop(*DOC_KEY).columns)
    leaks_df = matches_df.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
    return with_result_columns(
        docs_df,
        build_key_columns(id_col, text_col),
        materialise(leaks_df),
        lambda result: {"leaks": F.coalesce(result["leaks"], F.array())},
    )


def _join_windows(
    candidates_df: DataFrame, index: Measured, matching: MatchConfig
) -> DataFrame:
    """Join candidate document windows to benchmark item windows.

    The boilerplate windows of a non-representative item are joined only to documents that already
    match one of its other windows.
    """
    item_counts_df = index.rows.groupBy(*_WINDOW_KEYS).agg(
        F.count_distinct("item_tag").alias("sharers")
    )
    boilerplate_keys = materialize_with_stats(
        item_counts_df.filter(F.col("sharers") > matching.max_sharers).select(
            *_WINDOW_KEYS
        )
    )
    if not boilerplate_keys.count:
        return lookup(candidates_df, index, _WINDOW_KEYS, "inner")

    boilerplate_df = checkpoint(
        lookup(index.rows, boilerplate_keys, _WINDOW_KEYS, "semi")
    )
    representatives = materialize_with_stats(
        boilerplate_df.repartition(*_ITEM_KEYS)
        .sortWithinPartitions(*_ITEM_KEYS, "is_template", "item_token")
        .select(
            *_ITEM_KEYS,
            "words",
            "is_template",
            "hash",
            "item_token",
            "start",
            "end",
            "old_slots",
        )
        .mapInArrow(
            partial(_compute_item_signatures, matching=matching), _SIGNATURE_SCHEMA
        )
        .groupBy("is_template", "profile")
        .agg(F.min(F.struct(*_ITEM_KEYS)).alias("leader"))
        .select("leader.*")
        .distinct()
    )
    representative_windows_df = lookup(
        boilerplate_df, representatives, _ITEM_KEYS, "semi"
    )
    primary_index = materialize_with_stats(
        lookup(index.rows, boilerplate_keys, _WINDOW_KEYS, "anti").unionByName(
            representative_windows_df
        )
    )
    direct_hits_df = checkpoint(
        lookup(candidates_df, primary_index, _WINDOW_KEYS, "inner")
    )

    deferred_index = materialize_with_stats(
        lookup(boilerplate_df, representatives, _ITEM_KEYS, "anti")
    )
    probe_df = lookup(
        direct_hits_df.select(*DOC_KEY, *_ITEM_KEYS).distinct(),
        deferred_index,
        _ITEM_KEYS,
        "inner",
    )
    return direct_hits_df.unionByName(
        probe_df.join(candidates_df.hint("merge"), [*DOC_KEY, *_WINDOW_KEYS])
    )


def _compute_item_signatures(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Hash everything that determines a boilerplate-only match, per item and tokenization.

    The signature covers the windows and their relative positions, which slots have equal values,
    and the required word count. It ignores the slot values themselves and the surrounding text.
    """

    def iter_signatures() -> Iterator[dict]:
        for (item_id, tag, word_count, is_template), rows in groupby(
            iter_rows(batches), lambda r: r[:4]
        ):
            hasher = xxhash.xxh3_128(str(matching.needed_words(word_count)))
            origin, value_ids = None, {}
            for *_, window_hash, token, start, end, slots in rows:
                first_token, first_word = origin = origin or (token, start)
                slot_pattern = [
                    value_ids.setdefault(value, len(value_ids))
                    for value in np.frombuffer(slots, _SLOT_DTYPE)["value"].tolist()
                ]
                relative_position = (
                    token - first_token,
                    start - first_word,
                    end - first_word,
                )
                hasher.update(repr((window_hash, relative_position, slot_pattern)))
            yield dict(
                item_id=item_id,
                item_tag=tag,
                is_template=is_template,
                profile=hasher.digest(),
            )

    for signatures in batched(iter_signatures(), 1024):
        yield pa.RecordBatch.from_pylist(signatures)


def _build_bloom_filter(index: Measured) -> np.ndarray:
    """Build a Bloom filter of the indexed window hashes, capped at 16 MiB.

    A larger benchmark only sends more false positives to the exact join.
    """
    n_cells = min(2 ** (4 * index.count).bit_length(), _MAX_FILTER_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {s}) & 63))" for s in _FILTER_SHIFTS
    )
    populated_cells = (
        index.rows.groupBy(F.col("hash").bitwiseAND(n_cells - 1).alias("cell"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[populated_cells["cell"].to_numpy()] = populated_cells[
        "bits"
    ].to_numpy()
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    cells = bloom_filter[hashes & (len(bloom_filter) - 1)]
    candidates = np.flatnonzero(cells)
    for shift in _FILTER_SHIFTS:
        candidates = candidates[
            cells[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _extract_item_windows(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Extract the token windows of benchmark items.

    Windows that must match an entire document are flagged ``is_alone`` and have inverted hashes.
    """
    for chunk, is_template, tokenized in _tokenize_batches(batches):
        widths = np.minimum(np.diff(tokenized.bounds), matching.window)
        alnum_text = pc.replace_substring_regex(
            chunk["text"], r"[^\p{L}\p{N}\p{M}]+", ""
        )
        byte_lengths = pc.binary_length(alnum_text).to_numpy()
        is_short = (widths < matching.min_item_tokens) & (
            byte_lengths < matching.min_item_bytes
        )
        for width in range(
            matching.min_item_tokens if is_template else 1, matching.window + 1
        ):
            starts, hashes = tokenized.windows(width)
            row_indices = tokenized.owners(starts)
            hashes = np.where(is_short[row_indices], ~hashes, hashes)
            is_eligible = (widths[row_indices] == width) & tokenized.is_specific(
                starts, width
            )
            batch = _build_window_batch(
                chunk,
                is_template,
                tokenized,
                starts[is_eligible],
                hashes[is_eligible],
                width,
            )
            batch = batch.append_column("width", np.full(len(batch), width))
            yield batch.append_column("is_alone", is_short[row_indices[is_eligible]])


def _extract_candidate_windows(
    batches: Iterable[pa.RecordBatch],
    window_shapes: Sequence[tuple[bool, int, bool]],
    bloom_filter: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for chunk, is_template, tokenized in _tokenize_batches(batches):
        for width, whole_doc_only in (
            shape[1:] for shape in window_shapes if shape[0] == is_template
        ):
            starts, hashes = tokenized.windows(width)
            if whole_doc_only:
                is_whole_doc = np.isin(
                    starts, tokenized.bounds[:-1][np.diff(tokenized.bounds) == width]
                )
                starts = starts[is_whole_doc]
                hashes = ~hashes[is_whole_doc]
            candidates = _probe_bloom_filter(hashes, bloom_filter)
            yield _build_window_batch(
                chunk,
                is_template,
                tokenized,
                starts[candidates],
                hashes[candidates],
                width,
            )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool, TokenizedTexts]]:
    for chunk in iter_text_chunks(batches):
        literal, template = tokenize_literal_and_template(chunk["text"])
        yield chunk, False, literal
        yield chunk, True, template


def _build_window_batch(
    chunk: pa.RecordBatch,
    is_template: bool,
    tokenized: TokenizedTexts,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a row per window: first ``token``, word span, total ``words`` in its text and slots."""
    row_indices = tokenized.owners(starts)
    word_offsets = tokenized.places[tokenized.bounds]
    token_indices = concat_ranges(starts, np.full(len(starts), width))
    slot_indices = np.flatnonzero(tokenized.kinds[token_indices] != LITERAL)
    slots = np.empty(len(slot_indices), _SLOT_DTYPE)
    slots["place"] = (
        token_indices[slot_indices]
        - tokenized.bounds[row_indices[slot_indices // width]]
    )
    slots["kind"], slots["value"] = (
        tokenized.kinds[token_indices[slot_indices]],
        tokenized.values[token_indices[slot_indices]],
    )
    return pa.record_batch(
        {
            "id": chunk["id"].take(row_indices),
            "tag": chunk["tag"].take(row_indices),
            "is_template": np.full(len(starts), is_template),
            "hash": hashes,
            "token": starts - tokenized.bounds[row_indices],
            "start": tokenized.places[starts] - word_offsets[row_indices],
            "end": tokenized.places[starts + width] - word_offsets[row_indices],
            "words": np.diff(word_offsets)[row_indices],
            "slots": pack_segments(
                slots, np.searchsorted(slot_indices, width * np.arange(len(starts) + 1))
            ),
        }
    )


def _select_best_alignments(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Select the accepted alignment with the most matched words for each document-item pair.

    Ties are broken by the fewest changed slots.
    """
    hits = map(_WindowHit._make, iter_rows(batches))
    best_alignments = (
        max(
            (
                alignment
                for alignment in _split_alignments(pair_hits, matching.max_drift)
                if matching.accepts(alignment)
            ),
            key=lambda alignment: (
                alignment["matched_words"],
                -alignment["changed_slots"],
            ),
            default=None,
        )
        for _, pair_hits in groupby(
            hits, lambda hit: (hit.id, hit.tag, hit.item_id, hit.item_tag)
        )
    )
    for rows in batched(filter(None, best_alignments), 1024):
        yield pa.RecordBatch.from_pylist(rows)


def _split_alignments(hits: Iterable[_WindowHit], max_drift: int) -> Iterator[dict]:
    """Split shift-sorted hits into alignments. A gap over ``max_drift`` marks a new occurrence."""
    hits_by_start: dict[int, _WindowHit] = {}
    prev_hit = None
    for hit in hits:
        if prev_hit and (
            hit.is_template != prev_hit.is_template
            or hit.shift > prev_hit.shift + max_drift
        ):
            yield _summarise_alignment(list(hits_by_start.values()))
            hits_by_start = {}
        hits_by_start.setdefault(hit.start, hit)
        prev_hit = hit
    yield _summarise_alignment(list(hits_by_start.values()))


def _summarise_alignment(hits: list[_WindowHit]) -> dict:
    covered_words, substitutions = set(), {}
    for hit in hits:
        covered_words.update(range(hit.start, hit.end))
        if hit.old_slots:
            item_slots, doc_slots = (
                np.frombuffer(s, _SLOT_DTYPE).tolist()
                for s in (hit.old_slots, hit.new_slots)
            )
            for (position, kind, item_value), (_, _, doc_value) in zip(
                item_slots, doc_slots
            ):
                substitutions.setdefault(position, (kind, item_value, doc_value))
    return {
        "id": hits[0].id,
        "tag": hits[0].tag,
        "item_id": hits[0].item_id,
        "matched_words": len(covered_words),
        "item_words": hits[0].words,
        "consistency": slot_consistency(substitutions.values()),
        "changed_slots": sum(
            item_value != doc_value
            for _, item_value, doc_value in substitutions.values()
        ),
    }
