"""Line-level deduplication: align documents and remove blocks copied from an earlier one."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deedwright.llm.batches import lengths_to_bounds, iter_rows
from deedwright.llm.documents import (
    DOC_KEY,
    build_key_columns,
    select_keyed_texts,
    materialise,
    with_result_columns,
)
from deedwright.llm.patience import (
    Block,
    find_common_blocks,
    find_moved_blocks,
    find_unanchored_blocks,
)
from deedwright.operators.lookup import lookup
from deedwright.runtime import checkpoint, materialize_with_stats

# Shorter blocks are only a few words, such as "Yes." or "Read more", and match by chance.
MIN_BLOCK_CHARS = 20

_BLOCKS_TYPE = "array<struct<start: int, end: int>>"
_DELETIONS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "tag": pa.int64(),
        "blocks": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "sources": pa.list_(pa.int64()),
    }
)


def remove_duplicate_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each document the blocks of lines that match a document with a lower id.

    For each run of consecutive lines that totals ``min_block_chars`` and whose lines all occur in
    other documents, the rarest line selects a candidate source: the other document containing it
    or, if there are several, the first with the same surrounding lines. A group of any size thus
    costs one pair per member, and no line is skipped for being too frequent. Each pair is aligned
    with patience diff, and common blocks of at least ``min_block_chars`` are removed from the later
    document. This includes blocks that were moved or copied twice, or whose lines repeat in the
    source. Sources are always compared using their original input text.

    Lines are split on ``\\n`` and compared after trimming spaces, tabs and carriage returns.
    Blank lines are ignored for matching and are only removed from inside a block.

    Returns every row with its deduplicated text, ``removed_blocks`` (zero-based line ranges, end
    exclusive) and ``copied_from`` (source ids). Existing columns with these names are overwritten;
    all others pass through. Null and empty texts are unchanged, and long texts are not truncated.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Null
    ids sort last. Empty input produces empty output.
    """
    if min_block_chars < 1:
        raise ValueError(f"A block cannot have {min_block_chars} characters")
    fingerprints = checkpoint(
        _fingerprint_lines(select_keyed_texts(docs, id_col, text_col))
    )
    pairs = checkpoint(_find_candidate_pairs(fingerprints, min_block_chars))

    source_ids = pairs.select(F.col("partner").alias("id")).distinct()
    source_docs = fingerprints.join(source_ids, "id", "semi").selectExpr(
        "id AS partner", "lines.hash AS hashes"
    )
    target_docs = fingerprints.join(
        pairs.select(*DOC_KEY).distinct(), list(DOC_KEY), "semi"
    ).selectExpr(
        *DOC_KEY,
        "lines.hash AS hashes",
        "lines.number AS numbers",
        "lines.size AS sizes",
    )
    # Each target row sorts before its sources, so its lines are shuffled once, not once per pair.
    deletions = (
        target_docs.unionByName(
            lookup(pairs, materialize_with_stats(source_docs), ["partner"]),
            allowMissingColumns=True,
        )
        .repartition(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY, "partner")
        .select(*DOC_KEY, "partner", "hashes", "numbers", "sizes")
        .mapInArrow(
            partial(_align_documents, min_chars=min_block_chars),
            f"id long, tag long, blocks {_BLOCKS_TYPE}, sources array<long>",
        )
    )
    text = F.col(text_col)
    return with_result_columns(
        docs,
        build_key_columns(id_col, text_col),
        materialise(deletions),
        lambda result: {
            text_col: F.when(result.isNull(), text).otherwise(
                _remove_blocks(text, result["blocks"])
            ),
            "removed_blocks": F.coalesce(result["blocks"], F.array()),
            "copied_from": F.coalesce(result["sources"], F.array()),
        },
    )


def _fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct document's key and the hash, number and size of its non-blank lines."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    fingerprints = F.transform(
        trimmed,
        lambda line, line_number: F.struct(
            F.xxhash64(line).alias("hash"),
            line_number.alias("number"),
            F.length(line).alias("size"),
        ),
    )
    lines = F.filter(fingerprints, lambda line: line["size"] > 0)
    return texts.select(*DOC_KEY, lines.alias("lines")).distinct()


def _find_candidate_pairs(fingerprints: DataFrame, min_chars: int) -> DataFrame:
    """Pair each document key with the earlier sources (``partner``) selected by its shared runs."""
    runs = checkpoint(_find_shared_runs(fingerprints, min_chars))
    ambiguous_runs = runs.filter("context IS NOT NULL").drop("partner")
    earliest_sources = materialize_with_stats(
        ambiguous_runs.groupBy("context")
        .agg(F.min("id").alias("partner"), F.max("id").alias("last"))
        .filter("partner < last")
        .drop("last")
    )
    return (
        runs.filter("context IS NULL")
        .unionByName(lookup(ambiguous_runs, earliest_sources, ["context"], "inner"))
        .filter("partner < id")
        .select(*DOC_KEY, "partner")
        .distinct()
    )


def _find_shared_runs(fingerprints: DataFrame, min_chars: int) -> DataFrame:
    """Find the shortest runs of shared lines reaching ``min_chars`` that start or end at each line.

    ``partner`` is the first document containing the run's rarest line. That document may contain
    only that line while another contains the whole run. Where this is possible, ``context`` holds
    a hash of all the run's lines to disambiguate.
    """
    shared_lines = materialize_with_stats(
        fingerprints.select(
            "id", F.explode(F.array_distinct("lines.hash")).alias("hash")
        )
        .groupBy("hash")
        .agg(F.count("*").alias("holders"), F.min("id").alias("partner"))
        .filter("holders > 1")
    )
    lines = fingerprints.select(*DOC_KEY, F.posexplode("lines")).select(
        *DOC_KEY, "pos", "col.hash", "col.size"
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("pos")
    # Each unshared line shifts later offsets by min_chars, so no run can span a gap.
    gaps = (F.col("pos") - F.row_number().over(doc_window)).cast("long")
    offset = F.sum("size").over(doc_window) - F.col("size") + gaps * min_chars
    forward_window = (
        Window.partitionBy(*DOC_KEY).orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    backward_window = (
        Window.partitionBy(*DOC_KEY).orderBy("end").rangeBetween(1 - min_chars, 0)
    )

    def aggregate_run(window: WindowSpec) -> Column:
        return F.struct(
            F.sum("size").over(window).alias("chars"),
            F.min(F.struct("holders", "partner")).over(window).alias("rarest"),
            F.collect_list("hash").over(window).alias("run"),
        )

    context = F.expr("if(rarest.holders > 2 AND size(run) > 1, xxhash64(run), NULL)")
    return (
        lookup(lines, shared_lines, ["hash"], "inner")
        .withColumns({"offset": offset, "end": offset + F.col("size")})
        .select(
            *DOC_KEY,
            F.array(
                aggregate_run(forward_window), aggregate_run(backward_window)
            ).alias("stretches"),
        )
        .select(*DOC_KEY, F.inline(F.array_distinct("stretches")))
        .filter(F.col("chars") >= min_chars)
        .select(*DOC_KEY, "rarest.partner", context.alias("context"))
        .distinct()
    )


def _align_documents(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    documents = groupby(iter_rows(batches, step=32), key=lambda row: row[:2])
    deletions = (_find_duplicate_blocks(rows, min_chars) for _, rows in documents)
    for rows in batched((row for row in deletions if row["blocks"]), 1024):
        yield pa.RecordBatch.from_pylist(rows, _DELETIONS_SCHEMA)


def _find_duplicate_blocks(rows: Iterator[tuple], min_chars: int) -> dict:
    """Find and merge blocks of at least ``min_chars`` that the first row shares with any other."""
    doc_id, tag, _, hashes, line_numbers, sizes = next(rows)
    offsets = lengths_to_bounds(np.array(sizes))
    is_duplicate = np.zeros(line_numbers[-1] + 1, bool)
    source_ids = set()
    runs = _find_shortest_runs(offsets, min_chars)

    def to_line_slice(start: int, end: int) -> slice:
        return slice(line_numbers[start], line_numbers[end - 1] + 1)

    def mark_duplicates(blocks: list[Block], source_id: int) -> None:
        for _, start, length in blocks:
            if offsets[start + length] - offsets[start] >= min_chars:
                is_duplicate[to_line_slice(start, start + length)] = True
                source_ids.add(source_id)

    for _, _, source_id, source_hashes, _, _ in rows:
        aligned, source_hash_set = find_common_blocks(source_hashes, hashes), set(
            source_hashes
        )
        mark_duplicates(
            aligned + find_moved_blocks(source_hashes, hashes, aligned), source_id
        )
        remaining_runs = [
            run
            for run in runs
            if hashes[run[0]] in source_hash_set
            and not is_duplicate[to_line_slice(*run)].all()
        ]
        mark_duplicates(
            find_unanchored_blocks(source_hashes, hashes, remaining_runs), source_id
        )
    boundaries = np.flatnonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    ).tolist()
    blocks = list(zip(boundaries[0::2], boundaries[1::2]))
    return {"id": doc_id, "tag": tag, "blocks": blocks, "sources": sorted(source_ids)}


def _find_shortest_runs(offsets: np.ndarray, min_chars: int) -> list[tuple[int, int]]:
    """Return the shortest line ranges reaching ``min_chars`` that start or end at each line."""
    ends = np.searchsorted(offsets, offsets + min_chars).tolist()
    starts = (np.searchsorted(offsets, offsets - min_chars, "right") - 1).tolist()
    runs = {*enumerate(ends), *zip(starts, range(len(offsets)))}
    return [(start, end) for start, end in runs if start >= 0 and end < len(offsets)]


def _remove_blocks(text: Column, blocks: Column) -> Column:
    """Return ``text`` without the line ranges in ``blocks``."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), blocks["end"])
        ends = F.concat(blocks["start"], F.array(F.size(lines)))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    # Wrap the lines in a one-element array so the text is split once, not once per segment.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
