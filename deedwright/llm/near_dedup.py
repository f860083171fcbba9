"""Near-duplicate clustering by weighted Jaccard similarity of TF-IDF word shingles.

1. Collapse exact duplicates and compute each shingle's document frequency over the whole corpus.
2. Prune texts with too much weight in unique shingles to reach the threshold with any other text.
   Compute weighted MinHash signatures for the rest and split them into LSH bands.
3. Verify texts that share a band against that bucket's most central text, the pivot.
4. In buckets that still span several clusters, verify the remaining pairs unless an exact bound
   rules them out. A large cluster thus costs one check per member, and no candidate is dropped.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deedwright.llm.batches import (
    lengths_to_bounds,
    iter_rows,
    concat_ranges,
    sum_segments,
    iter_text_chunks,
)
from deedwright.llm.components import connected_components
from deedwright.llm.documents import (
    DOC_KEY,
    MISSING_ID,
    build_key_columns,
    select_keyed_texts,
    materialise,
    sanitise_text,
    with_result_columns,
)
from deedwright.llm.weighted_minhash import (
    WeightedSampler,
    compute_band_keys,
    intersect_weights,
)
from deedwright.llm.window_counts import CountedChunk, Windows, count_windows
from deedwright.llm.words import split_words
from deedwright.operators.lookup import lookup
from deedwright.runtime import Measured, checkpoint, materialize_with_stats

# Floating-point tolerance for similarities that are exactly at the threshold.
_EPSILON = 1e-9
# To limit skew, large buckets are verified in parts, which are grouped into tiles for pair search.
_MEMBERS_PER_PART, _PARTS_PER_TILE = 32, 16
_MAX_EXTRA_CODES = 1024
_COMPARISON_SCHEMA = pa.schema(
    {
        "a": pa.int64(),
        "b": pa.int64(),
        "similarity": pa.float64(),
        "common": pa.float64(),
        "extras": pa.list_(pa.int16()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    The default false negative rate is 1 in 14,000 at similarity 0.8, and 1 in two billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.samples_per_band) < 1:
            raise ValueError("Shingles, signatures and bands cannot be empty")


def compute_idf(doc_freqs: np.ndarray, texts: int) -> np.ndarray:
    """Return the IDF weight of each shingle, from 2 for the rarest to 1 for the most common.

    This is smoothed IDF with the corpus size as the logarithm base. With a natural logarithm, the
    shingles shared by a large group of near duplicates would weigh too little to detect the group.
    """
    return 1 + np.log((1 + texts) / doc_freqs.astype(float)) / log(2 + texts)


def label_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id``, the lowest id in each document's connected component of near duplicates.

    Shingles are built from lowercased words split on ASCII whitespace, and weighted by their count
    in the text times their IDF over distinct texts (see ``compute_idf``). Texts are not truncated.

    A text shorter than the shingle size forms one shingle. Null and empty texts are duplicates of
    each other, and a text with no words matches only exact duplicates. Duplicate rows share a
    cluster, null ids sort last, and empty input produces empty output. An existing ``class_id``
    column is overwritten; all others pass through.
    """
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "digest", _digest(F.col("text"))
    )
    digest_stats = checkpoint(
        texts.groupBy("digest").agg(
            F.min("id").alias("class_id"),
            F.count("*").alias("copies"),
            F.max(F.octet_length("text")).alias("size"),
        )
    )
    [(num_texts, total_bytes)] = digest_stats.agg(F.count("*"), F.sum("size")).collect()
    exact_duplicates = materialize_with_stats(
        digest_stats.where("copies > 1").select("digest", "class_id")
    )
    representatives = lookup(texts, exact_duplicates, ["digest"], "inner").where(
        "id = class_id"
    )
    distinct_texts = lookup(texts, exact_duplicates, ["digest"], "anti").unionByName(
        materialize_with_stats(representatives.select(texts.columns).distinct()).rows
    )

    clusters = _cluster_texts(
        distinct_texts, num_texts, total_bytes or 0, similarity
    ).unionByName(exact_duplicates.rows)
    class_ids = materialize_with_stats(
        clusters.groupBy("digest").agg(F.min("class_id").alias("class_id"))
    )
    doc_id = build_key_columns(id_col, text_col)["id"]
    return with_result_columns(
        docs,
        {"digest": _digest(sanitise_text(text_col))},
        class_ids,
        lambda result: {
            "class_id": F.nullif(
                F.coalesce(result["class_id"], doc_id), F.lit(MISSING_ID)
            )
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each ``label_near_duplicates`` cluster.

    Ties between rows with the same id and text are broken by the lowest row hash. Different texts
    that share a cluster's lowest id are all kept.
    """
    id_field = f"row.{id_col}"
    text_field = f"row.{text_col}"
    rows = docs.select(F.struct("*").alias("row")).withColumns(
        build_key_columns(id_field, text_field)
    )
    duplicate_keys = materialize_with_stats(
        rows.groupBy(*DOC_KEY).count().where("count > 1").select(*DOC_KEY)
    )
    labelled = label_near_duplicates(rows, similarity, id_field, text_field)
    representatives = labelled.where(F.col("class_id").eqNullSafe(F.col(id_field)))
    if duplicate_keys.count:
        lowest_hash_row = F.min_by(
            "row", F.xxhash64(F.col("row").cast("string"))
        ).alias("row")
        deduplicated = (
            lookup(representatives, duplicate_keys, DOC_KEY, "semi")
            .groupBy(*DOC_KEY)
            .agg(lowest_hash_row)
            .select("row")
        )
        representatives = (
            lookup(representatives, duplicate_keys, DOC_KEY, "anti")
            .select("row")
            .unionByName(deduplicated)
        )
    return representatives.select("row.*")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _cluster_texts(
    texts: DataFrame, num_texts: int, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest`` and ``class_id`` for each distinct text that may have a near duplicate."""
    doc_freqs = count_windows(
        texts.select(*DOC_KEY, "text"),
        total_bytes,
        partial(_build_shingles, width=similarity.shingle_words),
        partial(
            _filter_by_shared_weight, texts=num_texts, threshold=similarity.threshold
        ),
        "id long, tag long, holders binary",
        once_per_text=True,
    )
    sketches = materialise(
        lookup(texts, materialise(doc_freqs), DOC_KEY, "inner")
        .mapInArrow(
            partial(_compute_sketches, texts=num_texts, similarity=similarity),
            "id long, digest binary, total double, own double, "
            "shingles binary, weights binary, buckets array<long>",
        )
        .withColumn("node", F.monotonically_increasing_id())
    ).rows
    vectors = sketches.select("node", "total", "shingles", "weights")

    members = _compare_with_pivots(sketches, vectors)
    is_near_duplicate = F.col("similarity") >= similarity.threshold - _EPSILON
    roots = connected_components(
        members.where(is_near_duplicate).selectExpr("node AS a", "pivot AS b")
    )
    candidate_pairs = _find_candidate_pairs(members, roots, similarity.threshold)
    new_edges = materialise(
        _compute_exact_similarity(candidate_pairs, vectors)
        .where(is_near_duplicate)
        .select("a", "b")
    )
    if new_edges.count:
        roots = connected_components(new_edges.rows.union(roots.rows))

    nodes_with_root = _with_root(sketches.select("node", "id", "digest"), roots)
    class_ids = materialize_with_stats(
        nodes_with_root.groupBy("root").agg(F.min("id").alias("class_id"))
    )
    return lookup(nodes_with_root, class_ids, ["root"]).select("digest", "class_id")


def _build_shingles(texts: pa.Array, width: int) -> Windows:
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, width), counts)
    return Windows(words.hashes(), starts, ends, lengths_to_bounds(counts))


def _filter_by_shared_weight(
    chunk: CountedChunk, texts: int, threshold: float
) -> pa.Table:
    """Keep texts whose shared weight fraction, an upper bound on similarity, meets the threshold."""
    weights = compute_idf(chunk.counts, texts)
    total_weights = sum_segments(weights, chunk.bounds)
    shared_weights = sum_segments(weights * (chunk.counts > 1), chunk.bounds)
    rows = np.flatnonzero(
        (shared_weights > 0)
        & (shared_weights >= (threshold - _EPSILON) * total_weights)
    )
    compressed_freqs = [
        zlib.compress(chunk.counts[chunk.bounds[r] : chunk.bounds[r + 1]], 1)
        for r in rows
    ]
    return pa.table(
        {
            "id": chunk.ids[rows],
            "tag": chunk.tags[rows],
            "holders": pa.array(compressed_freqs, pa.binary()),
        }
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], texts: int, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's band keys, shared shingles, and ``total`` and unshared (``own``) weight."""
    sampler = None
    for chunk in iter_text_chunks(batches):
        num_samples = similarity.bands * similarity.samples_per_band
        sampler = sampler or WeightedSampler(num_samples, similarity.seed)
        windows = _build_shingles(chunk["text"], similarity.shingle_words)
        hashes_by_text = np.split(windows.hashes(), windows.bounds[1:-1])
        rows = chunk.select(["id", "digest"]).to_pylist()
        for row, hashes, compressed_freqs in zip(
            rows, hashes_by_text, chunk["holders"].to_pylist()
        ):
            shingles, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            doc_freqs = np.frombuffer(zlib.decompress(compressed_freqs), np.uint32)[
                first_indices
            ]
            weights = counts * compute_idf(doc_freqs, texts)
            is_shared = doc_freqs > 1
            row |= {
                "total": weights.sum(),
                "own": weights[~is_shared].sum(),
                "shingles": shingles[is_shared].tobytes(),
                "weights": zlib.compress(weights[is_shared], 1),
                "buckets": compute_band_keys(
                    sampler.sample(shingles, weights), similarity.bands
                ),
            }
        yield pa.RecordBatch.from_pylist(rows)


def _compare_with_pivots(sketches: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the members of each multi-text bucket with their ``similarity`` to its ``pivot``."""
    members = sketches.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).selectExpr("node", "total", "own", "bucket", "slice(buckets, 1, band) AS earlier")
    pivot = F.min_by("node", F.struct(F.col("own") / F.col("total"), "total", "node"))
    num_parts = F.ceil(F.count("*") / _MEMBERS_PER_PART).alias("parts")
    buckets = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("size"), num_parts
    )
    members = lookup(
        members, materialize_with_stats(buckets.where("size > 1")), ["bucket"], "inner"
    )
    members = checkpoint(
        members.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    )
    pairs = members.where("node != pivot").selectExpr("node AS a", "pivot AS b", "part")
    pivot_scores = materialise(
        _compute_exact_similarity(pairs, vectors).withColumnsRenamed(
            {"a": "node", "b": "pivot"}
        )
    )
    return checkpoint(lookup(members, pivot_scores, ["node", "pivot"]))


def _find_candidate_pairs(
    members: DataFrame, roots: Measured, threshold: float
) -> DataFrame:
    """Find possible near-duplicate pairs that share a bucket but belong to different clusters.

    Each pair is emitted from its first shared bucket, unless an exact bound prunes it. Weighted
    Jaccard distance obeys the triangle inequality, so near duplicates are at similar distances from
    the pivot. A pair's overlap cannot exceed either text's weight in shared shingles. Nor can it
    exceed either text's overlap with the pivot, unless both outweigh the pivot on the same shingle.
    """
    members_with_root = _with_root(members, roots)
    buckets = members_with_root.groupBy("bucket").agg(
        F.max(F.when(F.col("node") == F.col("pivot"), F.col("root"))).alias("home"),
        (F.min("root") != F.max("root")).alias("is_mixed"),
    )
    candidates = lookup(
        members_with_root,
        materialize_with_stats(buckets.where("is_mixed")),
        ["bucket"],
        "inner",
    )
    candidates = checkpoint(candidates.where("node != pivot"))
    tiled_candidates = candidates.selectExpr("*", f"part div {_PARTS_PER_TILE} AS tile")
    explode_tiles_expr = (
        f"explode(sequence(0, (parts - 1) div {_PARTS_PER_TILE})) AS tile"
    )
    outside_pivot_cluster = candidates.where("root != home").selectExpr(
        "*", explode_tiles_expr
    )

    def build_threshold_predicate(overlap: str) -> str:
        return f"{overlap} >= {threshold - _EPSILON}D * (a.total + b.total - {overlap})"

    join_condition = F.expr(f"""
        a.bucket = b.bucket AND a.tile = b.tile AND (a.root = a.home OR a.root < b.root)
        AND abs(a.similarity - b.similarity) <= {1 - threshold + _EPSILON}D
        AND {build_threshold_predicate("least(a.total - a.own, b.total - b.own)")}
        AND ({build_threshold_predicate("least(a.common, b.common)")} OR arrays_overlap(a.extras, b.extras))
        AND NOT arrays_overlap(a.earlier, b.earlier)
    """)
    pairs = tiled_candidates.alias("a").join(
        outside_pivot_cluster.alias("b").hint("merge"), join_condition
    )
    return pairs.selectExpr("a.node AS a", "b.node AS b", "a.part")


def _compute_exact_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact weighted Jaccard ``similarity`` of each distinct node pair ``(a, b)``.

    ``common`` is the weight of their intersection, and ``extras`` holds short hashes of the
    shingles that ``a`` shares with other texts but not with ``b``. Only the required vectors are
    shuffled, and the vector of ``b`` is sent once per ``part`` of the nodes paired with it.
    """
    required_nodes = (
        pairs.groupBy("a", "b")
        .agg(F.max("part").alias("part"))
        .selectExpr("b", "part", "explode(array(a, b)) AS node")
        .distinct()
    )
    return (
        lookup(vectors, materialize_with_stats(required_nodes), ["node"], "inner")
        .repartition("b", "part")
        .sortWithinPartitions("b", "part", F.col("node") != F.col("b"))
        .select("b", "node", "total", "shingles", "weights")
        .mapInArrow(_compare_with_first, from_arrow_schema(_COMPARISON_SCHEMA))
    )


def _compare_with_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_comparisons() -> Iterator[dict]:
        for b, node, total, shingles, weights in iter_rows(batches, step=16):
            vector = np.frombuffer(shingles, np.uint64), np.frombuffer(
                zlib.decompress(weights)
            )
            if node == b:
                reference_vector, reference_total = vector, total
                continue
            overlap = intersect_weights(*vector, *reference_vector)
            common_weight = overlap.sum()
            yield {
                "a": node,
                "b": b,
                "similarity": common_weight / (total + reference_total - common_weight),
                "common": common_weight,
                "extras": np.unique(
                    vector[0][vector[1] > overlap] % _MAX_EXTRA_CODES
                ).astype(np.int16),
            }

    for rows in batched(iter_comparisons(), 1024):
        yield pa.RecordBatch.from_pylist(rows, _COMPARISON_SCHEMA)


def _with_root(nodes: DataFrame, roots: Measured) -> DataFrame:
    return lookup(nodes, roots, ["node"]).withColumn("root", F.coalesce("root", "node"))
