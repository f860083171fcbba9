"""Approximate nearest neighbour search by cosine similarity, using a kd-tree on random projections.

The top levels of the tree are fitted on a sample and partition the vectors into cells. Oversized
cells are split into shards by id hash, and each task builds a local kd-tree for its shard. A query
first searches one shard of its home cell. Those results determine the search radius of the stopping
test, and a second pass probes only the shards of cells within that radius.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedwright.llm.batches import find_run_bounds, concat_ranges
from deedwright.llm.kd_tree import KdTree
from deedwright.llm.projected_search import Projection, Vectors, search_shard
from deedwright.llm.sampling import bounded_sample
from deedwright.operators.lookup import lookup
from deedwright.runtime import checkpoint, materialize_with_stats

_SHARD_KEYS = ["cell", "part"]
_QUERY_KEYS = ["id", "tag"]
_MIN_SAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class Search:
    """Search settings. Each true neighbour is found with probability at least ``confidence``.

    Cells are fitted on at most ``max_sample`` vectors. Each task processes about ``shard_size``
    vectors (at most roughly twice that) and about ``block_size`` queries.
    """

    k: int = 5
    dimensions: int = 12
    confidence: float = 0.99
    max_sample: int = 50_000
    shard_size: int = 4_096
    block_size: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.confidence < 1:
            raise ValueError("The confidence must lie strictly between 0 and 1")
        if (
            min(
                self.k,
                self.dimensions,
                self.max_sample,
                self.shard_size,
                self.block_size,
            )
            < 1
        ):
            raise ValueError("Counts and sizes must be at least 1")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: Search = Search(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id, rank, neighbour_id, score``.

    Vectors with the query's own id are excluded. The score is the exact cosine similarity in double
    precision. Ranks start at 1, with ties broken by the lower id. A query with fewer than ``k``
    candidates returns all of them.

    Rows in either input are dropped if the id or vector is null, or if the vector is all zeros, has
    a null or non-finite component, or does not have the most common length. Identical rows are
    deduplicated; different vectors with the same id are treated separately. Other columns are
    ignored. The result is empty if either input is empty.
    """
    vectors, queries = (
        _select_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    length, count = length_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    vectors, queries = (
        df.filter(F.size("vector") == length) for df in (vectors, queries)
    )

    projection = Projection(length, config.dimensions, config.confidence, config.seed)
    cells = _Cells.fit(vectors, count, projection, config)
    assigned_vectors = checkpoint(
        vectors.distinct().withColumn("cell", cells.home(F.col("vector")))
    )
    num_shards = F.ceil(F.count("*") / (2 * config.shard_size)).alias("parts")
    shard_counts = materialize_with_stats(
        assigned_vectors.groupBy("cell").agg(num_shards)
    )
    shard_id = F.pmod(F.xxhash64("id"), "parts")
    index = lookup(assigned_vectors, shard_counts, ["cell"]).withColumn(
        "part", shard_id
    )

    assigned_queries = checkpoint(
        queries.distinct().withColumn("cell", cells.home(F.col("vector")))
    )
    assigned_queries = (
        lookup(assigned_queries, shard_counts, ["cell"])
        .withColumn("part", shard_id)
        .drop("parts")
    )
    no_min_score = F.lit(float("-inf"))
    home_results = checkpoint(
        _search_shards(
            index,
            assigned_queries.withColumn("floor", no_min_score),
            projection,
            config,
        )
    )

    min_scores = home_results.groupBy(*_QUERY_KEYS).agg(
        F.min("score").alias("floor"), F.count("*").alias("n")
    )
    candidate_cells = (
        assigned_queries.join(
            min_scores.filter(F.col("n") == config.k), _QUERY_KEYS, "left"
        )
        .withColumns(
            {"home": F.struct(*_SHARD_KEYS), "floor": F.coalesce("floor", no_min_score)}
        )
        .withColumn(
            "cell", F.explode(cells.within_reach(F.col("vector"), F.col("floor")))
        )
    )
    probes = (
        lookup(candidate_cells, shard_counts, ["cell"], "inner")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter(F.struct(*_SHARD_KEYS) != F.col("home"))
    )
    rank_window = Window.partitionBy(*_QUERY_KEYS).orderBy(
        F.desc("score"), "neighbour_id"
    )
    return (
        home_results.unionByName(_search_shards(index, probes, projection, config))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= config.k)
        .selectExpr("id AS query_id", "rank", "neighbour_id", "score")
    )


@dataclass(frozen=True)
class _Cells:
    """The top kd-tree levels as column expressions, with fewer leaves than sampled rows."""

    tree: KdTree
    projection: Projection

    @staticmethod
    def fit(
        vectors: DataFrame, count: int, projection: Projection, config: Search
    ) -> "_Cells":
        @F.arrow_udf("array<double>")
        def project(values: pa.Array) -> pa.Array:
            return pa.array(
                list(_project(values, projection).points), pa.list_(pa.float64())
            )

        sample = bounded_sample(vectors, _QUERY_KEYS, config.max_sample, config.seed)
        points = (
            sample.select("tag", project("vector").alias("point"))
            .toArrow()
            .sort_by("tag")
        )
        points = (
            pc.list_flatten(points["point"]).to_numpy().reshape(-1, config.dimensions)
        )
        leaf_size = ceil(len(points) * config.shard_size / max(count, 1))
        return _Cells(KdTree(points, max(leaf_size, _MIN_SAMPLES_PER_CELL)), projection)

    def home(self, vector: Column) -> Column:
        tree, projection = self.tree, self.projection

        @F.arrow_udf("long")
        def assign_cell(values: pa.Array) -> pa.Array:
            return pa.array(tree.locate(_project(values, projection).points))

        return assign_cell(vector)

    def within_reach(self, vector: Column, min_score: Column) -> Column:
        tree, projection = self.tree, self.projection

        @F.arrow_udf("array<long>")
        def find_candidate_cells(values: pa.Array, min_scores: pa.Array) -> pa.Array:
            radii = projection.stopping_reach(min_scores.to_numpy())
            cells = [[] for _ in range(len(values))]
            for leaf, rows in tree.within(_project(values, projection).points, radii):
                for row in rows:
                    cells[row].append(leaf)
            return pa.array(cells, pa.list_(pa.int64()))

        return find_candidate_cells(vector, min_score)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    return vectors.filter("""
        id IS NOT NULL
        AND forall(vector, x -> abs(double(x)) < double('inf'))
        AND exists(vector, x -> x != 0)
    """).withColumn("tag", F.xxhash64("vector"))


def _project(
    values: pa.Array, projection: Projection, ids: np.ndarray | None = None
) -> Vectors:
    return projection.apply(pc.list_flatten(values).to_numpy(), ids)


def _search_shards(
    index: DataFrame, probes: DataFrame, projection: Projection, config: Search
) -> DataFrame:
    """Run the queries routed to each shard. Hot shards are replicated once per query block."""

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = _drop_excess_duplicates(shard, config.k)
        shard_vectors, query_vectors = (
            _project(table["vector"], projection, table["id"].to_numpy())
            for table in (shard, block)
        )
        min_scores = block["floor"].to_numpy()
        scores, ids, _ = search_shard(
            shard_vectors, query_vectors, min_scores, projection, config.k
        )
        hit_indices = np.nonzero(np.isfinite(scores))
        results = (
            block.select(_QUERY_KEYS)
            .take(hit_indices[0])
            .append_column("neighbour_id", [ids[hit_indices]])
        )
        return results.append_column("score", [scores[hit_indices]])

    num_blocks = F.ceil(F.count("*") / config.block_size).alias("blocks")
    block_counts = materialize_with_stats(probes.groupBy(*_SHARD_KEYS).agg(num_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    query_block_id = F.pmod(F.xxhash64(*_QUERY_KEYS), "blocks").alias("block")
    columns = [*_SHARD_KEYS, *_QUERY_KEYS, "vector"]
    group_keys = [*_SHARD_KEYS, "block"]
    replicated_shards = lookup(index, block_counts, _SHARD_KEYS, "inner").select(
        *columns, all_block_ids
    )
    salted_queries = lookup(probes, block_counts, _SHARD_KEYS, "inner").select(
        *columns, "floor", query_block_id
    )
    return (
        replicated_shards.groupBy(*group_keys)
        .cogroup(salted_queries.groupBy(*group_keys))
        .applyInArrow(
            search_block, "id long, tag long, neighbour_id long, score double"
        )
    )


def _drop_excess_duplicates(shard: pa.Table, k: int) -> pa.Table:
    """Keep the ``k + 1`` lowest ids for each distinct vector.

    Only the ``k`` lowest can rank in the top k. The extra one allows for excluding a self-match.
    """
    shard = shard.sort_by([("tag", "ascending"), ("id", "ascending")])
    run_bounds = find_run_bounds(shard["tag"].to_numpy())
    return shard.take(
        concat_ranges(run_bounds[:-1], np.minimum(np.diff(run_bounds), k + 1))
    )
