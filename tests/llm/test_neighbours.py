"""Tests for projection-based approximate nearest neighbour search, checked against brute force."""

import numpy as np
import pytest
from deedwright.llm.kd_tree import KdTree
from deedwright.llm.neighbours import Search, find_nearest_neighbours
from deedwright.llm.numerics import chi_square_quantile
from deedwright.llm.projected_search import Projection, search_shard
from tests.llm.corpora import with_colliding_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows, vectors, query_ids):
    """Return recall@5 against exact cosine search, and assert that scores and ranks are valid."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")
            if vec_id != query_id
        ][:5]
        _, ranks, ids, scores = zip(*sorted(row for row in rows if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(expected_ids))
    assert len(rows) == 5 * len(query_ids)
    return hits / len(rows)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 32))
    return centroids[rng.integers(40, size=count)] + rng.normal(0, 0.15, (count, 32))


def test_recall_across_shards_and_blocks_with_heavily_duplicated_vector(
    spark, either_plan
):
    vectors = np.vstack(
        [make_clustered_vectors(900), np.random.default_rng(1).normal(size=(600, 32))]
    )
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA).coalesce(
        3
    )
    config = Search(shard_size=100, block_size=30, max_sample=400)
    rows = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), config).collect()
    assert recall(rows, vectors, range(0, 1500, 20)) >= 0.97
    assert [row.neighbour_id for row in sorted(rows) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_early_termination_skips_most_vectors_and_trades_cost_for_recall():
    vectors = make_clustered_vectors(4000)
    ids = np.arange(4000)
    results = []
    for confidence in (0.2, 0.99):
        projection = Projection(32, 12, confidence, seed=0)
        shard = projection.apply(vectors, ids)
        queries = projection.apply(vectors[:50], ids[:50])
        scores, neighbour_ids, n_verified = search_shard(
            shard, queries, np.full(50, -np.inf), projection, 5
        )
        rows = [
            (q, r + 1, neighbour_ids[q, r], scores[q, r])
            for q in range(50)
            for r in range(5)
        ]
        results.append((recall(rows, vectors, range(50)), n_verified.mean()))
    (low_conf_recall, low_conf_cost), (high_conf_recall, high_conf_cost) = results
    assert low_conf_recall < high_conf_recall and low_conf_cost < high_conf_cost
    assert high_conf_recall >= 0.97 and high_conf_cost < 200


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 7), (0.99, 12)]
    ]
    assert quantiles == pytest.approx([3.841, 6.346, 26.217], abs=1e-3)


def test_kd_tree_finds_all_points_within_radius_and_prunes_leaves():
    points, queries = np.split(np.random.default_rng(0).normal(size=(2020, 3)), [2000])
    tree = KdTree(points, 16)
    visited = np.zeros((20, 2000), bool)
    for leaf, rows in tree.within(queries, np.full(20, 0.2)):
        visited[np.ix_(rows, tree.leaves[leaf])] = True
    assert (
        visited[((queries[:, None] - points) ** 2).sum(axis=2) <= 0.2].all()
        and visited.mean() < 0.2
    )
    assert all(
        row in tree.leaves[leaf] for row, leaf in enumerate(tree.locate(points + 1e-12))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [0.0, 1e300]), (2, [0.0, 1e-300])]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = with_colliding_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(2)
    )
    assert sorted(find_nearest_neighbours(df, df).collect()) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 0.0),
    ]
    assert find_nearest_neighbours(df.limit(0), df).collect() == []
    assert find_nearest_neighbours(df, df.limit(0)).collect() == []
