"""Single-shard search by projected distance, with a chi-square stopping test (Sun et al., 2014).

Gaussian projections are 2-stable: a pair's squared distance after projecting to m dimensions is
its true squared distance times a chi-square variable with m degrees of freedom. Once the search
radius exceeds the k-th best true distance times a high quantile of that variable, any closer
neighbour has already been found with high probability. All distances and radii are squared.
"""

from dataclasses import dataclass

import numpy as np

from deedwright.llm.batches import find_run_bounds, concat_ranges
from deedwright.llm.kd_tree import KdTree
from deedwright.llm.numerics import chi_square_quantile

_LEAF_SIZE = 128
_PAIRS_PER_STEP = 2048
_FIRST_REACH, _REACH_GROWTH = 0.05, 2.0
# Keeps duplicate vectors within the search radius when their projections differ by rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors with ids and norms. ``points`` holds the projected unit vectors."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    points: np.ndarray


class Projection:
    """A Gaussian random projection and the stopping test for its output dimension."""

    def __init__(
        self, input_dim: int, output_dim: int, confidence: float, seed: int
    ) -> None:
        self.matrix = np.random.default_rng(seed).normal(size=(input_dim, output_dim))
        self.quantile = chi_square_quantile(confidence, output_dim)

    def apply(self, values: np.ndarray, ids: np.ndarray | None = None) -> Vectors:
        """Normalise and project the vectors.

        Each is first scaled by a power of two, which preserves cosine similarity and prevents
        overflow when squaring.
        """
        values = values.astype(float).reshape(-1, len(self.matrix))
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        norms = np.sqrt(_rowwise_dot(values, values))
        return Vectors(
            ids, values, norms, np.einsum("ij,jk", values / norms[:, None], self.matrix)
        )

    def stopping_reach(self, kth_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected distance to stop at, given the k-th best cosine scores."""
        return self.quantile * (2 - 2 * kth_scores) + _ROUNDING_TOLERANCE


def search_shard(
    shard: Vectors,
    queries: Vectors,
    min_scores: np.ndarray,
    projection: Projection,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` cosine scores, their ids, and the number of candidates scored.

    ``min_scores`` holds, for each query, a score that ``k`` known neighbours already meet, or
    ``-inf`` if there is none. Unfilled result slots also score ``-inf``. Candidates are scanned in
    rounds of increasing projected radius.
    """
    tree = KdTree(shard.points, _LEAF_SIZE)
    scores = np.full((len(min_scores), k), -np.inf)
    ids = np.zeros((len(min_scores), k), np.int64)
    candidate_counts = np.zeros(len(min_scores), np.int64)
    shard_sq_norms, query_sq_norms = (
        _rowwise_dot(batch.points, batch.points) for batch in (shard, queries)
    )
    max_distances = (
        np.sqrt(query_sq_norms) + np.sqrt(shard_sq_norms.max(initial=0))
    ) ** 2 + _ROUNDING_TOLERANCE

    searched_radii = np.full(len(min_scores), -np.inf)
    radius = _FIRST_REACH
    while True:
        score_thresholds = np.maximum(min_scores, scores[:, -1])
        stop_radii = np.minimum(
            projection.stopping_reach(score_thresholds), max_distances
        )
        active = np.flatnonzero(searched_radii < stop_radii)
        if not len(active):
            return scores, ids, candidate_counts
        radii = np.minimum(stop_radii, radius)
        for leaf, query_rows in tree.within(queries.points[active], radii[active]):
            query_rows = active[query_rows]
            leaf_rows = tree.leaves[leaf]
            distances = queries.points[query_rows] @ (-2 * shard.points[leaf_rows].T)
            distances += query_sq_norms[query_rows, None] + shard_sq_norms[leaf_rows]
            is_new = distances > searched_radii[query_rows, None]
            query_idx, shard_idx = np.nonzero(
                is_new & (distances <= radii[query_rows, None])
            )
            query_idx = query_rows[query_idx]
            shard_idx = leaf_rows[shard_idx]
            candidate_counts += np.bincount(query_idx, minlength=len(min_scores))
            similarities = _cosine_similarities(queries, query_idx, shard, shard_idx)
            is_eligible = similarities >= np.maximum(
                min_scores[query_idx], scores[query_idx, -1]
            )
            is_eligible &= queries.ids[query_idx] != shard.ids[shard_idx]
            if is_eligible.any():
                _update_top_k(
                    scores,
                    ids,
                    query_idx[is_eligible],
                    similarities[is_eligible],
                    shard.ids[shard_idx[is_eligible]],
                )
        searched_radii[active], radius = radii[active], radius * _REACH_GROWTH


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _cosine_similarities(
    queries: Vectors, query_idx: np.ndarray, shard: Vectors, shard_idx: np.ndarray
) -> np.ndarray:
    """Score each pair separately, avoiding a matrix product so that equal vectors tie exactly."""
    dots = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        dots[batch] = _rowwise_dot(
            queries.values[query_idx[batch]], shard.values[shard_idx[batch]]
        )
    return dots / (queries.norms[query_idx] * shard.norms[shard_idx])


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    candidate_scores: np.ndarray,
    candidate_ids: np.ndarray,
) -> None:
    """Merge candidates into ``scores`` and ``ids`` in place, breaking ties by the lower id."""
    affected_rows = np.unique(rows)
    k = scores.shape[1]
    rows = np.append(rows, np.repeat(affected_rows, k))
    candidate_scores = np.append(candidate_scores, scores[affected_rows])
    candidate_ids = np.append(candidate_ids, ids[affected_rows])
    order = np.lexsort((candidate_ids, -candidate_scores, rows))
    top_k = order[
        concat_ranges(find_run_bounds(rows[order])[:-1], np.full(len(affected_rows), k))
    ].reshape(-1, k)
    scores[affected_rows], ids[affected_rows] = (
        candidate_scores[top_k],
        candidate_ids[top_k],
    )
