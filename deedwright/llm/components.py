"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.operators.lookup import lookup
from deedwright.runtime import Measured, materialize_with_stats

_EDGES_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> Measured:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, its component's minimum node.

    Root nodes are omitted. Iterations shorten paths until every component is a star. Once the
    graph's measured size fits in one task, it is solved there with the same result. Adjacency
    lists are never collected, so skewed graphs where one node has most of the edges are supported.
    """
    edges = _orient_edges(edges_df)
    while not edges.fits_one_task(_EDGES_PER_TASK):
        min_neighbours = materialize_with_stats(
            edges.rows.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        root_lookup = Measured(
            min_neighbours.rows.withColumnRenamed("node", "root"),
            min_neighbours.count,
            min_neighbours.size,
        )
        two_hop_df = lookup(edges.rows, root_lookup, ["root"])
        if (
            min_neighbours.count == edges.count
            and two_hop_df.filter("lowest IS NOT NULL").isEmpty()
        ):
            return edges
        large_star_edges = _orient_edges(
            two_hop_df.selectExpr("node AS a", "coalesce(lowest, root) AS b")
        )
        edges = _apply_small_star(large_star_edges.rows)
    return materialize_with_stats(
        edges.rows.coalesce(1).mapInArrow(
            _resolve_components_locally, "node long, root long"
        )
    )


def _orient_edges(edges_df: DataFrame) -> Measured:
    oriented_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return materialize_with_stats(oriented_df.distinct())


def _apply_small_star(edges_df: DataFrame) -> Measured:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize_with_stats(
        edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    joined_df = lookup(edges_df, min_neighbours, ["node"])
    return _orient_edges(
        joined_df.selectExpr("explode(array(node, root)) AS a", "lowest AS b")
    )


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, (src, dst) = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root_mask = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]}
    )
