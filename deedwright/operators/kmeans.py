"""K-means on weighted points.

Points are passed as a histogram: one row per distinct point, with its row count as ``weight``.
This preserves means and costs, while each pass reads only a small fraction of the rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from math import dist, sqrt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwright.functions.geometry import (
    Centre,
    nearest_centre,
    nearest_squared_distance,
)
from deedwright.functions.literals import double_sql
from deedwright.operators.kernels import run_lloyd_iterations
from deedwright.operators.lookup import lookup
from deedwright.operators.quantiles import histogram
from deedwright.runtime import (
    checkpoint,
    run_concurrently,
    estimate_fit_partitions,
    repartition_for_fit,
    materialize_with_stats,
    union_all,
)
from deedwright.schema import SEED

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
RESTARTS = 3
MAX_POINTS_PER_TASK = 1_000_000

Centres = list[tuple[float, ...]]


def build_weighted_points(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Aggregate rows into weighted points, repartitioned and checkpointed for iterative fitting."""
    points = materialize_with_stats(histogram(df, feature_cols))
    num_partitions = estimate_fit_partitions(df.sparkSession, points.count)
    return checkpoint(repartition_for_fit(points.rows, num_partitions, feature_cols))


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    seed: int = SEED,
    restarts: int = RESTARTS,
) -> dict[int, Centres]:
    """Fit k-means for each k and return the centres, sorted by their last coordinate.

    Returns fewer than k centres if there are fewer than k distinct points. The k-means||
    initialisation can lead to a poor local optimum, so the lowest-cost restart is kept.
    """
    first_points = points.select(*feature_cols).take(max(k_values) + 1)
    coordinates = F.expr(
        f"array({', '.join(f'double({col})' for col in feature_cols)})"
    )
    vectors = points.select(array_to_vector(coordinates).alias("features"), "weight")

    def fit(run: tuple[int, int]) -> tuple[int, float, Centres]:
        k, restart = run
        if len(first_points) <= k:
            # There are at most k distinct points, so each one is its own cluster.
            cost, raw_centres = 0.0, first_points
        else:
            model = KMeans(
                k=k,
                seed=seed + restart,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
                weightCol="weight",
            ).fit(vectors)
            cost, raw_centres = model.summary.trainingCost, model.clusterCenters()
        centres = (tuple(map(float, centre)) for centre in raw_centres)
        return k, cost, sorted(centres, key=lambda centre: centre[::-1])

    results = run_concurrently(
        points.sparkSession, fit, product(k_values, range(restarts))
    )
    return {k: min(result for result in results if result[0] == k)[2] for k in k_values}


def compute_cluster_totals(
    points: DataFrame, feature_cols: Sequence[str], clusterings: Mapping[int, Centres]
) -> dict[int, list[tuple[int, float]]]:
    """Return the row count and sum of squared distances per cluster, for each clustering."""
    assigned = union_all(
        points.select(
            F.lit(key).alias("clustering"),
            nearest_centre(feature_cols, centres).alias("cluster_num"),
            nearest_squared_distance(feature_cols, centres).alias("cost"),
            "weight",
        )
        for key, centres in clusterings.items()
    )
    sums = assigned.groupBy("clustering", "cluster_num").agg(
        F.expr("sum(weight)"), F.expr("sum(weight * cost)")
    )
    totals = {
        (key, cluster): (count, cost) for key, cluster, count, cost in sums.collect()
    }
    return {
        key: [totals.get((key, cluster), (0, 0.0)) for cluster in range(len(centres))]
        for key, centres in clusterings.items()
    }


def compute_cluster_means(
    points: DataFrame, feature_cols: Sequence[str], cluster_col: Column
) -> dict[int, tuple[int, tuple[float, ...]]]:
    """Return the row count and weighted mean of each non-empty cluster."""
    means = points.groupBy(cluster_col).agg(
        F.expr("sum(weight)"),
        *(F.expr(f"sum(weight * {col}) / sum(weight)") for col in feature_cols),
    )
    return {cluster: (count, tuple(mean)) for cluster, count, *mean in means.collect()}


def refine_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_centres: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> Centres:
    """Run Lloyd's algorithm from the given centres, which MLlib's estimator does not support.

    Cluster indices are preserved, and an empty cluster keeps its previous centre.
    """
    centres = [tuple(map(float, centre)) for centre in initial_centres]
    for _ in range(max_iterations):
        means = compute_cluster_means(
            points, feature_cols, nearest_centre(feature_cols, centres)
        )
        new_centres = [
            means[i][1] if i in means else centre for i, centre in enumerate(centres)
        ]
        converged = max(map(dist, new_centres, centres)) <= tolerance
        centres = new_centres
        if converged:
            break
    return centres


def centres_from_column(k: int, feature_cols: Sequence[str]) -> list[Centre]:
    """Return SQL expressions for the coordinates of the k centres in the ``centres`` column."""
    return [
        [f"centres[{cluster}][{i}]" for i in range(len(feature_cols))]
        for cluster in range(k)
    ]


def refine_centres_per_group(
    points: DataFrame,
    feature_cols: Sequence[str],
    group_col: str,
    initial_centres: DataFrame,
    k: int,
    max_iterations: int = MAX_ITERATIONS,
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Run Lloyd's algorithm within each group.

    ``initial_centres`` and the result both hold k ``centres`` per group. A group with few distinct
    points runs all its iterations in a single task. Larger groups stay distributed and are updated
    together, with one aggregation per iteration.
    """
    sizes = points.groupBy(group_col).agg(
        F.expr(f"count(*) <= {max_points_per_task} AS fits_task")
    )
    groups = materialize_with_stats(initial_centres.join(sizes, group_col))
    joined = lookup(points, groups, [group_col], "inner")

    def refine_in_task(pdf: pd.DataFrame) -> pd.DataFrame:
        coordinates = pdf[list(feature_cols)].to_numpy(dtype=float)
        initial = np.stack(pdf["centres"].iat[0])
        centres = run_lloyd_iterations(
            coordinates, pdf["weight"].to_numpy(), initial, max_iterations
        )
        return pd.DataFrame(
            {group_col: [pdf[group_col].iat[0]], "centres": [centres.tolist()]}
        )

    schema = initial_centres.select(group_col, "centres").schema
    small_centres = (
        joined.where("fits_task")
        .groupBy(group_col)
        .applyInPandas(refine_in_task, schema)
    )
    large_initial_centres = groups.rows.where("NOT fits_task").select(
        group_col, "centres"
    )
    if large_initial_centres.isEmpty():
        return small_centres
    large_points = checkpoint(joined.where("NOT fits_task").select(*points.columns))
    large_centres = materialize_with_stats(large_initial_centres)
    for _ in range(max_iterations):
        assigned = lookup(large_points, large_centres, [group_col], "inner").withColumn(
            "cluster_num",
            nearest_centre(feature_cols, centres_from_column(k, feature_cols)),
        )
        large_centres = materialize_with_stats(
            assigned.groupBy(group_col).agg(_updated_centres_expr(k, feature_cols))
        )
    return small_centres.unionByName(large_centres.rows)


def _updated_centres_expr(k: int, feature_cols: Sequence[str]) -> Column:
    """Build the aggregate that sets ``centres`` to the cluster means, skipping empty clusters."""
    new_centres = []
    for cluster, centre in enumerate(centres_from_column(k, feature_cols)):
        in_cluster = f"FILTER (WHERE cluster_num = {cluster})"
        means = [
            f"coalesce(sum(weight * {col}) {in_cluster} / sum(weight) {in_cluster}, max({coord}))"
            for col, coord in zip(feature_cols, centre)
        ]
        new_centres.append(f"array({', '.join(means)})")
    return F.expr(f"array({', '.join(new_centres)}) AS centres")


@dataclass(frozen=True)
class Standardiser:
    """Converts points to and from z-scores, using each feature's sample standard deviation."""

    axes: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def learn(cls, points: DataFrame, feature_cols: Sequence[str]) -> "Standardiser":
        """Fit means and standard deviations in two passes to avoid catastrophic cancellation."""
        count, means = compute_cluster_means(
            points, feature_cols, F.expr("0 AS all")
        ).get(0, (0, [0] * len(feature_cols)))
        sum_squares_exprs = [
            f"if(min({col}) < max({col}), sum(weight * pow({col} - {double_sql(mean)}, 2)), 0)"
            for col, mean in zip(feature_cols, means)
        ]
        [sum_squares] = points.selectExpr(*sum_squares_exprs).collect()
        return cls(
            feature_cols,
            means,
            [sqrt(total / max(count - 1, 1)) for total in sum_squares],
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Replace features with their z-scores. A constant feature becomes 0 and has no effect."""
        return points.withColumns(
            {
                col: (F.col(col) - mean) / stddev if stddev else F.lit(0.0)
                for col, mean, stddev in zip(self.axes, self.means, self.deviations)
            }
        )

    def restore(self, centre: Sequence[float]) -> tuple[float, ...]:
        """Convert a standardised centre back to the original units."""
        components = zip(centre, self.means, self.deviations)
        return tuple(mean + z_score * stddev for z_score, mean, stddev in components)
