"""Exact silhouette scores under squared Euclidean distance, computed in linear time.

The mean squared distance from a point to a cluster's points equals its squared distance to the
centroid plus the cluster's variance. This accounts for all pairs without a cross join.
MLlib's evaluator is not used because it treats a weighted point as a single point rather than as
repeated observations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwright.functions.geometry import squared_distance_sql
from deedwright.functions.literals import double_sql
from deedwright.operators.kmeans import compute_cluster_means

MEAN_SILHOUETTE = "sum(weight * silhouette) / sum(weight)"


def with_silhouette(
    points_df: DataFrame, axes: Sequence[str], cluster_col: Column
) -> DataFrame:
    """Add the ``cluster_num`` and the ``silhouette`` of each weighted point.

    ``cluster_col`` must evaluate to one of a fixed set of integers. Singleton clusters score 0,
    and all scores are null if fewer than two clusters have points.
    """
    points_df = points_df.withColumn("cluster_num", cluster_col)
    means = compute_cluster_means(points_df, axes, F.col("cluster_num"))
    if len(means) < 2:
        return points_df.selectExpr("*", "double(NULL) AS silhouette")

    def cluster_case_sql(exprs: dict[int, str]) -> str:
        cases = " ".join(
            f"WHEN {cluster} THEN {expr}" for cluster, expr in exprs.items()
        )
        return f"CASE cluster_num {cases} END"

    centroid_dists = {
        cluster: squared_distance_sql(axes, mean)
        for cluster, (_, mean) in means.items()
    }
    variance_col = F.expr(
        f"sum(weight * {cluster_case_sql(centroid_dists)}) / sum(weight)"
    )
    mean_dists = {
        cluster: f"({centroid_dists[cluster]} + {double_sql(variance)})"
        for cluster, variance in points_df.groupBy("cluster_num")
        .agg(variance_col)
        .collect()
    }
    intra_dists = {
        cluster: f"{mean_dists[cluster]} * {double_sql(count / (count - 1) if count > 1 else None)}"
        for cluster, (count, _) in means.items()
    }
    inter_dists = [
        f"if(cluster_num = {cluster}, NULL, {dist})"
        for cluster, dist in mean_dists.items()
    ]
    return points_df.selectExpr(
        "*",
        f"{cluster_case_sql(intra_dists)} AS _own",
        f"least({', '.join(inter_dists)}) AS _next",
    ).selectExpr(
        *points_df.columns,
        "coalesce(try_divide(_next - _own, greatest(_own, _next)), 0) AS silhouette",
    )


def mean_silhouette(
    points_df: DataFrame, axes: Sequence[str], cluster_col: Column
) -> float | None:
    """Return the weighted mean silhouette score over all points."""
    [(score,)] = (
        with_silhouette(points_df, axes, cluster_col)
        .selectExpr(MEAN_SILHOUETTE)
        .collect()
    )
    return score
