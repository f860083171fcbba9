"""Market segmentation: clustering sales by property type code and price.

Features are unscaled unless a report says otherwise, so the clusters are effectively price bands.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.geometry import nearest_centre, nearest_squared_distance
from deedwright.functions.sales import (
    band,
    bin_start,
    has_finite_price,
    encode_property_type,
)
from deedwright.operators.kmeans import (
    Centres,
    Standardiser,
    compute_cluster_totals,
    centres_from_column,
    fit_kmeans,
    refine_centres,
    refine_centres_per_group,
    build_weighted_points,
)
from deedwright.operators.lookup import lookup
from deedwright.operators.ordering import with_cumulative_spans
from deedwright.operators.quantiles import exact_quantiles, histogram
from deedwright.operators.silhouette import (
    MEAN_SILHOUETTE,
    mean_silhouette,
    with_silhouette,
)
from deedwright.plans.prices import price_statistics
from deedwright.runtime import run_concurrently, literal_table, materialize_with_stats
from deedwright.schema import POINT_AXES, PRICE_CAP, SEED
from deedwright.sources.tables import read_deliveries, read_usable_sales

CLUSTER_COUNTS = (2, 3)
# Current centres as (type code, price): low-priced terraces, mid-priced semis, large detached houses.
SEGMENT_CENTRES = ((2.0, 100_000.0), (1.0, 300_000.0), (0.0, 600_000.0))
# Boundaries of the manually defined price bands used as a baseline for fitted clusters.
PRICE_BAND_CUTS = (215_000.0, 550_000.0)
PRICE_BIN_WIDTH = 25_000


def to_clustering_points(
    sales_df: DataFrame, keep: Sequence[str] = (), price_cap: float = PRICE_CAP
) -> DataFrame:
    """Filter to sales priced up to the cap and select their type code and price."""
    filtered_df = sales_df.filter(F.col("price") <= price_cap)
    return filtered_df.select(
        *keep, encode_property_type().alias("property_type_numeric"), "price"
    )


@dataclass(frozen=True)
class Segmentation:
    """K-means clusterings of the same weighted points, numbered by ascending centre price."""

    points: DataFrame
    centres: Mapping[int, Centres]

    @classmethod
    def fit(
        cls,
        points_df: DataFrame,
        cluster_counts: Sequence[int] = CLUSTER_COUNTS,
        seed: int = SEED,
    ) -> "Segmentation":
        """Fit k-means on the output of ``to_clustering_points`` for each k."""
        weighted_df = build_weighted_points(points_df, POINT_AXES)
        return cls(
            weighted_df, fit_kmeans(weighted_df, POINT_AXES, cluster_counts, seed)
        )

    def label(self, points_df: DataFrame) -> DataFrame:
        """Add a ``cluster_num_k<k>`` column for each k, without a join."""
        return points_df.withColumns(
            {
                f"cluster_num_k{k}": nearest_centre(POINT_AXES, centres)
                for k, centres in self.centres.items()
            }
        )

    @cached_property
    def totals(self) -> dict[int, list[tuple[int, float]]]:
        """Each cluster's sale count and sum of squared distances, keyed by k."""
        return compute_cluster_totals(self.points, POINT_AXES, self.centres)

    def centre_table(self, standardiser: Standardiser | None = None) -> DataFrame:
        """Return one row per centre, in original units, with its sale count and k-means cost."""
        unscale = standardiser.restore if standardiser else tuple
        return literal_table(
            self.points.sparkSession,
            (
                (k, cluster, *unscale(centre), *self.totals[k][cluster])
                for k, centres in self.centres.items()
                for cluster, centre in enumerate(centres)
            ),
            "k int, cluster_num int, centre_type double, centre_price double, sale_count bigint,"
            " cost double",
        )

    def grid_table(self, bin_width: int = PRICE_BIN_WIDTH) -> DataFrame:
        """Count sales by k, cluster, type code and price bin, for use in a scatter plot."""
        labels = ", ".join(f"{k}, cluster_num_k{k}" for k in self.centres)
        return (
            self.label(self.points)
            .withColumn("bin_start", bin_start("price", bin_width))
            .selectExpr(
                "*", f"stack({len(self.centres)}, {labels}) AS (k, cluster_num)"
            )
            .groupBy("k", "cluster_num", "property_type_numeric", "bin_start")
            .agg(F.expr("sum(weight) AS sale_count"))
        )

    def score_table(self) -> DataFrame:
        """Return one row per k with its centres, total cost and mean silhouette."""
        spark = self.points.sparkSession
        totals = self.totals

        def build_score_row(k: int) -> tuple:
            centres = self.centres[k]
            return (
                k,
                sum(count for count, _ in totals[k]),
                [centre_type for centre_type, _ in centres],
                [centre_price for _, centre_price in centres],
                sum(cost for _, cost in totals[k]),
                mean_silhouette(
                    self.points, POINT_AXES, nearest_centre(POINT_AXES, centres)
                ),
            )

        return literal_table(
            spark,
            run_concurrently(spark, build_score_row, self.centres),
            "k int, sale_count bigint, centre_types array<double>, centre_prices array<double>,"
            " cost double, silhouette double",
        )


def clustering_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable sales priced up to the cap as clustering points."""
    return to_clustering_points(read_usable_sales(spark, data_dir), ["transaction_id"])


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster centres, sizes and costs for k = 2 and 3."""
    return Segmentation.fit(clustering_points(spark, data_dir)).centre_table()


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, cluster_counts: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Compute the cost and silhouette for each candidate k, for model selection."""
    return Segmentation.fit(
        clustering_points(spark, data_dir), cluster_counts
    ).score_table()


def kmeans_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with type and price scaled equally. Only the cost is in standardised units."""
    points_df = build_weighted_points(clustering_points(spark, data_dir), POINT_AXES)
    standardiser = Standardiser.learn(points_df, POINT_AXES)
    scaled_df = standardiser.apply(points_df)
    segmentation = Segmentation(
        scaled_df, fit_kmeans(scaled_df, POINT_AXES, CLUSTER_COUNTS)
    )
    return segmentation.centre_table(standardiser)


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    start: Sequence[Sequence[float]] = SEGMENT_CENTRES,
) -> DataFrame:
    """Refit the segments from their previous centres, so that cluster numbers stay stable."""
    points_df = build_weighted_points(clustering_points(spark, data_dir), POINT_AXES)
    segmentation = Segmentation(
        points_df, {len(start): refine_centres(points_df, POINT_AXES, start)}
    )
    return segmentation.centre_table().drop("k", "cost")


def county_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters per county, initialised at its lower and upper price quartiles."""
    sales_df = to_clustering_points(read_usable_sales(spark, data_dir), ["county"])
    points_df = materialize_with_stats(
        histogram(sales_df, ["county", *POINT_AXES])
    ).rows
    price_counts_df = histogram(points_df, ["county", "price"], "weight")
    quartiles_df = exact_quantiles(
        price_counts_df, "price", {"q1": 0.25, "q3": 0.75}, ["county"]
    )
    mean_types_df = points_df.groupBy("county").agg(
        F.expr("sum(weight * property_type_numeric) / sum(weight) AS mean_type")
    )
    initial_centres_df = quartiles_df.join(mean_types_df, "county").selectExpr(
        "county", "array(array(mean_type, q1), array(mean_type, q3)) AS centres"
    )
    fitted_centres = materialize_with_stats(
        refine_centres_per_group(
            points_df, POINT_AXES, "county", initial_centres_df, k=2
        )
    )
    cluster_col = nearest_centre(POINT_AXES, centres_from_column(2, POINT_AXES))
    assigned_df = lookup(points_df, fitted_centres, ["county"]).withColumn(
        "cluster_num", cluster_col
    )
    join_keys = ["county", "cluster_num"]
    return (
        fitted_centres.rows.selectExpr(
            "county", "posexplode(centres) AS (cluster_num, centre)"
        )
        .join(histogram(assigned_df, join_keys, "weight"), join_keys, "left")
        .selectExpr(
            *join_keys,
            "centre[0] AS centre_type",
            "centre[1] AS centre_price",
            "coalesce(weight, 0) AS sale_count",
        )
    )


def assign_nearest_centre(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Sequence[float]] = SEGMENT_CENTRES,
) -> DataFrame:
    """Assign each new sale priced up to the cap to its nearest centre, and add the distance."""
    deliveries_df = read_deliveries(
        spark, data_dir, has_finite_price(), ["property_type", "price"]
    )
    return to_clustering_points(deliveries_df, ["delivery_id"]).withColumns(
        {
            "cluster_num": nearest_centre(POINT_AXES, centres),
            "distance": F.sqrt(nearest_squared_distance(POINT_AXES, centres)),
        }
    )


def cluster_profile(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Sequence[float]] = SEGMENT_CENTRES,
) -> DataFrame:
    """Return the count, share and price statistics of each property type within each segment."""
    return (
        clustering_points(spark, data_dir)
        .groupBy(
            nearest_centre(POINT_AXES, centres).alias("cluster_num"),
            "property_type_numeric",
        )
        .agg(F.expr("count(*) AS sale_count"), *price_statistics())
        .selectExpr(
            "cluster_num",
            "property_type_numeric",
            "sale_count",
            "sale_count / sum(sale_count) OVER (PARTITION BY cluster_num) AS cluster_share",
            "min_price",
            "mean_price",
            "max_price",
        )
    )


def type_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by type and price bin, with the cumulative share within each type."""
    points_df = clustering_points(spark, data_dir)
    binned_df = points_df.withColumn("bin_start", bin_start("price", PRICE_BIN_WIDTH))
    bin_counts_df = histogram(binned_df, ["property_type_numeric", "bin_start"])
    return with_cumulative_spans(
        bin_counts_df, ["bin_start"], ["property_type_numeric"], "weight"
    ).selectExpr(
        "property_type_numeric",
        "bin_start",
        "weight AS sale_count",
        "span_end / total AS cumulative_share",
    )


def fitted_cluster_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by fitted cluster, type and price bin for each k, for use in a scatter plot."""
    return Segmentation.fit(clustering_points(spark, data_dir)).grid_table()


def silhouette_of_price_bands(
    spark: SparkSession, data_dir: str, cuts: Sequence[float] = PRICE_BAND_CUTS
) -> DataFrame:
    """Return the mean silhouette per manually defined price band, and overall as band -1."""
    points_df = materialize_with_stats(
        histogram(clustering_points(spark, data_dir), POINT_AXES)
    ).rows
    scored_df = with_silhouette(points_df, POINT_AXES, band("price", cuts))
    aggregates = [
        F.expr("coalesce(sum(weight), 0) AS sale_count"),
        F.expr(f"{MEAN_SILHOUETTE} AS silhouette"),
    ]
    per_band_df = scored_df.groupBy(F.col("cluster_num").alias("band")).agg(*aggregates)
    return per_band_df.unionByName(scored_df.select(F.expr("-1 AS band"), *aggregates))
