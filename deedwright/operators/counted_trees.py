"""Train MLlib trees on aggregated row counts when the individual rows do not fit in memory.

A tree depends only on which bin a numeric value falls in. Rows with the same bins, categories and
label are aggregated into one *binned example*, which preserves the counts at every split. The
vocabulary bounds the number of binned examples, regardless of row count or numeric cardinality.
"""

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import inf, isqrt, nextafter

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.literals import double_sql
from deedwright.operators.copies import replicate_by_weight
from deedwright.operators.features import Formula
from deedwright.operators.quantiles import histogram
from deedwright.operators.splits import random_by_key
from deedwright.runtime import (
    Measured,
    checkpoint,
    run_concurrently,
    literal_table,
    materialize_with_stats,
)

# MLlib discretises a numeric feature into this many quantile bins, using a sample of this size.
BINS = 32
_SAMPLE_ROWS = 10_000

BinEdges = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Cells(Measured):
    """Materialized binned examples, with the bin edges of each numeric column."""

    edges: BinEdges = field(compare=False)


def build_binned_examples(
    examples_df: DataFrame,
    formula: Formula,
    row_count: int,
    placeholder_label: str,
    seed: int,
) -> Cells:
    """Bin examples that represent ``row_count`` rows, summing their ``weight``.

    Zero-weight sentinel rows are added just below and above every threshold. MLlib splits midway
    between adjacent values, so the trees use exactly these thresholds and apply to unbinned data.
    """
    thresholds = _sample_thresholds(examples_df, formula.numeric, row_count, seed)
    edges = {
        name: [nextafter(cut, direction) for cut in cuts for direction in (-inf, inf)]
        or [1.0]
        for name, cuts in thresholds.items()
    }
    max_edges = max(map(len, edges.values()), default=1)
    sentinels_df = literal_table(
        examples_df.sparkSession,
        [
            (
                placeholder_label,
                0,
                *(col_edges[i % len(col_edges)] for col_edges in edges.values()),
            )
            for i in range(max_edges)
        ],
        ", ".join(
            [
                f"{formula.label} string",
                "weight long",
                *(f"{name} double" for name in edges),
            ]
        ),
    )
    binned_df = aggregate_by_bin(examples_df, formula, edges)
    materialized = materialize_with_stats(
        binned_df.unionByName(sentinels_df, allowMissingColumns=True)
    )
    return Cells(materialized.rows, materialized.count, materialized.size, edges)


def aggregate_by_bin(
    examples_df: DataFrame, formula: Formula, edges: BinEdges
) -> DataFrame:
    """Sum the weights of examples that have the same numeric bins, categories and label."""
    binned_df = examples_df.withColumns(
        {name: _snap_to_bin_edge(name, col_edges) for name, col_edges in edges.items()}
    )
    return histogram(binned_df, formula.columns, "weight")


def get_max_bins(binned: Measured) -> int:
    """Return a ``maxBins`` that preserves every threshold. MLlib samples ``maxBins**2`` rows."""
    return max(2 * BINS, isqrt(binned.count) + 1)


def fit_forest(
    make_estimator: Callable[..., RandomForestClassifier],
    binned_df: DataFrame,
    key_cols: Sequence[str],
) -> RandomForestClassificationModel:
    """Fit the forest from ``make_estimator`` on binned examples, with row-level bootstrapping.

    Each row is sampled Poisson(1) times, so an example of weight n is sampled Poisson(n) times.
    MLlib would sample whole examples, so each tree is fitted separately on weights sampled here.
    """
    forest = make_estimator()
    seed = forest.getSeed()
    num_trees = forest.getNumTrees()
    tree_seeds = random.Random(seed).sample(range(2**62), num_trees)
    subset_strategy = "sqrt" if num_trees > 1 else "all"

    @F.udf("array<long>")
    def sample_weights(key, weight):
        return np.random.default_rng(key % 2**64).poisson(weight, num_trees).tolist()

    bootstrap_df = checkpoint(
        binned_df.withColumn(
            "weight", sample_weights(F.xxhash64(F.lit(seed), *key_cols), "weight")
        ).drop(*key_cols)
    )

    def fit_tree(index: int) -> DecisionTreeClassificationModel:
        estimator = make_estimator(
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy=subset_strategy,
            seed=tree_seeds[index],
        )
        return estimator.fit(
            bootstrap_df.withColumn("weight", F.col("weight")[index])
        ).trees[0]

    spark = binned_df.sparkSession
    return _to_mllib_forest(
        spark, forest, run_concurrently(spark, fit_tree, range(num_trees))
    )


def _sample_thresholds(
    examples_df: DataFrame, columns: Sequence[str], row_count: int, seed: int
) -> dict[str, list[float]]:
    """Compute each column's thresholds from a uniform sample of the expanded rows."""
    if not columns:
        return {}
    numeric_cols = [F.col(name).cast("double") for name in columns]
    keyed_df = examples_df.select(
        *numeric_cols, F.xxhash64(*examples_df.columns).alias("_example"), "weight"
    )
    is_sampled = (
        random_by_key("_example", "copy_no", seed=seed) < _SAMPLE_ROWS / row_count
    )
    sample = replicate_by_weight(keyed_df).filter(is_sampled).select(*columns).toArrow()
    return {name: _compute_thresholds(sample[name].to_numpy()) for name in columns}


def _compute_thresholds(sample: np.ndarray) -> list[float]:
    """Return the midpoints between adjacent values that best approximate equal-frequency bins."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(values) <= BINS:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts)
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * len(sample) / BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return thresholds


def _snap_to_bin_edge(column: str, edges: Sequence[float]) -> Column:
    """Map each value to the upper edge of its bin, or to the lower edge for the last bin."""
    upper_bounds = edges[1::2]
    bin_values = [*edges[::2], edges[-1]]

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return double_sql(bin_values[low])
        mid = (low + high) // 2
        branches = f"{build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)}"
        return f"if({column} < {double_sql(upper_bounds[mid])}, {branches})"

    return F.expr(build_search_sql(0, len(upper_bounds)))


def _to_mllib_forest(
    spark: SparkSession,
    forest: RandomForestClassifier,
    trees: Sequence[DecisionTreeClassificationModel],
) -> RandomForestClassificationModel:
    """Build a standard MLlib forest from fitted trees, using the JVM-only constructor."""
    java_package = spark._jvm.org.apache.spark.ml.classification
    java_trees = forest._new_java_array(
        [tree._java_obj for tree in trees], java_package.DecisionTreeClassificationModel
    )
    shape = (trees[0].numFeatures, trees[0].numClasses)
    java_model = java_package.RandomForestClassificationModel(
        forest.uid, java_trees, *shape
    )
    return forest._copyValues(RandomForestClassificationModel(java_model))
