"""Mergeable, bounded-size sketches for approximate quantiles and distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# A KLL sketch of this size takes about 20 kB and has a rank error of about 0.4%.
_KLL_SIZE = 800
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def build_quantile_sketches(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Return each group's exact ``sale_count`` and a KLL ``sketch`` of a non-null column."""
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS sale_count"),
        F.expr(f"kll_sketch_agg_double({column}, {_KLL_SIZE}) AS sketch"),
    )


def estimate_quantiles(
    sketches: GroupedData, probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge grouped, rolled-up or cubed sketches and estimate the named quantiles per group."""
    merged_df = sketches.agg(
        F.expr("sum(sale_count) AS sale_count"),
        F.expr(f"kll_merge_agg_double(sketch, {_KLL_SIZE}) AS sketch"),
    )
    estimates = [
        f"kll_sketch_get_quantile_double(sketch, {probability}D) AS {name}"
        for name, probability in probabilities.items()
    ]
    return merged_df.selectExpr("*", *estimates).drop("sketch")


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``value_count`` and a ``distinct_estimate`` in a single pass."""
    profiles = []
    for name in columns:
        # Hash the values first because the sketch ignores empty strings.
        sketch = (
            f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_HLL_BITS})"
        )
        profiles.append(
            f"struct('{name}' AS column_name, count({name}) AS value_count,"
            f" least(hll_sketch_estimate({sketch}), count({name})) AS distinct_estimate)"
        )
    return df.agg(F.expr(f"array({', '.join(profiles)}) AS found")).selectExpr(
        "inline(found)"
    )
