"""Exact quantiles without collecting a column, or a group's values, into a single partition.

Values are first aggregated into a histogram, which collapses duplicates before the shuffle. Ranks
are then located by range partition (see ``ordering``), and only the ranges that contain a target
rank are sorted. Quantile p lies at position (n - 1) p of the sorted values and is interpolated
linearly, which is type 7 in Hyndman and Fan (1996).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.functions.literals import double_sql
from deedwright.operators.ordering import (
    RANGE_COLUMN,
    partition_by_range,
    compute_range_offsets,
    with_spans_from_offsets,
    with_cumulative_spans,
)
from deedwright.runtime import checkpoint, materialize_with_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_STEPS_PER_TASK = 16


def histogram(df: DataFrame, columns: Sequence[str], weight: str = "1") -> DataFrame:
    """Group by ``columns`` and return each group's total ``weight`` (the row count by default)."""
    return df.groupBy(*columns).agg(F.expr(f"sum({weight}) AS weight"))


def exact_quantiles(
    counts_df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's total ``weight`` and one column per named quantile from a histogram.

    Null values are ignored. Without keys there is always one row, with null quantiles if the
    histogram is empty.
    """
    non_null_df = counts_df.filter(f"{column} IS NOT NULL")
    spans_df = with_cumulative_spans(
        non_null_df, [column], keys, "weight", _overlaps_quantile_sql(probabilities)
    )
    return _interpolate_quantiles(spans_df, column, probabilities, keys)


def compute_quartile_cuts(
    df: DataFrame, column: str, weight: str = "1"
) -> list[float | None]:
    """Return the three quartiles of a column, for use as cut points in ``band``."""
    [quartiles] = exact_quantiles(
        histogram(df, [column], weight), column, QUARTILES
    ).collect()
    return [quartiles[name] for name in QUARTILES]


def discrete_percentiles(
    counts_df: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return the smallest value whose cumulative weight reaches each ``percent`` of the total.

    There is no interpolation, so the column can have any sortable type.
    """

    def contains_percentile_sql(percent: int | str) -> str:
        return f"100 * span_start < {percent} * total AND {percent} * total <= 100 * span_end"

    spans_df = with_cumulative_spans(
        counts_df,
        [column],
        (),
        "weight",
        " OR ".join(map(contains_percentile_sql, percents)),
    )
    return (
        spans_df.selectExpr(
            "*", f"explode(array({', '.join(map(str, percents))})) AS percent"
        )
        .filter(contains_percentile_sql("percent"))
        .select("percent", column)
    )


def running_quantiles(
    deltas_df: DataFrame,
    column: str,
    last_step: int,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the quantiles of a changing multiset after each ``step`` up to ``last_step``.

    Each delta adds ``weight`` copies of a value at its step, or removes them if the weight is
    negative. The multiset is never rebuilt per step: only the size of each value range is
    carried forward, and each step reads only the ranges that contain its quantiles. Steps at
    which the multiset is empty produce no row.
    """
    quantile_filter = _overlaps_quantile_sql(probabilities)
    net_deltas = materialize_with_stats(
        histogram(deltas_df, ["step", column], "weight")
    )
    partitioned_df = partition_by_range(net_deltas, [column], fan_out=last_step)
    step_window = f"OVER (PARTITION BY {RANGE_COLUMN} ORDER BY step)"
    range_sizes_df = (
        histogram(partitioned_df, [RANGE_COLUMN, "step"], "weight")
        .selectExpr(
            RANGE_COLUMN,
            f"sum(weight) {step_window} AS weight",
            f"sequence(step, lead(step, 1, {last_step + 1}) {step_window} - 1) AS steps",
        )
        .selectExpr(RANGE_COLUMN, "weight", "explode(steps) AS step")
    )
    # A few ranges contain most steps' quantiles, so replicate them per batch of steps to avoid skew.
    offsets_df = compute_range_offsets(range_sizes_df, ["step"], quantile_filter)
    offsets_df = checkpoint(
        offsets_df.selectExpr("*", f"step div {_STEPS_PER_TASK} AS _span")
    )
    range_batches_df = offsets_df.groupBy(RANGE_COLUMN).agg(
        F.collect_set("_span").alias("_spans")
    )
    deltas_to_date_df = (
        partitioned_df.withColumnRenamed("step", "since")
        .join(range_batches_df, RANGE_COLUMN)
        .selectExpr("* EXCEPT (_spans)", "explode(_spans) AS _span")
        .join(offsets_df.hint("merge"), [RANGE_COLUMN, "_span"])
        .filter("since <= step")
    )
    step_counts_df = histogram(
        deltas_to_date_df, ["step", RANGE_COLUMN, "_offset", "total", column], "weight"
    )
    spans_df = with_spans_from_offsets(
        step_counts_df.filter("weight > 0"), [column], ["step"], "weight"
    )
    return _interpolate_quantiles(
        spans_df.filter(quantile_filter), column, probabilities, ["step"]
    )


def _quantile_position_sql(probability: float, total: str = "total") -> str:
    if not 0 <= probability <= 1:
        raise ValueError(f"{probability} is not a probability")
    return f"(({total} - 1) * {double_sql(probability)})"


def _overlaps_quantile_sql(probabilities: Mapping[str, float]) -> str:
    positions = map(_quantile_position_sql, probabilities.values())
    return " OR ".join(
        f"span_start <= ceil{pos} AND span_end > floor{pos}" for pos in positions
    )


def _interpolate_quantiles(
    spans_df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str],
) -> DataFrame:
    quantiles = []
    for name, probability in probabilities.items():
        lower = f"max(if(span_start <= floor{_quantile_position_sql(probability)}, double({column}), NULL))"
        upper = f"min(if(span_end > ceil{_quantile_position_sql(probability)}, double({column}), NULL))"
        fraction = f"({_quantile_position_sql(probability, 'max(total)')} % 1)"
        interpolated = f"(1 - {fraction}) * {lower} + {fraction} * {upper}"
        quantiles.append(
            F.expr(f"if({lower} = {upper}, {lower}, {interpolated}) AS {name}")
        )
    return spans_df.groupBy(*keys).agg(
        F.expr("coalesce(max(total), 0) AS weight"), *quantiles
    )
