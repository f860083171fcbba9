"""Running totals, running maxima, row numbers and lags over groups too large for a window.

A plain window sends each group to a single task. Here the rows are range-partitioned, each range
is aggregated to one row per group, and a window over those summaries gives each range the state
carried over from earlier ranges. No row-level window exceeds one range, regardless of group size.
"""

from collections.abc import Sequence
from math import ceil, inf, nextafter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.runtime import (
    Measured,
    checkpoint,
    materialize_with_stats,
    get_shuffle_partitions,
)

RANGE_COLUMN = "_range"
# Small ranges let a query for a few ranks skip most rows. Once the range count reaches its cap,
# ranges grow instead, up to a size that one task can sort in memory.
_ROWS_PER_RANGE = 100_000
_MAX_SHORT_RANGES = 2_000
_MAX_RANGE_BYTES = 256 * 2**20
_SKETCH_ACCURACY = 10_000


def with_cumulative_spans(
    df: DataFrame,
    order_cols: Sequence[str],
    keys: Sequence[str] = (),
    weight: str = "1",
    wanted: str = "true",
) -> DataFrame:
    """Compute the cumulative ``weight`` within each group, sorted ascending by ``order_cols``.

    Adds ``span_start`` and ``span_end``, the running totals before and after each row, and the
    group's ``total``. With the default weight these are the 0-based rank, the 1-based rank and the
    group size.

    ``wanted`` is a SQL predicate on those three columns that selects the rows to return. It must
    also hold for any span containing a match, as ranges that fail it are pruned before sorting.
    """
    table = materialize_with_stats(df)
    if table.fits_one_task(_ROWS_PER_RANGE):
        single_range = table.rows.coalesce(1).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
        with_offsets = single_range.selectExpr(
            "*",
            "0L AS _offset",
            f"sum({weight}) {_over_clause([*keys, RANGE_COLUMN])} AS total",
        )
    else:
        partitioned = partition_by_range(table, [*keys, *order_cols])
        subtotals = partitioned.groupBy(*keys, RANGE_COLUMN).agg(
            F.expr(f"sum({weight}) AS weight")
        )
        with_offsets = _join_summaries(
            partitioned, compute_range_offsets(subtotals, keys, wanted), keys
        )
    return with_spans_from_offsets(with_offsets, order_cols, keys, weight).filter(
        wanted
    )


def take_first_rows(df: DataFrame, order_col: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by a unique integer column, with 1-based ``row_no``.

    A quantile sketch with a guaranteed rank error first finds an upper bound on ``order_col``, so
    few rows beyond the requested ones are shuffled.
    """
    if limit < 0:
        raise ValueError(f"Cannot take {limit} rows")
    total = df.count()
    quantile = limit / total + 2 / _SKETCH_ACCURACY if total else 1
    if quantile < 1:
        [(bound,)] = df.agg(
            F.percentile_approx(order_col, quantile, _SKETCH_ACCURACY)
        ).collect()
        # The sketch stores doubles, which may round a large integer down.
        df = df.filter(f"{order_col} <= {int(nextafter(bound, inf))}")
    numbered = with_cumulative_spans(df, [order_col], wanted=f"span_start < {limit}")
    return numbered.select(F.col("span_end").alias("row_no"), *df.columns)


def with_previous_value(
    df: DataFrame, column: str, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the lag of a non-null column within each group, or null for the group's first row."""
    table = materialize_with_stats(df)
    if table.fits_one_task(_ROWS_PER_RANGE):
        return table.rows.selectExpr(
            "*", f"lag({column}) {_over_clause(keys, [order_col])} AS {output_col}"
        )
    partitioned = partition_by_range(table, [*keys, order_col])
    boundary_values = (
        partitioned.groupBy(*keys, RANGE_COLUMN)
        .agg(F.max_by(column, order_col).alias("_last"))
        .selectExpr(
            *keys,
            RANGE_COLUMN,
            f"lag(_last) {_over_clause(keys, [RANGE_COLUMN])} AS _carried",
        )
        .filter("_carried IS NOT NULL")
    )
    lag_within_range = (
        f"lag({column}) {_over_clause([*keys, RANGE_COLUMN], [order_col])}"
    )
    return _join_summaries(partitioned, boundary_values, keys, "left").selectExpr(
        *df.columns, f"coalesce({lag_within_range}, _carried) AS {output_col}"
    )


def filter_running_maxima(
    df: DataFrame, column: str, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the rows where a non-null column equals its running maximum within the group."""
    table = materialize_with_stats(df)
    if table.fits_one_task(_ROWS_PER_RANGE):
        window_input = table.rows
        running_max = f"max({column}) {_over_clause(keys, [order_col])}"
    else:
        partitioned = partition_by_range(table, [*keys, order_col])
        preceding_window = _over_clause(
            keys, [RANGE_COLUMN], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        preceding_maxima = (
            partitioned.groupBy(*keys, RANGE_COLUMN)
            .agg(F.max(column).alias("_top"))
            .selectExpr(
                *keys, RANGE_COLUMN, f"max(_top) {preceding_window} AS _carried"
            )
            .filter("_carried IS NOT NULL")
        )
        window_input = _join_summaries(partitioned, preceding_maxima, keys, "left")
        running_max = f"greatest(max({column}) {_over_clause([*keys, RANGE_COLUMN], [order_col])}, _carried)"
    with_running_max = window_input.selectExpr(
        *df.columns, f"{running_max} AS _highest"
    )
    return with_running_max.filter(f"{column} = _highest").drop("_highest")


def partition_by_range(
    table: Measured, order_cols: Sequence[str], fan_out: int = 1
) -> DataFrame:
    """Range-partition the table by ``order_cols`` and store the partition ID in ``RANGE_COLUMN``.

    Ranges are smaller if the caller will expand each row into ``fan_out`` rows. Spark samples the
    data to choose range boundaries, so the result is checkpointed to keep them stable.
    """
    num_ranges = max(
        1 if table.is_small else get_shuffle_partitions(table.rows.sparkSession),
        min(ceil(table.count * fan_out / _ROWS_PER_RANGE), _MAX_SHORT_RANGES),
        ceil(table.size / _MAX_RANGE_BYTES),
    )
    partitioned = table.rows.repartitionByRange(num_ranges, *order_cols)
    return checkpoint(partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id()))


def compute_range_offsets(
    subtotals: DataFrame, keys: Sequence[str], wanted: str
) -> DataFrame:
    """Compute the start offset and group total of each range that satisfies ``wanted``.

    ``subtotals`` holds the ``weight`` of each group in each range.
    """
    return (
        subtotals.selectExpr(
            "*",
            f"sum(weight) {_over_clause(keys, [RANGE_COLUMN])} AS span_end",
            f"sum(weight) {_over_clause(keys)} AS total",
        )
        .selectExpr("*", "span_end - weight AS span_start")
        .filter(wanted)
        .selectExpr(*keys, RANGE_COLUMN, "span_start AS _offset", "total")
    )


def with_spans_from_offsets(
    df: DataFrame, order_cols: Sequence[str], keys: Sequence[str], weight: str
) -> DataFrame:
    """Add ``span_start`` and ``span_end`` to rows with the ``compute_range_offsets`` columns."""
    running_window = _over_clause(
        [*keys, RANGE_COLUMN], order_cols, "ROWS UNBOUNDED PRECEDING"
    )
    return (
        df.selectExpr("*", f"_offset + sum({weight}) {running_window} AS span_end")
        .selectExpr("*", f"span_end - ({weight}) AS span_start")
        .drop(RANGE_COLUMN, "_offset")
    )


def _over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def _join_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join on group keys and range. Skew is bounded, as no join key exceeds one range."""
    aliases = {name: f"_summary_{name}" for name in (*keys, RANGE_COLUMN)}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    table = materialize_with_stats(summaries.withColumnsRenamed(aliases))
    strategy = "broadcast" if table.is_small else "merge"
    return df.join(table.rows.hint(strategy), join_condition, how).drop(
        *aliases.values()
    )
