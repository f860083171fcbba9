"""Expand weighted rows into individual rows, even when the weights are heavily skewed."""

from pyspark.sql import DataFrame

_COPIES_PER_CHUNK = 4_096


def split_weights(weighted_df: DataFrame) -> DataFrame:
    """Split each row's ``weight`` into bounded chunks, identified by a ``first_copy`` offset."""
    offsets_expr = (
        f"explode(sequence(0L, weight - 1, {_COPIES_PER_CHUNK})) AS first_copy"
    )
    return weighted_df.selectExpr("*", offsets_expr).selectExpr(
        "* EXCEPT (weight)",
        f"least(weight - first_copy, {_COPIES_PER_CHUNK}) AS weight",
    )


def explode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per copy with a zero-based ``copy_no``, without a shuffle."""
    copy_no_expr = "explode(sequence(first_copy, first_copy + weight - 1)) AS copy_no"
    return chunks_df.selectExpr("* EXCEPT (weight, first_copy)", copy_no_expr)


def replicate_by_weight(weighted_df: DataFrame) -> DataFrame:
    """Repeat each row ``weight`` times. Only the chunks of high-weight rows are shuffled."""
    low_weight_df = split_weights(weighted_df.filter(f"weight <= {_COPIES_PER_CHUNK}"))
    high_weight_df = split_weights(weighted_df.filter(f"weight > {_COPIES_PER_CHUNK}"))
    # These few rows explode into many, so set a partition count to stop Spark coalescing them.
    num_partitions = weighted_df.sparkSession.sparkContext.defaultParallelism
    return explode_chunks(
        low_weight_df.unionByName(
            high_weight_df.repartition(num_partitions, *high_weight_df.columns)
        )
    )
