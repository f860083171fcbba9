"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.functions.literals import strings_sql
from deedwright.runtime import Measured, get_shuffle_partitions, unique_column_name

# The minimum support that ``freqItems`` accepts.
_MIN_KEY_FREQUENCY = 1e-4
_MAX_SALTS = 1024
MAX_IN_FILTER_KEYS = 5_000


def lookup(
    df: DataFrame, table: Measured, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is left, inner, semi or anti.

    A small table is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, and
    any key (including null) with more rows than an average partition is salted: its rows are
    spread across tasks and the matching lookup row is replicated to each of them.
    """
    if table.is_small:
        return df.join(F.broadcast(table.rows), list(join_keys), how)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    hashes = df.selectExpr(f"{key_hash} AS key_hash")
    [(hot_hashes,)] = hashes.freqItems(
        ["key_hash"], max(1 / num_partitions, _MIN_KEY_FREQUENCY)
    ).collect()
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{h}L' for h in hot_hashes)})"
        if hot_hashes
        else "false"
    )

    # Salt by input partition ID, which is stable across retries and spreads out duplicate rows.
    num_salts = min(num_partitions, _MAX_SALTS)
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, F.expr(f"if({is_hot}, spark_partition_id() % {num_salts}, 0)")
    )
    replicated = table.rows.withColumn(
        salt_col, F.expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    )
    return salted.join(replicated.hint("merge"), [*join_keys, salt_col], how).drop(
        salt_col
    )


def filter_by_keys(df: DataFrame, key_table: Measured) -> DataFrame:
    """Return the rows whose key is in ``key_table``, a single column of unique, non-null strings.

    A small key set is inlined as an IN filter, so predicate pushdown can skip files and pages.
    """
    [key] = key_table.rows.columns
    if not key_table.fits_one_task(MAX_IN_FILTER_KEYS):
        return lookup(df, key_table, [key], "semi")
    in_list = strings_sql(value for (value,) in key_table.rows.collect())
    return df.filter(f"{key} IN ({in_list})" if in_list else "false")
