"""Random train/test splits and folds, assigned as a column rather than as copies of the data.

Each row gets a pseudo-random value in [0, 1). It is hashed from a key when related rows must stay
together, or from the row's content and copy number when row-level proportions must hold despite
duplicate keys or rows. Both are deterministic for a seed, regardless of row order or partitioning.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwright.functions.literals import double_sql, string_sql
from deedwright.operators.copies import replicate_by_weight
from deedwright.operators.quantiles import histogram
from deedwright.schema import SEED

TRAINING, TESTING = "training", "testing"
HOLDOUT_WEIGHTS = {TRAINING: 0.8, TESTING: 0.2}

_MANTISSA_BITS = 53


def random_by_key(*keys: str, seed: int = SEED) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on the keys and the seed."""
    bits = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), {64 - _MANTISSA_BITS})"
    return F.expr(f"{bits} / {2**_MANTISSA_BITS}D")


def assign_random_splits(
    df: DataFrame, folds: int | None = None, holdout: bool = False, seed: int = SEED
) -> DataFrame:
    """Randomly assign each row a ``fold``, a hold-out ``split``, or both.

    Duplicate rows are counted and then numbered, so each copy is assigned independently.
    """
    assigned_df = replicate_by_weight(histogram(df, df.columns))
    random_col = random_by_key(*df.columns, "copy_no", seed=seed)
    if folds is not None:
        assigned_df = with_fold(assigned_df, random_col, folds)
    if holdout:
        assigned_df = with_split(assigned_df, random_col)
    return assigned_df.drop("copy_no")


def with_split(
    df: DataFrame, random_col: Column, weights: Mapping[str, float] = HOLDOUT_WEIGHTS
) -> DataFrame:
    """Add a ``split`` column with each row's split name. The weights need not sum to 1."""
    if sum(weights.values()) <= 0 or min(weights.values()) < 0:
        raise ValueError(f"Weights must not be negative or all zero: {dict(weights)}")
    upper_bounds = list(accumulate(weights.values()))
    cases = " ".join(
        f"WHEN split < {double_sql(bound / upper_bounds[-1])} THEN {string_sql(name)}"
        for name, bound in zip(weights, upper_bounds)
    )
    return df.withColumn("split", random_col).withColumn(
        "split", F.expr(f"CASE {cases} END")
    )


def with_fold(df: DataFrame, random_col: Column, folds: int) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 1 to ``folds``."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    return df.withColumn("fold", (F.floor(random_col * folds) + 1).cast("int"))


def expand_cv_folds(df: DataFrame, folds: int) -> DataFrame:
    """Repeat each row per ``round_no``: for testing when its fold is held out, else training."""
    return (
        df.selectExpr("*", f"explode(sequence(1, {folds})) AS round_no")
        .selectExpr("*", f"if(round_no = fold, '{TESTING}', '{TRAINING}') AS split")
        .drop("fold")
    )
