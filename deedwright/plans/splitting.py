"""Train/test splits and cross-validation folds of the usable sales."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deedwright.operators.splits import (
    HOLDOUT_WEIGHTS,
    assign_random_splits,
    random_by_key,
    expand_cv_folds,
    with_fold,
    with_split,
)
from deedwright.schema import SEED
from deedwright.sources.tables import read_usable_sales

_COLUMNS = ("transaction_id", "price", "property_type", "county")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = HOLDOUT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each sale a ``split`` by transaction ID, so no transaction leaks across splits."""
    sales = read_usable_sales(spark, data_dir).select(*_COLUMNS)
    return with_split(sales, random_by_key("transaction_id", seed=seed), weights)


def kfold_partition(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = SEED
) -> DataFrame:
    """Assign each sale a ``fold`` by transaction ID, so no transaction leaks across folds."""
    sales = read_usable_sales(spark, data_dir).select(*_COLUMNS)
    return with_fold(sales, random_by_key("transaction_id", seed=seed), k)


def fold_training_sets(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Build the training and test sets for every held-out fold in a single scan."""
    sales = read_usable_sales(spark, data_dir).select(*_COLUMNS)
    sales_with_folds = assign_random_splits(sales, folds=k, seed=seed)
    return expand_cv_folds(sales_with_folds, k).select("round_no", *_COLUMNS, "split")
