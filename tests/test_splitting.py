"""Test that splits and folds are complete, balanced and deterministic."""

import pytest
from pyspark.sql import functions as F

from deedwright.operators.splits import (
    assign_random_splits,
    random_by_key,
    with_fold,
    with_split,
)
from deedwright.plans import splitting
from tests.support import assert_same_rows

COLUMNS = ["transaction_id", "price", "property_type", "county"]


@pytest.mark.parametrize(
    ("report", "column", "shares"),
    [
        (splitting.train_test_split, "split", {"training": 0.8, "testing": 0.2}),
        (splitting.kfold_partition, "fold", dict.fromkeys([1, 2, 3, 4], 0.25)),
    ],
)
def test_splits_are_grouped_by_id_and_balanced(
    spark, data_dir, usable, report, column, shares
):
    result = report(spark, data_dir).toPandas()
    assert_same_rows(result[COLUMNS].values, usable[COLUMNS].values)
    assert set(result[column]) == set(shares)
    assert result.groupby("transaction_id")[column].nunique().max() == 1
    for _, rows in [
        (None, result),
        *result.groupby("property_type"),
        *result.groupby("county"),
    ]:
        splits = rows.drop_duplicates("transaction_id")[column]
        for split, fraction in shares.items():
            assert (splits == split).mean() == pytest.approx(
                fraction, abs=2.5 / len(splits) ** 0.5
            )


def test_keyed_split_depends_on_seed_not_partitioning(spark):
    def get_splits(df, seed):
        random_col = random_by_key("id", seed=seed)
        return dict(with_split(df, random_col, {"a": 6, "b": 0, "c": 2}).collect())

    df = spark.range(4000)
    split_by_id = get_splits(df, 1)
    assert split_by_id == get_splits(df.repartition(7), 1) != get_splits(df, 2)
    assert set(split_by_id.values()) == {"a", "c"}
    assert list(split_by_id.values()).count("a") == pytest.approx(3000, abs=120)


def test_each_sale_is_in_one_test_fold_despite_duplicates(spark, awkward_dir):
    fold_sets = splitting.fold_training_sets(spark, awkward_dir).toPandas()
    sales = splitting.train_test_split(spark, awkward_dir).select(*COLUMNS).collect()
    assert set(fold_sets.round_no) == {1, 2, 3, 4, 5}
    assert_same_rows(fold_sets[fold_sets.split == "testing"][COLUMNS].values, sales)
    for _, rows in fold_sets.groupby("round_no"):
        assert_same_rows(rows[COLUMNS].values, sales)
        assert (rows.split == "testing").mean() == pytest.approx(0.2, abs=0.06)


def test_folds_depend_on_seed_not_file_count(spark, awkward_dir, tmp_path):
    sales = spark.read.parquet(f"{awkward_dir}/property_sales.parquet")
    sales.repartition(4).write.parquet(str(tmp_path / "property_sales.parquet"))
    single_file, multi_file = (
        splitting.fold_training_sets(spark, f) for f in (awkward_dir, str(tmp_path))
    )
    assert_same_rows(multi_file.collect(), single_file.collect())
    assert (
        not splitting.fold_training_sets(spark, awkward_dir, seed=1)
        .exceptAll(single_file)
        .isEmpty()
    )


def test_duplicate_rows_are_balanced_across_splits_and_partitions(spark):
    split_df = assign_random_splits(
        spark.range(200_000).selectExpr("'same' AS row"), folds=4, holdout=True
    )
    rows = split_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(rows) == 200_000 and rows.task.value_counts(normalize=True).max() < 0.7
    assert list(rows.fold.value_counts(normalize=True)) == pytest.approx(
        [0.25] * 4, abs=0.005
    )
    assert (rows.split == "testing").mean() == pytest.approx(0.2, abs=0.005)


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="at least 2 folds"):
        with_fold(spark.range(1), random_by_key("id"), 1)
    with pytest.raises(ValueError, match="Weights"):
        with_split(spark.range(1), random_by_key("id"), {"a": 2, "b": -1})
