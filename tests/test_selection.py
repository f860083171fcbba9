"""Test parameter sweeps, backtests and per-county models against reference implementations."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedwright.operators.grouped_logistic import evaluate_per_group
from deedwright.operators.splits import random_by_key, with_split
from deedwright.plans import selection
from deedwright.schema import LABEL
from deedwright.sources.tables import read_usable_sales
from tests import made_up
from tests.brute_force import (
    SoftmaxRegression,
    count_correct_tree_predictions,
    weighted_metrics,
)
from tests.support import assert_same_table, counting_jobs

WITHIN_COUNTY_FORMULA = replace(
    selection.TYPE_FORMULA, categorical=selection.TYPE_FORMULA.categorical[:3]
)


def test_type_metrics_sum_to_model_comparison_totals(spark, awkward_dir):
    sales = read_usable_sales(spark, awkward_dir)
    type_metrics = selection.cross_validated_type_metrics(spark, awkward_dir).toPandas()
    experiment = selection.build_type_experiment(
        selection.split_examples(sales, folds=4)
    )
    for model in selection.compare_models(experiment).collect():
        model_metrics = type_metrics[type_metrics.model == model.model].set_index(LABEL)
        assert model_metrics.actual_count.to_dict() == dict(
            sales.groupBy(LABEL).count().collect()
        )
        assert model_metrics.predicted_count.sum() == sum(model.fold_sizes)
        assert model_metrics.hit_count.sum() == sum(model.fold_hits)


def test_training_accuracy_improves_with_tree_depth(spark, data_dir, usable):
    sweep = selection.tree_depth_sweep(spark, data_dir).toPandas()
    assert list(sweep.max_depth) == [2, 3, 5, 8, 12]
    assert (sweep.training_count + sweep.testing_count == len(usable)).all()
    assert sweep.training_count.nunique() == 1
    assert (sweep.leaf_count <= 2**sweep.max_depth).all()
    assert sweep.training_accuracy.diff().min() > -0.005
    train_df = usable.sample(frac=0.8, random_state=1)
    test_df = usable.drop(train_df.index)
    for row in sweep.itertuples():
        for actual, df in (
            (row.training_accuracy, train_df),
            (row.testing_accuracy, test_df),
        ):
            expected = count_correct_tree_predictions(
                train_df, df, row.max_depth
            ) / len(df)
            assert actual == pytest.approx(expected, abs=0.04)


def test_training_size_sweep_uses_correct_cutoff_dates(
    spark, data_dir, usable, usable_incoming
):
    sweep = selection.training_size_sweep(spark, data_dir).collect()
    dates = usable.sale_date.sort_values()
    assert [row.size_percent for row in sweep] == [10, 30, 100]
    for row in sweep:
        assert row.cut_date == dates.iloc[-(-row.size_percent * len(dates) // 100) - 1]
        assert row.training_count == (dates <= row.cut_date).sum()
        assert row.testing_count == len(usable_incoming)
    assert sweep[-1].accuracy == pytest.approx(
        SoftmaxRegression(usable).accuracy(usable_incoming), abs=0.02
    )


def test_backtest_trains_on_earlier_years_only(spark, data_dir, usable):
    backtest = sorted(selection.yearly_backtest(spark, data_dir).collect())
    years = usable.sale_date.dt.year
    assert [row.test_year for row in backtest] == sorted(set(years))[-3:]
    for row in backtest:
        train_df = usable[years < row.test_year]
        test_df = usable[years == row.test_year]
        assert (row.training_count, row.testing_count) == (len(train_df), len(test_df))
        confusion = Counter(
            zip(test_df[LABEL], SoftmaxRegression(train_df).predict(test_df))
        )
        accuracy, _, _, f_measure = weighted_metrics(confusion)
        expected = pytest.approx([accuracy, f_measure], abs=0.02 + len(test_df) ** -0.5)
        assert [row.accuracy, row.weighted_f_measure] == expected


def test_backtest_is_empty_for_single_year(spark, tmp_path):
    folder = made_up.write_tables(tmp_path, property_sales=[made_up.sale()])
    assert selection.yearly_backtest(spark, folder).count() == 0


def test_county_models_converge_to_minimum_loss(
    spark, data_dir, usable, usable_incoming
):
    county_metrics = selection.county_classifiers(spark, data_dir).collect()
    assert sorted(row.county for row in county_metrics) == sorted(set(usable.county))
    for row in county_metrics:
        train_df = usable[usable.county == row.county]
        test_df = usable_incoming[usable_incoming.county == row.county]
        assert (row.training_count, row.testing_count) == (len(train_df), len(test_df))
        reference = SoftmaxRegression(train_df) if len(train_df) >= 50 else None
        if reference:
            assert reference.loss - 0.03 <= row.log_loss <= reference.loss + 0.001
        if len(train_df) >= 300:
            expected_correct = reference.accuracy(test_df) * len(test_df)
            assert abs(row.hit_count - expected_correct) <= 0.05 * len(test_df) + 1


def test_degenerate_counties(spark, tmp_path):
    register = [made_up.sale(county="ONE TYPE", price=price) for price in (1.0, 2.0)]
    register += [
        made_up.sale(county="ONE PRICE", property_type=label) for label in "DDDS"
    ]
    incoming = [
        made_up.sale(delivery_id=1, county="ONE TYPE", district="UNSEEN"),
        made_up.sale(delivery_id=2, county="ONE TYPE", property_type="UNSEEN"),
        made_up.sale(delivery_id=3, county="NO MODEL"),
    ]
    folder = made_up.write_tables(
        tmp_path, property_sales=register, incoming_sales=incoming
    )
    entropy = -(0.75 * np.log(0.75) + 0.25 * np.log(0.25))
    assert sorted(selection.county_classifiers(spark, folder).collect()) == [
        ("ONE PRICE", 4, pytest.approx(entropy), 0, 0),
        ("ONE TYPE", 2, 0.0, 2, 1),
    ]


def test_single_task_and_distributed_county_fits_match(spark, data_dir, usable):
    largest_counties = list(usable.county.value_counts().index[:4])
    split_df = with_split(
        read_usable_sales(spark, data_dir), random_by_key("transaction_id")
    )
    split_df = split_df.where(F.col("county").isin(largest_counties))
    single_task = evaluate_per_group(split_df, "county", WITHIN_COUNTY_FORMULA)
    distributed = evaluate_per_group(
        split_df, "county", WITHIN_COUNTY_FORMULA, max_numbers_per_task=2000
    )
    assert_same_table(distributed.toArrow(), single_task.toArrow())


def test_large_county_fits_share_spark_jobs(spark, data_dir, usable):
    split_df = with_split(
        read_usable_sales(spark, data_dir), random_by_key("transaction_id")
    )

    def count_jobs(top_n):
        sales = split_df.where(
            F.col("county").isin(list(usable.county.value_counts().index[:top_n]))
        )
        with counting_jobs(spark) as jobs:
            assert (
                evaluate_per_group(
                    sales, "county", WITHIN_COUNTY_FORMULA, 2, 300
                ).count()
                == top_n
            )
        return len(jobs)

    assert count_jobs(30) < 1.5 * count_jobs(2)
