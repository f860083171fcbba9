"""Tests for model reports on synthetic tables with edge-case values and one heavily duplicated sale."""

from collections import Counter

import numpy as np
import pytest

from deedwright.operators.metrics import METRICS
from deedwright.plans import prediction, selection, splitting, study
from deedwright.plans.shared_sql import (
    PARSED_REGISTER,
    IS_USABLE,
    USABLE_DELIVERIES,
    USABLE_SALES,
)
from deedwright.schema import LABEL, POINT_AXES, PROPERTY_TYPES
from tests.brute_force import (
    SoftmaxRegression,
    squared_distances,
    count_correct_tree_predictions,
    weighted_metrics,
)
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def register(awkward_dir):
    return run_sql(awkward_dir, f"FROM {USABLE_SALES}").to_pandas()


@pytest.fixture(scope="module")
def incoming(awkward_dir):
    return run_sql(awkward_dir, f"FROM {USABLE_DELIVERIES}").to_pandas()


@pytest.fixture(scope="module")
def parsed(awkward_dir):
    return run_sql(awkward_dir, f"FROM {PARSED_REGISTER} WHERE {IS_USABLE}").to_pandas()


def test_kfold_assigns_hot_key_to_single_fold(spark, awkward_dir, register):
    folds_pdf = splitting.kfold_partition(spark, awkward_dir).toPandas()
    assert sorted(folds_pdf.transaction_id) == sorted(register.transaction_id)
    assert folds_pdf.groupby("transaction_id").fold.nunique().max() == 1


def test_raw_iteration_sweep_scores_entire_test_set(spark, awkward_dir, parsed):
    for row in study.iteration_sweep_raw(spark, awkward_dir).collect():
        confusion = Counter(
            {(cell.actual, cell.predicted): cell.sale_count for cell in row.confusion}
        )
        assert (
            confusion.total() == row.testing_count == len(parsed) - row.training_count
        )
        assert [row[metric] for metric in METRICS] == pytest.approx(
            weighted_metrics(confusion)
        )


def test_mixed_folds_score_every_sale_once(spark, awkward_dir, parsed):
    model_rows = study.model_comparison_five_fold_mixed(spark, awkward_dir).collect()
    assert [sum(row.fold_sizes) for row in model_rows] == [len(parsed)] * 3
    majority_baseline = parsed[LABEL].value_counts(normalize=True).max()
    assert max(row.mean_accuracy for row in model_rows) > majority_baseline


def test_points_are_assigned_to_nearest_centroid(spark, awkward_dir, parsed):
    clustered_pdf = study.price_type_clustering(spark, awkward_dir).toPandas()
    assert sorted(clustered_pdf.price) == sorted(parsed.price[parsed.price <= 1e6])
    points = clustered_pdf[list(POINT_AXES)]
    for cluster_ids in (clustered_pdf.cluster_num_k2, clustered_pdf.cluster_num_k3):
        distances = squared_distances(
            points.to_numpy(), points.groupby(cluster_ids).mean()
        )
        assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95


def test_tree_depth_sweep_matches_brute_force_accuracy(spark, awkward_dir, register):
    for row in selection.tree_depth_sweep(spark, awkward_dir, depths=(2, 5)).collect():
        assert row.training_count + row.testing_count == len(register)
        expected = count_correct_tree_predictions(
            register, register, row.max_depth
        ) / len(register)
        assert row.training_accuracy == pytest.approx(expected, abs=0.05)


def test_training_set_includes_all_ties_on_cutoff_date(
    spark, awkward_dir, register, incoming
):
    row_10pct, row_30pct, row_100pct = selection.training_size_sweep(
        spark, awkward_dir
    ).collect()
    assert row_10pct[1:] == row_30pct[1:]
    assert (
        row_10pct.training_count
        == (register.sale_date <= row_10pct.cut_date).sum()
        > len(register) / 3
    )
    assert row_10pct.accuracy == pytest.approx((incoming[LABEL] == "T").mean())
    assert row_100pct.accuracy == pytest.approx(
        SoftmaxRegression(register).accuracy(incoming), abs=0.05
    )


def test_backtest_matches_reference_models(spark, awkward_dir, register):
    years = register.sale_date.dt.year
    backtest = sorted(selection.yearly_backtest(spark, awkward_dir).collect())
    assert [row.test_year for row in backtest] == [2019, 2020, 2021]
    for row in backtest:
        expected = SoftmaxRegression(register[years < row.test_year]).accuracy(
            register[years == row.test_year]
        )
        assert row.accuracy == pytest.approx(
            expected, abs=0.02 + row.testing_count**-0.5
        )


def test_county_log_loss_matches_reference_model(spark, awkward_dir, register):
    county_rows = selection.county_classifiers(spark, awkward_dir).collect()
    assert {row.county: row.training_count for row in county_rows} == Counter(
        register.county
    )
    largest = max(county_rows, key=lambda row: row.training_count)
    reference_model = SoftmaxRegression(
        register[register.county == largest.county], steps=3000
    )
    assert largest.log_loss == pytest.approx(reference_model.loss, abs=0.02)


def test_imputes_property_type_for_sales_with_null_or_unseen_categories(
    spark, awkward_dir
):
    imputed_pdf = prediction.fill_missing_property_type(spark, awkward_dir).toPandas()
    priced_pdf = run_sql(
        awkward_dir, "FROM property_sales WHERE isfinite(price)"
    ).to_pandas()
    unlabelled_pdf = priced_pdf[~priced_pdf[LABEL].isin(PROPERTY_TYPES)]
    input_cols = imputed_pdf.columns[:-2]
    assert_same_rows(imputed_pdf[input_cols].values, unlabelled_pdf[input_cols].values)
    assert (
        imputed_pdf[["new_property", "duration", "district", "county"]]
        .isna()
        .any(axis=None)
    )
    assert imputed_pdf.predicted_type.isin(PROPERTY_TYPES).all()
    assert imputed_pdf.probability.between(0.2, 1).all()


def test_log_loss_is_non_increasing(spark, awkward_dir, register):
    losses = prediction.logistic_convergence(spark, awkward_dir).toPandas().log_loss
    assert (np.diff(losses) <= 0).all()
    assert losses[100] == pytest.approx(SoftmaxRegression(register).loss, abs=0.02)
