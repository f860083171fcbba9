"""Tests that trees trained on aggregated counts match row-level training without expanding rows."""

import numpy as np
import pytest

from deedwright.operators.classifiers import (
    EXPANDED_ROWS_BYTES_SETTING,
    Classifier,
    decision_tree,
    random_forest,
)
from deedwright.operators.counted_trees import BINS, build_binned_examples
from deedwright.operators.features import VECTOR_EXAMPLES_SETTING, FitInput, Formula
from deedwright.operators.trials import HOLDOUT, Experiment
from deedwright.plans import prediction, selection, study
from deedwright.plans.selection import LEARNERS
from deedwright.runtime import session_settings
from deedwright.schema import LABEL
from deedwright.sources.store import Store
from deedwright.sources.tables import read_usable_sales, table_path
from tests import made_up
from tests.brute_force import predict_forest_probabilities
from tests.support import assert_same_rows

SINGLE_ROWS_CONF = {EXPANDED_ROWS_BYTES_SETTING: str(2**62)}


@pytest.fixture(autouse=True)
def from_counts(spark):
    with session_settings(spark, {EXPANDED_ROWS_BYTES_SETTING: "0"}):
        yield


@pytest.fixture
def no_single_rows(monkeypatch):
    monkeypatch.delattr(FitInput, "single")


@pytest.fixture
def small_forest(monkeypatch, no_single_rows):
    monkeypatch.setitem(LEARNERS, "random_forest", random_forest(trees=2))


@pytest.fixture(scope="module")
def sale_count(spark, awkward_dir):
    return read_usable_sales(spark, awkward_dir).count()


def test_tree_from_counts_matches_row_level_tree(spark, awkward_dir):
    nodes = prediction.decision_tree_nodes(spark, awkward_dir).collect()
    with session_settings(spark, SINGLE_ROWS_CONF):
        assert nodes == prediction.decision_tree_nodes(spark, awkward_dir).collect()
    assert any(node.predictor == "price" for node in nodes)


def test_binning_bounds_row_count_when_all_values_are_distinct(spark):
    examples_df = spark.range(100_000).selectExpr(
        "double(id) AS size", "string(id % 3) AS place", "'a' AS kind", "1L AS weight"
    )
    binned = build_binned_examples(
        examples_df, Formula("kind", ("size",), ("place",)), 100_000, "a", seed=1
    )
    weights = [row.weight for row in binned.rows.collect() if row.weight]
    assert (len(weights), sum(weights)) == (3 * BINS, 100_000)


def test_forest_bootstraps_at_row_level_and_can_be_saved(
    spark, awkward_dir, tmp_path, no_single_rows
):
    sales_df = read_usable_sales(spark, awkward_dir)
    training = prediction.build_training_set(sales_df)
    training.fit(LEARNERS["random_forest"]).save(str(tmp_path / "forest"))
    forest = Classifier.load(str(tmp_path / "forest"))
    assert LEARNERS["random_forest"].made(forest.model)
    sample_sizes = [
        tree._java_obj.rootNode().impurityStats().count() for tree in forest.model.trees
    ]
    assert (
        len(sample_sizes) == 20
        and 0.5 < np.std(sample_sizes) / training.row_count**0.5 < 1.5
    )
    assert np.mean(sample_sizes) == pytest.approx(
        training.row_count, abs=training.row_count**0.5
    )

    scored_pdf = forest.predict(sales_df, "guess", probability="share").toPandas()
    expected_probs = predict_forest_probabilities(scored_pdf, scored_pdf)
    expected_accuracy = (expected_probs.idxmax(axis=1) == scored_pdf[LABEL]).mean()
    assert (scored_pdf.guess == scored_pdf[LABEL]).mean() == pytest.approx(
        expected_accuracy, abs=0.15
    )
    assert scored_pdf.share.mean() == pytest.approx(
        expected_probs.max(axis=1).mean(), abs=0.08
    )


def test_identical_rows_produce_single_node_tree(spark, tmp_path, no_single_rows):
    input_dir = made_up.write_tables(tmp_path, property_sales=[made_up.sale()] * 30)
    [root] = prediction.decision_tree_nodes(spark, input_dir).collect()
    assert (root.sale_count, root.predicted_type) == (30, "T")


def test_every_sale_is_predicted_out_of_fold(
    spark, awkward_dir, sale_count, small_forest
):
    scored_pdf = prediction.out_of_fold_predictions(
        spark, awkward_dir, folds=2
    ).toPandas()
    assert len(scored_pdf) == sale_count
    assert set(scored_pdf[list(LEARNERS)].values.flat) <= set(scored_pdf[LABEL])


def test_selected_forest_is_refitted_and_saved(
    spark, awkward_dir, tmp_path, monkeypatch, small_forest
):
    monkeypatch.setattr(
        selection, "LEARNERS", {"random_forest": LEARNERS["random_forest"]}
    )
    prediction.train_best_model(read_usable_sales(spark, awkward_dir), str(tmp_path))
    saved_model = Classifier.load(Store(spark, str(tmp_path)).path("model")).model
    assert len(saved_model.trees) == saved_model.getNumTrees == 2


def test_study_runs_without_numeric_predictors(
    spark, awkward_dir, tmp_path, small_forest
):
    source = table_path(awkward_dir, "register_lines")
    settings = dict(
        predictors=["duration"], folds=2, iteration_limits=[3], cluster_counts=[2]
    )
    metrics_df = study.run_study(spark, source, str(tmp_path), **settings)
    scores = dict(
        metrics_df.where("section = 'compare'").select("subject", "value").collect()
    )
    assert set(scores) == set(LEARNERS)
    assert scores["decision_tree"] == pytest.approx(
        scores["logistic_regression"], abs=0.03
    )


def test_depth_sweep_from_counts_matches_row_level_sweep(spark, awkward_dir, request):
    with session_settings(spark, SINGLE_ROWS_CONF):
        expected = selection.tree_depth_sweep(spark, awkward_dir).collect()
    request.getfixturevalue("no_single_rows")
    assert selection.tree_depth_sweep(spark, awkward_dir).collect() == expected


def test_trees_with_per_fold_encoding_match_row_level_trees(
    spark, awkward_dir, tmp_path, request
):
    def count_correct_per_fold(run_name):
        source = table_path(awkward_dir, "register_lines")
        output_dir = str(tmp_path / run_name)
        comparison_df = study.run_comparison(
            spark, source, output_dir, folds=2, encoding="mixed"
        )
        return comparison_df.where("model = 'decision_tree'").first().fold_hits

    with session_settings(spark, SINGLE_ROWS_CONF):
        expected = count_correct_per_fold("single")
    request.getfixturevalue("small_forest")
    assert count_correct_per_fold("counted") == expected


def test_binned_scoring_bounds_row_count_and_preserves_confusion_counts(spark):
    df = spark.range(30_000).selectExpr(
        "double(id - 9000) AS size",
        "nullif(string(id % 3), '2') AS place",
        "string((id DIV 1700 + id % 3 + int(id % 7 = 0)) % 3) AS kind",
    )
    formula = Formula("kind", ("size",), ("place",))
    examples = selection.split_examples(df, formula, holdout=True)
    learners = {"tree": decision_tree(12), "forest": random_forest(trees=2)}
    with session_settings(spark, {VECTOR_EXAMPLES_SETTING: "0"}):
        fits = Experiment(examples, formula).fit([HOLDOUT], learners)
    for fit in fits:
        assert fit.testing.count() <= 9 * BINS and fit.trained_on.count() <= 9 * BINS
        for binned_df, split_filter in (
            (fit.testing, HOLDOUT.testing),
            (fit.trained_on, HOLDOUT.training),
        ):
            expected = fit.confusion(examples.rows.where(split_filter)).collect()
            assert_same_rows(fit.confusion(binned_df).collect(), expected)
