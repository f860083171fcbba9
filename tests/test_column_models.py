"""Tests that columnar training and scoring match MLlib without building feature vectors."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from deedwright.operators import column_models
from deedwright.operators.classifiers import (
    EXPANDED_ROWS_BYTES_SETTING,
    Classifier,
    TrainingSet,
    decision_tree,
    logistic_regression,
    random_forest,
)
from deedwright.operators.column_kernels import observed_sums, pack
from deedwright.operators.features import (
    VECTOR_EXAMPLES_SETTING,
    FitInput,
    Formula,
    aggregate_examples,
)
from deedwright.operators.model_tables import loss_history
from deedwright.plans import prediction, selection, study
from deedwright.plans.selection import LEARNERS, TYPE_FORMULA
from deedwright.runtime import session_settings
from deedwright.schema import LABEL
from deedwright.sources.store import Store
from deedwright.sources.tables import read_usable_sales, table_path
from tests.support import assert_same_rows

COLUMNAR_FIT_CONF = {VECTOR_EXAMPLES_SETTING: "0"}


@pytest.fixture
def both_ways(spark, monkeypatch):
    """Provide a function that runs a job in both modes and returns (columnar, vector) results."""
    monkeypatch.setitem(LEARNERS, "logistic_regression", logistic_regression(6))
    monkeypatch.setitem(LEARNERS, "random_forest", random_forest(trees=2))

    def run(job):
        with session_settings(spark, {EXPANDED_ROWS_BYTES_SETTING: "0"}):
            expected = job()
            monkeypatch.delattr(FitInput, "weighted")
            with session_settings(spark, COLUMNAR_FIT_CONF):
                return job(), expected

    return run


def assert_same_regression(actual, expected):
    assert loss_history(actual) == pytest.approx(loss_history(expected), abs=1e-8)
    for attr in ("coefficientMatrix", "interceptVector"):
        actual_values, expected_values = (
            getattr(fit.model, attr).toArray() for fit in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-5, atol=1e-10
        )


@pytest.mark.parametrize(
    "formula",
    [
        TYPE_FORMULA,
        Formula(LABEL, (), ("ppd", "duration")),
        Formula(LABEL, ("price",), ()),
    ],
    ids=["mixed", "categories", "number"],
)
def test_columnar_regression_matches_vector_mode(spark, data_dir, both_ways, formula):
    examples = aggregate_examples(read_usable_sales(spark, data_dir), formula)
    learner = logistic_regression(15)
    assert_same_regression(
        *both_ways(lambda: TrainingSet.of(examples, formula).fit(learner))
    )


def test_columnar_regression_handles_constant_null_and_skewed_features(
    spark, both_ways
):
    df = spark.range(50_000).selectExpr(
        "0.1D AS fixed",
        "if(id < 500, id % 17, 3) AS size",
        "'all' AS place",
        "if(id % 7 = 0, NULL, string(id % 2)) AS side",
        "if(id % 3 = 0 OR id % 10 = 1, 'a', 'b') AS kind",
    )
    formula = Formula("kind", ("fixed", "size"), ("place", "side"))
    examples = aggregate_examples(df, formula)
    learner = logistic_regression()
    assert_same_regression(
        *both_ways(lambda: TrainingSet.of(examples, formula).fit(learner))
    )


@pytest.mark.parametrize(
    "learner", [logistic_regression(10), random_forest(), decision_tree(12)]
)
def test_columnar_predictions_match_vector_mode(spark, data_dir, learner):
    sales_df = read_usable_sales(spark, data_dir)
    training = prediction.build_training_set(
        sales_df.filter("district < 'T'"), drop_rarest=True
    )
    classifier = training.fit(learner)
    scored_df = classifier.predict(sales_df.replace("L", None, "duration"), "expected")
    prediction_col = classifier.prediction(spark, training.encoder)
    pairs = scored_df.select("expected", prediction_col).distinct().collect()
    assert len(pairs) > 1 and all(actual == expected for expected, actual in pairs)


def test_columnar_out_of_fold_predictions_match_vector_mode(
    spark, awkward_dir, both_ways
):
    assert_same_rows(
        *both_ways(
            lambda: prediction.out_of_fold_predictions(spark, awkward_dir, 2).collect()
        )
    )


def test_best_model_is_selected_and_saved_without_vectors(
    spark, data_dir, tmp_path, both_ways
):
    def train():
        sales_df = read_usable_sales(spark, data_dir)
        comparison = prediction.train_best_model(sales_df, str(tmp_path)).collect()
        saved = Classifier.load(Store(spark, str(tmp_path)).path("model"))
        assert LEARNERS["logistic_regression"].made(saved.model)
        return (
            comparison,
            saved.predict(sales_df, "guess")
            .select("transaction_id", "guess")
            .collect(),
        )

    for actual, expected in zip(*both_ways(train)):
        assert_same_rows(actual, expected)


def test_columnar_study_matches_vector_mode(spark, data_dir, tmp_path, both_ways):
    source = table_path(data_dir, "register_lines")
    settings = dict(folds=2, iteration_limits=[3], cluster_counts=[2])
    assert_same_rows(
        *both_ways(
            lambda: study.run_study(spark, source, str(tmp_path), **settings).collect()
        )
    )


def test_columnar_depth_sweep_matches_vector_mode(spark, awkward_dir, both_ways):
    assert_same_rows(
        *both_ways(
            lambda: selection.tree_depth_sweep(spark, awkward_dir, (2, 12)).collect()
        )
    )


def test_columnar_per_fold_encoding_matches_vector_mode(
    spark, data_dir, tmp_path, both_ways
):
    source = table_path(data_dir, "register_lines")
    settings = dict(folds=2, encoding="mixed")
    assert_same_rows(
        *both_ways(
            lambda: study.run_comparison(
                spark, source, str(tmp_path), **settings
            ).collect()
        )
    )


def test_iteration_sweep_pass_count_equals_longest_fit(spark, data_dir, monkeypatch):
    examples = selection.split_examples(
        read_usable_sales(spark, data_dir), holdout=True
    )
    passes, original_total = [], column_models._total
    monkeypatch.setattr(
        column_models, "_total", lambda *args: passes.append(1) or original_total(*args)
    )

    def run_sweep(*limits):
        passes.clear()
        rows = selection.sweep_iterations(
            selection.build_type_experiment(examples), limits
        ).collect()
        return rows, len(passes)

    expected, _ = run_sweep(6, 1, 3)
    with session_settings(spark, COLUMNAR_FIT_CONF):
        (actual, sweep_passes), (_, single_fit_passes) = run_sweep(6, 1, 3), run_sweep(
            6
        )
    assert_same_rows(actual, expected)
    assert sweep_passes == single_fit_passes > 6


def test_pack_merges_duplicate_examples():
    columns = {
        "size": [2.0, 2.0, 2.0, 2.0, 3.0],
        "place": ["a", "a", "a", "b", "b"],
        "class_id": [0, 0, 1, 1, 1],
        "weight": [1.0, 2.0, 4.0, 8.0, 16.0],
    }
    [packed] = pack([pa.record_batch(columns)], [["a", "b"]], classes=2)
    block = pickle.loads(packed["block"][0].as_py())
    assert sorted(block[1]) == [3, 4, 8, 16]
    assert observed_sums([block], (2, 5)).tolist() == [
        [6, 3, 0, 3, 0],
        [72, 4, 24, 28, 0],
    ]
