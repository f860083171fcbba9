"""Test classifiers against reference implementations and validate their report tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from deedwright.functions.sales import has_finite_price
from deedwright.plans import prediction
from deedwright.plans.selection import LEARNERS, TYPE_FORMULA
from deedwright.plans.shared_sql import DELIVERIES, USABLE_SALES
from deedwright.schema import CATEGORICAL_PREDICTORS, LABEL, PROPERTY_TYPES
from deedwright.sources.store import Store
from deedwright.sources.tables import read_deliveries, read_usable_sales
from deedwright.streaming.deliveries import stream_type_scoring
from tests import made_up
from tests.brute_force import (
    SoftmaxRegression,
    predict_forest_probabilities,
    count_correct_tree_predictions,
)
from tests.support import assert_same_rows, run_sql

SCORED_COLUMNS = ["transaction_id", *TYPE_FORMULA.columns]


@pytest.fixture(scope="module")
def independent(usable):
    return SoftmaxRegression(usable)


@pytest.fixture(scope="module")
def large_dir(spark, awkward_dir, tmp_path_factory):
    """Replicate each usable edge-case sale 500 times with small price offsets."""
    folder = tmp_path_factory.mktemp("large")
    step = F.expr("explode(sequence(0, 499))")
    sales = read_usable_sales(spark, awkward_dir).withColumn("step", step)
    perturbed_sales = sales.withColumn("price", F.expr("price + step % 50 * 10")).drop(
        "step"
    )
    perturbed_sales.write.parquet(str(folder / "property_sales.parquet"))
    assert perturbed_sales.count() > 300_000
    return str(folder)


def load_usable_sales(folder):
    return run_sql(folder, f"FROM {USABLE_SALES}").to_pandas()


def accuracy(scored, column="predicted_type"):
    return (scored[column] == scored[LABEL]).mean()


def check_holdout(scored, sales):
    """Assert the invariants common to all holdout reports and return the train and test rows."""
    assert_same_rows(scored[SCORED_COLUMNS].values, sales[SCORED_COLUMNS].values)
    train_df, test_df = (
        scored[scored.split == split] for split in ("training", "testing")
    )
    assert len(train_df) + len(test_df) == len(scored)
    assert len(train_df) / len(scored) == pytest.approx(
        0.8, abs=2.5 / len(scored) ** 0.5
    )
    assert set(scored.predicted_type) <= set(train_df[LABEL])
    by_features = scored.groupby(list(TYPE_FORMULA.predictors))[
        ["predicted_type", "probability"]
    ]
    assert by_features.nunique().max().max() == 1
    return train_df, test_df


def test_logistic_holdout_matches_reference_model(spark, folder):
    scored = prediction.logistic_holdout_predictions(spark, folder).toPandas()
    train_df, test_df = check_holdout(scored, load_usable_sales(folder))
    reference = SoftmaxRegression(train_df)
    for split_df in (train_df, test_df):
        tolerance = 0.02 + len(split_df) ** -0.5
        assert accuracy(split_df) == pytest.approx(
            reference.accuracy(split_df), abs=tolerance
        )
        confidence = reference.probabilities(split_df).max(axis=1).mean()
        assert split_df.probability.mean() == pytest.approx(confidence, abs=tolerance)


def test_calibration_aggregates_holdout_predictions(spark, awkward_dir):
    scored = prediction.logistic_holdout_predictions(spark, awkward_dir).toPandas()
    test_df = scored[scored.split == "testing"]
    expected = [
        (bucket / 10, len(rows), rows.probability.mean(), accuracy(rows))
        for bucket, rows in test_df.groupby(
            np.floor(test_df.probability * 10).clip(upper=9)
        )
    ]
    actual = prediction.logistic_calibration(spark, awkward_dir).collect()
    assert_same_rows(actual, [(*row, row[2] - row[3]) for row in expected])


def test_tree_probabilities_match_leaf_class_proportions(spark, folder):
    scored = prediction.tree_holdout_predictions(spark, folder).toPandas()
    train_df, test_df = check_holdout(scored, load_usable_sales(folder))
    assert scored.leaf.nunique() <= 32
    for leaf, rows in scored.groupby("leaf"):
        proportions = train_df[train_df.leaf == leaf][LABEL].value_counts(
            normalize=True
        )
        assert np.allclose(rows.probability, proportions.max())
        assert np.allclose(proportions[rows.predicted_type], proportions.max())
    for split_df in (train_df, test_df):
        expected = count_correct_tree_predictions(train_df, split_df, depth=5) / len(
            split_df
        )
        assert accuracy(split_df) == pytest.approx(
            expected, abs=0.03 + len(split_df) ** -0.5
        )


def test_forest_holdout_matches_reference_model(spark, folder):
    scored = prediction.forest_holdout_predictions(spark, folder).toPandas()
    splits = check_holdout(scored, load_usable_sales(folder))
    reference_probs = predict_forest_probabilities(splits[0], scored)
    for df in splits:
        probs = reference_probs.loc[df.index]
        assert accuracy(df) > df[LABEL].value_counts(normalize=True).max()
        assert accuracy(df) == pytest.approx(
            (probs.idxmax(axis=1) == df[LABEL]).mean(), abs=0.15
        )
        assert df.probability.mean() == pytest.approx(
            probs.max(axis=1).mean(), abs=0.08
        )


def test_forest_averages_twenty_bootstrapped_trees(spark, awkward_dir):
    train_set = prediction.build_training_set(read_usable_sales(spark, awkward_dir))
    forest = train_set.fit(LEARNERS["random_forest"])
    trees = forest.model.trees
    assert len(trees) == 20 and max(tree.depth for tree in trees) == 5
    for row in forest.predict_encoded(
        train_set.encoded(), "guess", probability="share"
    ).take(5):
        mean = np.mean(
            [tree.predictProbability(row.features) for tree in trees], axis=0
        )
        assert (row.guess, row.share) == (
            forest.labels[mean.argmax()],
            pytest.approx(mean.max()),
        )
    # Each row is sampled Poisson(1) times. Sampling the heavily duplicated sale as one weighted
    # row would give the sample sizes a much higher variance.
    sample_sizes = [tree._java_obj.rootNode().impurityStats().count() for tree in trees]
    assert 0.5 < np.std(sample_sizes) / train_set.row_count**0.5 < 1.5


def test_tree_splits_on_rare_categories_that_sampling_would_miss(spark, tmp_path):
    rare = [made_up.sale(district=f"RARE {n}", property_type="O") for n in range(5)]
    folder = made_up.write_tables(
        tmp_path, property_sales=[made_up.sale()] * 100_000 + rare
    )
    nodes = prediction.decision_tree_nodes(spark, folder).collect()
    assert {node.gini for node in nodes if node.predictor is None} == {0}

    common = [made_up.sale(district=f"USUAL {n % 20}") for n in range(100_000)]
    folder = made_up.write_tables(tmp_path, property_sales=common + rare)
    categories = {
        node.category
        for node in prediction.decision_tree_nodes(spark, folder).collect()
    }
    assert categories == {None, *(sale["district"] for sale in rare)}


def test_seeded_forest_is_independent_of_partitioning(spark, awkward_dir):
    sales = read_usable_sales(spark, awkward_dir)
    original, repartitioned = (
        prediction.build_training_set(df)
        .fit(LEARNERS["random_forest"])
        .model.featureImportances
        for df in (sales, sales.repartition(5))
    )
    assert original == repartitioned


def test_out_of_fold_predictions_match_reference_models(spark, data_dir, usable):
    scored = prediction.out_of_fold_predictions(spark, data_dir).toPandas()
    assert_same_rows(scored[SCORED_COLUMNS].values, usable[SCORED_COLUMNS].values)
    assert np.allclose(
        scored.fold.value_counts(normalize=True)[[1, 2, 3, 4]], 0.25, atol=0.02
    )
    test_df = scored[scored.fold == 2]
    train_df = scored[scored.fold != 2]
    logistic_accuracy = SoftmaxRegression(train_df).accuracy(test_df)
    tree_accuracy = count_correct_tree_predictions(train_df, test_df, depth=5) / len(
        test_df
    )
    assert accuracy(test_df, "logistic_regression") == pytest.approx(
        logistic_accuracy, abs=0.02
    )
    assert accuracy(test_df, "decision_tree") == pytest.approx(tree_accuracy, abs=0.02)
    assert (
        accuracy(scored, "random_forest")
        > usable[LABEL].value_counts(normalize=True).max()
    )


def test_out_of_fold_predictions_have_no_data_leakage(spark, tmp_path):
    # Every sale has a unique type and district, so a correct prediction implies data leakage.
    # The types contain special characters that break SQL unless properly escaped.
    sales = [
        made_up.sale(property_type=f"'{i}${{env:HOME}}\\", district=f"D{i}")
        for i in range(24)
    ]
    folder = made_up.write_tables(tmp_path, property_sales=sales)
    scored = prediction.out_of_fold_predictions(spark, folder).toPandas()
    assert len(scored) == len(sales)
    for fold, rows in scored.groupby("fold"):
        assert set(rows[list(LEARNERS)].values.flat) <= set(
            scored[scored.fold != fold][LABEL]
        )


def test_coefficients_reproduce_near_optimal_loss(spark, folder):
    sales = load_usable_sales(folder)
    coefficients = prediction.logistic_coefficients(spark, folder).toPandas()
    terms = coefficients.pivot(
        index=["predictor", "category"], columns=LABEL, values="coefficient"
    )
    assert np.isfinite(terms.values).all() and set(terms.columns) == set(sales[LABEL])
    logits = (
        terms.loc["intercept"].values
        + sales[["price"]].values * terms.loc["price"].values
    )
    for name in CATEGORICAL_PREDICTORS:
        ranked = sorted(
            sales[name].value_counts().items(), key=lambda item: (-item[1], item[0])
        )
        assert set(terms.loc[name].index) == {category for category, _ in ranked[:-1]}
        logits += terms.loc[name].reindex(sales[name], fill_value=0).values
    label_logits = logits[
        np.arange(len(sales)), terms.columns.get_indexer(sales[LABEL])
    ]
    assert (
        np.logaddexp.reduce(logits, axis=1) - label_logits
    ).mean() <= SoftmaxRegression(sales).loss + 0.02


def test_loss_converges_from_label_entropy_to_optimum(
    spark, data_dir, usable, independent
):
    history = prediction.logistic_convergence(spark, data_dir).toPandas()
    priors = usable[LABEL].value_counts(normalize=True)
    assert list(history.iteration) == list(range(101))
    assert history.log_loss.is_monotonic_decreasing
    assert history.log_loss[0] == pytest.approx(
        -(priors * np.log(priors)).sum(), abs=0.01
    )
    assert history.log_loss[100] == pytest.approx(independent.loss, abs=0.02)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "large_dir"])
def test_tree_node_statistics_match_routed_sales(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sales = load_usable_sales(folder)
    nodes = {
        node.node_no: node
        for node in prediction.decision_tree_nodes(spark, folder).collect()
    }

    def check_subtree(node_no, rows):
        node = nodes.pop(node_no)
        counts = rows[LABEL].value_counts()
        assert node.sale_count == len(rows) > 0 and node_no < 64
        assert counts[node.predicted_type] == counts.max()
        assert node.gini == pytest.approx(1 - ((counts / len(rows)) ** 2).sum())
        if node.predictor is None:
            assert node.threshold is None and node.category is None
            return counts.max()
        values = rows[node.predictor]
        right = (
            values > node.threshold
            if node.category is None
            else values == node.category
        )
        return check_subtree(2 * node_no, rows[~right]) + check_subtree(
            2 * node_no + 1, rows[right]
        )

    assert check_subtree(1, sales) >= count_correct_tree_predictions(
        sales, sales, depth=5
    ) - 0.03 * len(sales)
    assert not nodes


def test_feature_importance_ranks_informative_predictor_first(spark, tmp_path):
    rng = np.random.default_rng(1)
    sales = [
        made_up.sale(
            property_type="F" if i % 2 else "T",
            duration="L" if i % 2 else "F",
            district=f"D{rng.integers(3)}",
            price=float(rng.integers(1, 9)),
        )
        for i in range(400)
    ]
    folder = made_up.write_tables(tmp_path, property_sales=sales)
    ranking = prediction.forest_feature_importance(spark, folder).toPandas()
    assert set(ranking.predictor) == set(TYPE_FORMULA.predictors)
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.predictor[0] == "duration" and ranking.importance[0] > 0.8


def test_imputed_property_types_match_reference_model(spark, data_dir, usable):
    imputed = prediction.fill_missing_property_type(spark, data_dir).toPandas()
    priced = run_sql(data_dir, "FROM property_sales WHERE isfinite(price)").to_pandas()
    unlabelled = priced[~priced[LABEL].isin(PROPERTY_TYPES)]
    assert_same_rows(imputed[SCORED_COLUMNS].values, unlabelled[SCORED_COLUMNS].values)
    assert set(imputed.predicted_type) <= set(PROPERTY_TYPES)
    train_df = usable[usable[LABEL].isin(PROPERTY_TYPES)]
    support = [
        imputed[name].map(train_df[name].value_counts())
        for name in CATEGORICAL_PREDICTORS
    ]
    common = imputed[(pd.concat(support, axis=1) >= 30).all(axis=1)]
    assert (
        SoftmaxRegression(train_df).predict(common) == common.predicted_type
    ).mean() >= 0.9


def test_best_model_is_saved_and_scores_every_priced_delivery(
    spark, awkward_dir, tmp_path
):
    model_dir = str(tmp_path / "trained")
    output_dir = str(tmp_path / "scored")
    prediction.train_best_model(read_usable_sales(spark, awkward_dir), model_dir)
    columns = ["transaction_id", *TYPE_FORMULA.predictors]
    deliveries = read_deliveries(spark, awkward_dir, has_finite_price(), columns)
    scored = prediction.score_deliveries(deliveries, model_dir, output_dir)

    comparison = (
        Store(spark, model_dir).latest("comparison").toPandas().set_index("model")
    )
    assert set(comparison.index) == set(LEARNERS)
    assert {row.model for row in scored.collect()} == {
        comparison.mean_accuracy.idxmax()
    }
    expected = PipelineModel.load(Store(spark, model_dir).path("model")).transform(
        deliveries
    )
    assert_same_rows(
        scored.select("delivery_id", "predicted_type").collect(),
        expected.select("delivery_id", "predicted").collect(),
    )


@pytest.mark.parametrize("report", [prediction.best_model_scoring, stream_type_scoring])
def test_accuracy_on_incoming_sales_matches_reference_model(
    spark, data_dir, usable_incoming, independent, report
):
    scored = report(spark, data_dir).toPandas()
    priced = run_sql(data_dir, f"FROM {DELIVERIES} WHERE isfinite(price)")
    assert sorted(scored.delivery_id) == sorted(priced["delivery_id"].to_pylist())
    assert set(scored.predicted_type) <= set(independent.labels)
    eval_df = usable_incoming.merge(scored, on="delivery_id")
    tolerance = 0.03 + len(eval_df) ** -0.5
    assert accuracy(eval_df) == pytest.approx(
        independent.accuracy(eval_df), abs=tolerance
    )


def test_models_fit_when_all_sales_are_identical(spark, tmp_path):
    folder = made_up.write_tables(tmp_path, property_sales=[made_up.sale()] * 30)
    for model in LEARNERS:
        scored = prediction.predict_with_holdout(
            read_usable_sales(spark, folder), model
        )
        assert {(row.predicted_type, row.probability) for row in scored.collect()} == {
            ("T", 1.0)
        }
    assert (
        prediction.logistic_coefficients(spark, folder)
        .where("coefficient != 0")
        .isEmpty()
    )
    assert {
        row.log_loss for row in prediction.logistic_convergence(spark, folder).collect()
    } == {0}
    assert prediction.decision_tree_nodes(spark, folder).count() == 1


def test_tree_fits_on_single_sale(spark, tmp_path):
    folder = made_up.write_tables(tmp_path, property_sales=[made_up.sale()])
    [root] = prediction.decision_tree_nodes(spark, folder).collect()
    assert (root.sale_count, root.predicted_type) == (1, "T")


def test_empty_register_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no rows to train on"):
        prediction.logistic_coefficients(spark, made_up.write_tables(tmp_path))
