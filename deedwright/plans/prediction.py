"""Training, scoring and model inspection for property-type classifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.sales import has_finite_price
from deedwright.operators.classifiers import (
    Classifier,
    TrainingSet,
    logistic_regression,
)
from deedwright.operators.features import aggregate_examples
from deedwright.operators.metrics import calibration_table
from deedwright.operators.model_tables import (
    coefficient_table,
    importance_table,
    loss_history,
    tree_table,
)
from deedwright.operators.splits import assign_random_splits
from deedwright.operators.trials import HOLDOUT, fold_trials
from deedwright.plans.selection import (
    FOLDS,
    LEARNERS,
    TYPE_FORMULA,
    compare_models,
    split_examples,
    build_type_experiment,
)
from deedwright.runtime import (
    checkpoint,
    run_concurrently,
    literal_table,
    stash,
    union_all,
    new_work_dir,
)
from deedwright.schema import LABEL, PROPERTY_TYPES
from deedwright.sources.store import Store
from deedwright.sources.tables import read_deliveries, read_sales, read_usable_sales

log = logging.getLogger(__name__)

_SCORED_COLUMNS = ("transaction_id", *TYPE_FORMULA.columns)


def build_training_set(sales: DataFrame, drop_rarest: bool = False) -> TrainingSet:
    """Aggregate and encode usable sales into a training set for property-type prediction."""
    return TrainingSet.of(
        aggregate_examples(sales, TYPE_FORMULA), TYPE_FORMULA, drop_rarest
    )


def predict_with_holdout(
    sales: DataFrame, model_name: str, **extra_columns: str
) -> DataFrame:
    """Fit one of the ``LEARNERS`` on a random 80% training split and score all sales."""
    split_sales = stash(
        assign_random_splits(sales.select(*_SCORED_COLUMNS), holdout=True)
    )
    classifier = build_training_set(split_sales.filter(HOLDOUT.training)).fit(
        LEARNERS[model_name]
    )
    return classifier.predict(
        split_sales, "predicted_type", probability="probability", **extra_columns
    )


def train_best_model(sales: DataFrame, output: str) -> DataFrame:
    """Cross-validate the ``LEARNERS``, refit the best model on all sales and publish it.

    Saves the ``model`` and its vocabularies with the ``comparison`` table, and returns that table.
    """
    examples = split_examples(sales, folds=FOLDS)
    comparison = checkpoint(compare_models(build_type_experiment(examples)))
    best_model_name, accuracy = _select_best_model(comparison)
    log.info("%s wins with a mean accuracy of %.4f", best_model_name, accuracy)
    classifier = TrainingSet.of(examples, TYPE_FORMULA).fit(LEARNERS[best_model_name])
    with Store(sales.sparkSession, output).new_version() as version_dir:
        comparison.write.parquet(f"{version_dir}/comparison")
        classifier.save(f"{version_dir}/model")
    return comparison


def score_deliveries(deliveries: DataFrame, model_dir: str, output: str) -> DataFrame:
    """Publish and return ``predictions`` from the latest model in the store at ``model_dir``."""
    classifier = Classifier.load(
        Store(deliveries.sparkSession, model_dir).path("model")
    )
    [model_name] = (
        name for name, learner in LEARNERS.items() if learner.made(classifier.model)
    )
    scored = classifier.predict(deliveries, "predicted_type")
    predictions = scored.select(
        "delivery_id",
        "transaction_id",
        F.lit(model_name).alias("model"),
        "predicted_type",
    )
    store = Store(deliveries.sparkSession, output)
    store.publish({"predictions": predictions})
    return store.latest("predictions")


def logistic_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all usable sales with logistic regression and flag the holdout rows."""
    return predict_with_holdout(
        read_usable_sales(spark, data_dir), "logistic_regression"
    )


def logistic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic regression's probability calibration on the holdout set."""
    holdout = logistic_holdout_predictions(spark, data_dir).filter(HOLDOUT.testing)
    return calibration_table(holdout, LABEL, "predicted_type", "probability")


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all usable sales with a random forest and flag the holdout rows."""
    return predict_with_holdout(read_usable_sales(spark, data_dir), "random_forest")


def tree_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all usable sales with a decision tree, add each row's leaf and flag holdout rows."""
    return predict_with_holdout(
        read_usable_sales(spark, data_dir), "decision_tree", leaf="leaf"
    )


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Return each model's out-of-fold prediction for every usable sale."""
    sales = read_usable_sales(spark, data_dir).select(*_SCORED_COLUMNS)
    split_sales = stash(assign_random_splits(sales, folds), partition_by=["fold"])
    examples = aggregate_examples(split_sales, TYPE_FORMULA, ["fold"])
    trials = fold_trials(folds)
    fits = build_type_experiment(examples).fit(trials, LEARNERS)
    encoder = fits[0].training.encoder
    columns = run_concurrently(
        spark, lambda fit: fit.classifier.prediction(spark, encoder), fits
    )
    predictions = {trial: {} for trial in trials}
    for fit, column in zip(fits, columns):
        predictions[fit.trial][fit.learner] = column
    return union_all(
        split_sales.filter(trial.testing).withColumns(predictions[trial])
        for trial in trials
    )


def fill_missing_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the property type of sales with a finite price and a missing or unknown type."""
    is_known = F.col(LABEL).isin(*PROPERTY_TYPES)
    training_set = build_training_set(
        read_usable_sales(spark, data_dir).filter(is_known)
    )
    classifier = training_set.fit(LEARNERS["logistic_regression"])
    unlabelled = read_sales(spark, data_dir).filter(
        has_finite_price() & ~is_known.eqNullSafe(True)
    )
    return classifier.predict(
        unlabelled.select(*_SCORED_COLUMNS), "predicted_type", probability="probability"
    )


def best_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best cross-validated model, then score deliveries with a finite price."""
    model_dir = new_work_dir(spark, "best-model")
    train_best_model(read_usable_sales(spark, data_dir), model_dir)
    columns = ["transaction_id", *TYPE_FORMULA.predictors]
    deliveries = read_deliveries(spark, data_dir, has_finite_price(), columns)
    return score_deliveries(deliveries, model_dir, new_work_dir(spark, "predictions"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients, with each column's rarest category as reference."""
    training_set = build_training_set(
        read_usable_sales(spark, data_dir), drop_rarest=True
    )
    classifier = training_set.fit(LEARNERS["logistic_regression"])
    return coefficient_table(spark, classifier, training_set.encoder)


def logistic_convergence(
    spark: SparkSession, data_dir: str, iterations: int = 100
) -> DataFrame:
    """Return the training loss per iteration of one fit, starting from the intercept-only model."""
    training_set = build_training_set(read_usable_sales(spark, data_dir))
    losses = loss_history(training_set.fit(logistic_regression(iterations)))
    return literal_table(spark, enumerate(losses), "iteration int, log_loss double")


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's rules with each node's sale count and purity."""
    training_set = build_training_set(read_usable_sales(spark, data_dir))
    return tree_table(
        spark, training_set.fit(LEARNERS["decision_tree"]), training_set.encoder
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five predictors by their share of the random forest's impurity decrease."""
    training_set = build_training_set(read_usable_sales(spark, data_dir))
    return importance_table(
        spark, training_set.fit(LEARNERS["random_forest"]), training_set.encoder
    )


def _select_best_model(comparison: DataFrame) -> tuple[str, float]:
    accuracies = comparison.select("model", "mean_accuracy").collect()
    return min(accuracies, key=lambda row: (-row.mean_accuracy, row.model))
