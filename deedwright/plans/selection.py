"""Property-type model selection: hyperparameter sweeps, model comparisons and backtests."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.sales import is_usable
from deedwright.operators.classifiers import (
    decision_tree,
    logistic_regression,
    random_forest,
)
from deedwright.operators.features import Formula, aggregate_examples
from deedwright.operators.grouped_logistic import evaluate_per_group
from deedwright.operators.metrics import (
    METRICS,
    summarise_fold_accuracies,
    weighted_metrics,
)
from deedwright.operators.quantiles import discrete_percentiles, histogram
from deedwright.operators.splits import TESTING, TRAINING, assign_random_splits
from deedwright.operators.trials import (
    FIT_KEYS,
    HOLDOUT,
    Experiment,
    Fit,
    Trial,
    fold_trials,
    held_out_confusion,
)
from deedwright.plans.evaluation import type_metrics
from deedwright.runtime import Measured, run_concurrently, literal_table
from deedwright.schema import CATEGORICAL_PREDICTORS, LABEL, SEED
from deedwright.sources.tables import read_deliveries, read_usable_sales

TYPE_FORMULA = Formula(LABEL, ("price",), CATEGORICAL_PREDICTORS)
LEARNERS = {
    "logistic_regression": logistic_regression(),
    "random_forest": random_forest(),
    "decision_tree": decision_tree(),
}
ITERATION_LIMITS = (3, 6, 10, 50, 100)
FOLDS = 4

_LOGISTIC = {"logistic_regression": LEARNERS["logistic_regression"]}


def split_examples(
    sales: DataFrame,
    formula: Formula = TYPE_FORMULA,
    folds: int | None = None,
    holdout: bool = False,
    seed: int = SEED,
) -> Measured:
    """Assign sales to random folds, an 80/20 split or both, and aggregate them into examples."""
    split_sales = assign_random_splits(
        sales.select(*formula.columns), folds, holdout, seed
    )
    return aggregate_examples(
        split_sales, formula, split_sales.drop(*formula.columns).columns
    )


def sweep_iterations(
    experiment: Experiment, iteration_limits: Sequence[int] = ITERATION_LIMITS
) -> DataFrame:
    """Compute logistic regression test metrics per iteration limit, on a shared 80/20 split."""
    learners = {limit: logistic_regression(limit) for limit in iteration_limits}
    confusion = held_out_confusion(experiment.fit([HOLDOUT], learners))
    matrix_expr = (
        "sort_array(collect_list(struct(actual, predicted, weight AS sale_count)))"
    )
    matrices = confusion.groupBy("learner").agg(F.expr(f"{matrix_expr} AS confusion"))
    return (
        weighted_metrics(confusion, FIT_KEYS)
        .join(matrices, "learner")
        .selectExpr(
            "learner AS max_iterations",
            "training_count",
            "sale_count AS testing_count",
            "confusion",
            *METRICS,
        )
    )


def build_type_experiment(examples: Measured) -> Experiment:
    """Build a ``TYPE_FORMULA`` experiment that encodes all categories before splitting."""
    return Experiment(examples, TYPE_FORMULA, TYPE_FORMULA.categorical)


def cross_validate(
    experiment: Experiment, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return held-out confusion counts for each model in ``LEARNERS`` and preassigned fold."""
    fits = experiment.fit(fold_trials(folds), LEARNERS, seed)
    return held_out_confusion(fits).withColumnsRenamed(
        {"learner": "model", "trial": "fold"}
    )


def compare_models(
    experiment: Experiment, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each model's correct predictions per fold and mean accuracy, on shared folds."""
    confusion = cross_validate(experiment, folds, seed)
    accuracies = summarise_fold_accuracies(confusion, range(1, folds + 1))
    return accuracies.select("model", "fold_sizes", "fold_hits", "mean_accuracy")


def cross_validated_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out precision and recall per model and type, exposing types with zero recall."""
    examples = split_examples(read_usable_sales(spark, data_dir), folds=FOLDS)
    confusion = cross_validate(build_type_experiment(examples))
    return type_metrics(confusion, ["model"])


def tree_depth_sweep(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (2, 3, 5, 8, 12)
) -> DataFrame:
    """Report a decision tree's leaf count and train and test accuracy per maximum depth."""
    examples = split_examples(read_usable_sales(spark, data_dir), holdout=True)
    learners = {depth: decision_tree(depth) for depth in depths}

    def evaluate_fit(fit: Fit) -> tuple:
        train_score = fit.score(fit.trained_on)
        test_score = fit.score(fit.testing)
        leaf_count = (fit.classifier.model.numNodes + 1) // 2
        counts = (train_score.rows, test_score.rows, leaf_count)
        return (fit.learner, *counts, train_score.accuracy, test_score.accuracy)

    return literal_table(
        spark,
        run_concurrently(
            spark,
            evaluate_fit,
            Experiment(examples, TYPE_FORMULA).fit([HOLDOUT], learners),
        ),
        "max_depth int, training_count bigint, testing_count bigint, leaf_count int,"
        " training_accuracy double, testing_accuracy double",
    )


def training_size_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 30, 100)
) -> DataFrame:
    """Report accuracy on new sales after training on the earliest N percent of the register."""
    register = read_usable_sales(spark, data_dir)
    date_counts = histogram(register, ["sale_date"])
    cutoffs = dict(
        sorted(discrete_percentiles(date_counts, "sale_date", percents).collect())
    )
    when_clauses = " ".join(
        f"WHEN sale_date <= timestamp_ntz'{cutoff}' THEN {percent}"
        for percent, cutoff in cutoffs.items()
    )
    if not when_clauses:
        raise ValueError("There are no rows to train on")
    # A register row's tier is the smallest training set containing it. New sales have a null tier.
    tiered = register.selectExpr(
        *TYPE_FORMULA.columns, f"CASE {when_clauses} END AS tier"
    )
    sales = tiered.filter("tier IS NOT NULL").unionByName(
        _read_usable_deliveries(spark, data_dir), allowMissingColumns=True
    )
    trials = [
        Trial(percent, f"tier <= {percent}", "tier IS NULL") for percent in cutoffs
    ]
    examples = aggregate_examples(sales, TYPE_FORMULA, ["tier"])

    def evaluate_fit(fit: Fit) -> tuple:
        percent = fit.trial.name
        test_score = fit.score(fit.testing)
        return (
            percent,
            cutoffs[percent],
            fit.training.row_count,
            test_score.rows,
            test_score.accuracy,
        )

    return literal_table(
        spark,
        run_concurrently(
            spark,
            evaluate_fit,
            Experiment(examples, TYPE_FORMULA).fit(trials, _LOGISTIC),
        ),
        "size_percent int, cut_date timestamp_ntz, training_count bigint, testing_count bigint,"
        " accuracy double",
    )


def yearly_backtest(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Return test metrics for each of the latest years, training on all earlier years."""
    sales = read_usable_sales(spark, data_dir).withColumn(
        "sale_year", F.year("sale_date")
    )
    examples = aggregate_examples(sales, TYPE_FORMULA, ["sale_year"])
    latest_years = (
        examples.rows.select("sale_year")
        .distinct()
        .sort(F.desc("sale_year"))
        .take(years + 1)
    )
    trials = [
        Trial(year, f"sale_year < {year}", f"sale_year = {year}")
        for (year,) in latest_years[:-1]
    ]
    if not trials:
        return literal_table(
            spark,
            [],
            "test_year int, training_count bigint, testing_count bigint, accuracy double,"
            " weighted_f_measure double",
        )
    confusion = held_out_confusion(
        Experiment(examples, TYPE_FORMULA).fit(trials, _LOGISTIC)
    )
    return weighted_metrics(confusion, FIT_KEYS).selectExpr(
        "trial AS test_year",
        "training_count",
        "sale_count AS testing_count",
        "accuracy",
        "weighted_f_measure",
    )


def county_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-county logistic regression training loss and correct predictions on new sales."""
    register = read_usable_sales(spark, data_dir).select(*TYPE_FORMULA.columns)
    sales = register.withColumn("split", F.lit(TRAINING)).unionByName(
        _read_usable_deliveries(spark, data_dir).withColumn("split", F.lit(TESTING))
    )
    categorical = tuple(name for name in TYPE_FORMULA.categorical if name != "county")
    return evaluate_per_group(
        sales, "county", replace(TYPE_FORMULA, categorical=categorical)
    )


def _read_usable_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, data_dir, is_usable(), TYPE_FORMULA.columns).drop(
        "delivery_id"
    )
