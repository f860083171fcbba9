"""Evaluation metrics and baseline classifiers for property-type prediction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.rules import RULES, rule_prediction
from deedwright.functions.sales import is_usable
from deedwright.operators.lookup import lookup
from deedwright.operators.metrics import (
    bootstrap_intervals,
    class_metrics,
    confusion_counts,
    summarise_fold_accuracies,
    mcnemar_statistics,
    weighted_metrics,
)
from deedwright.operators.quantiles import histogram
from deedwright.runtime import materialize_with_stats
from deedwright.schema import LABEL
from deedwright.sources.tables import read_deliveries, read_usable_sales

# The lookup baseline tries these join keys in order, then falls back to the mode of all sales.
LOOKUP_LEVELS = (("district", "duration", "new_property"), ("duration",))
_YEAR_FOLDS = 4


def predict_by_lookup(register: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``predicted_type``: the register's most frequent type at the first matching level."""
    counts = materialize_with_stats(
        histogram(register, [*LOOKUP_LEVELS[0], LABEL])
    ).rows

    def get_most_frequent_type(keys: Sequence[str], alias: str) -> DataFrame:
        type_counts = histogram(counts, [*keys, LABEL], "weight")
        return type_counts.groupBy(*keys).agg(
            F.expr(f"min(struct(-weight, {LABEL})).{LABEL} AS {alias}")
        )

    candidate_columns = [f"_guess_{level}" for level in range(len(LOOKUP_LEVELS))]
    joined = sales
    for keys, column in zip(LOOKUP_LEVELS, candidate_columns):
        joined = lookup(
            joined, materialize_with_stats(get_most_frequent_type(keys, column)), keys
        )
    [(fallback_type,)] = get_most_frequent_type([], "overall").collect()
    prediction = F.coalesce(*candidate_columns, F.lit(fallback_type))
    return joined.select(*sales.columns, prediction.alias("predicted_type"))


def type_metrics(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-type precision, recall, F1 and top misclassification from confusion counts."""
    renames = {"label": LABEL, "precision": "type_precision", "recall": "type_recall"}
    return class_metrics(confusion, keys).withColumnsRenamed(renames)


def area_metrics(sales: DataFrame, prediction: Column) -> DataFrame:
    """Compute classification metrics per district. County rollup rows have a null district."""
    area_keys = ["county", "district"]
    confusion = confusion_counts(sales, LABEL, prediction, area_keys)
    with_rollup_rows = confusion.withColumn(
        "district", F.expr("explode(array(district, NULL))")
    )
    return weighted_metrics(with_rollup_rows, area_keys)


def lookup_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookup baseline's confusion matrix on usable incoming sales."""
    incoming = read_deliveries(spark, data_dir, is_usable(), [*LOOKUP_LEVELS[0], LABEL])
    return (
        predict_by_lookup(read_usable_sales(spark, data_dir), incoming)
        .filter("predicted_type IS NOT NULL")
        .groupBy(F.col(LABEL).alias("actual_type"), "predicted_type")
        .agg(F.expr("count(*) AS sale_count"))
        .selectExpr(
            "*",
            "sale_count / sum(sale_count) OVER (PARTITION BY actual_type) AS actual_share",
        )
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price rule's accuracy and weighted precision, recall and F-measure."""
    return weighted_metrics(_price_rule_confusion(spark, data_dir))


def per_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price rule's precision, recall, F1 and top misclassification per type."""
    return type_metrics(_price_rule_confusion(spark, data_dir))


def metrics_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price rule's metrics by county and district to show where it performs poorly."""
    return area_metrics(read_usable_sales(spark, data_dir), rule_prediction())


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the price rule's four metrics."""
    return bootstrap_intervals(_price_rule_confusion(spark, data_dir))


def fold_mean_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each rule's accuracy across four folds, assigned by sale year modulo four."""
    stack_args = ", ".join(f"'{name}', {rule}" for name, rule in RULES.items())
    predictions = read_usable_sales(spark, data_dir).selectExpr(
        LABEL,
        f"pmod(year(sale_date), {_YEAR_FOLDS}) AS fold",
        f"stack({len(RULES)}, {stack_args}) AS (model, predicted)",
    )
    confusion = confusion_counts(
        predictions, LABEL, F.col("predicted"), ["model", "fold"]
    )
    return summarise_fold_accuracies(confusion, range(_YEAR_FOLDS)).drop(
        "fold_sizes", "fold_hits"
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute McNemar's contingency counts and test statistic for each pair of rules."""
    predictions = {name: rule_prediction(name) for name in RULES}
    sales = read_usable_sales(spark, data_dir).withColumns(predictions)
    return mcnemar_statistics(sales, LABEL, list(RULES))


def _price_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(
        read_usable_sales(spark, data_dir), LABEL, rule_prediction()
    )
