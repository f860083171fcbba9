"""Classification metrics, derived from confusion counts so that rows are aggregated only once.

A confusion table has the columns ``actual``, ``predicted`` and ``weight``, plus any group keys.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwright.runtime import materialize_with_stats
from deedwright.schema import SEED

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f_measure")


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction: Column,
    keys: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Count the rows of each group by actual and predicted class."""
    grouped = df.groupBy(
        *keys, F.col(label_col).alias("actual"), prediction.alias("predicted")
    )
    return grouped.agg(F.expr(f"sum({weight}) AS weight"))


def class_metrics(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for every actual or predicted ``label``.

    A ratio with a zero denominator is 0. ``mistaken_for`` is the most frequent incorrect
    prediction for the label, with ties broken by ascending code point order.
    """
    unpivoted = confusion.selectExpr(
        "*", "stack(2, actual, true, predicted, false) AS (label, is_actual)"
    )
    counts = unpivoted.groupBy(*keys, "label").agg(
        F.expr("sum(if(is_actual, weight, 0)) AS actual_count"),
        F.expr("sum(if(is_actual, 0, weight)) AS predicted_count"),
        F.expr("sum(if(is_actual AND actual = predicted, weight, 0)) AS hit_count"),
        F.expr(
            "min(if(is_actual AND actual != predicted, struct(-weight, predicted), NULL)).predicted"
            " AS mistaken_for"
        ),
    )
    return counts.selectExpr(
        "* EXCEPT (mistaken_for)",
        "coalesce(try_divide(hit_count, predicted_count), 0) AS precision",
        "coalesce(try_divide(hit_count, actual_count), 0) AS recall",
        "coalesce(try_divide(2 * hit_count, actual_count + predicted_count), 0) AS f1",
        "mistaken_for",
    )


def weighted_metrics(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``sale_count`` and ``METRICS`` per group, weighting each class by its support."""
    numerators = (
        "hit_count",
        "actual_count * precision",
        "hit_count",
        "actual_count * f1",
    )
    return (
        class_metrics(confusion, keys)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(actual_count), 0) AS sale_count"),
            *(
                F.expr(f"try_divide(sum({numerator}), sum(actual_count)) AS {metric}")
                for metric, numerator in zip(METRICS, numerators)
            ),
        )
    )


def summarise_fold_accuracies(confusion: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Summarise confusion counts by ``model`` and ``fold`` in one row per model.

    ``mean_accuracy`` weights non-empty folds equally; ``pooled_accuracy`` weights rows equally.
    ``fold_sizes`` and ``fold_hits`` follow the order of ``folds``.
    """
    per_fold = confusion.groupBy("model", "fold").agg(
        F.expr("sum(weight) AS size"),
        F.expr("sum(if(actual = predicted, weight, 0)) AS hits"),
    )

    def build_fold_array(column: str) -> str:
        return f"array({', '.join(f'sum(if(fold = {fold}, {column}, 0))' for fold in folds)})"

    return per_fold.groupBy("model").agg(
        F.expr("int(count(*)) AS fold_count"),
        F.expr(f"{build_fold_array('size')} AS fold_sizes"),
        F.expr(f"{build_fold_array('hits')} AS fold_hits"),
        F.expr("avg(hits / size) AS mean_accuracy"),
        F.expr("min(hits / size) AS min_accuracy"),
        F.expr("max(hits / size) AS max_accuracy"),
        F.expr("sum(hits) / sum(size) AS pooled_accuracy"),
    )


def mcnemar_statistics(
    df: DataFrame, label_col: str, model_cols: Sequence[str]
) -> DataFrame:
    """Compute McNemar's statistic (no continuity correction) per pair of prediction columns."""
    outcomes = df.groupBy(
        *(F.expr(f"{col} <=> {label_col} AS {col}") for col in model_cols)
    ).count()
    pairs = [f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(model_cols), 2)]
    return (
        outcomes.selectExpr(
            "count",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (model_a, model_b, a, b)",
        )
        .groupBy("model_a", "model_b")
        .agg(
            F.expr("sum(if(a AND b, count, 0)) AS both_right"),
            F.expr("sum(if(a AND NOT b, count, 0)) AS only_a"),
            F.expr("sum(if(b AND NOT a, count, 0)) AS only_b"),
            F.expr("sum(if(a OR b, 0, count)) AS both_wrong"),
        )
        .selectExpr(
            "*", "try_divide(pow(only_a - only_b, 2), only_a + only_b) AS mcnemar"
        )
    )


def calibration_table(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    probability_col: str,
    bins: int = 10,
) -> DataFrame:
    """Compare confidence with accuracy in equal-width bins of the predicted label's probability."""
    bin_start = F.expr(
        f"least(floor({probability_col} * {bins}), {bins - 1}) / {bins} AS bin_start"
    )
    return (
        df.groupBy(bin_start)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(f"avg({probability_col}) AS mean_probability"),
            F.expr(f"avg(double({label_col} = {prediction_col})) AS accuracy"),
        )
        .selectExpr("*", "mean_probability - accuracy AS overconfidence")
    )


def bootstrap_intervals(
    confusion: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Return each metric's ``estimate`` with a percentile bootstrap confidence interval.

    Uses the Poisson bootstrap, in which every row is sampled Poisson(1) times. A confusion cell
    with n rows then needs only a single Poisson(n) draw, so the cost of resampling is independent
    of the row count.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell in batch.itertuples():
                rng = np.random.default_rng(cell.cell_seed % 2**64)
                yield pd.DataFrame(
                    {
                        "resample": np.arange(num_resamples + 1),
                        "actual": cell.actual,
                        "predicted": cell.predicted,
                        # Resample 0 is the original data.
                        "weight": np.append(
                            cell.weight, rng.poisson(cell.weight, num_resamples)
                        ),
                    }
                )

    cells = materialize_with_stats(confusion).rows.selectExpr(
        "*", f"xxhash64({seed}L, actual, predicted) AS cell_seed"
    )
    samples = cells.mapInPandas(
        resample, "resample bigint, actual string, predicted string, weight bigint"
    )
    values = weighted_metrics(samples, ["resample"]).unpivot(
        "resample", METRICS, "metric", "value"
    )
    resampled_value = "if(resample > 0, value, NULL)"
    return values.groupBy("metric").agg(
        F.expr("max(if(resample = 0, value, NULL)) AS estimate"),
        F.expr(f"percentile({resampled_value}, {(1 - confidence) / 2}) AS lower_bound"),
        F.expr(f"percentile({resampled_value}, {(1 + confidence) / 2}) AS upper_bound"),
    )
