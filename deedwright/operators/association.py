"""Label association and distribution drift metrics for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.operators.lookup import lookup
from deedwright.operators.vocabulary import ENTRY_KEYS, category_counts
from deedwright.runtime import materialize_with_stats


def chi_square(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute Pearson's chi-square statistic and Cramer's V for each column against the label.

    Only non-empty contingency table cells are built. An empty cell contributes exactly its expected
    count to the statistic, so a category's empty cells together contribute the category total minus
    the expected counts of its non-empty cells.
    """
    observed_counts = materialize_with_stats(category_counts(df, columns, [label])).rows
    observed_counts = _with_total(observed_counts, ENTRY_KEYS, "category_total")
    observed_counts = _with_total(
        observed_counts, ["column_name", label], "label_total"
    )
    column_totals = observed_counts.groupBy("column_name").agg(
        F.expr("sum(weight) AS total"),
        F.expr(f"count(DISTINCT {label}) AS label_count"),
    )
    expected = "(category_total / total * label_total)"
    category_contributions = (
        lookup(observed_counts, materialize_with_stats(column_totals), ["column_name"])
        .groupBy(*ENTRY_KEYS, "category_total", "total", "label_count")
        .agg(
            F.expr(
                f"sum(pow(weight - {expected}, 2) / {expected})"
                " + category_total / total * (total - sum(label_total)) AS part"
            )
        )
    )
    return (
        category_contributions.groupBy("column_name", "total", "label_count")
        .agg(F.expr("count(*) AS category_count"), F.expr("sum(part) AS chi_square"))
        .selectExpr(
            "column_name",
            "category_count",
            "(category_count - 1) * (label_count - 1) AS degrees_of_freedom",
            "chi_square",
            "sqrt(try_divide(chi_square, total * (least(category_count, label_count) - 1)))"
            " AS cramers_v",
        )
    )


def compute_distribution_drift(
    baseline: DataFrame, df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the total variation ``distance`` from the baseline for each period and column.

    Both distributions sum to 1, so half the sum of absolute differences equals the sum of positive
    differences. Baseline categories missing from a period therefore do not need to be joined in.
    """
    baseline_counts = _with_total(
        materialize_with_stats(category_counts(baseline, columns)).rows,
        ["column_name"],
        "total",
    )
    baseline_shares = baseline_counts.selectExpr(
        *ENTRY_KEYS, "weight / total AS baseline_share"
    )
    period_counts = materialize_with_stats(
        category_counts(df, columns, [period_col])
    ).rows
    return (
        lookup(
            _with_total(period_counts, [period_col, "column_name"], "total"),
            materialize_with_stats(baseline_shares),
            ENTRY_KEYS,
        )
        .groupBy(period_col, "column_name")
        .agg(
            F.expr("sum(weight) AS sale_count"),
            F.expr(
                "sum(greatest(weight / total - coalesce(baseline_share, 0), 0)) AS distance"
            ),
            F.expr("sum(if(baseline_share IS NULL, weight, 0)) AS unseen_count"),
        )
    )


def _with_total(counts: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    totals = counts.groupBy(*keys).agg(F.expr(f"sum(weight) AS {output_col}"))
    return lookup(counts, materialize_with_stats(totals), keys)
