"""Merge monthly change releases into the register and audit their effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.operators.changes import (
    EFFECTS,
    classify_changes,
    is_valid_change,
    merge_changes,
    compute_price_count_deltas,
)
from deedwright.operators.ordering import with_cumulative_spans
from deedwright.operators.quantiles import QUARTILES, running_quantiles
from deedwright.runtime import materialize_with_stats, new_work_dir
from deedwright.sources.store import Store
from deedwright.sources.tables import read_changes, read_sales


def update_register(register: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Publish and return the merged ``sales``, writing invalid changes to ``quarantine``.

    ``register`` may be the previous version in the same output directory, which stays readable.
    """
    store = Store(register.sparkSession, output)
    store.publish(
        {
            "sales": merge_changes(register, changes),
            "quarantine": changes.filter(~is_valid_change()),
        }
    )
    return store.latest("sales")


def apply_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full register with all published changes applied."""
    output = new_work_dir(spark, "merged-register")
    return update_register(
        read_sales(spark, data_dir), read_changes(spark, data_dir), output
    )


def change_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release's changes by actual effect, which may differ from the declared status."""
    effects = classify_changes(
        read_sales(spark, data_dir), read_changes(spark, data_dir)
    )
    return effects.groupBy("published_at").agg(
        *(F.expr(f"count_if(effect = '{effect}') AS {effect}") for effect in EFFECTS)
    )


def quartiles_after_each_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles as of each release, without rebuilding each snapshot."""
    changes = read_changes(spark, data_dir)
    ranked = with_cumulative_spans(
        changes.select("published_at").distinct(), ["published_at"]
    )
    releases = materialize_with_stats(
        ranked.selectExpr("published_at", "span_end AS step")
    )
    deltas = compute_price_count_deltas(read_sales(spark, data_dir), changes, releases)
    quartiles = running_quantiles(deltas, "price", max(releases.count, 1), QUARTILES)
    return releases.rows.join(quartiles, "step", "left").selectExpr(
        "published_at", "coalesce(weight, 0) AS sale_count", *QUARTILES
    )
