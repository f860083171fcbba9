"""Applying additions (A), corrections (C) and deletions (D) to the register.

Changes take effect in ``change_id`` order. A and C both leave exactly the change's own record
under its ``transaction_id``, however many rows held that id before, and D leaves none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwright.functions.sales import is_usable
from deedwright.operators.lookup import lookup
from deedwright.operators.ordering import filter_running_maxima, with_previous_value
from deedwright.runtime import Measured, checkpoint, materialize_with_stats, union_all
from deedwright.schema import SALE_COLUMNS

ID_COLUMNS = ["transaction_id"]
EFFECTS = ("inserted", "updated", "deleted", "missed", "rejected")


def is_valid_change() -> Column:
    """The change names a sale and its status is exactly A, C or D. Never null."""
    return F.expr(
        "transaction_id IS NOT NULL AND (record_status IN ('A', 'C', 'D')) IS TRUE"
    )


def is_usable_upsert() -> Column:
    """The change is no deletion, and the record that it leaves is usable."""
    return is_usable() & F.expr("record_status != 'D'")


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = tuple(ID_COLUMNS)
) -> DataFrame:
    """Reduce changes to the last one per key, with the ``change_count`` that it stands for.

    This is an aggregate, so a much-changed sale shrinks before the shuffle. It takes its own
    output as input too: partial results can be combined in any order.
    """
    count = "change_count" if "change_count" in changes.columns else "1"
    record = [name for name in changes.columns if name not in (*keys, "change_count")]
    latest = changes.groupBy(*keys).agg(
        F.expr(f"max_by(struct({', '.join(record)}), change_id) AS record"),
        F.expr(f"sum({count}) AS change_count"),
    )
    return latest.select(*keys, "record.*", "change_count")


def merge_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """The register after the valid changes, each row with the ``change_id`` that made it, if any.

    The result can be merged again with the same or with later changes.
    """
    if "change_id" not in register.columns:
        register = register.selectExpr("*", "bigint(NULL) AS change_id")
    valid = changes.filter(is_valid_change()).select(*SALE_COLUMNS, "change_id")
    untouched = lookup(
        register,
        materialize_with_stats(valid.select(*ID_COLUMNS).distinct()),
        ID_COLUMNS,
        "anti",
    )
    written = get_latest_changes(valid).filter("record_status != 'D'")
    return union_all(
        part.select(*SALE_COLUMNS, "change_id") for part in (untouched, written)
    )


def classify_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """``published_at`` and the real ``effect`` of every change, one of ``EFFECTS``."""
    valid = changes.filter(is_valid_change()).selectExpr(
        *ID_COLUMNS,
        "change_id",
        "published_at",
        "record_status != 'D' AS leaves_record",
    )
    changed_ids = materialize_with_stats(valid.select(*ID_COLUMNS).distinct())
    held = lookup(
        register.select(*ID_COLUMNS), changed_ids, ID_COLUMNS, "semi"
    ).distinct()
    sequenced = with_previous_value(
        valid, "leaves_record", ID_COLUMNS, "change_id", "was_present"
    )
    effects = lookup(
        sequenced,
        materialize_with_stats(held.selectExpr(*ID_COLUMNS, "true AS was_held")),
        ID_COLUMNS,
    ).selectExpr(
        "published_at",
        """CASE WHEN coalesce(was_present, was_held, false)
                THEN if(leaves_record, 'updated', 'deleted')
                ELSE if(leaves_record, 'inserted', 'missed') END AS effect""",
    )
    rejected = changes.filter(~is_valid_change()).selectExpr(
        "published_at", "'rejected' AS effect"
    )
    return effects.unionByName(rejected)


def compute_price_count_deltas(
    register: DataFrame, changes: DataFrame, releases: Measured
) -> DataFrame:
    """How the usable prices change: at ``step``, ``weight`` sales of ``price`` come or go.

    ``releases`` numbers each ``published_at`` with a ``step`` from 1. The register's own prices
    enter at step 1.
    """
    price = F.when(is_usable_upsert(), F.col("price")).alias("price")
    valid = changes.filter(is_valid_change()).select(
        *ID_COLUMNS, "change_id", "published_at", price
    )
    per_release = lookup(
        get_latest_changes(valid, [*ID_COLUMNS, "published_at"]),
        releases,
        ["published_at"],
    )
    # A sale now has at most one row per release. One published after a higher change never counts.
    deciding = filter_running_maxima(
        per_release.drop("published_at"), "change_id", ID_COLUMNS, "step"
    )
    states = deciding.selectExpr(*ID_COLUMNS, "step", "struct(price) AS state")
    in_force = checkpoint(
        with_previous_value(states, "state", ID_COLUMNS, "step", "replaced").selectExpr(
            *ID_COLUMNS,
            "step",
            "state.price AS price",
            "replaced.price AS replaced_price",
        )
    )
    first_touch = in_force.groupBy(*ID_COLUMNS).agg(F.expr("min(step) AS step"))
    held = lookup(
        register.filter(is_usable()).select(*ID_COLUMNS, "price"),
        materialize_with_stats(first_touch),
        ID_COLUMNS,
    )
    columns = "AS (step, price, weight)"
    movements = [
        held.groupBy("price", "step")
        .count()
        .selectExpr(f"stack(2, 1L, price, count, step, price, -count) {columns}"),
        in_force.selectExpr(
            f"stack(2, step, price, 1L, step, replaced_price, -1L) {columns}"
        ),
    ]
    return union_all(movements).filter("step IS NOT NULL AND price IS NOT NULL")
