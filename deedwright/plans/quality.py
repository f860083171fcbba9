"""Data quality reports on nulls, invalid values, duplicates and rows dropped by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.sales import (
    invalid_columns,
    has_invalid_value,
    has_finite_price,
    is_complete,
    is_usable,
)
from deedwright.operators.lookup import lookup
from deedwright.operators.sketches import estimate_cardinalities
from deedwright.runtime import materialize_with_stats, new_work_dir
from deedwright.schema import PRICE_CAP, REQUIRED_COLUMNS, SALE_COLUMNS, TEXT_COLUMNS
from deedwright.sources.store import Store
from deedwright.sources.tables import read_sales, read_usable_sales


def quarantine_invalid_sales(sales: DataFrame, output: str) -> DataFrame:
    """Publish complete rows as valid ``sales`` and a ``quarantine``, and return the latter."""
    complete = sales.filter(is_complete())
    invalid = complete.filter(has_invalid_value()).withColumn(
        "faults", invalid_columns()
    )
    store = Store(sales.sparkSession, output)
    store.publish(
        {"sales": complete.filter(~has_invalid_value()), "quarantine": invalid}
    )
    return store.latest("quarantine")


def drop_incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with no nulls in the twelve required columns."""
    return read_sales(spark, data_dir).filter(is_complete())


def invalid_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete sales with an invalid price, an unknown code or a blank location."""
    return quarantine_invalid_sales(
        read_sales(spark, data_dir), new_work_dir(spark, "screened-sales")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls and the rows where it is the only missing required value."""
    required_null_count = " + ".join(
        f"int({name} IS NULL)" for name in REQUIRED_COLUMNS
    )
    profile_exprs = [f"""struct('{name}' AS column_name,
                   {name in REQUIRED_COLUMNS} AS is_required,
                   count_if({name} IS NULL) AS null_count,
                   count_if({name in REQUIRED_COLUMNS} AND {name} IS NULL AND gaps = 1)
                       AS sole_cause_count)""" for name in SALE_COLUMNS]
    return (
        read_sales(spark, data_dir)
        .selectExpr("*", f"{required_null_count} AS gaps")
        .selectExpr(
            f"array({', '.join(profile_exprs)}) AS profiles",
            "count(*) AS total_count",
            "count_if(gaps = 0) AS complete_count",
        )
        .selectExpr("inline(profiles)", "total_count", "complete_count")
    )


def cleaning_loss_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that pass the usability filter and price cap, by year and property type."""
    return (
        read_sales(spark, data_dir)
        .withColumns({"sale_year": F.year("sale_date"), "usable": is_usable()})
        .groupBy("sale_year", "property_type")
        .agg(
            F.expr("count(*) AS read_count"),
            F.expr("count_if(usable) AS usable_count"),
            F.expr(f"count_if(usable AND price <= {PRICE_CAP}) AS within_cap_count"),
        )
        .selectExpr("*", "usable_count / read_count AS kept_share")
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs. One version means exact duplicates; more is a conflict."""
    sales = read_sales(spark, data_dir).filter("transaction_id IS NOT NULL")
    # Find the duplicate IDs first, so that full rows are compared only for those IDs.
    duplicate_ids = (
        sales.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    versions = (
        lookup(sales, materialize_with_stats(duplicate_ids), ["transaction_id"], "semi")
        .groupBy(*SALE_COLUMNS)
        .count()
    )
    finite_price = F.when(has_finite_price(), F.col("price"))
    return versions.groupBy("transaction_id").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("count(*) AS version_count"),
        F.expr("count(DISTINCT property_type) AS type_count"),
        F.min(finite_price).alias("min_price"),
        F.max(finite_price).alias("max_price"),
    )


def approx_category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's cardinality, which determines the width of its encoding."""
    return estimate_cardinalities(read_usable_sales(spark, data_dir), TEXT_COLUMNS)
