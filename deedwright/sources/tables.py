"""Readers for the standard tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from deedwright.functions.sales import is_usable
from deedwright.schema import CHANGE_SCHEMA, DELIVERY_SCHEMA, SALE_SCHEMA


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales register, typed but not cleaned."""
    return spark.read.schema(SALE_SCHEMA).parquet(
        table_path(data_dir, "property_sales")
    )


def read_usable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read registered sales that are complete and have a finite price, including duplicates."""
    return read_sales(spark, data_dir).filter(is_usable())


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published additions, corrections and deletions without validating them."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(
        table_path(data_dir, "register_changes")
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Read ``delivery_id`` and ``columns`` for the deduplicated deliveries matching ``condition``.

    Redelivered messages are exact duplicates, so it is safe to filter and project before the
    deduplication shuffle.
    """
    deliveries = spark.read.schema(DELIVERY_SCHEMA).parquet(
        table_path(data_dir, "incoming_sales")
    )
    return deliveries.filter(condition).select("delivery_id", *columns).distinct()
