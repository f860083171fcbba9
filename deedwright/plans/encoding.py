"""Category vocabularies, feature vectors, and categorical association and drift statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.sales import has_finite_price, is_usable, truncate_to_month
from deedwright.operators.association import chi_square, compute_distribution_drift
from deedwright.operators.vocabulary import (
    ENTRY_KEYS,
    Vocabulary,
    category_counts,
    extend_vocabulary,
    rank_categories,
)
from deedwright.plans.prices import price_category
from deedwright.runtime import new_work_dir
from deedwright.schema import CATEGORICAL_PREDICTORS, CATEGORY_COLUMNS, LABEL
from deedwright.sources.store import Store
from deedwright.sources.tables import read_deliveries, read_usable_sales


def refresh_vocabulary(
    register: DataFrame, incoming: DataFrame, output: str
) -> DataFrame:
    """Extend the stored ``vocabulary`` using all incoming sales to date and return it.

    The register is read only on the first run, to initialise the vocabulary.
    """
    store = Store(register.sparkSession, output)
    if not store.versions():
        initial_vocab = rank_categories(
            category_counts(register, CATEGORY_COLUMNS)
        ).selectExpr(
            *ENTRY_KEYS,
            "weight AS held_count",
            "0L AS incoming_count",
            "category_index",
        )
        store.publish({"vocabulary": initial_vocab})
    counts = category_counts(incoming, CATEGORY_COLUMNS)
    store.publish({"vocabulary": extend_vocabulary(store.latest("vocabulary"), counts)})
    return store.latest("vocabulary")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the four categorical predictors and the label by frequency."""
    counts = category_counts(read_usable_sales(spark, data_dir), CATEGORY_COLUMNS)
    return rank_categories(counts).withColumnRenamed("weight", "sale_count")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each usable sale as a label index and a sparse feature vector.

    The least frequent category of each predictor is dropped from the one-hot encoding.
    """
    sales = read_usable_sales(spark, data_dir).select(
        "transaction_id", "price", *CATEGORY_COLUMNS
    )
    return _build_labelled_vectors(
        sales, "transaction_id", learned_from=sales, drop_rarest=True
    )


def encode_incoming_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming sales using the register's vocabulary.

    A null or unseen category produces an all-zero one-hot block.
    """
    deliveries = read_deliveries(
        spark, data_dir, has_finite_price(), ["price", *CATEGORY_COLUMNS]
    )
    register = read_usable_sales(spark, data_dir)
    return _build_labelled_vectors(
        deliveries, "delivery_id", learned_from=register, drop_rarest=False
    )


def vocabulary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's vocabulary extended with categories from usable incoming sales."""
    incoming = read_deliveries(spark, data_dir, is_usable(), CATEGORY_COLUMNS)
    register = read_usable_sales(spark, data_dir)
    return refresh_vocabulary(register, incoming, new_work_dir(spark, "vocabulary"))


def predictor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's association with property type, bucketing price by quartile."""
    sales = read_usable_sales(spark, data_dir)
    bucketed = sales.withColumn("price_category", price_category(sales))
    association = chi_square(
        bucketed, [*CATEGORICAL_PREDICTORS, "price_category"], LABEL
    )
    return association.withColumnRenamed("column_name", "predictor")


def incoming_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between usable incoming sales and the register, per month and feature."""
    register = read_usable_sales(spark, data_dir)
    category = price_category(register)
    incoming = read_deliveries(
        spark, data_dir, is_usable(), ["received_at", "price", *CATEGORY_COLUMNS]
    ).withColumns(
        {"received_month": truncate_to_month("received_at"), "price_category": category}
    )
    drift = compute_distribution_drift(
        register.withColumn("price_category", category),
        incoming,
        [*CATEGORY_COLUMNS, "price_category"],
        "received_month",
    )
    return drift.withColumnRenamed("column_name", "feature")


def _build_labelled_vectors(
    sales: DataFrame, key_column: str, learned_from: DataFrame, drop_rarest: bool
) -> DataFrame:
    vocabulary = Vocabulary.learn(learned_from, CATEGORY_COLUMNS)
    indexed = vocabulary.with_indices(sales, CATEGORY_COLUMNS)
    return vocabulary.with_sparse_features(
        indexed, ["price"], CATEGORICAL_PREDICTORS, drop_rarest
    ).select(
        key_column,
        F.col(f"{LABEL}_index").alias("label"),
        "width",
        "slots",
        "slot_values",
    )
