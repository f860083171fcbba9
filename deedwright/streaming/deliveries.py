"""Streaming jobs that prepare and score new sales as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedwright.functions.sales import band, has_finite_price, is_usable
from deedwright.operators.classifiers import Classifier
from deedwright.operators.quantiles import compute_quartile_cuts
from deedwright.plans.prediction import build_training_set
from deedwright.plans.selection import LEARNERS, TYPE_FORMULA
from deedwright.runtime import checkpoint, new_work_dir
from deedwright.schema import DELIVERY_SCHEMA
from deedwright.sources.store import Store
from deedwright.sources.tables import read_usable_sales
from deedwright.streaming.feed import Feed, deduplicate_deliveries, replay


def prepare_deliveries(
    spark: SparkSession, feed: Feed, output: str, price_cuts: Sequence[float]
) -> DataFrame:
    """Append usable deliveries to ``prepared`` and return it. The rest go to ``quarantine``."""
    price_category = band("price", price_cuts)

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        checkpointed_df = checkpoint(batch_df)
        return {
            "prepared": checkpointed_df.filter(is_usable()).withColumn(
                "price_category", price_category
            ),
            "quarantine": checkpointed_df.filter(~is_usable()),
        }

    deliveries = deduplicate_deliveries(feed.read(spark, DELIVERY_SCHEMA))
    return feed.consume(deliveries, Store(spark, output), process_batch).appended(
        "prepared"
    )


def score_arrivals(
    spark: SparkSession, feed: Feed, output: str, model: str
) -> DataFrame:
    """Score finite-priced deliveries with a saved model, append to ``predictions`` and return it."""
    priced_df = feed.read(spark, DELIVERY_SCHEMA).filter(has_finite_price())
    id_columns = ["delivery_id", "transaction_id"]
    deliveries = deduplicate_deliveries(
        priced_df.select(*id_columns, *TYPE_FORMULA.predictors)
    )
    predictions = Classifier.load(model).predict(
        deliveries, "predicted_type", probability="probability"
    )
    return feed.consume(
        predictions.select(*id_columns, "predicted_type", "probability"),
        Store(spark, output),
        lambda batch_df, _: {"predictions": batch_df},
    ).appended("predictions")


def stream_prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return its usable sales, bucketed by the register's price quartiles."""
    price_cuts = compute_quartile_cuts(read_usable_sales(spark, data_dir), "price")
    feed = replay(spark, data_dir, "incoming_sales")
    return prepare_deliveries(
        spark, feed, new_work_dir(spark, "prepared-deliveries"), price_cuts
    )


def stream_type_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the register and use it to score the replayed feed."""
    model_path = new_work_dir(spark, "type-model")
    training_set = build_training_set(read_usable_sales(spark, data_dir))
    training_set.fit(LEARNERS["logistic_regression"]).save(model_path)
    feed = replay(spark, data_dir, "incoming_sales")
    return score_arrivals(
        spark, feed, new_work_dir(spark, "scored-deliveries"), model_path
    )
