"""Streaming aggregations over the feed of new sales.

Each monitor deduplicates deliveries, never drops late data, and publishes its complete
``summary`` after every micro-batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.geometry import nearest_centre, nearest_squared_distance
from deedwright.functions.rules import rule_prediction
from deedwright.functions.sales import is_usable, truncate_to_month
from deedwright.operators.classifiers import Classifier
from deedwright.operators.lookup import lookup
from deedwright.operators.metrics import confusion_counts, weighted_metrics
from deedwright.operators.quantiles import QUARTILES
from deedwright.operators.sketches import estimate_quantiles, build_quantile_sketches
from deedwright.operators.vocabulary import (
    ENTRY_KEYS,
    category_counts,
    unpivot_categories,
)
from deedwright.plans.clustering import SEGMENT_CENTRES, to_clustering_points
from deedwright.plans.prices import price_statistics
from deedwright.runtime import checkpoint, materialize_with_stats, new_work_dir
from deedwright.schema import CATEGORY_COLUMNS, DELIVERY_SCHEMA, LABEL, POINT_AXES
from deedwright.sources.store import Store
from deedwright.sources.tables import read_usable_sales
from deedwright.streaming.feed import Feed, deduplicate_deliveries, replay

LATE_AFTER_DAYS = 90
WINDOW_WEEKS = 4


def read_usable_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    """Read the stream of usable new sales without deduplicating it."""
    return feed.read(spark, DELIVERY_SCHEMA).filter(is_usable())


def track_monthly_totals(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Track sale counts, late registrations and price statistics by sale month and type."""
    sales = read_usable_stream(spark, feed).select(
        "delivery_id",
        truncate_to_month("sale_date").alias("sale_month"),
        LABEL,
        "price",
        F.expr(f"received_at - INTERVAL {LATE_AFTER_DAYS} DAYS > sale_date AS is_late"),
    )
    totals = (
        deduplicate_deliveries(sales)
        .groupBy("sale_month", LABEL)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("count_if(is_late) AS late_count"),
            *price_statistics(),
        )
    )
    return _maintain_summary(feed, totals, output)


def track_prediction_quality(
    spark: SparkSession, feed: Feed, output: str, model: str | None = None
) -> DataFrame:
    """Track prediction metrics by arrival date, in four-week sliding windows starting on Mondays.

    Evaluates the classifier saved at ``model``, or the price rule if no model is given.
    """
    sales = read_usable_stream(spark, feed)
    if model is None:
        sales = sales.withColumn("guess", rule_prediction())
    else:
        sales = Classifier.load(model).predict(sales, "guess")
    predictions = sales.selectExpr(
        "delivery_id", "date(received_at) AS day", LABEL, "guess"
    )
    window_starts = ", ".join(
        f"date_sub(day, weekday(day) + {7 * week})" for week in range(WINDOW_WEEKS)
    )
    windowed = deduplicate_deliveries(predictions).withColumn(
        "window_start", F.expr(f"explode(array({window_starts}))")
    )
    confusion = confusion_counts(windowed, LABEL, F.col("guess"), ["window_start"])
    return _maintain_summary(
        feed,
        confusion,
        output,
        lambda counts: weighted_metrics(counts, ["window_start"]),
    )


def track_unseen_categories(
    spark: SparkSession, feed: Feed, output: str, vocabulary: DataFrame
) -> DataFrame:
    """Track categories missing from ``vocabulary``, with counts and first and last arrival times.

    All categories are counted and known ones are filtered out at publish time, so restarting with
    a refreshed vocabulary gives the correct result immediately.
    """
    known_categories = materialize_with_stats(vocabulary.select(*ENTRY_KEYS))
    stream = feed.read(spark, DELIVERY_SCHEMA)
    deliveries = deduplicate_deliveries(
        stream.select("delivery_id", "received_at", *CATEGORY_COLUMNS)
    )
    category_stats = (
        unpivot_categories(deliveries, CATEGORY_COLUMNS, keep=["received_at"])
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.expr("count(*) AS delivery_count"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
    )
    return _maintain_summary(
        feed,
        category_stats,
        output,
        lambda df: lookup(checkpoint(df), known_categories, ENTRY_KEYS, "anti"),
    )


def track_cluster_drift(
    spark: SparkSession,
    feed: Feed,
    output: str,
    centres: Sequence[Sequence[float]] = SEGMENT_CENTRES,
) -> DataFrame:
    """Track cluster means and mean squared distances to the fixed centres by arrival month."""
    points = to_clustering_points(
        read_usable_stream(spark, feed), ["delivery_id", "received_at"]
    )
    drift = (
        deduplicate_deliveries(points)
        .groupBy(
            truncate_to_month("received_at").alias("received_month"),
            nearest_centre(POINT_AXES, centres).alias("cluster_num"),
        )
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("avg(property_type_numeric) AS mean_type"),
            F.expr("avg(price) AS mean_price"),
            F.avg(nearest_squared_distance(POINT_AXES, centres)).alias("mean_cost"),
        )
    )
    return _maintain_summary(feed, drift, output)


def track_price_quartiles(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Estimate price quartiles per type and overall (null type) using bounded-size sketches."""
    sales = deduplicate_deliveries(
        read_usable_stream(spark, feed).select("delivery_id", LABEL, "price")
    )
    return _maintain_summary(
        feed,
        build_quantile_sketches(sales, "price", [LABEL]),
        output,
        lambda sketches: estimate_quantiles(sketches.rollup(LABEL), QUARTILES),
    )


def stream_monthly_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the final monthly totals."""
    feed = replay(spark, data_dir, "incoming_sales")
    return track_monthly_totals(spark, feed, new_work_dir(spark, "monthly-totals"))


def stream_metrics_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the price rule's final four-week metrics."""
    feed = replay(spark, data_dir, "incoming_sales")
    return track_prediction_quality(spark, feed, new_work_dir(spark, "rule-quality"))


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the categories not found in any usable registered sale."""
    vocabulary = category_counts(read_usable_sales(spark, data_dir), CATEGORY_COLUMNS)
    feed = replay(spark, data_dir, "incoming_sales")
    return track_unseen_categories(
        spark, feed, new_work_dir(spark, "unseen-values"), vocabulary
    )


def stream_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the final monthly cluster drift."""
    feed = replay(spark, data_dir, "incoming_sales")
    return track_cluster_drift(spark, feed, new_work_dir(spark, "cluster-drift"))


def stream_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the final approximate price quartiles."""
    feed = replay(spark, data_dir, "incoming_sales")
    return track_price_quartiles(spark, feed, new_work_dir(spark, "price-cuts"))


def _maintain_summary(
    feed: Feed,
    aggregate: DataFrame,
    output: str,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    store = Store(aggregate.sparkSession, output)
    results = feed.consume(
        aggregate, store, lambda batch, _: {"summary": finalize(batch)}, "complete"
    )
    return results.latest("summary")
