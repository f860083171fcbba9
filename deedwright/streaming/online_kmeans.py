"""Online updates of market segment centres using mini-batch k-means with exponential decay."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from math import dist
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.geometry import nearest_centre
from deedwright.functions.sales import truncate_to_month
from deedwright.operators.kmeans import compute_cluster_means
from deedwright.operators.quantiles import histogram
from deedwright.plans.clustering import Segmentation, to_clustering_points
from deedwright.runtime import literal_table, stash, new_work_dir
from deedwright.schema import POINT_AXES
from deedwright.sources.store import Store
from deedwright.sources.tables import read_usable_sales
from deedwright.streaming.feed import Feed, deduplicate_deliveries, replay
from deedwright.streaming.monitors import read_usable_stream

DECAY = 0.5

_CENTRES_SCHEMA = (
    "batch_no int, received_month date, cluster_num int, centre_type double, centre_price double,"
    " weight double, batch_sale_count bigint, shift double, opening array<double>"
)


class _Centre(NamedTuple):
    """Monthly centre state. Sales are assigned using ``opening``, its start-of-month position."""

    batch_no: int
    received_month: date | None
    cluster_num: int
    centre_type: float
    centre_price: float
    weight: float
    batch_sale_count: int = 0
    shift: float = 0.0
    opening: Sequence[float] = ()

    def entering(self, month: date, decay: float) -> "_Centre":
        position = (self.centre_type, self.centre_price)
        decayed_weight = self.weight * decay
        return _Centre(
            self.batch_no + 1,
            month,
            self.cluster_num,
            *position,
            decayed_weight,
            opening=position,
        )

    def absorbing(self, count: int, mean: Sequence[float]) -> "_Centre":
        learning_rate = count / (self.weight + count)
        position = (self.centre_type, self.centre_price)
        new_position = [
            old + learning_rate * (new - old) for old, new in zip(position, mean)
        ]
        return self._replace(
            centre_type=new_position[0],
            centre_price=new_position[1],
            weight=self.weight + count,
            batch_sale_count=self.batch_sale_count + count,
            shift=dist(self.opening, new_position),
        )


def starting_centres(sales: DataFrame, k: int = 3) -> list[tuple[float, float, float]]:
    """Fit k-means on usable sales and return the centres, each weighted by its cluster size."""
    model = Segmentation.fit(to_clustering_points(sales), [k])
    return [
        (*centre, count)
        for centre, (count, _) in zip(model.centres[k], model.totals[k])
    ]


def follow_centres(
    spark: SparkSession,
    feed: Feed,
    output: str,
    start: Sequence[tuple[float, float, float]],
    decay: float = DECAY,
) -> DataFrame:
    """Update the centres with each month's incoming sales and return their history.

    ``start`` holds the initial type code, price and weight of each centre. A k-means mini-batch is
    one month of ``received_at``, regardless of how its sales are split across files. At the start
    of a month, the weight of all earlier sales is multiplied by ``decay``. Each centre then becomes
    the weighted mean of itself and that month's sales assigned to it, and ``shift`` is the distance
    it moved. A sale that arrives after a later month has started counts towards the current month.
    """
    if not 0 <= decay <= 1:
        raise ValueError(f"The decay must lie between 0 and 1, not at {decay}")
    store = Store(spark, output)

    def update_centres(batch: DataFrame, version: int) -> dict[str, DataFrame]:
        centres = [
            _Centre(0, None, cluster, *centre) for cluster, centre in enumerate(start)
        ]
        if version > 0:
            previous_rows = sorted(store.at("centres", version - 1).collect())
            centres = [_Centre(*row) for row in previous_rows[-len(start) :]]
        points = stash(histogram(batch, ["month", *POINT_AXES]), partition_by=["month"])
        history = {centres[0].batch_no: centres}
        for (month,) in sorted(points.select("month").distinct().collect()):
            if not centres[0].batch_no or month > centres[0].received_month:
                centres = [centre.entering(month, decay) for centre in centres]
            assignment = nearest_centre(
                POINT_AXES, [centre.opening for centre in centres]
            )
            cluster_stats = compute_cluster_means(
                points.filter(F.col("month") == month), POINT_AXES, assignment
            )
            for cluster, (count, mean) in cluster_stats.items():
                centres[cluster] = centres[cluster].absorbing(count, mean)
            history[centres[0].batch_no] = centres
        rows = [
            centre for monthly_centres in history.values() for centre in monthly_centres
        ]
        return {"centres": literal_table(spark, rows, _CENTRES_SCHEMA)}

    sales = read_usable_stream(spark, feed).withColumn(
        "month", truncate_to_month("received_at")
    )
    points = deduplicate_deliveries(
        to_clustering_points(sales, ["delivery_id", "month"])
    )
    published = (
        feed.consume(points, store, update_centres).appended("centres").drop("opening")
    )
    # A month can span several store versions; the row with the most sales is its final state.
    latest_state = F.max_by(F.struct("*"), "batch_sale_count").alias("centre")
    by_month = (
        published.filter("batch_no > 0")
        .groupBy("batch_no", "cluster_num")
        .agg(latest_state)
    )
    return by_month.select("centre.*")


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three centres on registered sales and return their monthly history over the feed."""
    initial_centres = starting_centres(read_usable_sales(spark, data_dir))
    # The table is not stored in arrival order, so read all its files in one micro-batch.
    feed = replace(replay(spark, data_dir, "incoming_sales"), files_per_batch=None)
    return follow_centres(
        spark, feed, new_work_dir(spark, "online-centres"), initial_centres
    )
