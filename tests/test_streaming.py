"""Test that streaming results are independent of arrival order, batching and restarts."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import GroupedData

from deedwright.functions.sales import is_usable
from deedwright.operators.quantiles import compute_quartile_cuts
from deedwright.operators.vocabulary import category_counts
from deedwright.plans.prediction import build_training_set
from deedwright.plans.selection import LEARNERS
from deedwright.plans.shared_sql import (
    DELIVERIES,
    IS_USABLE,
    USABLE_DELIVERIES,
    IS_VALID_CHANGE,
)
from deedwright.schema import CATEGORY_COLUMNS, PROPERTY_TYPES
from deedwright.sources.store import Store
from deedwright.sources.tables import read_sales, read_usable_sales
from deedwright.streaming import (
    changes,
    changes_sql,
    deliveries,
    deliveries_sql,
    monitors,
    monitors_sql,
    online_kmeans,
)
from deedwright.streaming.feed import Feed, replay
from tests import made_up
from tests.brute_force import squared_distances
from tests.support import assert_same_rows, assert_same_table, run_sql


@pytest.fixture
def rough_run(spark, awkward_dir, tmp_path):
    """Stream randomly ordered rows in five files, simulating a crash and restart after the third."""

    def run(table, job, *args):
        rows = run_sql(awkward_dir, f"FROM {table}").to_pylist()
        random.Random(9).shuffle(rows)
        landing_dir = tmp_path / "landing"
        output_dir = tmp_path / "output"
        landing_dir.mkdir()
        feed = Feed(str(landing_dir), files_per_batch=1, state_partitions=2)
        for part in (0, 1, 2):
            made_up.write_table(landing_dir / f"{part}.parquet", table, rows[part::5])
        job(spark, feed, str(output_dir), *args)
        # Simulate a crash after the batch is published but before Spark writes its commit log.
        for commit_file in (output_dir / "_checkpoint/commits").glob("*2*"):
            commit_file.unlink()
        for part in (3, 4):
            made_up.write_table(landing_dir / f"{part}.parquet", table, rows[part::5])
        result = job(spark, feed, str(output_dir), *args)
        store = Store(spark, str(output_dir))
        assert list(store.versions()) == [0, 1, 2, 3, 4]
        return result, store

    return run


def test_deliveries_are_prepared_or_quarantined_exactly_once(
    spark, awkward_dir, rough_run
):
    cuts = compute_quartile_cuts(read_usable_sales(spark, awkward_dir), "price")
    prepared, store = rough_run("incoming_sales", deliveries.prepare_deliveries, cuts)
    assert_same_table(
        prepared.toArrow(), run_sql(awkward_dir, deliveries_sql.PREPARED_DELIVERIES)
    )
    unusable = run_sql(awkward_dir, f"FROM {DELIVERIES} WHERE NOT ({IS_USABLE})")
    assert_same_table(store.appended("quarantine").toArrow(), unusable)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (monitors.track_monthly_totals, monitors_sql.MONTHLY_TYPE_TOTALS),
        (monitors.track_prediction_quality, monitors_sql.FOUR_WEEK_METRICS),
        (monitors.track_cluster_drift, monitors_sql.CLUSTER_DRIFT),
    ],
    ids=["totals", "quality", "drift"],
)
def test_monitors_resume_from_checkpoint(awkward_dir, rough_run, job, definition):
    summary, _ = rough_run("incoming_sales", job)
    assert_same_table(summary.toArrow(), run_sql(awkward_dir, definition))


def test_unseen_category_monitor_resumes_from_checkpoint(spark, awkward_dir, rough_run):
    known = category_counts(read_usable_sales(spark, awkward_dir), CATEGORY_COLUMNS)
    unseen, _ = rough_run("incoming_sales", monitors.track_unseen_categories, known)
    assert_same_table(
        unseen.toArrow(), run_sql(awkward_dir, monitors_sql.UNSEEN_CATEGORIES)
    )


def test_quantile_sketches_resume_and_are_exact_for_small_inputs(
    awkward_dir, rough_run
):
    quartiles, _ = rough_run("incoming_sales", monitors.track_price_quartiles)
    exact_sql = f"""
        SELECT property_type, count(*) AS sale_count, quantile_disc(price, 0.25) AS q1,
               quantile_disc(price, 0.5) AS median, quantile_disc(price, 0.75) AS q3
        FROM {USABLE_DELIVERIES} GROUP BY ROLLUP (property_type)"""
    assert_same_table(quartiles.toArrow(), run_sql(awkward_dir, exact_sql))


def test_streaming_scoring_matches_batch_scoring(
    spark, awkward_dir, tmp_path, rough_run
):
    classifier = build_training_set(read_usable_sales(spark, awkward_dir)).fit(
        LEARNERS["decision_tree"]
    )
    classifier.save(str(tmp_path / "model"))
    scored, _ = rough_run(
        "incoming_sales", deliveries.score_arrivals, str(tmp_path / "model")
    )
    priced = spark.createDataFrame(
        run_sql(awkward_dir, f"FROM {DELIVERIES} WHERE isfinite(price)")
    )
    expected = classifier.predict(priced, "predicted_type", probability="probability")
    assert_same_rows(scored.collect(), expected.select(*scored.columns).collect())

    feed = Feed(str(tmp_path / "landing"), state_partitions=2)
    output_dir = str(tmp_path / "quality")
    windows = monitors.track_prediction_quality(
        spark, feed, output_dir, str(tmp_path / "model")
    )
    num_correct = (
        expected.where(is_usable()).where("predicted_type = property_type").count()
    )
    assert (
        round(sum(row.accuracy * row.sale_count for row in windows.collect()))
        == 4 * num_correct
    )


def test_late_changes_do_not_override_newer_updates_or_deletes(
    awkward_dir, rough_run, monkeypatch
):
    monkeypatch.setattr(changes.ChangeState, "VERSIONS_PER_SNAPSHOT", 3)
    state, store = rough_run("register_changes", changes.track_sale_states)
    columns = ["transaction_id", "change_id", "change_count"]
    actual = state.selectExpr(*columns, "record_status = 'D' AS is_deleted")
    expected = run_sql(awkward_dir, changes_sql.LATEST_SALE_STATES).select(
        actual.columns
    )
    assert_same_table(actual.toArrow(), expected)
    invalid = run_sql(awkward_dir, f"FROM register_changes WHERE NOT {IS_VALID_CHANGE}")
    assert_same_table(store.appended("quarantine").toArrow(), invalid)


def test_category_counts_reflect_register_changes(spark, awkward_dir, rough_run):
    register = read_sales(spark, awkward_dir)
    counts, _ = rough_run("register_changes", changes.track_category_counts, register)
    assert_same_table(
        counts.toArrow(), run_sql(awkward_dir, changes_sql.CURRENT_CATEGORY_COUNTS)
    )


def test_unchanged_state_pages_do_not_accumulate_in_python_worker(
    spark, tmp_path, monkeypatch
):
    # Spark flushes buffered state with each full Arrow batch, so every state page must emit at
    # least one row and the batch size must be small.
    original_apply = GroupedData.applyInPandasWithState
    original_publish = Store.publish
    batch_sizes = []

    def checked_apply(grouped, update_state, *args):
        def checked_update(*update_args):
            frames = list(update_state(*update_args))
            if not sum(map(len, frames)):
                raise ValueError("A page was left waiting")
            yield from frames

        return original_apply(grouped, checked_update, *args)

    def spy_publish(store, tables, *args):
        conf = tables["counts"].sparkSession.conf
        batch_sizes.append(
            int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        )
        return original_publish(store, tables, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", checked_apply)
    monkeypatch.setattr(Store, "publish", spy_publish)
    sales = [made_up.sale(transaction_id=f"T{i}") for i in range(50)]
    change = made_up.sale(transaction_id="T0", change_id=1, county="DOWNSHIRE")
    folder = made_up.write_tables(
        tmp_path, property_sales=sales, register_changes=[change]
    )
    counts = changes.stream_category_counts(spark, folder).where(
        "column_name = 'county'"
    )
    assert {row[1:] for row in counts.collect()} == {("UPSHIRE", 49), ("DOWNSHIRE", 1)}
    assert batch_sizes[-1] <= 1000


def test_later_batches_do_not_reread_register_or_relist_versions(
    spark, tmp_path, monkeypatch
):
    folder = made_up.write_tables(tmp_path, property_sales=[made_up.sale()] * 3)
    (tmp_path / "landing").mkdir()
    feed, output_dir = Feed(str(tmp_path / "landing"), state_partitions=2), str(
        tmp_path / "out"
    )

    def run_county_counts():
        counts = changes.track_category_counts(
            spark, feed, output_dir, read_sales(spark, folder)
        )
        return [
            tuple(row[1:]) for row in counts.where("column_name = 'county'").collect()
        ]

    assert run_county_counts() == [("UPSHIRE", 3)]
    register_files = list((tmp_path / "out/start").glob("*/register/*.parquet"))
    for file in register_files:
        file.write_text("made up to fail if it is ever read again")
    listed_dirs = []
    original_versions = Store.versions
    monkeypatch.setattr(
        Store,
        "versions",
        lambda self: listed_dirs.append(self.root) or original_versions(self),
    )
    feed = Feed(feed.path, files_per_batch=1)
    for i in range(3):
        change = made_up.sale(change_id=i, county=f"COUNTY {i}")
        made_up.write_table(
            tmp_path / f"landing/{i}.parquet", "register_changes", [change]
        )
    assert (
        register_files
        and run_county_counts() == [("COUNTY 2", 1)]
        and listed_dirs.count(output_dir) == 1
    )


@pytest.mark.parametrize(
    ("job", "arguments", "column"),
    [
        (monitors.track_monthly_totals, (), "late_count"),
        (monitors.track_price_quartiles, (), "median"),
        (deliveries.prepare_deliveries, ([1.0],), "price_category"),
        (changes.track_sale_states, (), "change_count"),
        (online_kmeans.follow_centres, ([(2.0, 100.0, 4.0)],), "shift"),
    ],
)
def test_empty_feed_returns_empty_table(spark, tmp_path, job, arguments, column):
    (tmp_path / "landing").mkdir()
    result = job(
        spark, Feed(str(tmp_path / "landing")), str(tmp_path / "out"), *arguments
    )
    assert column in result.columns and result.collect() == []


def test_online_kmeans_centres_are_means_with_monthly_decay(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    feed = Feed(str(tmp_path / "landing"), state_partitions=2)
    initial_centres = [(2.0, 100.0, 4.0), (2.0, 9000.0, 8.0)]
    # July spans two files, and its last sale arrives late, after the first August record.
    files = [
        [(1, 7, 200.0), (3, 7, 2e6)],
        [(2, 7, 400.0), (2, 7, 400.0), (1, 7, 200.0), (4, 8, 500.0)],
        [(5, 7, 700.0)],
    ]
    for i, sales in enumerate(files):
        rows = [
            made_up.sale(
                delivery_id=key, received_at=datetime(2023, month, 9), price=price
            )
            for key, month, price in sales
        ]
        made_up.write_table(tmp_path / f"landing/{i}.parquet", "incoming_sales", rows)
        history = online_kmeans.follow_centres(
            spark, feed, str(tmp_path / "out"), initial_centres, decay=0.5
        )
    assert_same_rows(
        history.collect(),
        [
            (1, date(2023, 7, 1), 0, 2.0, 200.0, 4.0, 2, 100.0),
            (1, date(2023, 7, 1), 1, 2.0, 9000.0, 4.0, 0, 0.0),
            (2, date(2023, 8, 1), 0, 2.0, 400.0, 4.0, 2, 200.0),
            (2, date(2023, 8, 1), 1, 2.0, 9000.0, 2.0, 0, 0.0),
        ],
    )


def test_online_kmeans_centres_are_independent_of_file_count(
    spark, data_dir, usable_incoming, tmp_path
):
    for table, num_files in (("property_sales", 1), ("incoming_sales", 5)):
        df = spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(num_files)
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    single_file, multi_file = (
        online_kmeans.stream_online_kmeans(spark, f) for f in (data_dir, str(tmp_path))
    )
    assert_same_table(multi_file.toArrow(), single_file.toArrow())

    initial_centres = np.array(
        online_kmeans.starting_centres(read_usable_sales(spark, data_dir))
    )
    centres = initial_centres[:, :2]
    weights = initial_centres[:, 2]
    expected = []
    sales = usable_incoming[usable_incoming.price <= 1e6]
    for _, month_df in sales.groupby(sales.received_at.dt.to_period("M")):
        type_codes = month_df.property_type.map(
            dict(zip(PROPERTY_TYPES, range(5)))
        ).fillna(5)
        points = np.column_stack([type_codes, month_df.price])
        assignments = np.eye(3)[squared_distances(points, centres).argmin(axis=1)]
        sums = centres * weights[:, None] / 2 + assignments.T @ points
        weights = weights / 2
        weights += assignments.sum(axis=0)
        centres = sums / weights[:, None]
        expected += np.column_stack([centres, assignments.sum(axis=0)]).tolist()
    actual = single_file.sort("batch_no", "cluster_num").toPandas()
    assert np.allclose(
        actual[["centre_type", "centre_price", "batch_sale_count"]], expected
    )


def test_multi_file_table_is_replayed_in_place(spark, data_dir, tmp_path):
    incoming = spark.read.parquet(f"{data_dir}/incoming_sales.parquet")
    incoming.repartition(6).write.parquet(str(tmp_path / "incoming_sales.parquet"))
    feed = replay(spark, str(tmp_path), "incoming_sales")
    assert (feed.path, feed.files_per_batch) == (
        str(tmp_path / "incoming_sales.parquet"),
        2,
    )
    original_conf = spark.conf.getAll
    totals = monitors.track_monthly_totals(spark, feed, str(tmp_path / "out"))
    assert_same_table(
        totals.toArrow(), run_sql(data_dir, monitors_sql.MONTHLY_TYPE_TOTALS)
    )
    assert spark.conf.getAll == original_conf
