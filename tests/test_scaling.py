"""Test scalability: filter pushdown, column pruning, skew handling and size limits."""

import re
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from deedwright.functions.sales import is_usable
from deedwright.operators.features import MAX_MODEL_BYTES_SETTING, Formula
from deedwright.operators.lookup import lookup
from deedwright.operators.ordering import with_previous_value, with_cumulative_spans
from deedwright.operators.trials import Experiment, fold_trials
from deedwright.plans import clustering, quality, splitting
from deedwright.plans.prediction import build_training_set
from deedwright.runtime import (
    SMALL_TABLE_SETTING,
    Measured,
    collect_bounded,
    run_concurrently,
    estimate_fit_partitions,
    materialize_with_stats,
    session_settings,
    get_shared_dir,
)
from deedwright.sources.register_csv import read_register
from deedwright.sources.tables import read_usable_sales, table_path
from tests import made_up
from tests.support import LARGE_TABLE_CONF


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report",
    [
        quality.drop_incomplete_sales,
        splitting.train_test_split,
        splitting.kfold_partition,
        clustering.clustering_points,
    ],
)
def test_row_level_reports_push_down_filters_without_shuffling(
    spark, data_dir, plan_of, report
):
    plan = plan_of(report(spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(county\)", plan)
    assert plan.count("ReadSchema") == 1


def test_filtering_does_not_repeat_csv_parsing(spark, data_dir, plan_of):
    sales = read_register(spark, table_path(data_dir, "register_lines")).where(
        is_usable()
    )
    plan = plan_of(sales)
    assert plan.count("from_csv(") == 1
    assert "ReadSchema: struct<line_text:string>" in plan


def test_lookup_broadcasts_only_below_size_threshold(spark, plan_of):
    df = spark.range(10)
    lookup_df = spark.range(1000).selectExpr("id", "repeat('x', 1000) AS text")
    for threshold, is_broadcast in (("2000000", True), ("900000", False)):
        with session_settings(spark, {SMALL_TABLE_SETTING: threshold}):
            assert (
                "Broadcast"
                in plan_of(lookup(df, materialize_with_stats(lookup_df), ["id"]))
            ) == is_broadcast


@pytest.mark.parametrize("operator", ["lookup", "spans", "previous"])
def test_skewed_key_is_distributed_across_partitions(spark, operator):
    df = spark.range(0, 32_000, 1, 32).selectExpr("id", "string(id DIV 32000) AS key")
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        if operator == "lookup":
            result = lookup(
                df, materialize_with_stats(df.groupBy("key").count()), ["key"]
            )
        elif operator == "spans":
            result = with_cumulative_spans(df, ["id"], ["key"])
        else:
            result = with_previous_value(df, "id", ["key"], "id", "before")
        partition_ids = (
            result.withColumn("task", F.spark_partition_id()).toPandas().task
        )
    assert (
        len(partition_ids) == 32_000 and partition_ids.value_counts().max() < 32_000 / 5
    )


def test_tree_training_rows_have_unit_weight_and_no_partition_skew(spark, tmp_path):
    folder = made_up.write_tables(tmp_path, property_sales=[made_up.sale()])
    duplicates = read_usable_sales(spark, folder).selectExpr(
        "*", "explode(sequence(1, 600000))"
    )
    train_df = build_training_set(duplicates).single_rows()
    sizes = train_df.groupBy(F.spark_partition_id(), "weight").count().toPandas()
    assert (
        set(sizes.weight) == {1}
        and sizes["count"].sum() == 600_000 > 2 * sizes["count"].max()
    )


def test_categories_and_classes_of_all_folds_are_counted_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(100).selectExpr(
        "double(id) AS size",
        "string(id % 2) AS place",
        "string(id % 5) AS side",
        "if(id % 5 = 0, 'a', 'b') AS kind",
        "id % 5 + 1 AS fold",
    )
    tracked_df = df.withColumn(
        "weight", F.udf(lambda _: rows_read.add(1) or 2, "long")("size")
    )
    formula = Formula("kind", ("size",), ("place", "side"))
    experiment = Experiment(Measured(tracked_df, 100, 0), formula, ["place"])
    first, second, *_ = map(experiment._divide, fold_trials(5))
    assert first.encoder.categories == {"place": ["0"], "side": ["1", "2", "3", "4"]}
    assert (first.labels, second.labels, second.row_count) == (["b"], ["b", "a"], 160)
    assert rows_read.value == 100


def test_fit_partitions_scale_with_row_width(spark):
    assert estimate_fit_partitions(spark, 2**30, 4096) == 4 * estimate_fit_partitions(
        spark, 2**30, 1024
    )


def test_model_size_limit_is_enforced(spark, data_dir):
    sales = read_usable_sales(spark, data_dir)
    num_terms = len(build_training_set(sales).encoder.terms)
    for limit, pattern in (
        (100 * num_terms, "more than .* categories"),
        (280 * num_terms, "takes .* bytes"),
    ):
        with session_settings(spark, {MAX_MODEL_BYTES_SETTING: str(limit)}):
            with pytest.raises(
                ValueError, match=f"{pattern}.*{MAX_MODEL_BYTES_SETTING}"
            ):
                build_training_set(sales)


def test_nested_actions_share_concurrency_limit(spark):
    running, concurrency_levels = [], []

    def run_task(task_id):
        running.append(task_id)
        concurrency_levels.append(len(running))
        time.sleep(0.05)
        running.pop()
        return task_id

    with session_settings(spark, {"spark.deedwright.concurrentActions": "3"}):
        results = run_concurrently(
            spark, lambda _: run_concurrently(spark, run_task, range(5)), range(4)
        )
    assert results == [[0, 1, 2, 3, 4]] * 4 and max(concurrency_levels) == 3


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
