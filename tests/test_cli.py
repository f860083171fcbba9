"""Tests that the CLI dispatches to the CSV, table, streaming and report jobs."""

import pytest

from deedwright import cli
from deedwright.plans.releases_sql import MERGED_REGISTER
from deedwright.plans.shared_sql import DELIVERIES
from deedwright.schema import CATEGORICAL_PREDICTORS
from deedwright.sources.store import Store
from deedwright.streaming.monitors_sql import CLUSTER_DRIFT, UNSEEN_CATEGORIES
from tests import made_up
from tests.support import assert_same_table, run_sql


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    deliveries = made_up.make_edge_case_tables()["incoming_sales"]
    made_up.write_table(tmp_path / "landing/0.parquet", "incoming_sales", deliveries)
    return str(tmp_path / "landing")


def test_prepare_writes_one_hot_vectors(spark, tmp_path, caplog):
    counties = ["b", "b", "a", "a", "c", "z", "z", "z"]
    lines = [
        made_up.csv_line(made_up.sale(county=county).values())
        for county in [*counties, None]
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))

    cli.main(["prepare", str(tmp_path / "sales.csv"), str(tmp_path / "out")])

    assert "8 usable sales remain" in caplog.text
    prepared = Store(spark, str(tmp_path / "out")).latest("prepared").collect()
    assert {row.county: list(row.county_vector) for row in prepared} == {
        "z": [1, 0, 0],
        "a": [0, 1, 0],
        "b": [0, 0, 1],
        "c": [0, 0, 0],
    }
    constant_cols = [name for name in CATEGORICAL_PREDICTORS if name != "county"]
    assert {
        len(row[f"{name}_vector"]) for row in prepared for name in constant_cols
    } == {0}


def test_cluster_forwards_study_options(spark, tmp_path):
    lines = [
        made_up.csv_line(made_up.sale(price=price).values()) for price in range(1, 9)
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    options = ["--price-cap", "6", "--cluster-counts", "4"]
    cli.main(["cluster", str(tmp_path / "sales.csv"), str(tmp_path / "out"), *options])
    points = Store(spark, str(tmp_path / "out")).latest("points").collect()
    assert len(points) == 6 and {row.cluster_num_k4 for row in points} == {0, 1, 2, 3}


def test_lists_and_publishes_reports(spark, data_dir, tmp_path, capsys):
    cli.main(["reports"])
    assert "price_quartiles " in capsys.readouterr().out
    cli.main(["report", "price_quartiles", data_dir, str(tmp_path)])
    assert Store(spark, str(tmp_path)).latest("price_quartiles").count() == 1


def test_merge_applies_changes(spark, awkward_dir, tmp_path):
    cli.main(["merge", awkward_dir, str(tmp_path)])
    merged_df = Store(spark, str(tmp_path)).latest("sales")
    assert_same_table(merged_df.toArrow(), run_sql(awkward_dir, MERGED_REGISTER))


@pytest.mark.parametrize("name", ["cluster-drift", "unseen-categories"])
def test_follow_publishes_stream_summary(spark, awkward_dir, landing, tmp_path, name):
    reference_sql = CLUSTER_DRIFT if name == "cluster-drift" else UNSEEN_CATEGORIES
    cli.main(
        ["follow", name, landing, str(tmp_path / "out"), "--data-dir", awkward_dir]
    )
    summary_df = Store(spark, str(tmp_path / "out")).latest("summary")
    assert_same_table(summary_df.toArrow(), run_sql(awkward_dir, reference_sql))


def test_follow_scores_stream_with_trained_model(spark, awkward_dir, landing, tmp_path):
    model_dir = str(tmp_path / "trained")
    output_dir = str(tmp_path / "out")
    with pytest.raises(SystemExit, match="needs --trained"):
        cli.main(["follow", "score", landing, output_dir])
    cli.main(["train", awkward_dir, model_dir])
    cli.main(["follow", "score", landing, output_dir, "--trained", model_dir])
    priced_sales = run_sql(awkward_dir, f"FROM {DELIVERIES} WHERE isfinite(price)")
    assert (
        Store(spark, output_dir).appended("predictions").count()
        == priced_sales.num_rows
    )
