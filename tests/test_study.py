"""Test the study pipeline on CSV input, end to end and by stage."""

from collections import Counter

import numpy as np
import pytest

from deedwright.operators.classifiers import TrainingSet
from deedwright.operators.metrics import METRICS
from deedwright.plans import study
from deedwright.plans.shared_sql import PARSED_REGISTER, TYPE_CODE, IS_USABLE
from deedwright.schema import LABEL, POINT_AXES
from deedwright.sources.store import Store
from tests import brute_force, made_up
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def sales(data_dir):
    sql = f"SELECT *, {TYPE_CODE} AS property_type_numeric FROM {PARSED_REGISTER} WHERE {IS_USABLE}"
    return run_sql(data_dir, sql).to_pandas()


@pytest.fixture(scope="module")
def independent_accuracy(sales):
    """Return the cross-validated accuracy of each single-machine reference model."""
    fold_ids = np.random.default_rng(3).integers(4, size=len(sales))
    correct_counts = Counter()
    for fold in range(4):
        train_df = sales[fold_ids != fold]
        test_df = sales[fold_ids == fold]
        logistic_model = brute_force.SoftmaxRegression(train_df)
        correct_counts["logistic_regression"] += logistic_model.accuracy(test_df) * len(
            test_df
        )
        correct_counts["decision_tree"] += brute_force.count_correct_tree_predictions(
            train_df, test_df, depth=5
        )
    return {model: count / len(sales) for model, count in correct_counts.items()}


def test_study_runs_end_to_end_from_csv_directory(spark, data_dir, sales, tmp_path):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    lines_df = run_sql(data_dir, "FROM register_lines ORDER BY line_id").to_pandas()
    for name, rows in lines_df.groupby("file_name"):
        (source_dir / name).write_text(
            "\r\n".join(rows.line_text) + "\r\n", encoding="utf-8"
        )

    summary = study.run_study(spark, str(source_dir), str(tmp_path / "study")).collect()

    metrics = {tuple(key): value for *key, value in summary}
    section_counts = Counter(section for section, _, _ in metrics)
    assert section_counts == {"prepare": 4, "sweep": 20, "compare": 3, "cluster": 14}
    stats = [
        metrics["prepare", "sales", name]
        for name in ("sale_count", "q1", "median", "q3")
    ]
    assert stats == [len(sales), *sales.price.quantile([0.25, 0.5, 0.75])]
    assert (
        metrics["sweep", "50", "accuracy"] == metrics["sweep", "50", "weighted_recall"]
    )
    store = Store(spark, str(tmp_path / "study"))
    row_counts = {
        name: store.latest(name).count() for name in ("prepared", "sweep", "comparison")
    }
    assert row_counts == {"prepared": len(sales), "sweep": 5, "comparison": 3}
    assert store.latest("intake").collect() == [(len(sales),)]
    labelled_df = store.latest("points").toPandas()
    points = labelled_df[list(POINT_AXES)].to_numpy(dtype=float)
    for k in (2, 3):
        centroids = [
            [
                metrics["cluster", str(k), f"centre_{axis}_{i}"]
                for axis in ("type", "price")
            ]
            for i in range(k)
        ]
        expected_labels = brute_force.squared_distances(points, centroids).argmin(
            axis=1
        )
        assert (labelled_df[f"cluster_num_k{k}"] == expected_labels).all()
        expected_silhouette = brute_force.silhouettes(points, expected_labels).mean()
        assert metrics["cluster", str(k), "silhouette"] == pytest.approx(
            expected_silhouette
        )


def test_study_handles_edge_case_csv_lines(spark, awkward_dir):
    values = [row.value for row in study.full_study(spark, awkward_dir).collect()]
    assert len(values) == 39 and np.isfinite(values).all()


@pytest.mark.parametrize(
    "report", [study.iteration_sweep_encoded, study.iteration_sweep_raw]
)
def test_sweep_metrics_match_confusion_matrix(
    spark, data_dir, sales, independent_accuracy, report
):
    sweep = sorted(report(spark, data_dir).collect())
    assert [row.max_iterations for row in sweep] == [3, 6, 10, 50, 100]
    label_distributions = set()
    for row in sweep:
        matrix = Counter(
            {(cell.actual, cell.predicted): cell.sale_count for cell in row.confusion}
        )
        assert matrix.total() == row.testing_count == len(sales) - row.training_count
        expected = brute_force.weighted_metrics(matrix)
        assert [row[metric] for metric in METRICS] == pytest.approx(expected)
        label_distributions.add(
            frozenset(Counter(label for label, _ in matrix.elements()).items())
        )
    assert len(label_distributions) == 1
    for row in sweep[-2:]:
        assert row.accuracy == pytest.approx(
            independent_accuracy["logistic_regression"], abs=0.06
        )


@pytest.mark.parametrize(
    ("report", "folds"),
    [
        (study.model_comparison_four_fold, 4),
        (study.model_comparison_five_fold_mixed, 5),
    ],
)
def test_models_use_same_cv_folds(
    spark, data_dir, sales, independent_accuracy, report, folds
):
    results_by_model = {row.model: row for row in report(spark, data_dir).collect()}
    fold_sizes = results_by_model["random_forest"].fold_sizes
    assert len(fold_sizes) == folds and sum(fold_sizes) == len(sales)
    for row in results_by_model.values():
        assert row.fold_sizes == fold_sizes
        assert row.mean_accuracy == pytest.approx(
            np.mean(np.divide(row.fold_hits, fold_sizes))
        )
        assert row.mean_accuracy > sales[LABEL].value_counts(normalize=True).max()
    for model, accuracy in independent_accuracy.items():
        assert results_by_model[model].mean_accuracy == pytest.approx(
            accuracy, abs=0.03
        )


def test_clustering_labels_all_points_for_each_k(spark, data_dir, sales):
    labelled_df = study.price_type_clustering(spark, data_dir).toPandas()
    columns = ["transaction_id", *POINT_AXES]
    assert_same_rows(
        labelled_df[columns].values, sales[sales.price <= 1e6][columns].values
    )
    for k in (2, 3):
        cluster_prices = labelled_df.groupby(f"cluster_num_k{k}").price
        assert list(cluster_prices.mean().sort_values().index) == list(range(k))
        cost = (cluster_prices.var(ddof=0) * cluster_prices.size()).sum()
        assert cost <= 1.1 * brute_force.best_interval_cost(
            labelled_df.price.to_numpy(), k
        )


def test_study_applies_custom_settings(spark, data_dir, sales):
    metrics = {
        tuple(key): v
        for *key, v in study.study_from_settings(spark, data_dir).collect()
    }
    assert len(metrics) == 31 and metrics["prepare", "sales", "sale_count"] == len(
        sales
    )
    assert {subject for section, subject, _ in metrics if section == "sweep"} == {
        "5",
        "60",
    }
    for k in ("2", "4"):
        assert metrics["cluster", k, "sale_count"] == (sales.price <= 500_000).sum()

    # The reference models use hard-coded column names, so map the configured columns onto them.
    buckets = np.searchsorted(
        sales.price.quantile([0.25, 0.5, 0.75]), sales.price, "right"
    )
    noise = np.random.default_rng(0).integers(2, size=len(sales))
    mapped_df = sales.assign(
        duration=sales[LABEL], district="", price=noise, property_type=buckets
    )
    train_df = mapped_df[mapped_df.index % 3 > 0]
    test_df = mapped_df[mapped_df.index % 3 == 0]
    logistic_acc = brute_force.SoftmaxRegression(train_df).accuracy(test_df)
    tree_acc = brute_force.count_correct_tree_predictions(
        train_df, test_df, depth=5
    ) / len(test_df)
    assert metrics["sweep", "60", "accuracy"] == pytest.approx(logistic_acc, abs=0.06)
    for model, expected in (
        ("logistic_regression", logistic_acc),
        ("decision_tree", tree_acc),
    ):
        assert metrics["compare", model, "mean_accuracy"] == pytest.approx(
            expected, abs=0.04
        )


@pytest.mark.parametrize(
    "options",
    [
        {"label": "price"},
        {"predictors": [LABEL]},
        {"predictors": []},
        {"cluster_counts": [1]},
    ],
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        study.Settings(**options)


@pytest.mark.parametrize(
    ("job", "encoding", "from_training"),
    [
        (study.run_sweep, "encoded", set()),
        (study.run_sweep, "raw", {"duration", "county"}),
        (study.run_comparison, "mixed", {"duration"}),
    ],
)
def test_only_pre_encoded_columns_include_holdout_categories(
    spark, tmp_path, monkeypatch, job, encoding, from_training
):
    # Each sale has unique categories, so the category count shows which rows the encoder was fit on.
    sales = [
        made_up.sale(duration=n, county=n, property_type="DS"[n % 2]) for n in range(40)
    ]
    (tmp_path / "sales.csv").write_text(
        "\n".join(made_up.csv_line(s.values()) for s in sales)
    )
    fitted, fit = [], TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet, "fit", lambda self, *a: fitted.append(self) or fit(self, *a)
    )
    source_path = str(tmp_path / "sales.csv")
    output_dir = str(tmp_path / "out")
    job(
        spark, source_path, output_dir, encoding=encoding, iteration_limits=[1], folds=2
    )
    assert fitted and all(training_set.row_count < 39 for training_set in fitted)
    for training_set in fitted:
        for column in ("duration", "county"):
            expected = (
                training_set.row_count if column in from_training else len(sales) - 1
            )
            assert len(training_set.encoder.categories[column]) == expected
