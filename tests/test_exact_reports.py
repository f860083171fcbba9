"""Tests that every deterministic report matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deedwright.plans import (
    clustering,
    clustering_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    loading,
    loading_sql,
    prices,
    prices_sql,
    quality,
    quality_sql,
    releases,
    releases_sql,
    study,
    study_sql,
)
from deedwright.runtime import session_settings
from deedwright.streaming import (
    changes,
    changes_sql,
    deliveries,
    deliveries_sql,
    monitors,
    monitors_sql,
)
from tests import made_up
from tests.support import LARGE_TABLE_CONF, assert_same_table, run_sql

REFERENCE_QUERIES = {
    study.prepare_sales: study_sql.PREPARED_SALES,
    loading.register_head_subset: loading_sql.REGISTER_HEAD,
    loading.extract_head_subset: loading_sql.EXTRACT_HEAD,
    loading.register_load_typed: loading_sql.TYPED_REGISTER,
    loading.register_quarantine: loading_sql.REJECTED_LINES,
    loading.extract_infer_types: loading_sql.EXTRACT_COLUMN_TYPES,
    loading.clean_sales_csv_export: loading_sql.EXPORTED_SALES,
    loading.register_incremental_load: loading_sql.LOAD_LEDGER,
    releases.apply_register_changes: releases_sql.MERGED_REGISTER,
    releases.change_release_audit: releases_sql.RELEASE_AUDIT,
    releases.quartiles_after_each_release: releases_sql.QUARTILES_AFTER_EACH_RELEASE,
    quality.drop_incomplete_sales: quality_sql.COMPLETE_SALES,
    quality.missing_value_profile: quality_sql.MISSING_VALUE_PROFILE,
    quality.cleaning_loss_by_year_type: quality_sql.CLEANING_LOSS,
    quality.invalid_value_quarantine: quality_sql.FAULTY_SALES,
    quality.repeated_transactions: quality_sql.REPEATED_TRANSACTIONS,
    prices.price_quartiles: prices_sql.PRICE_QUARTILES,
    prices.price_category_summary: prices_sql.PRICE_CATEGORY_SUMMARY,
    prices.price_quartiles_by_county_type: prices_sql.QUARTILES_BY_COUNTY_AND_TYPE,
    prices.price_category_within_year: prices_sql.PRICE_CATEGORY_WITHIN_YEAR,
    prices.file_order_profile: prices_sql.FILE_ORDER_PROFILE,
    encoding.category_vocabulary: encoding_sql.CATEGORY_VOCABULARY,
    encoding.feature_vectors: encoding_sql.FEATURE_VECTORS,
    encoding.encode_incoming_sales: encoding_sql.ENCODED_DELIVERIES,
    encoding.vocabulary_refresh: encoding_sql.REFRESHED_VOCABULARY,
    encoding.predictor_association: encoding_sql.PREDICTOR_ASSOCIATION,
    encoding.incoming_drift: encoding_sql.INCOMING_DRIFT,
    evaluation.lookup_baseline_confusion: evaluation_sql.LOOKUP_BASELINE_CONFUSION,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.per_type_metrics: evaluation_sql.PER_TYPE_METRICS,
    evaluation.metrics_by_area: evaluation_sql.METRICS_BY_AREA,
    evaluation.fold_mean_accuracy: evaluation_sql.FOLD_MEAN_ACCURACY,
    evaluation.paired_model_comparison: evaluation_sql.PAIRED_MODEL_COMPARISON,
    clustering.silhouette_of_price_bands: clustering_sql.PRICE_BAND_SILHOUETTES,
    clustering.clustering_points: clustering_sql.CLUSTERING_POINTS,
    clustering.kmeans_warm_start: clustering_sql.WARM_STARTED_CENTRES,
    clustering.county_clusters: clustering_sql.COUNTY_CLUSTERS,
    clustering.assign_nearest_centre: clustering_sql.NEAREST_CENTRES,
    clustering.cluster_profile: clustering_sql.CLUSTER_PROFILE,
    clustering.type_price_density: clustering_sql.TYPE_PRICE_DENSITY,
    deliveries.stream_prepare_sales: deliveries_sql.PREPARED_DELIVERIES,
    monitors.stream_monthly_type_totals: monitors_sql.MONTHLY_TYPE_TOTALS,
    monitors.stream_metrics_monitor: monitors_sql.FOUR_WEEK_METRICS,
    monitors.stream_unseen_categories: monitors_sql.UNSEEN_CATEGORIES,
    monitors.stream_cluster_drift: monitors_sql.CLUSTER_DRIFT,
    changes.stream_latest_sale_state: changes_sql.LATEST_SALE_STATES,
    changes.stream_category_counts: changes_sql.CURRENT_CATEGORY_COUNTS,
}
NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Auckland"}
SCENARIOS = {
    "ordinary": ("data_dir", {}),
    "awkward": ("awkward_dir", NON_UTC_CONF),
    "awkward-as-large": ("awkward_dir", NON_UTC_CONF | LARGE_TABLE_CONF),
    "nothing-usable": ("unusable_dir", {}),
}


@pytest.fixture(scope="module")
def unusable_dir(tmp_path_factory):
    tables = made_up.make_edge_case_tables()
    for name in ("property_sales", "incoming_sales", "register_changes"):
        tables[name] = [row | {"town": None} for row in tables[name][:20]]
    tables["register_lines"] = [
        row | {"line_text": "x"} for row in tables["register_lines"][:3]
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("unusable"), **tables)


@pytest.fixture(scope="module", params=SCENARIOS)
def situation(request, spark):
    """Return the scenario's input directory and a future for each selected report.

    Reports run concurrently because small Spark jobs spend most of their time waiting.
    """
    fixture_name, conf = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    tests = [test for test in request.session.items if "situation" in test.fixturenames]
    selected_reports = dict.fromkeys(test.callspec.params["report"] for test in tests)

    def run_report(report):
        return report(spark, input_dir).toArrow()

    with session_settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return input_dir, {
            report: pool.submit(run_report, report) for report in selected_reports
        }


@pytest.mark.parametrize(
    "report", REFERENCE_QUERIES, ids=lambda report: report.__name__
)
def test_report_matches_reference_query(situation, report):
    input_dir, futures = situation
    assert_same_table(
        futures[report].result(), run_sql(input_dir, REFERENCE_QUERIES[report])
    )
