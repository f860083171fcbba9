"""Tests that approximate reports stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from deedwright.operators.metrics import METRICS
from deedwright.operators.quantiles import QUARTILES
from deedwright.plans import evaluation, prices, quality
from deedwright.plans.shared_sql import PRICE_RULE, USABLE_DELIVERIES, USABLE_SALES
from deedwright.schema import TEXT_COLUMNS
from deedwright.streaming.monitors import stream_approx_quartiles
from tests import made_up
from tests.brute_force import weighted_metrics, within_rank_error
from tests.support import run_sql


@pytest.fixture
def sales(folder):
    sql = f"SELECT *, year(sale_date) AS sale_year, {PRICE_RULE} AS guess FROM {USABLE_SALES}"
    return run_sql(folder, sql).to_pandas()


def check_quartiles(actual, groups):
    assert len(actual) == len(groups)
    for *key, count, q1, median, q3 in actual:
        values = groups[tuple(key)].price.to_numpy()
        assert count == len(values)
        assert values.min() <= q1 <= median <= q3 <= values.max()
        for estimate, p in zip((q1, median, q3), QUARTILES.values()):
            assert within_rank_error(values, estimate, p, 0.02)


def test_approx_quartiles_are_observed_prices_within_rank_error(spark, folder, sales):
    actual = prices.approx_price_quartiles(spark, folder).collect()
    assert [row[:2] for row in actual] == [
        (quartile, len(sales)) for quartile in (1, 2, 3)
    ]
    for row in actual:
        assert row.price in set(sales.price)
        assert within_rank_error(
            sales.price.to_numpy(), row.price, row.quartile / 4, 0.001
        )


def test_quartile_rollup_covers_all_grouping_sets(spark, folder, sales):
    groups = {(None, None): sales, **dict(iter(sales.groupby(["county", "sale_year"])))}
    groups |= {(county, None): group for county, group in sales.groupby("county")}
    groups |= {(None, year): group for year, group in sales.groupby("sale_year")}
    check_quartiles(prices.approx_quartile_rollup(spark, folder).collect(), groups)


def test_streaming_quartiles_count_each_delivery_once(spark, folder):
    deliveries_pdf = run_sql(folder, f"FROM {USABLE_DELIVERIES}").to_pandas()
    groups = {
        (None,): deliveries_pdf,
        **dict(iter(deliveries_pdf.groupby(["property_type"]))),
    }
    check_quartiles(stream_approx_quartiles(spark, folder).collect(), groups)


def test_cardinalities_are_within_five_percent(spark, folder, sales):
    actual = quality.approx_category_cardinalities(spark, folder).collect()
    assert tuple(row.column_name for row in actual) == TEXT_COLUMNS
    for name, value_count, estimate in actual:
        assert value_count == sales[name].count()
        assert estimate == pytest.approx(sales[name].nunique(), rel=0.05)


def test_confidence_intervals_match_multinomial_bootstrap(spark, folder, sales):
    confusion = Counter(zip(sales.property_type, sales.guess))
    probabilities = np.array(list(confusion.values())) / len(sales)
    resamples = np.random.default_rng(0).multinomial(len(sales), probabilities, 2000)
    metrics = [
        weighted_metrics(Counter(dict(zip(confusion, counts)))) for counts in resamples
    ]
    lower, upper = np.percentile(metrics, [2.5, 97.5], axis=0)
    intervals_df = evaluation.metric_confidence_intervals(spark, folder)
    actual = {row.metric: row for row in intervals_df.collect()}
    assert set(actual) == set(METRICS)
    for metric, estimate, low, high in zip(
        METRICS, weighted_metrics(confusion), lower, upper
    ):
        assert actual[metric].estimate == pytest.approx(estimate)
        assert actual[metric][2:] == pytest.approx((low, high), abs=(high - low) / 8)


def test_estimates_handle_empty_input(spark, tmp_path):
    folder = made_up.write_tables(tmp_path)
    quartiles = prices.approx_price_quartiles(spark, folder).collect()
    assert quartiles == [(quartile, 0, None) for quartile in (1, 2, 3)]
    cardinalities = quality.approx_category_cardinalities(spark, folder).collect()
    assert cardinalities == [(name, 0, 0) for name in TEXT_COLUMNS]
