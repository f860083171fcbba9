"""Tests for the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from deedwright.functions.sales import band, bin_start, encode_property_type
from deedwright.operators.features import Encoder, Formula, aggregate_examples
from deedwright.operators.lookup import lookup
from deedwright.operators.metrics import (
    confusion_counts,
    summarise_fold_accuracies,
    weighted_metrics,
)
from deedwright.operators.ordering import (
    take_first_rows,
    filter_running_maxima,
    with_previous_value,
    with_cumulative_spans,
)
from deedwright.operators.quantiles import (
    discrete_percentiles,
    exact_quantiles,
    histogram,
    compute_quartile_cuts,
    running_quantiles,
)
from deedwright.operators.vocabulary import Vocabulary
from deedwright.runtime import literal_table, materialize_with_stats
from tests.support import assert_same_rows

PROBABILITIES = {
    "lowest": 0.0,
    "low": 0.1,
    "q1": 0.25,
    "third": 1 / 3,
    "mid": 0.5,
    "highest": 1.0,
}


@pytest.fixture
def skewed():
    """Return (key, position, weight) rows sorted by position.

    Includes a null key and a hot key that holds about half of the rows.
    """
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None, "a", "b"]
    rows = [(rng.choice(keys), 2**60 + 3 * i, rng.randint(1, 4)) for i in range(400)]
    return [*rows, ("lone", 2**61, 1)]


def shuffled_table(spark, rows):
    shuffled_rows = random.Random(2).sample(rows, len(rows))
    return literal_table(
        spark, shuffled_rows, "key string, position bigint, weight bigint"
    )


def test_cumulative_spans_match_running_totals(spark, skewed, either_plan):
    expected = []
    for key in {key for key, _, _ in skewed}:
        rows = [row for row in skewed if row[0] == key]
        ends = list(accumulate(weight for _, _, weight in rows))
        expected += [
            (row[1], end - row[2], end, ends[-1]) for row, end in zip(rows, ends)
        ]
    spans_df = with_cumulative_spans(
        shuffled_table(spark, skewed), ["position"], ["key"], "weight"
    )
    assert_same_rows(
        spans_df["position", "span_start", "span_end", "total"].collect(), expected
    )


def test_lag_carries_across_range_boundaries(spark, skewed, either_plan):
    last_by_key, expected = {}, []
    for key, position, weight in skewed:
        expected.append((key, position, weight, last_by_key.get(key)))
        last_by_key[key] = position
    lagged_df = with_previous_value(
        shuffled_table(spark, skewed), "position", ["key"], "position", "before"
    )
    assert_same_rows(lagged_df.collect(), expected)


def test_running_maxima_carry_across_range_boundaries(spark, skewed, either_plan):
    rng = random.Random(3)
    trending_rows = [
        (*row[:2], i + rng.randint(0, 150)) for i, row in enumerate(skewed)
    ]
    max_by_key, expected = {}, []
    for key, position, weight in trending_rows:
        max_by_key[key] = max(max_by_key.get(key, weight), weight)
        if weight == max_by_key[key]:
            expected.append((key, position, weight))
    maxima_df = filter_running_maxima(
        shuffled_table(spark, trending_rows), "weight", ["key"], "position"
    )
    assert_same_rows(maxima_df.collect(), expected)


@pytest.mark.parametrize("count", [0, 1, 137, 401, 1000])
def test_take_first_rows_returns_lowest_positions_without_padding(
    spark, skewed, either_plan, count
):
    head_df = take_first_rows(shuffled_table(spark, skewed), "position", count)
    assert sorted(head_df.collect()) == [
        (i, *row) for i, row in enumerate(skewed[:count], 1)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_dataframe_join(spark, skewed, either_plan, how):
    df = shuffled_table(spark, skewed)
    lookup_df = literal_table(
        spark, [("hot", 1), ("a", 2), ("x", 3), (None, 4)], "key string, v int"
    )
    actual_df = lookup(df, materialize_with_stats(lookup_df), ["key"], how)
    assert_same_rows(actual_df.collect(), df.join(lookup_df, "key", how).collect())


def test_quantiles_match_numpy_in_every_group(spark, either_plan):
    rng = np.random.default_rng(4)
    groups = {f"size {size}": rng.integers(-3, 6, size) * 0.1 for size in range(1, 14)}
    groups[None] = np.append(rng.lognormal(10, 3, 900), [5000.0] * 600)
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = literal_table(spark, [*rows, ("size 1", None)], "key string, value double")
    actual_df = exact_quantiles(
        histogram(df, ["key", "value"]), "value", PROBABILITIES, ["key"]
    )
    expected = [
        (key, len(values), *np.quantile(values, list(PROBABILITIES.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_running_quantiles_reflect_inserts_and_deletes(spark, either_plan):
    rng, values, deltas, expected = random.Random(5), [], [], []
    for step, (added, removed) in enumerate(
        [(60, 0), (5, 40), (0, 0), (0, 25), (9, 2), (0, 0)], 1
    ):
        values += [float(rng.randrange(40)) for _ in range(added)]
        deltas += [(step, value, 1) for value in values[len(values) - added :]]
        deltas += [
            (step, values.pop(rng.randrange(len(values))), -1) for _ in range(removed)
        ]
        if values:
            expected.append(
                (step, len(values), *np.quantile(values, list(PROBABILITIES.values())))
            )
    df = literal_table(spark, deltas, "step int, value double, weight bigint")
    assert_same_rows(
        running_quantiles(df, "value", 6, PROBABILITIES).collect(), expected
    )


def test_discrete_percentiles_include_ties(spark, either_plan):
    counts_df = literal_table(
        spark, [("a", 1), ("b", 2), ("c", 7)], "value string, weight bigint"
    )
    actual = discrete_percentiles(counts_df, "value", [10, 11, 30, 31, 100]).collect()
    assert dict(actual) == {10: "a", 11: "b", 30: "b", 31: "c", 100: "c"}


@pytest.mark.parametrize(
    ("prices", "bands"), [([1, 2, 3, 4, 5], [0, 1, 2, 3, 3]), ([7, 7, 7], [3, 3, 3])]
)
def test_price_on_boundary_is_assigned_to_upper_band(spark, prices, bands):
    df = literal_table(spark, zip(prices), "price double")
    banded_df = df.select(band("price", compute_quartile_cuts(df, "price")))
    assert [value for (value,) in banded_df.collect()] == bands


def test_property_type_encoding_and_price_binning(spark):
    types = ["D", "S", "T", "F", "O", "d", None]
    prices = [-25_001, -25_000, -0.5, 0, 24_999.999999999996, 25_000, 1e6]
    df = literal_table(spark, zip(types, prices), "property_type string, price double")
    codes, bins = zip(
        *df.select(encode_property_type(), bin_start("price", 25_000)).collect()
    )
    assert codes == (0, 1, 2, 3, 4, 5, 5)
    assert bins == (-50_000, -25_000, -25_000, 0, 0, 25_000, 1e6)


@pytest.mark.parametrize("drop_rarest", [True, False])
def test_encoder_vectors_match_vocabulary_sparse_features(
    spark, either_plan, drop_rarest
):
    formula = Formula("label", ("x",), ("place", "constant"))
    schema = "x double, place string, constant string, label string"
    train_rows = [
        (float(i), place, "c", "y") for i, place in enumerate([*"bbaazzz", "", "it's"])
    ]
    train_df = literal_table(spark, train_rows, schema)
    test_df = literal_table(spark, [*train_rows, (-1.0, "new", None, None)], schema)
    vocabulary = Vocabulary.learn(train_df, formula.categorical)
    indexed_df = vocabulary.with_indices(test_df, formula.categorical)
    sparse_df = vocabulary.with_sparse_features(
        indexed_df, ["x"], formula.categorical, drop_rarest
    )
    encoder = Encoder.learn(
        aggregate_examples(train_df, formula).rows, formula, drop_rarest
    )
    encoded = encoder.encode(sparse_df).collect()
    assert len(encoded) == 10
    for row in encoded:
        dense = row.features.toArray()
        assert row.width == len(dense) == (5 if drop_rarest else 7)
        assert (row.slots, row.slot_values) == (
            list(dense.nonzero()[0]),
            list(dense[dense != 0]),
        )


def test_weighted_metrics_match_mllib(spark):
    confusion = Counter(
        {(0, 0): 3, (0, 1): 1, (1, 1): 2, (1, 0): 2, (2, 0): 1, (2, 1): 1, (1, 3): 1}
    )
    df = literal_table(spark, confusion.elements(), "label double, prediction double")
    [actual] = weighted_metrics(
        confusion_counts(df, "label", F.col("prediction"))
    ).collect()
    names = ("accuracy", "weightedPrecision", "weightedRecall", "weightedFMeasure")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in names
    ]
    assert list(actual) == pytest.approx([11, *expected])


def test_folds_are_weighted_equally_regardless_of_size(spark):
    rows = [("m", 1, "a", "a", 1), ("m", 3, "a", "a", 1), ("m", 3, "a", "b", 2)]
    schema = "model string, fold int, actual string, predicted string, weight bigint"
    actual = summarise_fold_accuracies(
        literal_table(spark, rows, schema), [1, 2, 3]
    ).collect()
    assert_same_rows(actual, [("m", 2, [1, 0, 3], [1, 0, 1], 2 / 3, 1 / 3, 1.0, 0.5)])
