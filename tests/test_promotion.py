"""Test model retraining and promotion."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deedwright.plans import prediction, promotion
from deedwright.plans.releases_sql import MERGED_REGISTER
from deedwright.plans.shared_sql import IS_USABLE
from deedwright.schema import CATEGORICAL_PREDICTORS, SALE_COLUMNS
from deedwright.sources.tables import read_deliveries
from tests import made_up
from tests.brute_force import SoftmaxRegression
from tests.support import run_sql


def test_current_and_candidate_match_reference_models(
    spark, data_dir, usable, usable_incoming
):
    merged_sales = run_sql(
        data_dir, f"FROM ({MERGED_REGISTER}) WHERE {IS_USABLE}"
    ).to_pandas()
    candidate, current = sorted(
        promotion.retrain_and_promote(spark, data_dir).collect()
    )
    for row, train_df in ((current, usable), (candidate, merged_sales)):
        reference, test_df = SoftmaxRegression(train_df), usable_incoming
        seen_masks = [
            test_df[name].isin(train_df[name]) for name in CATEGORICAL_PREDICTORS
        ]
        assert (row.training_count, row.testing_count) == (len(train_df), len(test_df))
        assert (
            row.unseen_count == (~pd.concat(seen_masks, axis=1).all(axis=1)).sum() > 0
        )
        assert row.log_loss == pytest.approx(reference.loss, abs=0.02)
        assert row.hit_count / len(test_df) == pytest.approx(
            reference.accuracy(test_df), abs=0.02
        )
    gain = candidate.hit_count - current.hit_count
    assert gain == candidate.sole_hit_count - current.sole_hit_count
    assert (candidate.is_published, current.is_published) == (gain > 0, gain <= 0)


def test_promoted_model_is_used_for_scoring_and_retained_on_tie(spark, tmp_path):
    folder = made_up.write_tables(
        tmp_path,
        property_sales=[made_up.sale()] * 2,
        register_changes=[made_up.sale(change_id=1, property_type="D", county="NEW")],
        incoming_sales=[made_up.sale(delivery_id=1, property_type="D", county="NEW")]
        * 2,
    )
    model_dir = str(tmp_path / "models")
    assert sorted(
        promotion.retrain_and_promote(spark, folder, model_dir).collect()
    ) == [
        ("candidate", 1, 0.0, 1, 0, 1, 1, True),
        ("current", 2, 0.0, 1, 1, 0, 0, False),
    ]
    assert sorted(
        promotion.retrain_and_promote(spark, folder, model_dir).collect()
    ) == [
        ("candidate", 1, 0.0, 1, 0, 1, 0, False),
        ("current", 1, 0.0, 1, 0, 1, 0, True),
    ]
    deliveries = read_deliveries(spark, folder, F.lit(True), SALE_COLUMNS)
    [scored] = prediction.score_deliveries(
        deliveries, model_dir, str(tmp_path / "scored")
    ).collect()
    assert (scored.model, scored.predicted_type) == ("logistic_regression", "D")
