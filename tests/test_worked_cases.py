"""Test reports against hand-calculated results for a small synthetic sales dataset."""

from datetime import date, datetime

import pytest

from deedwright.cli import find_reports
from tests.made_up import csv_line, sale, write_tables
from tests.support import assert_same_rows

JULY = datetime(2023, 7, 31)
AUGUST = datetime(2023, 8, 1)

# Four valid sales (price quartiles: 100,000, 175,000 and 312,500) and three invalid sales.
REGISTER = [
    sale(transaction_id="a"),
    sale(transaction_id="a"),
    sale(
        transaction_id="b",
        price=250_000.0,
        property_type="D",
        district="WEST",
        new_property="Y",
    ),
    sale(transaction_id="c", price=500_000.0, property_type="D"),
    sale(transaction_id="c", price=float("nan")),
    sale(transaction_id="d", town=None, sale_date=None),
    sale(transaction_id=None, price=2e6),
]
DELIVERIES = [
    sale(delivery_id=1, received_at=JULY),
    sale(delivery_id=1, received_at=JULY),
    sale(delivery_id=2, received_at=JULY, district="NORTH", price=50.0),
    sale(
        delivery_id=3,
        received_at=AUGUST,
        duration="L",
        property_type="F",
        price=175_000.0,
    ),
]
CHANGES = [
    sale(
        change_id=change_id,
        published_at=published,
        transaction_id=key,
        record_status=status,
    )
    for change_id, published, key, status in [
        (6, AUGUST, "a", "C"),
        (1, JULY, "a", "A"),
        (2, JULY, "a", "D"),
        (3, JULY, "z", "D"),
        (4, JULY, None, "A"),
        (5, AUGUST, "a", "D"),
        (7, AUGUST, "b", "x"),
    ]
]
# Use 12 lines so that slices 0 and 5 each contain two lines. The third line is blank.
LINES = [
    {
        "line_id": 7 * n,
        "file_name": "f",
        "line_text": csv_line(sale(price=n).values()) * (n != 2),
    }
    for n in range(12)
]
SALE_DATE = sale()["sale_date"]

CASES = {
    "missing_value_profile": (
        "null_count > 0",
        [
            ("transaction_id", True, 1, 1, 7, 5),
            ("sale_date", True, 1, 0, 7, 5),
            ("town", True, 1, 0, 7, 5),
            ("saon", False, 7, 0, 7, 5),
        ],
    ),
    "cleaning_loss_by_year_type": (
        "true",
        [
            (2001, "T", 4, 2, 2, 0.5),
            (2001, "D", 2, 2, 2, 1.0),
            (None, "T", 1, 0, 0, 0.0),
        ],
    ),
    "repeated_transactions": (
        "true",
        [("a", 2, 1, 1, 1e5, 1e5), ("c", 2, 2, 2, 5e5, 5e5)],
    ),
    "predictor_association": (
        "true",
        [
            ("new_property", 2, 1, 4 / 3, 3**-0.5),
            ("district", 2, 1, 4 / 3, 3**-0.5),
            ("duration", 1, 0, 0.0, None),
            ("county", 1, 0, 0.0, None),
            ("price_category", 3, 2, 4.0, 1.0),
        ],
    ),
    "incoming_drift": (
        "feature IN ('district', 'price_category')",
        [
            (date(2023, 7, 1), "district", 2, 0.5, 1),
            (date(2023, 7, 1), "price_category", 2, 0.5, 1),
            (date(2023, 8, 1), "district", 1, 0.25, 0),
            (date(2023, 8, 1), "price_category", 1, 0.75, 0),
        ],
    ),
    "lookup_baseline_confusion": (
        "true",
        [("T", "T", 1, 0.5), ("T", "D", 1, 0.5), ("F", "D", 1, 1.0)],
    ),
    "metrics_by_area": (
        "true",
        [
            ("UPSHIRE", "EAST", 3, 1.0, 1.0, 1.0, 1.0),
            ("UPSHIRE", "WEST", 1, 0.0, 0.0, 0.0, 0.0),
            ("UPSHIRE", None, 4, 0.75, 1.0, 0.75, 5 / 6),
        ],
    ),
    "paired_model_comparison": (
        "true",
        [
            ("constant", "price_rule", 2, 0, 1, 1, 1.0),
            ("constant", "tenure_rule", 0, 2, 1, 1, 1 / 3),
            ("price_rule", "tenure_rule", 0, 3, 1, 0, 1.0),
        ],
    ),
    "cluster_profile": (
        "true",
        [
            (0, 2, 2, 1.0, 1e5, 1e5, 1e5),
            (1, 0, 1, 1.0, 2.5e5, 2.5e5, 2.5e5),
            (2, 0, 1, 1.0, 5e5, 5e5, 5e5),
        ],
    ),
    "change_release_audit": ("true", [(JULY, 0, 1, 1, 1, 1), (AUGUST, 1, 0, 0, 1, 1)]),
    "file_order_profile": (
        "slice_no IN (0, 1, 5, 9)",
        [
            (0, 2, 2, SALE_DATE, SALE_DATE, 0.5),
            (1, 1, 0, None, None, None),
            (5, 2, 2, SALE_DATE, SALE_DATE, 6.5),
            (9, 1, 1, SALE_DATE, SALE_DATE, 11.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        property_sales=REGISTER,
        incoming_sales=DELIVERIES,
        register_changes=CHANGES,
        register_lines=LINES,
    )


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_results(spark, worked_dir, name):
    predicate, expected = CASES[name]
    assert_same_rows(
        find_reports()[name](spark, worked_dir).filter(predicate).collect(), expected
    )
