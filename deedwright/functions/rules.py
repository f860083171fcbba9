"""Rule-based property type classifiers, used as baselines for trained models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES = {
    "constant": "'T'",
    "price_rule": """
        CASE WHEN duration = 'L' THEN 'F'
             WHEN price >= 400000 THEN 'D'
             WHEN price >= 200000 THEN 'S'
             ELSE 'T' END""",
    "tenure_rule": """
        CASE WHEN duration = 'L' THEN 'F'
             WHEN new_property = 'Y' THEN 'D'
             ELSE 'S' END""",
}


def rule_prediction(rule: str = "price_rule") -> Column:
    """Predict a sale's property type using the named rule from ``RULES``."""
    return F.expr(RULES[rule])
