"""DuckDB reference query for the final output of the prepared deliveries stream."""

from deedwright.plans.shared_sql import USABLE_DELIVERIES, USABLE_SALES, price_category

PREPARED_DELIVERIES = f"""
SELECT *, {price_category(USABLE_SALES)} AS price_category FROM {USABLE_DELIVERIES}
"""
