"""DuckDB reference queries for the final output of the exact streaming monitors."""

from deedwright.plans.shared_sql import (
    DELIVERIES,
    USABLE_DELIVERIES,
    USABLE_SALES,
    assign_clusters_sql,
    rule_metrics_sql,
    unpivot_sql,
)

MONTHLY_TYPE_TOTALS = f"""
SELECT date_trunc('month', sale_date)::DATE AS sale_month, property_type, count(*) AS sale_count,
       count(*) FILTER (received_at > sale_date + INTERVAL 2160 HOURS) AS late_count,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM {USABLE_DELIVERIES} GROUP BY 1, 2
"""

FOUR_WEEK_METRICS = rule_metrics_sql(
    f"""(SELECT *, date_trunc('week', received_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
         FROM {USABLE_DELIVERIES})""",
    "window_start,",
)

UNSEEN_CATEGORIES = f"""
SELECT column_name, category, count(*) AS delivery_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {unpivot_sql(DELIVERIES)} ANTI JOIN {unpivot_sql(USABLE_SALES)} USING (column_name, category)
WHERE category IS NOT NULL GROUP BY 1, 2
"""

CLUSTER_DRIFT = f"""
SELECT date_trunc('month', received_at)::DATE AS received_month, cluster_num,
       count(*) AS sale_count,
       avg(property_type_numeric) AS mean_type, avg(price) AS mean_price, avg(cost) AS mean_cost
FROM {assign_clusters_sql(USABLE_DELIVERIES)} GROUP BY 1, 2
"""
