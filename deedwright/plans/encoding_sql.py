"""DuckDB SQL for the vocabulary, feature and association reports."""

from deedwright.plans.shared_sql import (
    CATEGORIES,
    DELIVERIES,
    USABLE_DELIVERIES,
    USABLE_SALES,
    category_count,
    category_index,
    price_category,
    unpivot_sql,
    vocabulary,
)

_PREDICTORS = CATEGORIES[:4]


def _feature_vectors_sql(sales: str, key_column: str, dropped: int) -> str:
    """Return SQL that builds each dense feature vector and extracts its non-zero entries."""
    lookup_exprs = ", ".join(
        f"{category_index(name)} AS {name}_index, {category_count(name)} - {dropped} AS {name}_size"
        for name in _PREDICTORS
    )
    one_hot_blocks = " || ".join(
        f"[if(slot = {name}_index, 1, 0)::DOUBLE FOR slot IN range({name}_size)]"
        for name in _PREDICTORS
    )
    return f"""
        WITH vocabulary AS MATERIALIZED {vocabulary(USABLE_SALES)},
        indexed AS (SELECT *, {category_index("property_type")} AS label, {lookup_exprs} FROM {sales}),
        dense AS (SELECT {key_column}, label, [price] || {one_hot_blocks} AS vector FROM indexed)
        SELECT {key_column}, label, len(vector)::INT AS width,
               list_where(range(len(vector)), [entry != 0 FOR entry IN vector])::INT[] AS slots,
               [entry FOR entry IN vector IF entry != 0] AS slot_values
        FROM dense"""


CATEGORY_VOCABULARY = f"SELECT * FROM {vocabulary(USABLE_SALES)}"

FEATURE_VECTORS = _feature_vectors_sql(USABLE_SALES, "transaction_id", dropped=1)

ENCODED_DELIVERIES = _feature_vectors_sql(
    f"(SELECT * FROM {DELIVERIES} WHERE isfinite(price))", "delivery_id", dropped=0
)

REFRESHED_VOCABULARY = f"""
SELECT *, (row_number() OVER (
              PARTITION BY column_name
              ORDER BY held_count DESC, if(held_count = 0, incoming_count, 0) DESC, category
          ) - 1)::INT AS category_index
FROM (
    SELECT column_name, category, coalesce(held.sale_count, 0) AS held_count,
           coalesce(incoming.sale_count, 0) AS incoming_count
    FROM {vocabulary(USABLE_SALES)} held
    FULL JOIN {vocabulary(USABLE_DELIVERIES)} incoming USING (column_name, category)
)
"""

PREDICTOR_ASSOCIATION = f"""
WITH sales AS (SELECT *, {price_category(USABLE_SALES)} AS price_category FROM {USABLE_SALES}),
pairs AS {unpivot_sql("sales", (*_PREDICTORS, "price_category"))},
observed AS (SELECT column_name, category, property_type, count(*) AS n FROM pairs GROUP BY ALL),
categories AS (SELECT column_name, category, count(*) AS in_category FROM pairs GROUP BY ALL),
types AS (SELECT property_type, count(*) AS of_type FROM sales GROUP BY ALL),
grid AS (
    SELECT *, in_category * of_type / (SELECT count(*) FROM sales) AS e FROM categories, types
),
sums AS (
    SELECT column_name, count(DISTINCT category) AS r, count(DISTINCT property_type) AS c,
           sum(n) AS total, sum(pow(coalesce(n, 0) - e, 2) / e) AS chi_square
    FROM grid LEFT JOIN observed USING (column_name, category, property_type) GROUP BY column_name
)
SELECT column_name AS predictor, r AS category_count, (r - 1) * (c - 1) AS degrees_of_freedom,
       chi_square, sqrt(chi_square / nullif(total * least(r - 1, c - 1), 0)) AS cramers_v
FROM sums
"""

INCOMING_DRIFT = f"""
WITH held AS (SELECT *, {price_category(USABLE_SALES)} AS price_category FROM {USABLE_SALES}),
arrived AS (
    SELECT *, {price_category(USABLE_SALES)} AS price_category,
           date_trunc('month', received_at)::DATE AS received_month
    FROM {USABLE_DELIVERIES}
),
months AS (SELECT received_month, count(*) AS sale_count FROM arrived GROUP BY ALL),
expected AS (
    SELECT received_month, column_name, category, count(*) / (SELECT count(*) FROM held) AS share
    FROM months, {unpivot_sql("held", (*CATEGORIES, "price_category"))} GROUP BY 1, 2, 3
),
observed AS (
    SELECT received_month, column_name, category, count(*) AS n
    FROM {unpivot_sql("arrived", (*CATEGORIES, "price_category"))} GROUP BY ALL
)
SELECT received_month, column_name AS feature, sale_count,
       sum(abs(coalesce(n, 0) / sale_count - coalesce(share, 0))) / 2 AS distance,
       sum(if(share IS NULL, n, 0))::BIGINT AS unseen_count
FROM observed FULL JOIN expected USING (received_month, column_name, category)
JOIN months USING (received_month) GROUP BY 1, 2, 3
"""
