"""DuckDB SQL reference queries for the change release reports."""

from deedwright.plans.shared_sql import (
    QUARTILES,
    SALE_SELECT_LIST,
    IS_USABLE,
    IS_VALID_CHANGE,
)

MERGED_REGISTER = f"""
WITH deciding AS (
    SELECT * FROM register_changes WHERE {IS_VALID_CHANGE}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY transaction_id)
)
SELECT {SALE_SELECT_LIST}, NULL::BIGINT AS change_id
FROM property_sales ANTI JOIN deciding USING (transaction_id)
UNION ALL
SELECT {SALE_SELECT_LIST}, change_id FROM deciding WHERE record_status != 'D'
"""

RELEASE_AUDIT = f"""
WITH judged AS (
    SELECT change_id, record_status = 'D' AS deletes,
           coalesce(lag(record_status) OVER (PARTITION BY transaction_id ORDER BY change_id) != 'D',
                    transaction_id IN (SELECT transaction_id FROM property_sales),
                    false) AS present
    FROM register_changes WHERE {IS_VALID_CHANGE}
)
SELECT published_at,
       count(*) FILTER (NOT deletes AND NOT present) AS inserted,
       count(*) FILTER (NOT deletes AND present) AS updated,
       count(*) FILTER (deletes AND present) AS deleted,
       count(*) FILTER (deletes AND NOT present) AS missed,
       count(*) FILTER (deletes IS NULL) AS rejected
FROM register_changes LEFT JOIN judged USING (change_id) GROUP BY published_at
"""

QUARTILES_AFTER_EACH_RELEASE = f"""
WITH releases AS (SELECT DISTINCT published_at AS as_of FROM register_changes),
deciding AS (
    SELECT * FROM releases JOIN register_changes ON published_at <= as_of WHERE {IS_VALID_CHANGE}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY as_of, transaction_id)
),
prices AS (
    SELECT as_of, price FROM (SELECT * FROM releases, property_sales WHERE {IS_USABLE})
    ANTI JOIN deciding USING (as_of, transaction_id)
    UNION ALL
    SELECT as_of, price FROM deciding WHERE record_status != 'D' AND {IS_USABLE}
)
SELECT as_of AS published_at, count(price) AS sale_count, {QUARTILES}
FROM releases LEFT JOIN prices USING (as_of) GROUP BY as_of
"""
