"""DuckDB reference queries for the final output of the register change streams."""

from deedwright.plans.releases_sql import MERGED_REGISTER
from deedwright.plans.shared_sql import IS_USABLE, IS_VALID_CHANGE, vocabulary

LATEST_SALE_STATES = f"""
SELECT transaction_id, change_id, count(*) OVER (PARTITION BY transaction_id) AS change_count,
       record_status = 'D' AS is_deleted,
       if(is_deleted, NULL, price) AS price, if(is_deleted, NULL, sale_date) AS sale_date,
       if(is_deleted, NULL, property_type) AS property_type, if(is_deleted, NULL, county) AS county
FROM register_changes WHERE {IS_VALID_CHANGE}
QUALIFY change_id = max(change_id) OVER (PARTITION BY transaction_id)
"""

CURRENT_CATEGORY_COUNTS = f"""
WITH merged AS MATERIALIZED (SELECT * FROM ({MERGED_REGISTER}) WHERE {IS_USABLE})
SELECT column_name, category, sale_count FROM {vocabulary("merged")}
"""
