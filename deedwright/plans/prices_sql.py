"""DuckDB SQL for the exact price reports."""

from deedwright.plans.shared_sql import (
    PARSED_REGISTER,
    QUARTILES,
    IS_USABLE,
    USABLE_SALES,
    price_category,
)

_FIVE_NUMBER_SUMMARY = f"count(*) AS sale_count, min(price) AS min_price, {QUARTILES}, max(price) AS max_price"

PRICE_QUARTILES = f"SELECT {_FIVE_NUMBER_SUMMARY} FROM {USABLE_SALES}"

QUARTILES_BY_COUNTY_AND_TYPE = f"""
SELECT county, property_type, {_FIVE_NUMBER_SUMMARY} FROM {USABLE_SALES}
GROUP BY county, ROLLUP (property_type)
"""

PRICE_CATEGORY_SUMMARY = f"""
SELECT price_category, property_type, count(*) AS sale_count,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM (SELECT *, {price_category(USABLE_SALES)} AS price_category FROM {USABLE_SALES})
GROUP BY price_category, ROLLUP (property_type)
"""

PRICE_CATEGORY_WITHIN_YEAR = f"""
WITH sales AS (SELECT transaction_id, price, year(sale_date)::INT AS sale_year FROM {USABLE_SALES}),
cuts AS (SELECT sale_year, {QUARTILES} FROM sales GROUP BY sale_year)
SELECT transaction_id, price, sale_year, {price_category("sales")} AS price_category,
       (price >= q1)::INT + (price >= median)::INT + (price >= q3)::INT AS year_category
FROM sales JOIN cuts USING (sale_year)
"""

FILE_ORDER_PROFILE = f"""
SELECT slice_no, count(*) AS line_count, count(*) FILTER (usable) AS sale_count,
       min(sale_date) FILTER (usable) AS first_sale, max(sale_date) FILTER (usable) AS last_sale,
       median(price) FILTER (usable) AS median_price
FROM (
    SELECT *, {IS_USABLE} AS usable,
           (10 * (row_number() OVER (ORDER BY line_id) - 1) // count(*) OVER ())::INT AS slice_no
    FROM {PARSED_REGISTER}
) GROUP BY slice_no
"""
