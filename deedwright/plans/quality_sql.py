"""DuckDB SQL reference queries for the data quality reports."""

from deedwright.plans.shared_sql import (
    IS_COMPLETE,
    FIELDS,
    REQUIRED_FIELDS,
    SALE_SELECT_LIST,
    IS_USABLE,
)

COMPLETE_SALES = f"SELECT {SALE_SELECT_LIST} FROM property_sales WHERE {IS_COMPLETE}"

_REQUIRED_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in REQUIRED_FIELDS)

MISSING_VALUE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name in REQUIRED_FIELDS} AS is_required,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({name in REQUIRED_FIELDS} AND {name} IS NULL AND {_REQUIRED_NULL_COUNT} = 1)
               AS sole_cause_count,
           count(*) AS total_count, count(*) FILTER ({IS_COMPLETE}) AS complete_count
    FROM property_sales""" for name in FIELDS)

CLEANING_LOSS = f"""
SELECT year(sale_date)::INT AS sale_year, property_type, count(*) AS read_count,
       count(*) FILTER ({IS_USABLE}) AS usable_count,
       count(*) FILTER ({IS_USABLE} AND price <= 1000000) AS within_cap_count,
       usable_count / read_count AS kept_share
FROM property_sales GROUP BY 1, 2
"""

_BLANK_LOCATION_CHECKS = ", ".join(
    f"if(trim({name}, ' ') = '', '{name}', NULL)"
    for name in ("street", "locality", "town", "district", "county")
)

FAULTY_SALES = f"""
SELECT * FROM (
    SELECT *, [name FOR name IN [
        if(isfinite(price) AND price > 0, NULL, 'price'),
        if(trim(postcode, ' ') = '', 'postcode', NULL),
        if(property_type IN ('D', 'S', 'T', 'F', 'O'), NULL, 'property_type'),
        if(new_property IN ('Y', 'N'), NULL, 'new_property'),
        if(duration IN ('F', 'L', 'U'), NULL, 'duration'),
        {_BLANK_LOCATION_CHECKS}
    ] IF name IS NOT NULL] AS faults
    FROM ({COMPLETE_SALES})
) WHERE len(faults) > 0
"""

REPEATED_TRANSACTIONS = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT ({SALE_SELECT_LIST})) AS version_count,
       count(DISTINCT property_type) AS type_count,
       min(price) FILTER (isfinite(price)) AS min_price,
       max(price) FILTER (isfinite(price)) AS max_price
FROM property_sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""
