"""DuckDB SQL for the loading reports."""

from deedwright.plans.shared_sql import (
    IS_COMPLETE,
    CSV_FIELDS,
    FIELDS,
    PARSED_REGISTER,
    REQUIRED_FIELDS,
    SALE_SELECT_LIST,
    IS_USABLE,
    number,
    timestamp,
)

TYPED_REGISTER = (
    f"SELECT {SALE_SELECT_LIST} FROM {PARSED_REGISTER} WHERE trim(line_text, ' ') != ''"
)

_NULL_COLUMN_NAME_EXPRS = ", ".join(
    f"if(reason = 'blank' OR {name} IS NULL, '{name}', NULL)"
    for name in REQUIRED_FIELDS
)

REJECTED_LINES = f"""
SELECT line_id, file_name, line_text,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(fields) < 14 THEN 'short'
            WHEN price IS NULL AND fields[2] IS NOT NULL THEN 'bad_price'
            WHEN sale_date IS NULL AND fields[3] IS NOT NULL THEN 'bad_date'
            ELSE 'missing_value' END AS reason,
       [name FOR name IN [{_NULL_COLUMN_NAME_EXPRS}] IF name IS NOT NULL] AS null_columns
FROM {PARSED_REGISTER} WHERE NOT ({IS_COMPLETE})
"""

LOAD_LEDGER = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (usable) AS loaded_count,
       coalesce(sum(price) FILTER (usable), 0) AS total_price,
       min(sale_date) FILTER (usable) AS first_sale, max(sale_date) FILTER (usable) AS last_sale
FROM (SELECT *, {IS_USABLE} AS usable FROM {PARSED_REGISTER}) GROUP BY file_name
"""

REGISTER_HEAD = """
SELECT row_number() OVER (ORDER BY line_id) AS row_no, line_text
FROM register_lines QUALIFY row_no <= 200000
"""

_EXTRACT_RECORDS = f"""(
    SELECT line_id, [nullif(text, 'NA') FOR text IN {CSV_FIELDS}] AS fields FROM extract_lines
    WHERE trim(line_text, ' ') != ''
      AND line_id NOT IN (SELECT min(line_id) FROM extract_lines GROUP BY file_name)
)"""

EXTRACT_HEAD = f"""
SELECT row_number() OVER (ORDER BY line_id) AS row_no, fields[1] AS transaction_id,
       {number("fields[2]")} AS price,
       {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(FIELDS[2:], 3))}
FROM {_EXTRACT_RECORDS} QUALIFY row_no <= 1500000
"""

EXTRACT_COLUMN_TYPES = f"""
WITH header AS (SELECT {CSV_FIELDS} AS names FROM extract_lines ORDER BY line_id LIMIT 1),
named AS (
    SELECT generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS name FROM header
),
cells AS (SELECT column_no, name, fields[column_no] AS text FROM named, {_EXTRACT_RECORDS})
SELECT column_no, name AS column_name,
       CASE count(text)
            WHEN 0 THEN 'text'
            WHEN count(*) FILTER (regexp_full_match(text, '-?[0-9]{{1,18}}')) THEN 'integer'
            WHEN count({number("text")}) THEN 'number'
            WHEN count({timestamp("text")}) THEN 'timestamp'
            ELSE 'text' END AS inferred_type,
       count(*) - count(text) AS null_count, count(text) AS value_count
FROM cells GROUP BY column_no, name
"""

EXPORTED_SALES = f"""
SELECT nullif(transaction_id, '') AS transaction_id, price, sale_date,
       {", ".join(f"nullif({name}, '') AS {name}" for name in FIELDS[3:])}
FROM (SELECT * FROM property_sales WHERE {IS_COMPLETE})
"""
