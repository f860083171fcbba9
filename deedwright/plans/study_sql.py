"""DuckDB SQL reference query for the exactly reproducible part of the study."""

from deedwright.plans.shared_sql import (
    PARSED_REGISTER,
    SALE_SELECT_LIST,
    IS_USABLE,
    category_count,
    category_index,
    price_category,
    vocabulary,
)

_ENCODINGS = ", ".join(
    f"{category_index(name)} AS {name}_index,"
    f" nullif({category_index(name)}, {category_count(name)} - 1) AS {name}_slot"
    for name in ("county", "district", "duration", "new_property")
)

PREPARED_SALES = f"""
WITH sales AS MATERIALIZED (SELECT {SALE_SELECT_LIST} FROM {PARSED_REGISTER} WHERE {IS_USABLE}),
vocabulary AS MATERIALIZED {vocabulary("sales")}
SELECT *, {price_category("sales")} AS price_category, {_ENCODINGS} FROM sales
"""
