"""DuckDB SQL fragments shared by the reference queries.

The queries define their own columns and constants, so that they validate the Spark code
independently.
"""

FIELDS = (
    "transaction_id price sale_date postcode property_type new_property duration paon saon"
    " street locality town district county ppd record_status"
).split()
REQUIRED_FIELDS = [
    name for name in FIELDS if name not in ("paon", "saon", "ppd", "record_status")
]
SALE_SELECT_LIST = ", ".join(FIELDS)

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
IS_USABLE = f"{IS_COMPLETE} AND isfinite(price)"
IS_VALID_CHANGE = (
    "coalesce(transaction_id IS NOT NULL AND record_status IN ('A', 'C', 'D'), false)"
)

USABLE_SALES = f"(SELECT * FROM property_sales WHERE {IS_USABLE})"
DELIVERIES = "(SELECT DISTINCT * FROM incoming_sales)"
USABLE_DELIVERIES = f"(SELECT * FROM {DELIVERIES} WHERE {IS_USABLE})"

QUARTILES = """quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
    quantile_cont(price, 0.75) AS q3"""
TYPE_CODE = "coalesce(list_position(['D', 'S', 'T', 'F', 'O'], property_type) - 1, 5)"
PRICE_RULE = """CASE WHEN duration = 'L' THEN 'F' WHEN price >= 400000 THEN 'D'
    WHEN price >= 200000 THEN 'S' ELSE 'T' END"""
CATEGORIES = ("new_property", "duration", "district", "county", "property_type")

# Parse line_text into a list of unquoted CSV fields; empty fields become null.
CSV_FIELDS = """[
    nullif(CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field END, '')
    FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
]"""


def number(expr: str) -> str:
    """Build SQL that parses a string as a plain decimal number, or null if invalid."""
    return rf"try_cast(regexp_extract({expr}, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"


def timestamp(expr: str) -> str:
    """Build SQL that parses a string as a date with an optional time, or null if invalid."""
    pattern = (
        "^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?$"
    )
    return f"try_cast(regexp_extract({expr}, '{pattern}') AS TIMESTAMP)"


PARSED_REGISTER = f"""(
    SELECT line_id, file_name, line_text, fields, fields[1] AS transaction_id,
           {number("fields[2]")} AS price, {timestamp("fields[3]")} AS sale_date,
           {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(FIELDS[3:], 4))}
    FROM (SELECT *, {CSV_FIELDS} AS fields FROM register_lines)
)"""


def price_category(relation: str) -> str:
    """Build SQL that counts a relation's price quartiles at or below ``price``."""
    quartiles = [
        f"(SELECT quantile_cont(price, {p}) FROM {relation})" for p in (0.25, 0.5, 0.75)
    ]
    return " + ".join(f"(price >= {quartile})::INT" for quartile in quartiles)


def unpivot_sql(relation: str, columns: tuple[str, ...] = CATEGORIES) -> str:
    """Build SQL that unpivots ``columns`` into added ``column_name`` and ``category`` columns."""
    selects = [
        f"SELECT *, '{c}' AS column_name, {c}::TEXT AS category FROM {relation}"
        for c in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def vocabulary(relation: str) -> str:
    """Build SQL for the count and frequency-ordered index of each category in a relation."""
    return f"""(
        SELECT column_name, category, count(*) AS sale_count,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT
                   - 1 AS category_index
        FROM {unpivot_sql(relation)} GROUP BY column_name, category
    )"""


def category_index(column: str) -> str:
    """Build SQL that looks up a column value's index in the ``vocabulary`` relation."""
    predicate = f"column_name = '{column}' AND category = {column}"
    return f"(SELECT category_index FROM vocabulary WHERE {predicate})"


def category_count(column: str) -> str:
    """Build SQL that counts a column's categories in the ``vocabulary`` relation."""
    return f"(SELECT count(*)::INT FROM vocabulary WHERE column_name = '{column}')"


def points(relation: str) -> str:
    """Build SQL that selects sales up to the price cap and adds their property type code."""
    return f"(SELECT *, {TYPE_CODE} AS property_type_numeric FROM {relation} WHERE price <= 1000000)"


def assign_clusters_sql(
    relation: str, centres: str = "[[2, 100000], [1, 300000], [0, 600000]]"
) -> str:
    """Build SQL for each point's nearest ``cluster_num`` and squared distance (``cost``) to it."""
    return f"""(
        SELECT *, list_min(costs) AS cost, list_position(costs, list_min(costs)) - 1 AS cluster_num
        FROM (SELECT *, [pow(property_type_numeric - c[1], 2) + pow(price - c[2], 2)
                         FOR c IN {centres}] AS costs
              FROM {points(relation)})
    )"""


def rule_metrics_sql(relation: str, keys: str = "") -> str:
    """Build SQL for the price rule's four metrics; any grouping ``keys`` need a trailing comma."""
    return f"""
        WITH pairs AS (SELECT {keys} property_type AS actual, {PRICE_RULE} AS guess FROM {relation}),
        types AS (
            SELECT {keys} actual AS label, count(*) AS n, count(*) FILTER (actual = guess) AS hits
            FROM pairs GROUP BY ALL
        ),
        guesses AS (SELECT {keys} guess AS label, count(*) AS m FROM pairs GROUP BY ALL),
        ratios AS (
            SELECT *, coalesce(hits / m, 0) AS p, hits / n AS r
            FROM types LEFT JOIN guesses USING ({keys} label)
        )
        SELECT {keys} coalesce(sum(n), 0)::BIGINT AS sale_count, sum(hits) / sum(n) AS accuracy,
               sum(n * p) / sum(n) AS weighted_precision, sum(n * r) / sum(n) AS weighted_recall,
               sum(n * if(hits = 0, 0, 2 * p * r / (p + r))) / sum(n) AS weighted_f_measure
        FROM ratios GROUP BY ALL"""
