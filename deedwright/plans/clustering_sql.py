"""DuckDB reference queries for the deterministic clustering reports."""

from deedwright.plans.shared_sql import (
    DELIVERIES,
    USABLE_SALES,
    assign_clusters_sql,
    points,
)

CLUSTERING_POINTS = f"""
SELECT transaction_id, property_type_numeric, price FROM {points(USABLE_SALES)}
"""

NEAREST_CENTRES = f"""
SELECT delivery_id, property_type_numeric, price, cluster_num, sqrt(cost) AS distance
FROM {assign_clusters_sql(DELIVERIES)} WHERE isfinite(price)
"""

CLUSTER_PROFILE = f"""
SELECT cluster_num, property_type_numeric, count(*) AS sale_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_num) AS cluster_share,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM {assign_clusters_sql(USABLE_SALES)} GROUP BY 1, 2
"""

TYPE_PRICE_DENSITY = f"""
SELECT property_type_numeric, floor(price / 25000) * 25000 AS bin_start, count(*) AS sale_count,
       sum(count(*)) OVER (PARTITION BY property_type_numeric ORDER BY bin_start)
           / sum(count(*)) OVER (PARTITION BY property_type_numeric) AS cumulative_share
FROM {points(USABLE_SALES)} GROUP BY 1, 2
"""

PRICE_BAND_SILHOUETTES = f"""
WITH banded AS MATERIALIZED (
    SELECT row_number() OVER () AS point_no, property_type_numeric AS code, price,
           (price >= 215000)::INT + (price >= 550000)::INT AS band
    FROM {points(USABLE_SALES)}
),
bands AS (
    SELECT band AS other, count(*) AS n, avg(code) AS mean_code, avg(price) AS mean_price,
           var_pop(code) + var_pop(price) AS spread
    FROM banded GROUP BY band
),
means AS (
    SELECT point_no, band, max(gap * n / nullif(n - 1, 0)) FILTER (band = other) AS a,
           min(gap) FILTER (band != other) AS b
    FROM (SELECT *, pow(code - mean_code, 2) + pow(price - mean_price, 2) + spread AS gap
          FROM banded, bands)
    GROUP BY point_no, band
)
SELECT coalesce(band, -1) AS band, count(*) AS sale_count,
       avg(coalesce((b - a) / greatest(a, b), 0)) FILTER (b IS NOT NULL) AS silhouette
FROM means GROUP BY ROLLUP (means.band)
"""


def _lloyd_sql(sales_sql: str, initial_centres_sql: str) -> str:
    """Build SQL for 20 unrolled Lloyd iterations per ``area``, from the given initial centres."""

    def cluster_stats_sql(step: int) -> str:
        return f"""(
            SELECT area, cluster_num, count(*) AS n,
                   [avg(property_type_numeric), avg(price)] AS mean
            FROM {assign_clusters_sql(f"(SELECT * FROM sales JOIN step_{step} USING (area))", "centres")}
            GROUP BY area, cluster_num
        )"""

    def centres_with_stats_sql(step: int) -> str:
        return f"""(
            SELECT area, generate_subscripts(centres, 1)::INT - 1 AS cluster_num,
                   unnest(centres) AS centre
            FROM step_{step}
        ) LEFT JOIN {cluster_stats_sql(step)} USING (area, cluster_num)"""

    step_ctes = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
            SELECT area, list(coalesce(mean, centre) ORDER BY cluster_num) AS centres
            FROM {centres_with_stats_sql(step)} GROUP BY area
        )""" for step in range(20))
    return f"""
        WITH sales AS MATERIALIZED {sales_sql},
        step_0 (area, centres) AS ({initial_centres_sql}),
        {step_ctes}
        SELECT area, cluster_num, centre[1] AS centre_type, centre[2] AS centre_price,
               coalesce(n, 0) AS sale_count
        FROM {centres_with_stats_sql(20)}"""


_WARM_START_KMEANS = _lloyd_sql(
    f"(SELECT 0 AS area, property_type, price FROM {USABLE_SALES})",
    "SELECT 0, [[2, 100000], [1, 300000], [0, 600000]]::DOUBLE[][]",
)
WARM_STARTED_CENTRES = f"SELECT * EXCLUDE (area) FROM ({_WARM_START_KMEANS})"

_COUNTY_QUARTILE_KMEANS = _lloyd_sql(
    f"(SELECT county AS area, property_type, price FROM {USABLE_SALES})",
    f"""SELECT area, [[avg(property_type_numeric), quantile_cont(price, 0.25)],
                      [avg(property_type_numeric), quantile_cont(price, 0.75)]]
        FROM {points("sales")} GROUP BY area""",
)
COUNTY_CLUSTERS = (
    f"SELECT area AS county, * EXCLUDE (area) FROM ({_COUNTY_QUARTILE_KMEANS})"
)
