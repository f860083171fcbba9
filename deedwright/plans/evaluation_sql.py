"""DuckDB SQL for the baseline classifier reports."""

from deedwright.plans.shared_sql import (
    PRICE_RULE,
    USABLE_DELIVERIES,
    USABLE_SALES,
    rule_metrics_sql,
)


def _most_frequent_type_sql(condition: str) -> str:
    return f"""(SELECT held.property_type FROM {USABLE_SALES} held WHERE {condition}
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


_SAME_TENURE = "held.duration = sale.duration"
_SAME_LOOKUP_KEY = f"{_SAME_TENURE} AND held.district = sale.district AND held.new_property = sale.new_property"

LOOKUP_BASELINE_CONFUSION = f"""
SELECT actual_type, predicted_type, count(*) AS sale_count,
       count(*) / sum(count(*)) OVER (PARTITION BY actual_type) AS actual_share
FROM (
    SELECT property_type AS actual_type,
           coalesce({_most_frequent_type_sql(_SAME_LOOKUP_KEY)}, {_most_frequent_type_sql(_SAME_TENURE)},
                    {_most_frequent_type_sql("true")}) AS predicted_type
    FROM {USABLE_DELIVERIES} sale
) WHERE predicted_type IS NOT NULL GROUP BY 1, 2
"""

CLASSIFICATION_METRICS = rule_metrics_sql(USABLE_SALES)

METRICS_BY_AREA = f"""
({rule_metrics_sql(USABLE_SALES, "county, district,")})
UNION ALL BY NAME ({rule_metrics_sql(USABLE_SALES, "county,")})
"""

PER_TYPE_METRICS = f"""
WITH pairs AS (SELECT property_type AS actual, {PRICE_RULE} AS guess FROM {USABLE_SALES}),
types AS (SELECT actual AS label FROM pairs UNION SELECT guess FROM pairs)
SELECT label AS property_type, count(*) FILTER (actual = label) AS actual_count,
       count(*) FILTER (guess = label) AS predicted_count,
       count(*) FILTER (actual = label AND guess = label) AS hit_count,
       if(hit_count = 0, 0, hit_count / predicted_count) AS type_precision,
       if(hit_count = 0, 0, hit_count / actual_count) AS type_recall,
       if(hit_count = 0, 0, 2 / (1 / type_precision + 1 / type_recall)) AS f1,
       (SELECT guess FROM pairs WHERE actual = label AND guess != label
        GROUP BY guess ORDER BY count(*) DESC, guess LIMIT 1) AS mistaken_for
FROM types, pairs GROUP BY label
"""

_RULE_HITS = f"""(
    SELECT sale_no, year(sale_date) % 4 AS fold,
           unnest(['price_rule', 'tenure_rule', 'constant']) AS model,
           property_type = unnest([
               {PRICE_RULE}, if(duration = 'L', 'F', if(new_property = 'Y', 'D', 'S')), 'T'
           ]) AS hit
    FROM (SELECT *, row_number() OVER () AS sale_no FROM {USABLE_SALES})
)"""

FOLD_MEAN_ACCURACY = f"""
SELECT model, count(*)::INT AS fold_count, avg(hits / n) AS mean_accuracy,
       min(hits / n) AS min_accuracy, max(hits / n) AS max_accuracy,
       sum(hits) / sum(n) AS pooled_accuracy
FROM (
    SELECT model, fold, count(*) AS n, count(*) FILTER (hit) AS hits FROM {_RULE_HITS} GROUP BY ALL
)
GROUP BY model
"""

PAIRED_MODEL_COMPARISON = f"""
WITH hits AS MATERIALIZED {_RULE_HITS}
SELECT a.model AS model_a, b.model AS model_b, count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS mcnemar
FROM hits a JOIN hits b ON a.sale_no = b.sale_no AND a.model < b.model GROUP BY 1, 2
"""
