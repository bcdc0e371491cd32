"""DuckDB reference SQL for the queries in :mod:`forecourt.queries.silver`."""

from forecourt.queries.shared_sql import (
    AGGREGATABLE,
    SILVER_CTES,
    non_blank,
    strip_whitespace,
    to_utc,
)

READ_SILVER_CONTAINER = f"""
WITH {SILVER_CTES}
SELECT * EXCLUDE (origin) REPLACE ({to_utc("processed_timestamp")} AS processed_timestamp)
FROM container"""

SILVER_CONTAINER_REPAIR = f"""
WITH {SILVER_CTES}
SELECT vin_number, sale_id, model_name, price, {to_utc("processed_timestamp")} AS processed_timestamp,
       origin, count(*) OVER (PARTITION BY vin_number) AS copies
FROM container
WHERE (isnan(price) OR price > 0) AND {non_blank("sale_id", "vin_number", "model_name")}
QUALIFY row_number() OVER (
    PARTITION BY vin_number
    ORDER BY processed_timestamp DESC, origin <> 'silver_sales', sale_id, model_name, price) = 1"""

SILVER_LAYOUT_OVERLAP = f"""
WITH {SILVER_CTES}
SELECT sale_id, vin_number, count(*) AS row_count, min(price) AS min_price, max(price) AS max_price
FROM container WHERE {non_blank("sale_id", "vin_number")}
GROUP BY 1, 2 HAVING count(DISTINCT origin) > 1"""

GOLD_AUDIT = f"""
SELECT count(*) AS silver_count, count(*) FILTER (NOT {AGGREGATABLE}) AS removed_before_aggregation,
       count(DISTINCT model_name) FILTER ({AGGREGATABLE}) AS gold_count
FROM silver_sales"""

_VIEW_FILTERS = {
    "gold": AGGREGATABLE,
    "fallback": f"{AGGREGATABLE} AND NOT isnan(price) AND {strip_whitespace('model_name')} <> ''",
    "daily": "price IS NOT NULL AND NOT isnan(price) AND sale_date IS NOT NULL",
    "country": "country IS NOT NULL AND sale_id IS NOT NULL",
}

REPORT_RECONCILIATION = f"WITH {SILVER_CTES}" + "\nUNION ALL".join(f"""
    SELECT '{name}' AS view_name, count(*) FILTER ({predicate}) AS counted_rows,
           coalesce(sum(price) FILTER ({predicate} AND NOT isnan(price)), 0) AS revenue,
           count(*) FILTER ({predicate} AND NOT {AGGREGATABLE}) AS extra_rows,
           count(*) FILTER (NOT ({predicate}) AND {AGGREGATABLE}) AS missing_rows
    FROM dated""" for name, predicate in _VIEW_FILTERS.items())

REUSED_SALE_IDS = f"""
SELECT sale_id, count(DISTINCT vin_number) AS vehicles, min(vin_number) AS lowest_vin,
       max(vin_number) AS highest_vin, count(*) AS row_count,
       coalesce(sum(price) FILTER (NOT isnan(price)), 0) AS revenue
FROM silver_sales WHERE {non_blank("sale_id", "vin_number")} GROUP BY 1 HAVING vehicles > 1"""

VIN_SPELLING_DUPLICATES = """
SELECT upper(regexp_replace(vin_number, '[^[:alnum:]]', '', 'g')) AS plain_vin,
       count(DISTINCT vin_number) AS spellings, count(*) AS row_count,
       count(DISTINCT sale_id) AS sale_ids
FROM silver_sales WHERE plain_vin <> '' GROUP BY 1 HAVING spellings > 1"""

CATALOG_CHECK = """
SELECT model_name, c.is_electric IS NOT NULL AS in_catalog, count(s.model_name) AS row_count,
       count(s.model_name) - count(s.is_electric) AS missing_flags,
       CASE WHEN in_catalog THEN count(*) FILTER (s.is_electric <> c.is_electric) END AS wrong_flags
FROM silver_sales s FULL JOIN model_catalog c USING (model_name)
WHERE model_name IS NOT NULL GROUP BY 1, 2"""

PRICE_OUTLIERS = f"""
WITH priced AS (
    SELECT sale_id, vin_number, model_name, price FROM silver_sales
    WHERE isfinite(price) AND price > 0 AND {non_blank("model_name")}),
medians AS (
    SELECT model_name, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY 1)
SELECT *, CASE WHEN price < median_price THEN 'low' ELSE 'high' END AS direction
FROM priced JOIN medians USING (model_name)
WHERE price < median_price / 2 OR price > median_price * 2"""
