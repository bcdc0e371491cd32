"""DuckDB reference SQL for the queries in :mod:`forecourt.queries.merges`."""

from forecourt.queries.shared_sql import (
    AGGREGATABLE,
    FEED_CTES,
    REVENUE_AND_CARS,
    SILVER_CTES,
    non_blank,
)

_MERGED = """
merged AS (
    SELECT vin_number, sale_id, model_name, price,
           CASE WHEN vin_number IN (SELECT vin_number FROM silver_sales) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM latest
    UNION ALL
    SELECT vin_number, sale_id, model_name, price, 'kept'
    FROM silver_sales ANTI JOIN latest USING (vin_number))"""

_SALES_PER_VEHICLE = "vin_number, count(*) AS n, list_sort(list(DISTINCT (sale_id, model_name, price))) AS sales"

BRONZE_SILVER_DIFF = f"""
WITH {FEED_CTES},
b AS (SELECT {_SALES_PER_VEHICLE} FROM valid GROUP BY 1),
s AS (SELECT {_SALES_PER_VEHICLE} FROM silver_sales WHERE {non_blank("vin_number")} GROUP BY 1)
SELECT vin_number, coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS silver_rows,
       CASE WHEN s.n IS NULL THEN 'bronze_only' WHEN b.n IS NULL THEN 'silver_only'
            WHEN b.sales IS NOT DISTINCT FROM s.sales THEN 'same' ELSE 'different' END AS verdict
FROM b FULL JOIN s USING (vin_number)"""

SILVER_UPSERT = f"WITH {FEED_CTES}, {_MERGED} SELECT * FROM merged"

GOLD_INCREMENTAL_UPDATE = f"""
WITH {FEED_CTES}, {_MERGED},
retracted AS (
    SELECT model_name, count(*) AS n FROM silver_sales SEMI JOIN latest USING (vin_number)
    WHERE {AGGREGATABLE} GROUP BY 1)
SELECT model_name, {REVENUE_AND_CARS}, count(*) FILTER (outcome <> 'kept') AS cars_added,
       coalesce(any_value(n), 0) AS cars_retracted
FROM merged LEFT JOIN retracted USING (model_name) WHERE {AGGREGATABLE} GROUP BY 1"""

DAILY_REVENUE_BACKFILL = f"""
WITH {FEED_CTES}, {SILVER_CTES},
firsts AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY vin_number ORDER BY sale_time, sale_id, price) = 1),
sales AS (
    SELECT sale_date, price, false AS is_new FROM dated
    UNION ALL
    SELECT sale_time::DATE, price, true FROM firsts ANTI JOIN silver_sales USING (vin_number))
SELECT sale_date, sum(price) FILTER (NOT is_new) AS previous_revenue, sum(price) AS daily_revenue,
       count(*) FILTER (is_new) AS added_sales
FROM sales WHERE sale_date IS NOT NULL AND NOT isnan(price) GROUP BY 1"""
