"""DuckDB reference SQL for the :mod:`forecourt.queries.rebuilds` queries that do not parse JSON."""

from forecourt.queries.shared_sql import AGGREGATABLE, FEED_CTES, SILVER_CTES

FIRST_SALE_PER_VEHICLE = f"""
WITH {FEED_CTES}
SELECT sale_id, vin_number, model_name, price, currency, country, sale_timestamp, is_electric
FROM earliest"""

SILVER_TO_GOLD = f"WITH {SILVER_CTES} SELECT * FROM gold"

PUBLISH_GOLD = f"""
WITH {SILVER_CTES}
SELECT * REPLACE (CASE WHEN isfinite(total_revenue) THEN total_revenue END AS total_revenue)
FROM gold"""

LAYER_COUNTS = f"""
WITH {FEED_CTES}
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_records WHERE corrupt_record IS NULL
UNION ALL SELECT 'silver', count(*) FROM earliest
UNION ALL SELECT 'gold', count(DISTINCT model_name) FROM earliest"""

EXPORT_SALE_JSON = "SELECT * EXCLUDE (processed_timestamp) FROM silver_sales"

GOLD_FROM_LEGACY_SILVER = f"""
SELECT model_name, sum(price)::DOUBLE AS total_revenue, count(*) AS cars_sold
FROM silver_legacy WHERE {AGGREGATABLE} GROUP BY 1"""

_MODEL_TOTALS = """(
    SELECT model_name,
           CASE WHEN isfinite(sum(total_revenue)) THEN sum(total_revenue) END AS revenue,
           sum(cars_sold)::BIGINT AS cars
    FROM {table} GROUP BY 1)"""

_DRIFT_STATUS = """CASE
    WHEN {copy}.cars IS NULL AND {source}.cars IS NULL THEN 'absent'
    WHEN {copy}.cars IS NULL THEN 'missing'
    WHEN {source}.cars IS NULL THEN 'extra'
    WHEN {copy}.cars = {source}.cars AND (
        coalesce({copy}.revenue, {source}.revenue) IS NULL OR abs({copy}.revenue - {source}.revenue)
        <= greatest(0.01, abs({copy}.revenue) / 1e9, abs({source}.revenue) / 1e9)) THEN 'same'
    ELSE 'different' END"""

SERVING_DRIFT = f"""
WITH {SILVER_CTES}
SELECT model_name, r.revenue AS rebuilt_revenue, r.cars AS rebuilt_cars, g.revenue AS gold_revenue,
       g.cars AS gold_cars, s.revenue AS serving_revenue, s.cars AS serving_cars,
       {_DRIFT_STATUS.format(copy="g", source="r")} AS gold_state,
       {_DRIFT_STATUS.format(copy="s", source="g")} AS serving_state
FROM {_MODEL_TOTALS.format(table="gold")} r
FULL JOIN {_MODEL_TOTALS.format(table="gold_models")} g USING (model_name)
FULL JOIN {_MODEL_TOTALS.format(table="serving_models")} s USING (model_name)"""
