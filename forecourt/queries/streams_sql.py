"""DuckDB SQL for the final results of :mod:`forecourt.queries.streams`."""

from forecourt.queries.feed_sql import MODEL_METRICS_FROM_FEED
from forecourt.queries.shared_sql import (
    FEED_CTES,
    LANDED_CTE,
    REJECTION_COUNTS,
    SILVER_CTES,
    to_utc,
)

STREAM_LAND_BRONZE = f"WITH {LANDED_CTE} SELECT * FROM landed"

STREAM_GOLD_METRICS = MODEL_METRICS_FROM_FEED

STREAM_DAILY_REVENUE = f"WITH {SILVER_CTES} SELECT * FROM daily"

STREAM_CLEANING_MONITOR = f"""
WITH {FEED_CTES}
SELECT date_trunc('hour', {to_utc("landed_at")}) AS hour_start, {REJECTION_COUNTS},
       count(*) FILTER (reason IS NULL) AS valid_count,
       10 * removed_by_price > input_count AS price_alert
FROM judged GROUP BY 1"""

STREAM_REPEAT_SALE_ALERTS = f"""
WITH {FEED_CTES},
held AS (
    SELECT vin_number, count(*) AS stored_rows, min(sale_id) AS stored_sale_id
    FROM silver_sales GROUP BY 1)
SELECT DISTINCT vin_number, sale_id, stored_rows, stored_sale_id
FROM valid JOIN held USING (vin_number) ANTI JOIN silver_sales USING (vin_number, sale_id)"""

STREAM_DEDUP_WITH_EXPIRY = f"""
WITH {FEED_CTES},
landings AS (
    SELECT vin_number, {to_utc("landed_at")} AS landed, count(*) AS n FROM valid GROUP BY 1, 2),
gaps AS (
    SELECT *, landed > lag(landed) OVER (PARTITION BY vin_number ORDER BY landed)
                  + INTERVAL 720 HOURS AS after_gap
    FROM landings),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY vin_number ORDER BY landed) AS episode
    FROM gaps)
SELECT vin_number, min(landed) AS first_landed_at, max(landed) AS last_landed_at,
       sum(n)::BIGINT AS record_count
FROM numbered GROUP BY vin_number, episode"""
