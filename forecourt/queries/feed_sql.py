"""DuckDB reference SQL for the queries in :mod:`forecourt.queries.feed`."""

from forecourt.queries.shared_sql import (
    FEED_CTES,
    REJECTION_COUNTS,
    REVENUE_AND_CARS,
    non_blank,
    to_utc,
)
from forecourt.schemas import SALE_FIELDS

TYPED_SALES = f"""
WITH {FEED_CTES}
SELECT sale_id, vin_number, price, is_electric, sale_time, sale_time::DATE AS sale_date
FROM typed WHERE corrupt_record IS NULL"""

VALID_SALES = f"""
WITH {FEED_CTES}
SELECT {", ".join(SALE_FIELDS)}, source_file, {to_utc("landed_at")} AS landed_at FROM valid"""

REJECTED_SALES = f"""
WITH {FEED_CTES}
SELECT sale_id, vin_number, model_name, price_text AS price, source_file,
       {to_utc("landed_at")} AS landed_at, reason
FROM judged WHERE reason IS NOT NULL"""

CLEANING_AUDIT = f"""
WITH {FEED_CTES}
SELECT {REJECTION_COUNTS},
       (SELECT count(*) - count(DISTINCT vin_number) FROM valid) AS removed_as_duplicates,
       (SELECT count(DISTINCT vin_number) FROM valid) AS final_count
FROM judged"""

CLEANING_AUDIT_BY_DAY = f"""
WITH {FEED_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vin_number, reason ORDER BY landed_at) AS nth
    FROM judged)
SELECT landed_date, {REJECTION_COUNTS},
       count(*) FILTER (reason IS NULL AND nth > 1) AS removed_as_duplicates,
       count(*) FILTER (reason IS NULL AND nth = 1) AS new_vehicles
FROM numbered GROUP BY 1"""

MODEL_METRICS_FROM_FEED = f"""
WITH {FEED_CTES}
SELECT model_name, {REVENUE_AND_CARS} FROM earliest GROUP BY 1"""

DELIVERY_SCHEMA_GATE = """
SELECT source_file, count(*) AS record_count,
       count(sale_id) > 0 AS has_sale_id, count(vin_number) > 0 AS has_vin_number,
       count(model_name) > 0 AS has_model_name, count(price) > 0 AS has_price,
       CASE WHEN NOT (has_sale_id OR has_vin_number OR has_model_name OR has_price) THEN 'foreign'
            WHEN NOT (has_sale_id AND has_vin_number AND has_model_name) THEN 'missing_key'
            WHEN NOT has_price THEN 'missing_price'
            ELSE 'ok' END AS verdict
FROM bronze_records WHERE corrupt_record IS NULL GROUP BY 1"""

FIELD_PROFILE = "\nUNION ALL".join(f"""
    SELECT '{field}' AS field_name, count(*) - count({field}) AS null_count,
           count(*) FILTER (trim({field}, ' ') = '') AS blank_count,
           count(DISTINCT {field}) AS distinct_count, max(length({field}))::INT AS max_length,
           first({field} ORDER BY frequency DESC, {field}) AS top_value,
           coalesce(max(frequency), 0) AS top_count
    FROM (SELECT {field}, count({field}) OVER (PARTITION BY {field}) AS frequency
          FROM bronze_records WHERE corrupt_record IS NULL)""" for field in SALE_FIELDS)

LATE_ARRIVALS = f"""
WITH {FEED_CTES},
delays AS (
    SELECT landed_date, landed_date - sale_time::DATE AS delay
    FROM typed WHERE corrupt_record IS NULL)
SELECT landed_date, count(*) - count(delay) AS undated_records, count(delay) AS dated_records,
       count(*) FILTER (delay < 0) AS future_records, count(*) FILTER (delay > 30) AS late_records,
       list(delay ORDER BY delay)[(count(delay) + 1) // 2]::INT AS median_delay_days,
       max(delay)::INT AS max_delay_days
FROM delays GROUP BY 1"""

CONFLICTING_VEHICLE_SALES = f"""
WITH {FEED_CTES}
SELECT vin_number, count(*) AS valid_rows, count(DISTINCT (sale_id, model_name, price)) AS versions,
       count(DISTINCT sale_id) AS sale_ids, count(DISTINCT model_name) AS models,
       min(price) AS min_price, max(price) AS max_price
FROM valid GROUP BY 1 HAVING versions > 1"""

DEDUP_REVENUE_BOUNDS = f"""
WITH {FEED_CTES},
choices AS (
    SELECT vin_number, model_name, min(price) AS low, max(price) AS high,
           count(*) OVER (PARTITION BY vin_number) = 1 AS forced
    FROM valid WHERE isfinite(price) GROUP BY 1, 2)
SELECT model_name, count(*) FILTER (forced) AS min_cars, count(*) AS max_cars,
       coalesce(sum(low) FILTER (forced), 0) AS min_revenue, sum(high) AS max_revenue
FROM choices GROUP BY 1"""

REJECTED_SALE_FOLLOWUP = f"""
WITH {FEED_CTES},
ids AS (
    SELECT sale_id, count(reason) AS rejected_rows,
           min({to_utc("landed_at")}) FILTER (reason IS NOT NULL) AS first_rejected_at,
           min({to_utc("landed_at")}) FILTER (reason IS NULL) AS first_valid_at
    FROM judged WHERE {non_blank("sale_id")} GROUP BY 1 HAVING count(reason) > 0)
SELECT *, CASE WHEN first_valid_at > first_rejected_at THEN 'corrected'
               WHEN first_valid_at <= first_rejected_at THEN 'already_valid'
               WHEN sale_id IN (SELECT sale_id FROM silver_sales) THEN 'in_silver'
               ELSE 'open' END AS status
FROM ids"""

VEHICLE_SALE_HISTORY = f"""
WITH {FEED_CTES},
counted AS (
    SELECT vin_number, sale_id, model_name, price, {to_utc("landed_at")} AS landed FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY vin_number, landed_at ORDER BY sale_id, model_name, price) = 1),
starts AS (
    SELECT * FROM counted WINDOW w AS (PARTITION BY vin_number ORDER BY landed)
    QUALIFY sale_id IS DISTINCT FROM lag(sale_id) OVER w OR model_name <> lag(model_name) OVER w
            OR price <> lag(price) OVER w)
SELECT vin_number, row_number() OVER w AS version, sale_id, model_name, price,
       landed AS valid_from, lead(landed) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN 'first'
            WHEN sale_id = lag(sale_id) OVER w THEN 'corrected' ELSE 'resold' END AS change_kind
FROM starts WINDOW w AS (PARTITION BY vin_number ORDER BY landed)"""

ARCHIVE_SPENT_DELIVERIES = f"""
WITH {FEED_CTES},
ranked AS (
    SELECT source_file, reason, row_number() OVER (
        PARTITION BY reason, sale_id, vin_number, model_name, price_text, currency, country,
                     sale_timestamp, flag_text
        ORDER BY landed_at, source_file) AS place
    FROM judged),
deliveries AS (
    SELECT source_file, count(*) AS record_count, count(*) FILTER (reason IS NULL) AS valid_rows,
           count(*) FILTER (reason IS NULL AND place = 1) AS own_sales
    FROM ranked GROUP BY 1)
SELECT *, CASE WHEN own_sales > 0 THEN 'keep' WHEN valid_rows > 0 THEN 'only_repeats'
               ELSE 'nothing_valid' END AS verdict
FROM deliveries"""
