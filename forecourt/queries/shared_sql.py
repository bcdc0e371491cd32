"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The rules are deliberately reimplemented rather than imported, so a bug in either implementation
causes a test mismatch. Timezone-aware timestamps are returned as naive UTC timestamps.
"""

_WHITESPACE = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def non_blank(*columns: str) -> str:
    return " AND ".join(
        f"coalesce(trim({column}, ' ') <> '', false)" for column in columns
    )


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


PRICE = rf"""CASE WHEN regexp_full_match(
        lower({strip_whitespace("price")}), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|infinity)|nan')
    THEN try_cast({strip_whitespace("price")} AS DOUBLE) END"""

ELECTRIC_FLAG = f"""CASE
    WHEN lower({strip_whitespace("is_electric")}) IN ('true', 't', 'yes', 'y', '1') THEN true
    WHEN lower({strip_whitespace("is_electric")}) IN ('false', 'f', 'no', 'n', '0') THEN false END"""

SALE_TIME = rf"""CASE WHEN {strip_whitespace("sale_timestamp")} NOT LIKE '0000%' AND regexp_full_match(
        {strip_whitespace("sale_timestamp")},
        '\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_cast(
        regexp_replace({strip_whitespace("sale_timestamp")}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"""

AGGREGATABLE = (
    f"(price IS NOT NULL AND sale_id IS NOT NULL AND {non_blank('model_name')})"
)

FEED_CTES = f"""
typed AS (
    SELECT * REPLACE ({PRICE} AS price, {ELECTRIC_FLAG} AS is_electric),
           price AS price_text, is_electric AS flag_text, {SALE_TIME} AS sale_time,
           {to_utc("landed_at")}::DATE AS landed_date
    FROM bronze_records),
judged AS (
    SELECT *, CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt'
                   WHEN price IS NULL OR price <= 0 THEN 'price'
                   WHEN NOT ({non_blank("sale_id", "vin_number", "model_name")}) THEN 'required_fields'
              END AS reason
    FROM typed),
valid AS (SELECT * FROM judged WHERE reason IS NULL),
earliest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY vin_number
        ORDER BY sale_time, sale_id, model_name, price, currency, country, sale_timestamp,
                 is_electric) = 1),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY vin_number ORDER BY landed_at DESC, sale_id, model_name, price) = 1)"""

REJECTION_COUNTS = """
    count(*) FILTER (reason = 'corrupt') AS corrupt_count,
    count(*) FILTER (corrupt_record IS NULL) AS input_count,
    count(*) FILTER (reason = 'price') AS removed_by_price,
    count(*) FILTER (reason = 'required_fields') AS removed_by_required_fields"""

REVENUE_AND_CARS = "sum(price) AS total_revenue, count(*) AS cars_sold"

ELECTRIC_SHARE = (
    "coalesce(100.0::DOUBLE * sum(is_electric::INT) / count(is_electric), 0)"
)

SILVER_CTES = f"""
dated AS (SELECT *, ({SALE_TIME})::DATE AS sale_date FROM silver_sales),
summable AS (SELECT * FROM dated WHERE {AGGREGATABLE} AND NOT isnan(price)),
gold AS (SELECT model_name, {REVENUE_AND_CARS} FROM silver_sales WHERE {AGGREGATABLE} GROUP BY 1),
daily AS (
    SELECT sale_date, sum(price) AS daily_revenue, count(*) AS row_count
    FROM dated WHERE sale_date IS NOT NULL AND NOT isnan(price) GROUP BY 1),
container AS (
    SELECT *, 'silver_sales' AS origin FROM silver_sales
    UNION ALL BY NAME
    SELECT *, 'silver_legacy' AS origin FROM silver_legacy)"""

UPLOADABLE = "(ends_with(file_name, '.json') AND NOT contains(file_name, '/'))"

LANDED_CTE = f"""
landed AS (
    SELECT * FROM (
        SELECT file_name, payload, upload_run FROM staged_files WHERE {UPLOADABLE}
        UNION ALL
        SELECT file_name, payload, NULL FROM bronze_files)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY upload_run DESC NULLS LAST) = 1)"""
