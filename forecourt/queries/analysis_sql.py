"""DuckDB reference SQL for :mod:`forecourt.queries.analysis`."""

from forecourt.queries.shared_sql import (
    AGGREGATABLE,
    ELECTRIC_SHARE,
    REVENUE_AND_CARS,
    SILVER_CTES,
)

REVENUE_BY_CURRENCY = f"""
SELECT model_name, coalesce(upper(trim(currency, ' ')), '') AS currency_code, {REVENUE_AND_CARS}
FROM silver_sales WHERE {AGGREGATABLE} GROUP BY 1, 2"""

MODEL_COUNTRY_TOTALS = f"""
WITH {SILVER_CTES}
SELECT ['model_country', 'model', 'country', 'total'][grouping(model_name, country) + 1] AS grain,
       model_name, country, coalesce(sum(price), 0) AS total_revenue, count(*) AS cars_sold,
       {ELECTRIC_SHARE} AS electric_share
FROM summable GROUP BY CUBE (model_name, country)"""

TOP_MODELS_PER_COUNTRY = f"""
WITH {SILVER_CTES}
SELECT country, model_name, count(*) AS cars_sold, sum(price) AS total_revenue,
       rank() OVER (PARTITION BY country ORDER BY count(*) DESC) AS units_rank
FROM summable WHERE country IS NOT NULL GROUP BY 1, 2 QUALIFY units_rank <= 3"""

DAILY_REVENUE_TREND = f"""
WITH {SILVER_CTES},
calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM daily),
gap_free AS (
    SELECT sale_date, coalesce(daily_revenue, 0) AS daily_revenue
    FROM calendar LEFT JOIN daily USING (sale_date))
SELECT *, avg(daily_revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS average_7_days,
       sum(daily_revenue) OVER (ORDER BY sale_date) AS running_revenue
FROM gap_free"""

MONTHLY_MODEL_METRICS = f"""
WITH {SILVER_CTES},
monthly AS (
    SELECT model_name, date_trunc('month', sale_date)::DATE AS sale_month, {REVENUE_AND_CARS}
    FROM summable WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT m.*, 100.0::DOUBLE * m.cars_sold / sum(m.cars_sold) OVER (PARTITION BY m.sale_month)
           AS units_share,
       p.total_revenue AS previous_revenue
FROM monthly m LEFT JOIN monthly p
    ON p.model_name = m.model_name AND p.sale_month + INTERVAL 1 MONTH = m.sale_month"""

ELECTRIC_SHARE_TREND = f"""
WITH {SILVER_CTES}
SELECT country, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count,
       count(is_electric) AS flagged_rows, count(*) FILTER (is_electric) AS electric_rows,
       {ELECTRIC_SHARE} AS electric_share
FROM dated WHERE country IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2"""
