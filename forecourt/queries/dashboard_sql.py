"""DuckDB reference SQL for :mod:`forecourt.queries.dashboard`."""

from forecourt.queries.shared_sql import (
    ELECTRIC_SHARE,
    REVENUE_AND_CARS,
    SALE_TIME,
    SILVER_CTES,
    strip_whitespace,
)

_FALLBACK = f"""
    SELECT model_name, {REVENUE_AND_CARS} FROM container
    WHERE sale_id IS NOT NULL AND NOT isnan(price) AND {strip_whitespace("model_name")} <> '' GROUP BY 1"""

_GOLD_KPIS = """
    coalesce(sum(total_revenue) FILTER (NOT isnan(total_revenue)), 0) AS total_revenue,
    coalesce(sum(cars_sold), 0)::BIGINT AS cars_sold, count(*) AS models_count"""

GOLD_FALLBACK = f"WITH {SILVER_CTES} {_FALLBACK}"

DASHBOARD_REPORT = f"""
WITH {SILVER_CTES},
shown AS (FROM gold UNION ALL FROM ({_FALLBACK}) WHERE NOT EXISTS (FROM gold)),
headline AS (SELECT {_GOLD_KPIS} FROM shown)
SELECT * FROM (
    SELECT 'kpi' AS section, 'total_revenue' AS label, total_revenue AS figure FROM headline
    UNION ALL SELECT 'kpi', 'cars_sold', cars_sold FROM headline
    UNION ALL SELECT 'kpi', 'models_count', models_count FROM headline
    UNION ALL SELECT 'kpi', 'electric_share', {ELECTRIC_SHARE} FROM container
    UNION ALL SELECT 'revenue_by_model', model_name, total_revenue FROM shown
    UNION ALL SELECT 'cars_by_model', model_name, cars_sold FROM shown
    UNION ALL SELECT 'daily_revenue', ({SALE_TIME})::DATE::VARCHAR AS written, sum(price)
              FROM container WHERE written IS NOT NULL AND NOT isnan(price) GROUP BY 2
    UNION ALL SELECT 'sales_by_country', country, count(*)
              FROM container WHERE country IS NOT NULL AND sale_id IS NOT NULL GROUP BY 2)
WHERE EXISTS (FROM container)"""

# Normalize '-nan': DuckDB prints a NaN's sign bit, which has no meaning.
DASHBOARD_KPIS = f"""
WITH {SILVER_CTES},
headline AS (
    SELECT {_GOLD_KPIS}, (SELECT {ELECTRIC_SHARE} FROM silver_sales) AS electric_share FROM gold)
SELECT *, replace(format('EUR {{:,.0f}}', total_revenue), '-nan', 'nan') AS revenue_label,
       format('{{:,}}', cars_sold) AS cars_label, models_count::VARCHAR AS models_label,
       format('{{:.1f}}%', electric_share) AS share_label
FROM headline"""

MODEL_RANKINGS = f"""
WITH {SILVER_CTES}
SELECT *, rank() OVER (ORDER BY isnan(total_revenue), total_revenue DESC) AS revenue_rank,
       rank() OVER (ORDER BY cars_sold DESC) AS units_rank
FROM gold"""

MODELS_BY_REVENUE = f"WITH {SILVER_CTES} SELECT model_name, total_revenue FROM gold"

MODELS_BY_UNITS = f"WITH {SILVER_CTES} SELECT model_name, cars_sold FROM gold"

GOLD_PREVIEW = f"WITH {SILVER_CTES} SELECT * FROM gold ORDER BY cars_sold DESC, model_name LIMIT 20"

DAILY_REVENUE = f"WITH {SILVER_CTES} SELECT sale_date, daily_revenue FROM daily"

SALES_BY_COUNTRY = """
SELECT country, count(*) AS sales, rank() OVER (ORDER BY count(*) DESC) AS sales_rank
FROM silver_sales WHERE country IS NOT NULL AND sale_id IS NOT NULL GROUP BY 1"""
