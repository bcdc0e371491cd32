"""Daily and monthly sales time series.

Sales are aggregated per period first. Years have four digits, so downstream windows and broadcasts
handle at most 3.7 million days or 120,000 months, regardless of sales volume.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from forecourt.functions.measures import (
    clamp,
    flag_counts,
    is_finite,
    percentage,
    revenue_and_cars,
    sum_if,
)
from forecourt.functions.rules import has_amount
from forecourt.operators.cleaning import filter_aggregatable, with_sale_date
from forecourt.operators.metrics import compute_daily_series
from forecourt.workspace import checkpoint, checkpoint_and_measure

DAYS_PER_WEEK = 7

# The forecast estimates its level from recent weeks and weekly seasonality from a full year.
RECENT_WEEKS = 8
PROFILE_WEEKS = 52


def _with_sale_month(sales: DataFrame) -> DataFrame:
    """Drop undated sales and add ``sale_month``, the first day of the sale's month."""
    dated_sales = with_sale_date(sales).filter(isnotnull("sale_time"))
    return dated_sales.withColumn("sale_month", trunc("sale_date", "month"))


def compute_daily_revenue_trend(silver: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with a 7-day moving average and a running total."""
    date_window = Window.orderBy("sale_date")
    gap_end_date = coalesce(
        date_sub(lead("sale_date").over(date_window), 1), "sale_date"
    )
    gap_filled = (
        compute_daily_series(silver)
        .withColumn("quiet_days", datediff(gap_end_date, "sale_date"))
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .select(
            date_add("sale_date", "offset").alias("sale_date"),
            when(col("offset") == 0, col("daily_revenue"))
            .otherwise(0.0)
            .alias("revenue"),
        )
    )
    rolling_window = date_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return gap_filled.select(
        "sale_date",
        col("revenue").alias("daily_revenue"),
        avg("revenue").over(rolling_window).alias("average_7_days"),
        F.sum("revenue").over(cumulative_window).alias("running_revenue"),
    )


def compute_monthly_model_metrics(silver: DataFrame) -> DataFrame:
    """Compute monthly Gold metrics with each model's unit share and previous-month revenue."""
    monthly = checkpoint(
        _with_sale_month(filter_aggregatable(silver).filter(has_amount()))
        .groupBy("model_name", "sale_month")
        .agg(*revenue_and_cars())
    )
    month_totals = monthly.groupBy("sale_month").agg(
        F.sum("cars_sold").alias("all_cars")
    )
    model_window = Window.partitionBy("model_name").orderBy("sale_month")
    is_consecutive = lag("sale_month").over(model_window) == add_months(
        "sale_month", -1
    )
    return monthly.join(broadcast(month_totals), "sale_month").select(
        *monthly.columns,
        percentage(col("cars_sold"), col("all_cars")).alias("units_share"),
        when(is_consecutive, lag("total_revenue").over(model_window)).alias(
            "previous_revenue"
        ),
    )


def compute_electric_share_trend(silver: DataFrame) -> DataFrame:
    """Compute the electric share and its underlying counts per country and month."""
    return (
        _with_sale_month(silver.filter(isnotnull("country")))
        .groupBy("country", "sale_month")
        .agg(count("*").alias("row_count"), *flag_counts())
        .withColumn(
            "electric_share", percentage(col("electric_rows"), col("flagged_rows"))
        )
    )


def forecast_daily_revenue(silver: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast revenue for ``horizon`` days after the last sale, with a backtest of equal length.

    The backtest holds out the last ``horizon`` days of the series and returns its predictions
    alongside the actual revenue.
    """
    series, stats = checkpoint_and_measure(
        compute_daily_series(silver.filter(is_finite("price"))).select(
            unix_date("sale_date").alias("day"), "daily_revenue"
        ),
        first_day=coalesce(F.min("day"), lit(0)),
        last_day=coalesce(F.max("day"), lit(0)),
        has_sales=count("*") > 0,
    )
    last_day = stats["last_day"]
    days = horizon if stats["has_sales"] else 0
    day = col("id").cast("int")
    calendar = silver.sparkSession.range(
        last_day - days + 1, last_day + days + 1, 1, 1
    ).select(
        day.alias("day"),
        pmod(day, DAYS_PER_WEEK).alias("weekday"),
        when(day <= last_day, "backtest").otherwise("forecast").alias("kind"),
    )
    cutoff_days = {"backtest": last_day - days, "forecast": last_day}
    predictions = _predict_by_weekday(series, stats["first_day"], cutoff_days)
    return (
        calendar.join(predictions, ["kind", "weekday"], "left")
        .join(series.filter(col("day") > last_day - days), "day", "left")
        .fillna(0.0, ["daily_revenue", "predicted_revenue"])
        .select(
            date_from_unix_date("day").alias("sale_date"),
            "kind",
            when(col("kind") == "backtest", col("daily_revenue")).alias(
                "actual_revenue"
            ),
            "predicted_revenue",
        )
    )


def _predict_by_weekday(
    series: DataFrame, first_day: int, cutoff_days: dict[str, int]
) -> DataFrame:
    """Predict revenue per kind and weekday by averaging two estimates from data up to the cutoff.

    The recent weekday mean is responsive but noisy. Recent weekly revenue, weighted by the year's
    weekday profile, is stable but slow to adapt to a new pattern.
    """
    origins = map_from_arrays(lit([*cutoff_days]), lit([*cutoff_days.values()]))
    weeks_ago = floor((col("origin") - col("day")) / DAYS_PER_WEEK)
    # Exclude a partial first week, which would bias the profile towards its weekdays.
    in_full_week = col("origin") - (weeks_ago + 1) * DAYS_PER_WEEK + 1 >= first_day
    weekday_stats = (
        series.select("*", explode(origins).alias("kind", "origin"))
        .filter(weeks_ago.between(0, PROFILE_WEEKS - 1))
        .groupBy("kind", pmod("day", DAYS_PER_WEEK).alias("weekday"))
        .agg(
            (sum_if(weeks_ago < RECENT_WEEKS, "daily_revenue") / RECENT_WEEKS).alias(
                "recent"
            ),
            sum_if(in_full_week & (col("daily_revenue") > 0), "daily_revenue").alias(
                "weight"
            ),
        )
    )
    window = Window.partitionBy("kind")
    seasonal = F.sum("recent").over(window) * try_divide(
        "weight", F.sum("weight").over(window)
    )
    blended = (col("recent") + coalesce(seasonal, "recent")) / 2
    predicted = clamp(blended, 0, sys.float_info.max)
    return weekday_stats.select("kind", "weekday", predicted.alias("predicted_revenue"))
