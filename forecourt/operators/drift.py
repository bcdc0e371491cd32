"""Drift detection: reconcile stored Gold against Silver, and the serving table against Gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, greatest, lit, when

from forecourt.functions.measures import is_finite
from forecourt.operators.metrics import compute_model_metrics
from forecourt.schemas import GOLD

SAME = "same"
ABSENT = "absent"

# Floating-point sums depend on summation order, so allow one cent or this relative difference.
REVENUE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-9


def detect_serving_drift(
    silver: DataFrame, gold: DataFrame, serving: DataFrame
) -> DataFrame:
    """Compare rebuilt, Gold and serving revenue and car counts, reporting drift status per model.

    Rows are summed per model within each table, so a duplicate row shows up as a mismatch.
    """
    sides = {"rebuilt": compute_model_metrics(silver), "gold": gold, "serving": serving}
    tagged_dfs = (
        df.select(*GOLD.names, lit(side).alias("side")) for side, df in sides.items()
    )
    agg_exprs = []
    for side in sides:
        revenue, cars = (
            F.sum(when(col("side") == side, col(column)))
            for column in ("total_revenue", "cars_sold")
        )
        agg_exprs += [when(is_finite(revenue), revenue).alias(f"{side}_revenue")]
        agg_exprs += [cars.alias(f"{side}_cars")]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("model_name")
        .agg(*agg_exprs, collect_set("side").alias("sides"))
        .withColumn("gold_state", _drift_status("gold", "rebuilt"))
        .withColumn("serving_state", _drift_status("serving", "gold"))
        .drop("sides")
    )


def _drift_status(target: str, source: str) -> Column:
    in_target, in_source = (array_contains("sides", side) for side in (target, source))
    actual = col(f"{target}_revenue")
    expected = col(f"{source}_revenue")
    scale = greatest(F.abs(actual), F.abs(expected))
    is_close = F.abs(actual - expected) <= greatest(
        lit(REVENUE_TOLERANCE), RELATIVE_TOLERANCE * scale
    )
    counts_match = col(f"{target}_cars").eqNullSafe(col(f"{source}_cars"))
    return (
        when(~in_target & ~in_source, ABSENT)
        .when(~in_target, "missing")
        .when(~in_source, "extra")
        .when(counts_match & (is_close | actual.eqNullSafe(expected)), SAME)
        .otherwise("different")
    )
