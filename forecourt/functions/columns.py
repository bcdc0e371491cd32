"""Column reference helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may come from data and have dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression to block predicate pushdown, so downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the expression, so text would be parsed
    once for the filter and again for the output. It cannot push the filter below a generator.
    """
    return explode(array(expr))
