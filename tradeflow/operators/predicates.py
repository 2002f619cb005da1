"""Quantified and null-aware predicates expressed as joins.

``x NOT IN (subquery)`` / ``x <> ALL (subquery)`` is false for every row as soon as the
subquery yields a NULL, and true for every row when it is empty.  ``x <= ALL (subquery)``
is true on an empty set and never true when the set holds a NULL.  Both are planned as an
anti join on the non-NULL keys plus scalar subqueries over a one-row summary of the
subquery, which keeps the plan a hash join instead of a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, column: str, subquery: DataFrame, sub_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is ``NOT IN`` ``subquery.sub_column``."""
    values = subquery.select(F.col(sub_column).alias("_v"))
    has_null = values.agg(F.coalesce(F.max(F.col("_v").isNull().cast("int")), F.lit(0))).scalar()
    count = values.agg(F.count(F.lit(1))).scalar()
    kept = df.where(F.col(column).isNotNull() | (count == 0)).join(
        values.where(F.col("_v").isNotNull()).distinct(),
        F.col(column) == F.col("_v"), "left_anti")
    return kept.where(has_null == 0)


def less_equal_all(df: DataFrame, column: str, subquery: DataFrame, sub_column: str) -> DataFrame:
    """Rows of ``df`` with ``column <= ALL (subquery.sub_column)``."""
    low = subquery.agg(F.min(sub_column)).scalar()
    rows = subquery.agg(F.count(F.lit(1))).scalar()
    non_null = subquery.agg(F.count(sub_column)).scalar()
    return df.where((rows == 0) | ((rows == non_null) & (F.col(column) <= low)))


def equals_minimum(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals the column's minimum (ties all kept)."""
    return df.where(F.col(column) == df.agg(F.min(column)).scalar())
