"""Percent-of-total calculations for grouped tables that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import percent


def grand_total(groups: DataFrame, column: str) -> Column:
    """Return the column's sum as a scalar subquery, which reuses the aggregation's shuffle."""
    return groups.agg(F.sum(column)).scalar()


def with_share(groups: DataFrame, column: str) -> DataFrame:
    """Add ``share_pct``, each group's percentage of the column's sum."""
    return groups.withColumn(
        "share_pct", percent(F.col(column), grand_total(groups, column))
    )
