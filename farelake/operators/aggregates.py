"""Counting helpers (exact and approximate)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the HyperLogLog++ sketches; at 1% the
# estimate stays well inside a 5% error bound.
APPROX_RSD = 0.01


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: exact count of distinct non-null values."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def approx_distinct(col: Column, rsd: float = APPROX_RSD) -> Column:
    """HyperLogLog++ estimate of distinct non-null values (mergeable, map-side)."""
    return F.approx_count_distinct(col, rsd)


def distinct_values(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Distinct values of an expression; null is one value."""
    return df.select(expr.alias(name)).distinct()


def count_matching(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with, per name, the number of rows meeting its predicate."""
    return df.agg(*[F.count_if(p).alias(n) for n, p in predicates.items()])
