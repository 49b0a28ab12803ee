"""Sorting, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview_limit(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows (fewer if the input is smaller)."""
    return df.limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by a total order (a TakeOrderedAndProject plan)."""
    return df.orderBy(*order).limit(k)


def test_run_limit(df: DataFrame, enabled: bool, key: str = "tripid", n: int = 100) -> DataFrame:
    """In test-run mode keep the ``n`` rows with the smallest ``key``."""
    if not enabled:
        return df
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
