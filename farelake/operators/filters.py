"""Row filters with explicit null semantics."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is null."""
    return df.dropna(subset=list(columns))


def filter_nonzero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where a listed column equals 0; nulls and negatives stay."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.col(c).eqNullSafe(F.lit(0))
    return df.filter(cond)


def on_date(ts: Column, day) -> Column:
    """Predicate: a timestamp falls on a calendar day."""
    return F.to_date(ts) == _date(day)


def in_date_range(date_or_ts: Column, start, end) -> Column:
    """Predicate: a date (or the date of a timestamp) lies in [start, end]."""
    return F.to_date(date_or_ts).between(_date(start), _date(end))
