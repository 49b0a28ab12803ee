"""Timestamp and date expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The epoch as zone-less text: casting text to timestamp_ntz never consults a
# time zone, unlike a Python datetime literal.
_EPOCH = "1970-01-01 00:00:00"
_MICROS_PER_MINUTE = 60_000_000


def to_date(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def duration_minutes(start: Column, end: Column) -> Column:
    """Signed, fractional minutes from ``start`` to ``end`` as an exact decimal."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast(T.DecimalType(20, 0)) / F.lit(_MICROS_PER_MINUTE).cast(T.DecimalType(8, 0))


def epoch_nanos_to_timestamp(nanos: Column) -> Column:
    """Epoch nanoseconds to a zone-less timestamp, rounded to the millisecond.

    Halves round away from zero, so 1611187199999600000 gives
    2021-01-21 00:00:00.  Arithmetic is exact and ignores the session zone.
    """
    millis = F.round(nanos.cast(T.DecimalType(20, 0)) / F.lit(1_000_000), 0).cast("long")
    return F.timestamp_add("MILLISECOND", millis, F.lit(_EPOCH).cast(T.TimestampNTZType()))


def trunc_month(ts: Column) -> Column:
    """Midnight of the first day of the month, as a zone-less timestamp."""
    return F.trunc(F.to_date(ts), "month").cast(T.TimestampNTZType())


def extract_year(ts: Column) -> Column:
    """Calendar year as a 64-bit integer."""
    return F.year(ts).cast("long")
