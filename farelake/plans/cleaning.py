"""Cleaning of raw trip files before they reach the lake or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import epoch_nanos_to_timestamp
from farelake.operators.filters import drop_nulls, filter_nonzero
from farelake.operators.projection import rename_columns
from farelake.schemas import CLEAN_GREEN_RENAMES

EPOCH_TIMESTAMP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
STRAY_INDEX_COLUMN = "__index_level_0__"


def clean_green_trips(green_files: DataFrame) -> DataFrame:
    """Drop null vendors and zero distance or passengers; rename four ids.

    Null and negative passenger counts or distances stay.  Adds
    ``lpep_pickup_date``, the calendar date of the pickup.
    """
    df = drop_nulls(green_files, ["VendorID"])
    df = filter_nonzero(df, ["passenger_count", "trip_distance"])
    df = rename_columns(df, CLEAN_GREEN_RENAMES)
    return df.withColumn("lpep_pickup_date", F.to_date("lpep_pickup_datetime"))


def repair_epoch_trips(epoch_trips: DataFrame) -> DataFrame:
    """Drop the stray index column and rebuild both nanosecond timestamps.

    The other columns keep their order; the two timestamps move to the end,
    rounded to the millisecond.
    """
    keep = [c for c in epoch_trips.columns
            if c not in EPOCH_TIMESTAMP_COLUMNS and c != STRAY_INDEX_COLUMN]
    return epoch_trips.select(
        *keep, *[epoch_nanos_to_timestamp(F.col(c)).alias(c) for c in EPOCH_TIMESTAMP_COLUMNS])
