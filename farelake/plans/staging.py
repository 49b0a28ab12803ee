"""Staging models: typed, deduplicated trips with a surrogate trip id.

Green and yellow trips share one staging rule; they differ only in how the
raw columns are named and in two constants yellow lacks.  For-hire trips
have their own, smaller rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import (
    cast_numeric,
    extract_year,
    parse_timestamp,
    payment_type_description,
    safe_cast_integer,
    surrogate_key,
)
from farelake.operators.dedup import dedup_by_key
from farelake.operators.ordering import test_run_limit
from farelake.operators.projection import rename_columns
from farelake.schemas import (
    GREEN_FILE_TO_SOURCE_NAMES,
    MONEY_COLUMNS,
    NUMERIC,
    STAGED_FHV_COLUMNS,
    STAGED_TRIP_COLUMNS,
)


def _int(types: dict, name: str) -> Column:
    return safe_cast_integer(F.col(name), types[name])


# Raw columns that identify a trip, kept beside the typed ones until repeats are gone.
TAXI_KEY = ("_key_vendor", "_key_pickup")
FHV_KEY = ("_key_base", "_key_pickup")


def typed_taxi_trips(raw: DataFrame, *, fixed_trip_type: int | None = None,
                     fixed_ehail_fee: float | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Every green or yellow row with a vendor, typed, with its raw key and the
    columns named in ``carry``; repeats are still there."""
    src = raw.filter(F.col("vendor_id").isNotNull())
    types = {f.name: f.dataType for f in raw.schema.fields}
    payment = F.coalesce(_int(types, "payment_type"), F.lit(0).cast("long"))
    money = {}
    for c in MONEY_COLUMNS:
        if c == "ehail_fee" and fixed_ehail_fee is not None:
            money[c] = F.lit(fixed_ehail_fee).cast(NUMERIC)
        else:
            money[c] = cast_numeric(F.col(c))
    trip_type = (F.lit(fixed_trip_type).cast("long") if fixed_trip_type is not None
                 else _int(types, "trip_type"))
    return src.select(
        *carry,
        F.col("vendor_id").alias("_key_vendor"),
        F.col("pickup_datetime").alias("_key_pickup"),
        surrogate_key(F.col("vendor_id"), parse_timestamp(F.col("pickup_datetime"))).alias("tripid"),
        _int(types, "vendor_id").alias("vendorid"),
        _int(types, "rate_code").alias("ratecodeid"),
        _int(types, "pickup_location_id").alias("pickup_locationid"),
        _int(types, "dropoff_location_id").alias("dropoff_locationid"),
        parse_timestamp(F.col("pickup_datetime")).alias("pickup_datetime"),
        parse_timestamp(F.col("dropoff_datetime")).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        _int(types, "passenger_count").alias("passenger_count"),
        cast_numeric(F.col("trip_distance")).alias("trip_distance"),
        trip_type.alias("trip_type"),
        *[money[c].alias(c) for c in MONEY_COLUMNS],
        payment.alias("payment_type"),
        payment_type_description(payment).alias("payment_type_description"),
    )


def stage_taxi_trips(raw: DataFrame, *, fixed_trip_type: int | None = None,
                     fixed_ehail_fee: float | None = None,
                     is_test_run: bool = False) -> DataFrame:
    """Stage green or yellow trips given under warehouse source names.

    Rows without a vendor are dropped.  Rows sharing the raw
    (vendor_id, pickup_datetime) collapse to the one least by the output
    columns (ascending, nulls last).  ``tripid`` hashes the vendor text and
    the pickup time.  Ids and codes become integers (null when unreadable),
    money and distance exact decimals, and a missing payment type 0.
    """
    typed = typed_taxi_trips(raw, fixed_trip_type=fixed_trip_type, fixed_ehail_fee=fixed_ehail_fee)
    deduped = dedup_by_key(typed, TAXI_KEY, STAGED_TRIP_COLUMNS)
    return test_run_limit(deduped.select(*STAGED_TRIP_COLUMNS), is_test_run)


def green_source_names(green_files: DataFrame) -> DataFrame:
    """Green trips under file names, renamed to warehouse source names."""
    return rename_columns(green_files, GREEN_FILE_TO_SOURCE_NAMES)


def stg_green_tripdata(green_files: DataFrame, is_test_run: bool = False) -> DataFrame:
    """Staged green trips from the monthly green files (file names)."""
    return stage_taxi_trips(green_source_names(green_files), is_test_run=is_test_run)


# What staging gives yellow trips for the two columns they lack.
YELLOW_CONSTANTS = {"fixed_trip_type": 1, "fixed_ehail_fee": 0}


def yellow_source_names(yellow: DataFrame) -> DataFrame:
    """Yellow trips with the surcharge named as in the green files."""
    return yellow.withColumnRenamed("imp_surcharge", "improvement_surcharge")


def stg_yellow_tripdata(yellow_source: DataFrame, is_test_run: bool = False) -> DataFrame:
    """Staged yellow trips from the warehouse source table (source names).

    Yellow has no trip type or e-hail fee: they are fixed at 1 and 0.
    """
    return stage_taxi_trips(yellow_source_names(yellow_source), **YELLOW_CONSTANTS,
                            is_test_run=is_test_run)


def typed_fhv_trips(fhv: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every for-hire row with a dispatching base, typed, with its raw key and the
    columns named in ``carry``; repeats are still there."""
    src = fhv.filter(F.col("dispatching_base_num").isNotNull())
    types = {f.name: f.dataType for f in fhv.schema.fields}
    pickup = parse_timestamp(F.col("pickup_datetime"))
    return src.select(
        *carry,
        F.col("dispatching_base_num").alias("_key_base"),
        F.col("pickup_datetime").alias("_key_pickup"),
        surrogate_key(F.col("dispatching_base_num"), pickup).alias("tripid"),
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        _int(types, "PUlocationID").alias("pulocationid"),
        _int(types, "DOlocationID").alias("dolocationid"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_number"),
        F.col("SR_Flag").cast(T.DoubleType()).alias("sr_flag"),
        pickup.alias("pickup_datetime"),
        parse_timestamp(F.col("dropOff_datetime")).alias("dropoff_datetime"),
        extract_year(pickup).alias("pickup_year"),
    )


def stg_fhv_tripdata(fhv: DataFrame, is_test_run: bool = False) -> DataFrame:
    """Staged for-hire trips.

    Rows without a dispatching base are dropped; rows sharing the exact
    (base text, pickup time) collapse to the one least by the output
    columns.  ``pickup_year`` is added without filtering on it.
    """
    deduped = dedup_by_key(typed_fhv_trips(fhv), FHV_KEY, STAGED_FHV_COLUMNS)
    return test_run_limit(deduped.select(*STAGED_FHV_COLUMNS), is_test_run)
