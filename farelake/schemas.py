"""Column names, rename maps and fixed schemas of the trip tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Green trip file columns, in file order.
GREEN_FILE_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

# Declared types of the green trip files: ids and codes are whole numbers,
# amounts and counts are doubles, the two datetimes are zone-less timestamps.
GREEN_INTEGER_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID",
                         "payment_type", "trip_type"]
GREEN_TIMESTAMP_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
GREEN_TEXT_COLUMNS = ["store_and_fwd_flag"]
GREEN_DOUBLE_COLUMNS = [c for c in GREEN_FILE_COLUMNS
                        if c not in GREEN_INTEGER_COLUMNS + GREEN_TIMESTAMP_COLUMNS
                        + GREEN_TEXT_COLUMNS]


def _field(name: str) -> T.StructField:
    if name in GREEN_INTEGER_COLUMNS:
        return T.StructField(name, T.LongType())
    if name in GREEN_TIMESTAMP_COLUMNS:
        return T.StructField(name, T.TimestampNTZType())
    if name in GREEN_TEXT_COLUMNS:
        return T.StructField(name, T.StringType())
    return T.StructField(name, T.DoubleType())


GREEN_FILE_SCHEMA = T.StructType([_field(c) for c in GREEN_FILE_COLUMNS])

# The fixed seven-column schema of for-hire trip files, in this order.
FHV_SCHEMA = T.StructType([
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropOff_datetime", T.TimestampNTZType()),
    T.StructField("PUlocationID", T.LongType()),
    T.StructField("DOlocationID", T.LongType()),
    T.StructField("SR_Flag", T.DoubleType()),
    T.StructField("Affiliated_base_number", T.StringType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("locationid", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Warehouse source names to trip file names, for yellow trips (seven columns).
SOURCE_TO_FILE_NAMES = {
    "vendor_id": "VendorID",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "rate_code": "RatecodeID",
    "imp_surcharge": "improvement_surcharge",
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
}
FILE_TO_SOURCE_NAMES = {v: k for k, v in SOURCE_TO_FILE_NAMES.items()}

# Green trip file names to the source names that staging reads.
GREEN_FILE_TO_SOURCE_NAMES = {
    "VendorID": "vendor_id",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# Snake-case names that the green cleaning step gives four id columns.
CLEAN_GREEN_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

# Money columns of a staged trip, stored as exact decimals.
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount"]

# Output columns of green and yellow staging, in order.
STAGED_TRIP_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
    "payment_type_description",
]

STAGED_FHV_COLUMNS = [
    "tripid", "dispatching_base_num", "pulocationid", "dolocationid",
    "affiliated_base_number", "sr_flag", "pickup_datetime", "dropoff_datetime",
    "pickup_year",
]

FACT_TRIP_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
    "payment_type_description",
]

FACT_FHV_COLUMNS = [
    "tripid", "dispatching_base_num", "affiliated_base_number", "pickup_datetime",
    "dropoff_datetime", "sr_flag", "pickup_borough", "pickup_zone",
    "dropoff_borough", "dropoff_zone", "pickup_year",
]

# Exact decimal type for money and distance.
NUMERIC = T.DecimalType(38, 9)
