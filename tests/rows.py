"""Small trip tables built in tests, with the columns of the real tables.

Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from farelake.schemas import GREEN_FILE_SCHEMA, ZONE_SCHEMA

YELLOW_DDL = (
    "vendor_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, rate_code string, "
    "store_and_fwd_flag string, payment_type string, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, imp_surcharge double, "
    "airport_fee double, total_amount double, pickup_location_id string, "
    "dropoff_location_id string, data_file_year bigint, data_file_month bigint")

T0 = dt.datetime(2022, 9, 18, 10, 0, 0)


def green_row(**kw):
    row = {
        "VendorID": 2, "lpep_pickup_datetime": T0,
        "lpep_dropoff_datetime": T0 + dt.timedelta(minutes=12), "store_and_fwd_flag": "N",
        "RatecodeID": 1, "PULocationID": 1, "DOLocationID": 2, "passenger_count": 1.0,
        "trip_distance": 2.5, "fare_amount": 10.0, "extra": 0.5, "mta_tax": 0.5,
        "tip_amount": 1.0, "tolls_amount": 0.0, "ehail_fee": None,
        "improvement_surcharge": 0.3, "total_amount": 12.3, "payment_type": 1,
        "trip_type": 1, "congestion_surcharge": 0.0,
    }
    row.update(kw)
    return tuple(row[f.name] for f in GREEN_FILE_SCHEMA.fields)


def green(spark, rows):
    return spark.createDataFrame(rows, GREEN_FILE_SCHEMA)


def yellow_row(**kw):
    row = {
        "vendor_id": "1", "pickup_datetime": T0,
        "dropoff_datetime": T0 + dt.timedelta(minutes=5), "passenger_count": 1.0,
        "trip_distance": 1.0, "rate_code": "1", "store_and_fwd_flag": "N",
        "payment_type": "1", "fare_amount": 5.0, "extra": 0.0, "mta_tax": 0.5,
        "tip_amount": 0.0, "tolls_amount": 0.0, "imp_surcharge": 0.3, "airport_fee": 0.0,
        "total_amount": 5.8, "pickup_location_id": "1", "dropoff_location_id": "2",
        "data_file_year": 2022, "data_file_month": 9,
    }
    row.update(kw)
    names = [c.split()[0] for c in YELLOW_DDL.split(", ")]
    return tuple(row[n] for n in names)


def yellow(spark, rows):
    return spark.createDataFrame(rows, YELLOW_DDL)


def zones(spark, rows=None):
    rows = rows or [
        (1, "Manhattan", "Alpha", "Yellow Zone"),
        (2, "Queens", "Beta", "Boro Zone"),
        (3, "Queens", "Beta", "Boro Zone"),
        (4, "Unknown", "NA", "N/A"),
    ]
    return spark.createDataFrame(rows, ZONE_SCHEMA)
