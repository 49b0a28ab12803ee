-- Staged green trips: null vendors dropped, one row per raw (vendor, pickup),
-- the least by the output columns; typed ids, exact money, decoded payment.
SELECT tripid, vendorid, ratecodeid, pickup_locationid, dropoff_locationid,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count,
       trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       ehail_fee, improvement_surcharge, total_amount, payment_type, payment_type_description
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY _key_vendor, _key_pickup
        ORDER BY tripid ASC NULLS LAST, vendorid ASC NULLS LAST, ratecodeid ASC NULLS LAST,
                 pickup_locationid ASC NULLS LAST, dropoff_locationid ASC NULLS LAST,
                 pickup_datetime ASC NULLS LAST, dropoff_datetime ASC NULLS LAST,
                 store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST,
                 trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST,
                 fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
                 tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
                 ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
                 total_amount ASC NULLS LAST, payment_type ASC NULLS LAST,
                 payment_type_description ASC NULLS LAST) AS rn
    FROM (
        SELECT
            VendorID AS _key_vendor,
            lpep_pickup_datetime AS _key_pickup,
            md5(CAST(VendorID AS VARCHAR) || '-' || CAST(lpep_pickup_datetime AS VARCHAR)) AS tripid,
            CAST(VendorID AS BIGINT) AS vendorid,
            CAST(RatecodeID AS BIGINT) AS ratecodeid,
            CAST(PULocationID AS BIGINT) AS pickup_locationid,
            CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
            CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
            CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
            store_and_fwd_flag,
            TRY_CAST(round(passenger_count) AS BIGINT) AS passenger_count,
            CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
            CAST(trip_type AS BIGINT) AS trip_type,
            CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
            CAST(extra AS DECIMAL(38, 9)) AS extra,
            CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
            CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
            CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
            CAST(ehail_fee AS DECIMAL(38, 9)) AS ehail_fee,
            CAST(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
            CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
            COALESCE(CAST(payment_type AS BIGINT), 0) AS payment_type,
            CASE COALESCE(CAST(payment_type AS BIGINT), 0)
                WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                ELSE 'EMPTY' END AS payment_type_description
        FROM green_tripdata
        WHERE VendorID IS NOT NULL
    ) AS typed
) AS ranked
WHERE rn = 1
