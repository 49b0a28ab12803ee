-- Staged yellow trips from the warehouse source table: ids and codes are text,
-- read only when they are whole decimal numbers; trip_type 1 and ehail_fee 0.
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
            vendor_id AS _key_vendor,
            pickup_datetime AS _key_pickup,
            md5(vendor_id || '-' || CAST(pickup_datetime AS VARCHAR)) AS tripid,
            TRY_CAST(regexp_extract(vendor_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS vendorid,
            TRY_CAST(regexp_extract(rate_code, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS ratecodeid,
            TRY_CAST(regexp_extract(pickup_location_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS pickup_locationid,
            TRY_CAST(regexp_extract(dropoff_location_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS dropoff_locationid,
            CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
            CAST(dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
            store_and_fwd_flag,
            TRY_CAST(round(passenger_count) AS BIGINT) AS passenger_count,
            CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
            CAST(1 AS BIGINT) AS trip_type,
            CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
            CAST(extra AS DECIMAL(38, 9)) AS extra,
            CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
            CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
            CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
            CAST(0 AS DECIMAL(38, 9)) AS ehail_fee,
            CAST(imp_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
            CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
            COALESCE(TRY_CAST(regexp_extract(payment_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT), 0) AS payment_type,
            CASE COALESCE(TRY_CAST(regexp_extract(payment_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT), 0)
                WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                ELSE 'EMPTY' END AS payment_type_description
        FROM yellow_tripdata
        WHERE vendor_id IS NOT NULL
    ) AS typed
) AS ranked
WHERE rn = 1
