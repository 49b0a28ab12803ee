-- Cleaned green trips: non-null vendor, no zero passengers or distance.
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS ratecode_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
       congestion_surcharge, CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_tripdata
WHERE VendorID IS NOT NULL
  AND passenger_count IS DISTINCT FROM 0
  AND trip_distance IS DISTINCT FROM 0
