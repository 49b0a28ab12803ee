-- Repaired epoch file: index column dropped, nanoseconds rounded to whole
-- milliseconds (halves away from zero) and turned into timestamps at the end.
SELECT VendorID, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       epoch_ms(CASE WHEN tpep_pickup_datetime >= 0
                     THEN (tpep_pickup_datetime + 500000) // 1000000
                     ELSE -((-tpep_pickup_datetime + 500000) // 1000000) END) AS tpep_pickup_datetime,
       epoch_ms(CASE WHEN tpep_dropoff_datetime >= 0
                     THEN (tpep_dropoff_datetime + 500000) // 1000000
                     ELSE -((-tpep_dropoff_datetime + 500000) // 1000000) END) AS tpep_dropoff_datetime
FROM yellow_tripdata_epoch
