-- Yellow source table with seven columns under file names.
SELECT vendor_id AS VendorID, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime, passenger_count, trip_distance,
       rate_code AS RatecodeID, store_and_fwd_flag, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, imp_surcharge AS improvement_surcharge,
       airport_fee, total_amount, pickup_location_id AS PULocationID,
       dropoff_location_id AS DOLocationID, data_file_year, data_file_month
FROM yellow_tripdata
