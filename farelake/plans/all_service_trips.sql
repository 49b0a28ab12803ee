-- Place and time of every taxi and for-hire trip.
SELECT service_type, pickup_borough, pickup_zone, dropoff_zone, pickup_datetime, dropoff_datetime
FROM fact_trips
UNION ALL
SELECT 'FHV', pickup_borough, pickup_zone, dropoff_zone, pickup_datetime, dropoff_datetime
FROM fact_trips_fhv
