-- Median and 90th percentile minutes between two zones, per service.
SELECT service_type, pickup_zone, dropoff_zone, COUNT(*) AS trips,
       quantile_cont(CAST(date_diff('microsecond', pickup_datetime, dropoff_datetime) AS DOUBLE),
                     0.5) / 60000000 AS median_minutes,
       quantile_cont(CAST(date_diff('microsecond', pickup_datetime, dropoff_datetime) AS DOUBLE),
                     0.9) / 60000000 AS p90_minutes
FROM all_service_trips
GROUP BY 1, 2, 3
