-- Raw green trips holding a zero passenger count or distance, per column.
SELECT 'passenger_count' AS column_name,
       CAST(count(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS failures
FROM green_tripdata
UNION ALL
SELECT 'trip_distance' AS column_name,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS failures
FROM green_tripdata
