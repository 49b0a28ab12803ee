-- The three assertions on cleaned green trips.
SELECT check_name, failures, failures = 0 AS passed
FROM (
    SELECT 'passenger_count_zero' AS check_name,
           CAST(count(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS failures
    FROM clean_green_trips
    UNION ALL
    SELECT 'trip_distance_zero',
           CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT)
    FROM clean_green_trips
    UNION ALL
    SELECT 'vendor_id_null', CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT)
    FROM clean_green_trips
) AS checks
