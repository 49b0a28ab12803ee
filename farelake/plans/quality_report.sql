-- Declared data tests on staging and the mart: failures and status per test.
SELECT table_name, check_name, column_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
SELECT 'stg_green_tripdata' AS table_name, 'unique' AS check_name, 'tripid' AS column_name, 'warn' AS severity,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT tripid FROM stg_green_tripdata WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1) AS u) AS failures
UNION ALL
SELECT 'stg_green_tripdata', 'not_null', 'tripid', 'warn',
       (SELECT CAST(count(*) AS BIGINT) FROM stg_green_tripdata WHERE tripid IS NULL)
UNION ALL
SELECT 'stg_green_tripdata', 'relationships', 'pickup_locationid', 'warn',
       (SELECT CAST(count(*) AS BIGINT) FROM stg_green_tripdata AS s WHERE s.pickup_locationid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM taxi_zone_lookup AS z WHERE z.locationid = s.pickup_locationid))
UNION ALL
SELECT 'stg_green_tripdata', 'relationships', 'dropoff_locationid', 'error',
       (SELECT CAST(count(*) AS BIGINT) FROM stg_green_tripdata AS s WHERE s.dropoff_locationid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM taxi_zone_lookup AS z WHERE z.locationid = s.dropoff_locationid))
UNION ALL
SELECT 'stg_green_tripdata', 'accepted_values', 'payment_type', 'warn',
       (SELECT CAST(count(DISTINCT payment_type) AS BIGINT) FROM stg_green_tripdata
          WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
UNION ALL
SELECT 'stg_yellow_tripdata' AS table_name, 'unique' AS check_name, 'tripid' AS column_name, 'warn' AS severity,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT tripid FROM stg_yellow_tripdata WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1) AS u) AS failures
UNION ALL
SELECT 'stg_yellow_tripdata', 'not_null', 'tripid', 'warn',
       (SELECT CAST(count(*) AS BIGINT) FROM stg_yellow_tripdata WHERE tripid IS NULL)
UNION ALL
SELECT 'stg_yellow_tripdata', 'relationships', 'pickup_locationid', 'warn',
       (SELECT CAST(count(*) AS BIGINT) FROM stg_yellow_tripdata AS s WHERE s.pickup_locationid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM taxi_zone_lookup AS z WHERE z.locationid = s.pickup_locationid))
UNION ALL
SELECT 'stg_yellow_tripdata', 'relationships', 'dropoff_locationid', 'warn',
       (SELECT CAST(count(*) AS BIGINT) FROM stg_yellow_tripdata AS s WHERE s.dropoff_locationid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM taxi_zone_lookup AS z WHERE z.locationid = s.dropoff_locationid))
UNION ALL
SELECT 'stg_yellow_tripdata', 'accepted_values', 'payment_type', 'warn',
       (SELECT CAST(count(DISTINCT payment_type) AS BIGINT) FROM stg_yellow_tripdata
          WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
UNION ALL
SELECT 'dm_monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', 'error',
       (SELECT CAST(count(*) AS BIGINT) FROM dm_monthly_zone_revenue WHERE revenue_monthly_total_amount IS NULL)
) AS tests
