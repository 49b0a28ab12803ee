-- Trips per staging model and pickup month.
SELECT view_name, date_trunc('month', pickup_datetime)::TIMESTAMP AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips
FROM (
    SELECT 'stg_green_tripdata' AS view_name, pickup_datetime FROM stg_green_tripdata
    UNION ALL SELECT 'stg_yellow_tripdata', pickup_datetime FROM stg_yellow_tripdata
    UNION ALL SELECT 'stg_fhv_tripdata', pickup_datetime FROM stg_fhv_tripdata
) AS staged
GROUP BY ALL
