-- Source trips per service, pickup month and outcome.  Of the rows that share a key and
-- a pickup time, staging keeps one, whose zones decide its outcome.
SELECT service_type, pickup_month, outcome, CAST(trips AS BIGINT) AS trips
FROM (
WITH known AS (SELECT locationid FROM dim_zones WHERE borough <> 'Unknown'),
source_rows AS (
    SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup, VendorID IS NULL AS keyless FROM green_tripdata
    UNION ALL SELECT 'Yellow', pickup_datetime, vendor_id IS NULL FROM yellow_tripdata
    UNION ALL SELECT 'FHV', pickup_datetime, dispatching_base_num IS NULL FROM fhv_tripdata
),
staged AS (
    SELECT service_type, pickup,
           CASE WHEN pu IS NULL OR pu NOT IN (SELECT locationid FROM known) THEN 'pickup_zone'
                WHEN dropoff IS NULL OR dropoff NOT IN (SELECT locationid FROM known) THEN 'dropoff_zone'
                ELSE 'loaded' END AS outcome
    FROM (
        SELECT 'Green' AS service_type, pickup_datetime AS pickup, pickup_locationid AS pu,
               dropoff_locationid AS dropoff FROM stg_green_tripdata
        UNION ALL SELECT 'Yellow', pickup_datetime, pickup_locationid, dropoff_locationid FROM stg_yellow_tripdata
        UNION ALL SELECT 'FHV', pickup_datetime, pulocationid, dolocationid FROM stg_fhv_tripdata
    ) AS ends
),
months AS (
    SELECT service_type, date_trunc('month', pickup)::TIMESTAMP AS pickup_month, outcome, count(*) AS trips
    FROM staged GROUP BY ALL
    UNION ALL
    SELECT service_type, date_trunc('month', pickup)::TIMESTAMP, 'missing_key', count(*)
    FROM source_rows WHERE keyless GROUP BY ALL
    UNION ALL
    SELECT k.service_type, k.pickup_month, 'repeated_key', k.rows - coalesce(s.rows, 0)
    FROM (SELECT service_type, date_trunc('month', pickup)::TIMESTAMP AS pickup_month, count(*) AS rows
          FROM source_rows WHERE NOT keyless GROUP BY ALL) AS k
    LEFT JOIN (SELECT service_type, date_trunc('month', pickup)::TIMESTAMP AS pickup_month, count(*) AS rows
               FROM staged GROUP BY ALL) AS s
    ON k.service_type = s.service_type AND k.pickup_month = s.pickup_month
)
SELECT * FROM months WHERE trips > 0
) AS audit
