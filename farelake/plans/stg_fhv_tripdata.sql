-- Staged for-hire trips: null bases dropped, one row per exact (base, pickup),
-- the least by the output columns; pickup year added without filtering.
SELECT tripid, dispatching_base_num, pulocationid, dolocationid, affiliated_base_number,
       sr_flag, pickup_datetime, dropoff_datetime, pickup_year
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY _key_base, _key_pickup
        ORDER BY tripid ASC NULLS LAST, dispatching_base_num ASC NULLS LAST,
                 pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST,
                 affiliated_base_number ASC NULLS LAST, sr_flag ASC NULLS LAST,
                 pickup_datetime ASC NULLS LAST, dropoff_datetime ASC NULLS LAST,
                 pickup_year ASC NULLS LAST) AS rn
    FROM (
        SELECT
            dispatching_base_num AS _key_base,
            pickup_datetime AS _key_pickup,
            md5(dispatching_base_num || '-' || CAST(pickup_datetime AS VARCHAR)) AS tripid,
            dispatching_base_num,
            CAST(PUlocationID AS BIGINT) AS pulocationid,
            CAST(DOlocationID AS BIGINT) AS dolocationid,
            Affiliated_base_number AS affiliated_base_number,
            CAST(SR_Flag AS DOUBLE) AS sr_flag,
            CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
            CAST(dropOff_datetime AS TIMESTAMP) AS dropoff_datetime,
            CAST(year(pickup_datetime) AS BIGINT) AS pickup_year
        FROM fhv_tripdata
        WHERE dispatching_base_num IS NOT NULL
    ) AS typed
) AS ranked
WHERE rn = 1
