-- Distinct non-null green pickup ids among trips picked up in 2022.
SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS locations
FROM green_tripdata
WHERE year(lpep_pickup_datetime) = 2022
