-- Green trips that start and end on 2022-09-18.
SELECT CAST(count(*) AS BIGINT) AS count
FROM green_tripdata
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2022-09-18'
  AND CAST(lpep_dropoff_datetime AS DATE) = DATE '2022-09-18'
