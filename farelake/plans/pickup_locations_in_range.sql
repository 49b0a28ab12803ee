-- Distinct green pickup ids picked up 2022-06-01 to 2022-06-30.
SELECT DISTINCT CAST(PULocationID AS BIGINT) AS locationid
FROM green_tripdata
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'
