-- Raw for-hire rows and distinct pickup times per day and base.
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, dispatching_base_num,
       COUNT(*) AS trips, COUNT(DISTINCT pickup_datetime) AS distinct_pickup_times
FROM fhv_tripdata
WHERE dispatching_base_num IS NOT NULL
GROUP BY 1, 2
