-- Pickup day of the longest green trip; minutes rounded half away from zero
-- with exact integer arithmetic on microseconds.
SELECT CAST(CAST(h AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS minutes,
       daystart
FROM (
    SELECT daystart,
           CASE WHEN n >= 0 THEN (n + 300000) // 600000
                ELSE -((-n + 300000) // 600000) END AS h
    FROM (
        SELECT CAST(lpep_pickup_datetime AS DATE) AS daystart,
               max(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) AS n
        FROM green_tripdata
        GROUP BY 1
    ) AS per_day
) AS rounded
ORDER BY h DESC, daystart ASC
LIMIT 1
