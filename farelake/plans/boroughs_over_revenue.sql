-- Pickup boroughs whose total on 2022-09-18 is strictly above 50000.
SELECT CAST(total AS DOUBLE) AS total_amount, Borough
FROM (
    SELECT z.borough AS Borough, SUM(t.s) AS total
    FROM (
        SELECT PULocationID, SUM(CAST(total_amount AS DECIMAL(38, 9))) AS s
        FROM green_tripdata
        WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2022-09-18'
        GROUP BY PULocationID
    ) AS t
    JOIN taxi_zone_lookup AS z ON t.PULocationID = z.locationid
    GROUP BY z.borough
) AS per_borough
WHERE total > 50000
