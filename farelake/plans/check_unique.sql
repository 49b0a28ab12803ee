-- Trip ids that repeat in the trip fact.
SELECT tripid, CAST(count(*) AS BIGINT) AS occurrences
FROM fact_trips
WHERE tripid IS NOT NULL
GROUP BY tripid
HAVING count(*) > 1
