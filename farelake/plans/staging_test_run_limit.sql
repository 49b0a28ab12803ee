-- Staged green trips in test-run mode: the 100 smallest trip ids.
SELECT * FROM stg_green_tripdata ORDER BY tripid LIMIT 100
