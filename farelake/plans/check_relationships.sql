-- Staged green trips whose non-null pickup or dropoff id is not in the lookup.
SELECT 'pickup_locationid' AS column_name, s.pickup_locationid AS locationid, s.tripid
FROM stg_green_tripdata AS s
WHERE s.pickup_locationid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zone_lookup AS z WHERE z.locationid = s.pickup_locationid)
UNION ALL
SELECT 'dropoff_locationid' AS column_name, s.dropoff_locationid AS locationid, s.tripid
FROM stg_green_tripdata AS s
WHERE s.dropoff_locationid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zone_lookup AS z WHERE z.locationid = s.dropoff_locationid)
