-- Best-tipped green trip from the zone named like id 74; null tips first.
SELECT t.lpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.tip_amount,
       pz.zone AS ZonePU, dz.zone AS ZoneDO
FROM green_tripdata AS t
JOIN taxi_zone_lookup AS pz ON t.PULocationID = pz.locationid
JOIN taxi_zone_lookup AS dz ON t.DOLocationID = dz.locationid
WHERE pz.zone = (SELECT zone FROM taxi_zone_lookup WHERE locationid = 74)
ORDER BY t.tip_amount DESC NULLS FIRST, 1, 2, 3, 5, 6
LIMIT 1
