-- Green trips with borough and zone at both ends; Unknown zones kept.
SELECT t.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM green_tripdata AS t
JOIN taxi_zone_lookup AS pz ON t.PULocationID = pz.locationid
JOIN taxi_zone_lookup AS dz ON t.DOLocationID = dz.locationid
