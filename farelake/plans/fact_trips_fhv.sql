-- For-hire trip fact: staged trips with known zones at both ends.
SELECT t.tripid, t.dispatching_base_num, t.affiliated_base_number, t.pickup_datetime,
       t.dropoff_datetime, t.sr_flag, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_year
FROM stg_fhv_tripdata AS t
JOIN (SELECT * FROM dim_zones WHERE borough != 'Unknown') AS pz
  ON t.pulocationid = pz.locationid
JOIN (SELECT * FROM dim_zones WHERE borough != 'Unknown') AS dz
  ON t.dolocationid = dz.locationid
