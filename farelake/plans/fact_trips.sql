-- Trip fact: green and yellow staged trips with known zones at both ends.
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
       t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.payment_type_description
FROM (
    SELECT *, 'Green' AS service_type FROM stg_green_tripdata
    UNION ALL
    SELECT *, 'Yellow' AS service_type FROM stg_yellow_tripdata
) AS t
JOIN (SELECT * FROM dim_zones WHERE borough != 'Unknown') AS pz
  ON t.pickup_locationid = pz.locationid
JOIN (SELECT * FROM dim_zones WHERE borough != 'Unknown') AS dz
  ON t.dropoff_locationid = dz.locationid
