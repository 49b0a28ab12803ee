-- Pickup dates present in the yellow epoch trips.
SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS partition_date
FROM repair_epoch_trips
